"""Monitoring jobs over a folder of tables, each with an SQL statement of its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import cleaning, monitoring
from ledgerlens.plans.etl import CLEAN_TRANSACTIONS_SQL, clean_raw, raw_rows
from ledgerlens.plans.ledger_reports import KPI_COLUMNS, ledger
from ledgerlens.schema import TRANSACTION_COLUMNS


def kpi_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Days on which a region's KPIs depart from their recent level."""
    return monitoring.kpi_anomalies(ledger(spark, tables, ["region", *KPI_COLUMNS]))


def kpi_anomaly_drivers(spark: SparkSession, tables: str) -> DataFrame:
    """The accounts, merchants, categories and channels behind each unusual day."""
    return monitoring.kpi_anomaly_drivers(ledger(spark, tables, ["region", *KPI_COLUMNS, *monitoring.DRIVER_DIMENSIONS]))


def kpi_restatements(spark: SparkSession, tables: str) -> DataFrame:
    """How each day's figures grew as late transactions arrived."""
    raw = raw_rows(spark, tables, ["row_seq", "source_file", *TRANSACTION_COLUMNS])
    return monitoring.kpi_restatements(cleaning.clean_transactions(raw, keep=["source_file"]))


def merchants_before_fraud(spark: SparkSession, tables: str) -> DataFrame:
    """Merchants where accounts shopped shortly before known fraud hit them."""
    return monitoring.merchants_before_fraud(ledger(spark, tables, ["transaction_date", "account_id", "merchant", "is_anomaly"]))


def input_drift(spark: SparkSession, tables: str) -> DataFrame:
    """How far newly delivered transactions differ from the stored ledger, month by month and field by field."""
    return monitoring.input_drift(clean_raw(spark, tables), ledger(spark, tables, TRANSACTION_COLUMNS))


# ---- the same results stated in SQL -------------------------------------------

_MONEY = "CAST(amount AS DECIMAL(18,2))"
_REVENUE = f"COALESCE(SUM({_MONEY}) FILTER (WHERE transaction_type = 'credit'), 0)"
_EXPENSE = f"COALESCE(SUM({_MONEY}) FILTER (WHERE transaction_type = 'debit'), 0)"

_UNUSUAL = f"""
daily AS (
  SELECT region, CAST(transaction_date AS DATE) AS date, {_REVENUE} AS revenue, {_EXPENSE} AS expense,
         CAST(SUM({_MONEY}) AS DOUBLE) / COUNT(amount) AS mean_amount, SUM(is_anomaly) AS anomalies
  FROM txn_ledger WHERE region IS NOT NULL GROUP BY 1, 2),
kpis AS (
  SELECT region, date, 'total_revenue' AS kpi, CAST(revenue AS DOUBLE) AS value FROM daily
  UNION ALL SELECT region, date, 'total_expense', CAST(expense AS DOUBLE) FROM daily
  UNION ALL SELECT region, date, 'net_cash_flow', CAST(revenue - expense AS DOUBLE) FROM daily
  UNION ALL SELECT region, date, 'avg_transaction_value', mean_amount FROM daily
  UNION ALL SELECT region, date, 'anomaly_count', CAST(anomalies AS DOUBLE) FROM daily),
recent AS (
  SELECT *, list(value) OVER (PARTITION BY region, kpi ORDER BY date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS seen FROM kpis),
level AS (
  SELECT region, date, kpi, value, CASE WHEN len(seen) = 10 THEN list_avg(seen) END AS expected,
         CASE WHEN len(seen) = 10 THEN CASE WHEN list_min(seen) = list_max(seen) THEN 0.0 ELSE list_stddev_samp(seen) END END AS deviation
  FROM recent),
judged AS (
  SELECT *, CASE WHEN deviation > 0 THEN (value - expected) / deviation END AS zscore,
         COALESCE(CASE WHEN deviation = 0 THEN abs(value - expected) > 1e-9 ELSE abs((value - expected) / deviation) >= 2.999999999 END, false) AS is_unusual
  FROM level)
"""

KPI_ANOMALIES_SQL = f"WITH {_UNUSUAL} SELECT * FROM judged"

KPI_ANOMALY_DRIVERS_SQL = f"""
WITH {_UNUSUAL},
numbered AS (SELECT region, date, ROW_NUMBER() OVER (PARTITION BY region ORDER BY date) AS n FROM daily),
days AS (
  SELECT u.region, u.date, u.kpi, u.value - u.expected AS departure, b.date AS day
  FROM judged u JOIN numbered a ON a.region = u.region AND a.date = u.date
  JOIN numbered b ON b.region = u.region AND b.n BETWEEN a.n - 10 AND a.n
  WHERE u.is_unusual AND u.kpi <> 'avg_transaction_value'),
members AS (
  SELECT region, CAST(transaction_date AS DATE) AS day, transaction_type, {_MONEY} AS amount, is_anomaly,
         unnest(['account_id', 'merchant', 'category', 'channel']) AS dimension, unnest([account_id, merchant, category, channel]) AS member
  FROM txn_ledger),
parts AS (
  SELECT d.region, d.date, d.kpi, d.departure, d.day, m.dimension, m.member,
         CASE WHEN d.kpi = 'anomaly_count' THEN m.is_anomaly
              WHEN m.transaction_type = 'credit' AND d.kpi <> 'total_expense' THEN m.amount
              WHEN m.transaction_type = 'debit' AND d.kpi = 'total_expense' THEN m.amount
              WHEN m.transaction_type = 'debit' AND d.kpi = 'net_cash_flow' THEN -m.amount ELSE 0 END AS part
  FROM days d JOIN members m ON m.region = d.region AND m.day = d.day),
summed AS (
  SELECT region, date, kpi, dimension, member, departure, CAST(COALESCE(SUM(part) FILTER (WHERE day = date), 0) AS DOUBLE) AS value,
         CAST(COALESCE(SUM(part) FILTER (WHERE day <> date), 0) AS DOUBLE) / 10 AS expected
  FROM parts GROUP BY ALL)
SELECT region, date, kpi, dimension, member, value, expected, (value - expected) / departure AS share FROM summed
"""

KPI_RESTATEMENTS_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL}),
arrived AS (
  SELECT CAST(c.transaction_date AS DATE) AS date, c.transaction_type, c.amount,
         CAST(try_strptime(regexp_extract(r.source_file, '^extract_([0-9]{{8}})_[0-9]{{6}}[.]csv$', 1), '%Y%m%d') AS DATE) AS extract_date
  FROM clean c JOIN txn_raw r USING (row_seq)),
sums AS (
  SELECT date, extract_date, COUNT(*) AS n_new, {_REVENUE} AS revenue, {_EXPENSE} AS expense
  FROM arrived WHERE extract_date IS NOT NULL GROUP BY 1, 2)
SELECT a.date, a.extract_date, a.extract_date - a.date AS days_late, a.n_new,
       CAST(SUM(b.n_new) FILTER (WHERE b.extract_date <= a.extract_date) AS BIGINT) AS n_known,
       CAST(SUM(b.revenue) FILTER (WHERE b.extract_date <= a.extract_date) AS DOUBLE) AS total_revenue,
       CAST(SUM(b.expense) FILTER (WHERE b.extract_date <= a.extract_date) AS DOUBLE) AS total_expense,
       SUM(b.n_new) FILTER (WHERE b.extract_date <= a.extract_date) / SUM(b.n_new) AS completeness,
       a.extract_date = MAX(b.extract_date) AS is_latest
FROM sums a JOIN sums b ON a.date = b.date GROUP BY a.date, a.extract_date, a.n_new
"""

MERCHANTS_BEFORE_FRAUD_SQL = """
WITH t AS (SELECT account_id, merchant, is_anomaly, CAST(transaction_date AS DATE) AS date FROM txn_ledger),
visits AS (
  SELECT v.merchant, v.account_id,
         MAX(CASE WHEN EXISTS (SELECT 1 FROM t f WHERE f.is_anomaly = 1 AND f.account_id = v.account_id
                               AND f.date - v.date BETWEEN 1 AND 30) THEN 1 ELSE 0 END) AS hit
  FROM t v WHERE v.is_anomaly <> 1 AND v.merchant IS NOT NULL GROUP BY 1, 2),
merchants AS (SELECT merchant, COUNT(*) AS n_accounts, CAST(SUM(hit) AS BIGINT) AS n_hit FROM visits GROUP BY 1)
SELECT *, n_hit / n_accounts AS hit_share,
       (n_hit / n_accounts) / NULLIF((SELECT SUM(n_hit) / SUM(n_accounts) FROM merchants), 0) AS lift
FROM merchants
"""

_FIELDS = """unnest(['hour', 'day_of_week', 'transaction_type', 'merchant', 'category', 'region', 'channel', 'is_anomaly']) AS field,
         unnest([CAST(hour(transaction_date) AS VARCHAR), CAST(isodow(transaction_date) AS VARCHAR), transaction_type, merchant,
                 category, region, channel, CAST(is_anomaly AS VARCHAR)]) AS value"""

INPUT_DRIFT_SQL = f"""
WITH clean AS (SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS month FROM ({CLEAN_TRANSACTIONS_SQL})),
months AS (SELECT month, COUNT(*) AS n_new FROM clean GROUP BY 1),
size AS (SELECT COUNT(*) AS n FROM txn_ledger),
amounts AS (
  SELECT month, amount, 1 / n_new AS step FROM clean JOIN months USING (month)
  UNION ALL SELECT month, amount, -1 / n FROM txn_ledger, months, size),
steps AS (SELECT month, amount, SUM(step) AS step FROM amounts GROUP BY 1, 2),
gaps AS (SELECT month, abs(SUM(step) OVER (PARTITION BY month ORDER BY amount)) AS gap FROM steps),
shares AS (
  SELECT month, field, value, COUNT(*) / ANY_VALUE(n_new) AS share
  FROM (SELECT month, {_FIELDS} FROM clean) JOIN months USING (month) GROUP BY 1, 2, 3
  UNION ALL
  SELECT month, field, value, -share FROM months,
    (SELECT field, value, COUNT(*) / ANY_VALUE(n) AS share FROM (SELECT {_FIELDS} FROM txn_ledger), size GROUP BY 1, 2)),
differences AS (SELECT month, field, value, abs(SUM(share)) AS difference FROM shares GROUP BY 1, 2, 3),
distances AS (
  SELECT month, 'amount' AS field, MAX(gap) AS distance FROM gaps GROUP BY 1
  UNION ALL SELECT month, field, SUM(difference) / 2 FROM differences GROUP BY 1, 2)
SELECT month, field, n_new, distance FROM distances JOIN months USING (month)
"""
