"""Reports over the stored transactions table (``txn_ledger`` in a folder of tables).

Each function takes a session and the folder holding the tables, reads only
the columns it needs and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import time_feature_columns
from ledgerlens.operators import features as feat
from ledgerlens.operators import kpis
from ledgerlens.sources.tables import read_table

LEDGER = "txn_ledger"

KPI_COLUMNS = ["transaction_date", "transaction_type", "amount", "is_anomaly"]


def ledger(spark: SparkSession, tables: str, columns=None) -> DataFrame:
    return read_table(spark, tables, LEDGER, columns)


# ---- KPIs -----------------------------------------------------------------

def cash_flow_totals(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.cash_flow_totals(ledger(spark, tables, ["transaction_type", "amount"]))


def cash_flow_totals_by_region(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.cash_flow_totals(ledger(spark, tables, ["region", "transaction_type", "amount"]), by=["region"])


def daily_kpis(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.daily_kpis(ledger(spark, tables, KPI_COLUMNS))


def daily_kpis_by_region(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.daily_kpis(ledger(spark, tables, ["region"] + KPI_COLUMNS), by=["region"])


def account_daily_kpis(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.daily_kpis(ledger(spark, tables, ["account_id"] + KPI_COLUMNS), by=["account_id"])


def kpi_cube(spark: SparkSession, tables: str) -> DataFrame:
    """KPIs for every mix of month, region, category and channel, to feed dashboards."""
    columns = [*KPI_COLUMNS, "region", "category", "channel", "account_id"]
    return kpis.kpi_cube(ledger(spark, tables, columns))


def daily_type_pivot(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.daily_type_pivot(ledger(spark, tables, ["transaction_date", "transaction_type", "amount"]))


def daily_net_cash_flow(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.daily_net_cash_flow(ledger(spark, tables, ["transaction_date", "transaction_type", "amount"]))


def daily_net_cash_flow_by_region(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.daily_net_cash_flow(
        ledger(spark, tables, ["region", "transaction_date", "transaction_type", "amount"]), by=["region"])


def kpi_report(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.kpi_report(ledger(spark, tables, KPI_COLUMNS))


def formatted_kpi_summary(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.formatted_totals(ledger(spark, tables, ["transaction_type", "amount"]))


def monthly_kpis_by_region(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly revenue, expense, net cash flow, mean amount, row count and labelled anomalies per region."""
    return kpis.monthly_kpis(ledger(spark, tables, ["region"] + KPI_COLUMNS), by=["region"])


def merchant_risk_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per merchant: activity, reach across accounts, mean amount and the share of labelled anomalies."""
    return kpis.merchant_profile(ledger(spark, tables, ["merchant", "account_id", "amount", "is_anomaly"]))


def account_summary(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.account_summary(ledger(spark, tables, ["account_id"] + KPI_COLUMNS))


# ---- per-transaction features ---------------------------------------------

def account_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    df = ledger(spark, tables, ["transaction_id", "account_id", "transaction_date"])
    return feat.account_daily_counts(df).select(
        "transaction_id", "account_id", "txn_date", F.col("txn_per_day").cast("bigint"))


def account_txn_count(spark: SparkSession, tables: str) -> DataFrame:
    df = ledger(spark, tables, ["transaction_id", "account_id", "amount"])
    return feat.account_txn_count(df).select("transaction_id", "account_id", F.col("txn_count").cast("bigint"))


def amount_ratio(spark: SparkSession, tables: str) -> DataFrame:
    df = ledger(spark, tables, ["transaction_id", "account_id", "amount"])
    return feat.account_mean_amount(df).select("transaction_id", "account_id", "mean_account_amount", "amount_ratio")


def merchant_freq(spark: SparkSession, tables: str) -> DataFrame:
    df = ledger(spark, tables, ["transaction_id", "account_id", "merchant"])
    return feat.merchant_freq(df).select("transaction_id", "account_id", "merchant",
                                         F.col("merchant_freq").cast("bigint"))


def category_freq(spark: SparkSession, tables: str) -> DataFrame:
    df = ledger(spark, tables, ["transaction_id", "account_id", "category"])
    return feat.category_freq(df).select("transaction_id", "account_id", "category",
                                         F.col("category_freq").cast("bigint"))


def time_features(spark: SparkSession, tables: str) -> DataFrame:
    df = ledger(spark, tables, ["transaction_id", "transaction_date"])
    tf = time_feature_columns("transaction_date")
    return df.select("transaction_id", *[v.alias(k) for k, v in tf.items()])


def _rolling(spark: SparkSession, tables: str, order_by) -> DataFrame:
    cols = list(dict.fromkeys(["transaction_id", "account_id", "amount", *order_by]))
    return feat.rolling_stats(ledger(spark, tables, cols), 10, order_by)


def rolling_mean(spark: SparkSession, tables: str) -> DataFrame:
    return _rolling(spark, tables, ["row_seq"]).select("transaction_id", "account_id", "row_seq", "rolling_mean")


def rolling_std(spark: SparkSession, tables: str) -> DataFrame:
    return _rolling(spark, tables, ["row_seq"]).select("transaction_id", "account_id", "row_seq", "rolling_std")


def rolling_zscore(spark: SparkSession, tables: str) -> DataFrame:
    return _rolling(spark, tables, ["row_seq"]).select("transaction_id", "account_id", "row_seq", "rolling_zscore")


def rolling_zscore_time_order(spark: SparkSession, tables: str) -> DataFrame:
    return (_rolling(spark, tables, ["transaction_date", "transaction_id"])
            .select("transaction_id", "account_id", "rolling_zscore"))


def anomaly_features(spark: SparkSession, tables: str) -> DataFrame:
    return feat.anomaly_features(ledger(spark, tables))


def table_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The ledger pruned to the columns a cash-flow job needs."""
    return ledger(spark, tables, ["transaction_id", "transaction_date", "transaction_type", "amount"])


# ---- the same results stated in SQL (DuckDB over a view named txn_ledger) -------------------------
# Each statement states what its report returns, independently of the Spark plan;
# the tests run it on the same tables and compare.

_REVENUE = "COALESCE(SUM(CASE WHEN transaction_type = 'credit' THEN CAST(amount AS DECIMAL(18,2)) END), 0)"
_EXPENSE = "COALESCE(SUM(CASE WHEN transaction_type = 'debit' THEN CAST(amount AS DECIMAL(18,2)) END), 0)"
_MEAN = "CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) / COUNT(amount)"

CASH_FLOW_TOTALS_SQL = f"""
SELECT CAST({_REVENUE} AS DOUBLE) AS total_revenue,
       CAST({_EXPENSE} AS DOUBLE) AS total_expense,
       CAST({_REVENUE} - {_EXPENSE} AS DOUBLE) AS net_cash_flow
FROM txn_ledger
"""

CASH_FLOW_TOTALS_BY_REGION_SQL = f"""
SELECT region,
       CAST({_REVENUE} AS DOUBLE) AS total_revenue,
       CAST({_EXPENSE} AS DOUBLE) AS total_expense,
       CAST({_REVENUE} - {_EXPENSE} AS DOUBLE) AS net_cash_flow
FROM txn_ledger WHERE region IS NOT NULL GROUP BY region
"""

DAILY_KPIS_SQL = f"""
SELECT CAST(transaction_date AS DATE) AS date,
       CAST({_REVENUE} AS DOUBLE) AS total_revenue,
       CAST({_EXPENSE} AS DOUBLE) AS total_expense,
       {_MEAN} AS avg_transaction_value,
       CAST(SUM(is_anomaly) AS BIGINT) AS anomaly_count
FROM txn_ledger GROUP BY 1
"""

DAILY_KPIS_BY_REGION_SQL = f"""
SELECT region, CAST(transaction_date AS DATE) AS date,
       CAST({_REVENUE} AS DOUBLE) AS total_revenue,
       CAST({_EXPENSE} AS DOUBLE) AS total_expense,
       {_MEAN} AS avg_transaction_value,
       CAST(SUM(is_anomaly) AS BIGINT) AS anomaly_count
FROM txn_ledger WHERE region IS NOT NULL GROUP BY 1, 2
"""

ACCOUNT_DAILY_KPIS_SQL = f"""
SELECT account_id, CAST(transaction_date AS DATE) AS date,
       CAST({_REVENUE} AS DOUBLE) AS total_revenue,
       CAST({_EXPENSE} AS DOUBLE) AS total_expense,
       {_MEAN} AS avg_transaction_value,
       CAST(SUM(is_anomaly) AS BIGINT) AS anomaly_count
FROM txn_ledger GROUP BY 1, 2
"""

DAILY_TYPE_PIVOT_SQL = f"""
SELECT CAST(transaction_date AS DATE) AS date,
       CAST({_REVENUE} AS DOUBLE) AS credit,
       CAST({_EXPENSE} AS DOUBLE) AS debit
FROM txn_ledger WHERE transaction_type IS NOT NULL GROUP BY 1
"""

DAILY_NET_CASH_FLOW_SQL = f"""
SELECT CAST(transaction_date AS DATE) AS date,
       CAST({_REVENUE} - {_EXPENSE} AS DOUBLE) AS net_cash_flow
FROM txn_ledger WHERE transaction_type IS NOT NULL GROUP BY 1
"""

DAILY_NET_CASH_FLOW_BY_REGION_SQL = f"""
SELECT region, CAST(transaction_date AS DATE) AS date,
       CAST({_REVENUE} - {_EXPENSE} AS DOUBLE) AS net_cash_flow
FROM txn_ledger WHERE transaction_type IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2
"""

KPI_REPORT_SQL = f"""
WITH days AS (
  SELECT CAST(transaction_date AS DATE) AS date,
         CAST({_REVENUE} AS DOUBLE) AS day_revenue,
         CAST({_EXPENSE} AS DOUBLE) AS day_expense,
         {_MEAN} AS avg_transaction_value,
         CAST(SUM(is_anomaly) AS BIGINT) AS anomaly_count
  FROM txn_ledger GROUP BY 1 ORDER BY 1 LIMIT 5),
totals AS (
  SELECT CAST({_REVENUE} AS DOUBLE) AS total_revenue, CAST({_EXPENSE} AS DOUBLE) AS total_expense,
         CAST({_REVENUE} - {_EXPENSE} AS DOUBLE) AS net_cash_flow
  FROM txn_ledger)
SELECT * FROM days, totals
"""

FORMATTED_KPI_SUMMARY_SQL = f"""
SELECT format('{{:,.2f}}', CAST({_REVENUE} AS DOUBLE)) AS total_revenue,
       format('{{:,.2f}}', CAST({_EXPENSE} AS DOUBLE)) AS total_expense,
       format('{{:,.2f}}', CAST({_REVENUE} - {_EXPENSE} AS DOUBLE)) AS net_cash_flow
FROM txn_ledger
"""

ACCOUNT_SUMMARY_SQL = f"""
WITH per_day AS (
  SELECT account_id, CAST(transaction_date AS DATE) AS d, COUNT(*) AS n FROM txn_ledger GROUP BY 1, 2)
SELECT t.account_id, COUNT(*) AS n_rows,
       CAST({_REVENUE} AS DOUBLE) AS total_revenue,
       CAST({_EXPENSE} AS DOUBLE) AS total_expense,
       {_MEAN} AS mean_amount,
       (SELECT COUNT(*) FROM per_day p WHERE p.account_id = t.account_id) AS n_days,
       (SELECT MAX(n) FROM per_day p WHERE p.account_id = t.account_id) AS max_txn_per_day,
       CAST(SUM(is_anomaly) AS BIGINT) AS anomaly_count
FROM txn_ledger t GROUP BY t.account_id
"""

ACCOUNT_DAILY_COUNTS_SQL = """
SELECT transaction_id, account_id, CAST(transaction_date AS DATE) AS txn_date,
       COUNT(*) OVER (PARTITION BY account_id, CAST(transaction_date AS DATE)) AS txn_per_day
FROM txn_ledger
"""

ACCOUNT_TXN_COUNT_SQL = """
SELECT transaction_id, account_id, COUNT(amount) OVER (PARTITION BY account_id) AS txn_count
FROM txn_ledger
"""

AMOUNT_RATIO_SQL = """
WITH m AS (
  SELECT transaction_id, account_id, amount,
         CAST(SUM(CAST(amount AS DECIMAL(18,2))) OVER (PARTITION BY account_id) AS DOUBLE)
           / COUNT(amount) OVER (PARTITION BY account_id) AS mean_account_amount
  FROM txn_ledger)
SELECT transaction_id, account_id, mean_account_amount,
       CASE WHEN mean_account_amount + CAST(0.000001 AS DOUBLE) <> 0
            THEN amount / (mean_account_amount + CAST(0.000001 AS DOUBLE)) END AS amount_ratio
FROM m
"""

MERCHANT_FREQ_SQL = """
SELECT transaction_id, account_id, merchant,
       CASE WHEN merchant IS NOT NULL THEN COUNT(*) OVER (PARTITION BY account_id, merchant) END AS merchant_freq
FROM txn_ledger
"""

CATEGORY_FREQ_SQL = """
SELECT transaction_id, account_id, category,
       CASE WHEN category IS NOT NULL THEN COUNT(*) OVER (PARTITION BY account_id, category) END AS category_freq
FROM txn_ledger
"""

TIME_FEATURES_SQL = """
SELECT transaction_id,
       CAST(hour(transaction_date) AS INTEGER) AS hour,
       sin(CAST(hour(transaction_date) AS DOUBLE) * (2 * pi() / 24)) AS hour_sin,
       cos(CAST(hour(transaction_date) AS DOUBLE) * (2 * pi() / 24)) AS hour_cos,
       CAST(isodow(transaction_date) - 1 AS INTEGER) AS day_of_week,
       sin(CAST(isodow(transaction_date) - 1 AS DOUBLE) * (2 * pi() / 7)) AS day_of_week_sin,
       cos(CAST(isodow(transaction_date) - 1 AS DOUBLE) * (2 * pi() / 7)) AS day_of_week_cos
FROM txn_ledger
"""

_FRAME_BY_ROW_SEQ = "OVER (PARTITION BY account_id ORDER BY row_seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)"
_FRAME_BY_TIME = ("OVER (PARTITION BY account_id ORDER BY transaction_date, transaction_id "
                  "ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)")

ROLLING_MEAN_SQL = f"""
SELECT transaction_id, account_id, row_seq, AVG(amount) {_FRAME_BY_ROW_SEQ} AS rolling_mean FROM txn_ledger
"""

ROLLING_STD_SQL = f"""
SELECT transaction_id, account_id, row_seq, STDDEV_SAMP(amount) {_FRAME_BY_ROW_SEQ} AS rolling_std FROM txn_ledger
"""

ROLLING_ZSCORE_SQL = f"""
WITH r AS (
  SELECT transaction_id, account_id, row_seq, amount,
         AVG(amount) {_FRAME_BY_ROW_SEQ} AS m, STDDEV_SAMP(amount) {_FRAME_BY_ROW_SEQ} AS s
  FROM txn_ledger)
SELECT transaction_id, account_id, row_seq, CASE WHEN s > 0 THEN (amount - m) / s ELSE 0.0 END AS rolling_zscore
FROM r
"""

ROLLING_ZSCORE_TIME_ORDER_SQL = f"""
WITH r AS (
  SELECT transaction_id, account_id, amount,
         AVG(amount) {_FRAME_BY_TIME} AS m, STDDEV_SAMP(amount) {_FRAME_BY_TIME} AS s
  FROM txn_ledger)
SELECT transaction_id, account_id, CASE WHEN s > 0 THEN (amount - m) / s ELSE 0.0 END AS rolling_zscore
FROM r
"""

ANOMALY_FEATURES_SQL = f"""
WITH f AS (
  SELECT transaction_id, is_anomaly, amount,
         COUNT(amount) OVER (PARTITION BY account_id) AS txn_count,
         AVG(amount) {_FRAME_BY_ROW_SEQ} AS m, STDDEV_SAMP(amount) {_FRAME_BY_ROW_SEQ} AS s,
         CAST(hour(transaction_date) AS DOUBLE) AS h, CAST(isodow(transaction_date) - 1 AS DOUBLE) AS dw,
         COUNT(*) OVER (PARTITION BY account_id, CAST(transaction_date AS DATE)) AS txn_per_day,
         CAST(SUM(CAST(amount AS DECIMAL(18,2))) OVER (PARTITION BY account_id) AS DOUBLE)
           / COUNT(amount) OVER (PARTITION BY account_id) AS mean_amount,
         CASE WHEN merchant IS NOT NULL THEN COUNT(*) OVER (PARTITION BY account_id, merchant) END AS merchant_freq,
         CASE WHEN category IS NOT NULL THEN COUNT(*) OVER (PARTITION BY account_id, category) END AS category_freq
  FROM txn_ledger)
SELECT transaction_id, is_anomaly,
       CASE WHEN amount > -1 THEN ln(1 + amount) END AS log_amount,
       txn_count,
       CASE WHEN s > 0 THEN (amount - m) / s ELSE 0.0 END AS rolling_zscore,
       sin(h * (2 * pi() / 24)) AS hour_sin, cos(h * (2 * pi() / 24)) AS hour_cos,
       sin(dw * (2 * pi() / 7)) AS day_of_week_sin, cos(dw * (2 * pi() / 7)) AS day_of_week_cos,
       txn_per_day,
       CASE WHEN mean_amount + CAST(0.000001 AS DOUBLE) <> 0
            THEN amount / (mean_amount + CAST(0.000001 AS DOUBLE)) END AS amount_ratio,
       merchant_freq, category_freq
FROM f
"""

TABLE_SCAN_SQL = "SELECT transaction_id, transaction_date, transaction_type, amount FROM txn_ledger"

MONTHLY_KPIS_BY_REGION_SQL = f"""
SELECT region, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       CAST({_REVENUE} AS DOUBLE) AS total_revenue,
       CAST({_EXPENSE} AS DOUBLE) AS total_expense,
       CAST({_REVENUE} - {_EXPENSE} AS DOUBLE) AS net_cash_flow,
       {_MEAN} AS avg_transaction_value,
       COUNT(*) AS n_rows,
       CAST(SUM(is_anomaly) AS BIGINT) AS anomaly_count
FROM txn_ledger WHERE region IS NOT NULL GROUP BY 1, 2
"""

MERCHANT_RISK_PROFILE_SQL = f"""
SELECT merchant, COUNT(*) AS n_rows, COUNT(DISTINCT account_id) AS n_accounts,
       {_MEAN} AS mean_amount,
       CAST(SUM(is_anomaly) AS BIGINT) AS anomaly_count,
       CAST(SUM(is_anomaly) AS DOUBLE) / COUNT(*) AS anomaly_rate
FROM txn_ledger WHERE merchant IS NOT NULL GROUP BY merchant
"""

KPI_CUBE_SQL = """
WITH t AS (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, * FROM txn_ledger)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(region) = 0 THEN 'region' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(channel) = 0 THEN 'channel' END) AS grouped_by,
       month, region, category, channel, COUNT(*) AS n_rows, COUNT(DISTINCT account_id) AS n_accounts,
       CAST(COALESCE(SUM(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE transaction_type = 'credit'), 0) AS DOUBLE) AS total_revenue,
       CAST(COALESCE(SUM(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE transaction_type = 'debit'), 0) AS DOUBLE) AS total_expense,
       CAST(COALESCE(SUM(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE transaction_type = 'credit'), 0)
          - COALESCE(SUM(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE transaction_type = 'debit'), 0) AS DOUBLE) AS net_cash_flow,
       CAST(SUM(is_anomaly) AS BIGINT) AS anomaly_count
FROM t GROUP BY CUBE (month, region, category, channel)
"""
