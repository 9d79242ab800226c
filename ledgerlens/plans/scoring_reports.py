"""Evaluation of a score against the anomaly labels of the ledger.

These reports use the ledger amount as the score and ``is_anomaly = 1`` as the
positive class, so the threshold rules can be checked on the table itself
without a fitted model; the anomaly job applies the same operators to the
forest's scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import evaluation as ev
from ledgerlens.plans.ledger_reports import ledger

AMOUNT_THRESHOLD = 10000.0


def scores(spark: SparkSession, tables: str) -> DataFrame:
    return ledger(spark, tables, ["amount", "is_anomaly"]).select(
        F.col("amount").alias("score"), F.col("is_anomaly").alias("label"))


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    return ev.confusion_matrix(scores(spark, tables), AMOUNT_THRESHOLD)


def precision_recall_f1(spark: SparkSession, tables: str) -> DataFrame:
    return ev.precision_recall_f1(scores(spark, tables), AMOUNT_THRESHOLD)


def flag_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    df = ledger(spark, tables, ["transaction_id", "amount"])
    return ev.flag_anomalies(df, AMOUNT_THRESHOLD, "amount")


def threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    return ev.threshold_sweep(scores(spark, tables))


def best_f1_threshold(spark: SparkSession, tables: str) -> DataFrame:
    return ev.best_f1_threshold(scores(spark, tables))


def pr_curve(spark: SparkSession, tables: str) -> DataFrame:
    return ev.pr_curve(scores(spark, tables))


def average_precision(spark: SparkSession, tables: str) -> DataFrame:
    return ev.average_precision(scores(spark, tables))


def roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    return ev.roc_auc(scores(spark, tables))


def precision_target_threshold(spark: SparkSession, tables: str) -> DataFrame:
    return ev.precision_target_threshold(scores(spark, tables))


def final_threshold(spark: SparkSession, tables: str) -> DataFrame:
    return ev.final_threshold(scores(spark, tables))


def threshold_report(spark: SparkSession, tables: str) -> DataFrame:
    return ev.threshold_report(scores(spark, tables))


def approx_ranking_metrics(spark: SparkSession, tables: str) -> DataFrame:
    a = ev.approx_ranking_areas(scores(spark, tables))
    return spark.createDataFrame([(a["roc_auc"], a["pr_auc"])], "roc_auc double, pr_auc double")


# ---- the same results stated in SQL (DuckDB over a view named txn_ledger) -------------------------

_SCORES = """
s AS (SELECT amount AS score, COALESCE(is_anomaly = 1, false) AS pos FROM txn_ledger WHERE amount IS NOT NULL),
totals AS (SELECT COUNT(*) FILTER (WHERE pos) AS p, COUNT(*) FILTER (WHERE NOT pos) AS n,
                  MIN(score) AS lo, MAX(score) AS hi FROM s)"""

_SWEEP = _SCORES + """,
grid AS (SELECT CAST(step AS INTEGER) AS step,
                CASE WHEN step = 999 THEN hi ELSE lo + step * ((hi - lo) / 999) END AS threshold
         FROM range(1000) r(step), totals),
counts AS (SELECT g.step, g.threshold,
                  COUNT(*) FILTER (WHERE s.pos AND s.score >= g.threshold) AS tp,
                  COUNT(*) FILTER (WHERE NOT s.pos AND s.score >= g.threshold) AS fp
           FROM grid g, s GROUP BY g.step, g.threshold),
sweep AS (SELECT step, threshold, tp, fp, (SELECT p FROM totals) - tp AS fn,
                 CASE WHEN 2 * tp + fp + ((SELECT p FROM totals) - tp) = 0 THEN 0.0
                      ELSE 2.0 * tp / (2 * tp + fp + ((SELECT p FROM totals) - tp)) END AS f1
          FROM counts)"""

_CURVE = _SCORES + """,
d AS (SELECT score, COUNT(*) FILTER (WHERE pos) AS pos_n, COUNT(*) FILTER (WHERE NOT pos) AS neg_n
      FROM s GROUP BY score),
curve AS (SELECT score AS threshold, pos_n, neg_n,
                 SUM(pos_n) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
                 SUM(neg_n) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp
          FROM d)"""

_BEST = """
best AS (
  SELECT CASE WHEN (SELECT MAX(f1) FROM sweep) > 0
              THEN (SELECT MIN(step) FROM sweep WHERE f1 = (SELECT MAX(f1) FROM sweep)) END AS step),
best_row AS (
  SELECT b.step,
         COALESCE(w.threshold, 0.0) AS threshold,
         COALESCE(w.f1, 0.0) AS f1,
         CASE WHEN b.step IS NOT NULL THEN CAST(w.tp AS DOUBLE) / (w.tp + w.fn)
              WHEN (SELECT p FROM totals) = 0 THEN 0.0
              ELSE (SELECT COUNT(*) FILTER (WHERE pos AND score >= 0) FROM s) / (SELECT p FROM totals) END AS recall
  FROM best b LEFT JOIN sweep w ON w.step = b.step)"""

_TARGET = """
target AS (
  SELECT COALESCE(MIN(threshold) FILTER (WHERE tp = max_tp), 0.0) AS threshold,
         COALESCE(MAX(tp) / (SELECT p FROM totals), 0.0) AS recall
  FROM (SELECT threshold, tp, MAX(tp) OVER () AS max_tp FROM curve WHERE CAST(tp AS DOUBLE) / (tp + fp) >= 0.75))"""

_CHOSEN = """
chosen AS (
  SELECT CASE WHEN t.recall > b.recall THEN t.threshold ELSE b.threshold END AS threshold,
         CASE WHEN t.recall > b.recall THEN 'precision_target' ELSE 'f1' END AS threshold_type,
         CASE WHEN t.recall > b.recall THEN t.recall ELSE b.recall END AS recall
  FROM target t, best_row b)"""

CONFUSION_MATRIX_SQL = """
SELECT COUNT(*) FILTER (WHERE NOT COALESCE(is_anomaly = 1, false) AND NOT amount >= 10000.0) AS tn,
       COUNT(*) FILTER (WHERE NOT COALESCE(is_anomaly = 1, false) AND amount >= 10000.0) AS fp,
       COUNT(*) FILTER (WHERE COALESCE(is_anomaly = 1, false) AND NOT amount >= 10000.0) AS fn,
       COUNT(*) FILTER (WHERE COALESCE(is_anomaly = 1, false) AND amount >= 10000.0) AS tp
FROM txn_ledger WHERE amount IS NOT NULL
"""

PRECISION_RECALL_F1_SQL = f"""
WITH c AS ({CONFUSION_MATRIX_SQL})
SELECT CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""

FLAG_ANOMALIES_SQL = """
SELECT transaction_id, amount, CASE WHEN amount >= 10000.0 THEN 1 ELSE 0 END AS predicted_anomaly FROM txn_ledger
"""

THRESHOLD_SWEEP_SQL = f"WITH {_SWEEP} SELECT step, threshold, tp, fp, fn, f1 FROM sweep"

BEST_F1_THRESHOLD_SQL = f"WITH {_SWEEP}, {_BEST} SELECT step, threshold, f1, recall FROM best_row"

PR_CURVE_SQL = f"""
WITH {_CURVE}
SELECT threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(tp AS DOUBLE) / (tp + fp) AS precision,
       CASE WHEN (SELECT p FROM totals) = 0 THEN 1.0 ELSE CAST(tp AS DOUBLE) / (SELECT p FROM totals) END AS recall
FROM curve
"""

AVERAGE_PRECISION_SQL = f"""
WITH {_CURVE}
SELECT CASE WHEN (SELECT p FROM totals) > 0
            THEN SUM(pos_n * (CAST(tp AS DOUBLE) / (tp + fp))) / (SELECT p FROM totals) END AS pr_auc
FROM curve
"""

ROC_AUC_SQL = f"""
WITH {_CURVE}
SELECT CASE WHEN (SELECT p FROM totals) > 0 AND (SELECT n FROM totals) > 0
            THEN CAST(SUM(neg_n * (2 * tp - pos_n)) AS DOUBLE) / (2.0 * (SELECT p FROM totals) * (SELECT n FROM totals))
       END AS roc_auc
FROM curve
"""

PRECISION_TARGET_THRESHOLD_SQL = f"WITH {_CURVE}, {_TARGET} SELECT threshold, recall FROM target"

FINAL_THRESHOLD_SQL = f"""
WITH {_SWEEP}, {_BEST}, {_CURVE.replace(_SCORES + ",", "")}, {_TARGET}, {_CHOSEN}
SELECT threshold, threshold_type, recall FROM chosen
"""

THRESHOLD_REPORT_SQL = f"""
WITH {_SWEEP}, {_BEST}, {_CURVE.replace(_SCORES + ",", "")}, {_TARGET}, {_CHOSEN},
conf AS (
  SELECT COUNT(*) FILTER (WHERE NOT pos AND NOT score >= (SELECT threshold FROM chosen)) AS tn,
         COUNT(*) FILTER (WHERE NOT pos AND score >= (SELECT threshold FROM chosen)) AS fp,
         COUNT(*) FILTER (WHERE pos AND NOT score >= (SELECT threshold FROM chosen)) AS fn,
         COUNT(*) FILTER (WHERE pos AND score >= (SELECT threshold FROM chosen)) AS tp
  FROM s),
areas AS (
  SELECT SUM(pos_n * (CAST(tp AS DOUBLE) / (tp + fp))) / NULLIF((SELECT p FROM totals), 0) AS pr_auc,
         CASE WHEN (SELECT p FROM totals) > 0 AND (SELECT n FROM totals) > 0
              THEN CAST(SUM(neg_n * (2 * tp - pos_n)) AS DOUBLE)
                   / (2.0 * (SELECT p FROM totals) * (SELECT n FROM totals)) END AS roc_auc
  FROM curve)
SELECT c.threshold, c.threshold_type,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
       tn, fp, fn, tp, pr_auc, roc_auc
FROM chosen c, conf, areas
"""
