"""Forecast backtests of daily net cash flow over the ledger of a folder of tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import forecasting as fc
from ledgerlens.operators.kpis import daily_net_cash_flow
from ledgerlens.operators.outlook import outlook
from ledgerlens.plans.ledger_reports import ledger
from ledgerlens.session import run_folder


def net_cash_flow_series(spark: SparkSession, tables: str, by: Sequence[str] = ()) -> DataFrame:
    """Daily credit minus debit per (by…, date), as a series with value column ``y``."""
    cols = list(by) + ["transaction_date", "transaction_type", "amount"]
    return daily_net_cash_flow(ledger(spark, tables, cols), by).withColumnRenamed("net_cash_flow", "y")


def _backtest(spark: SparkSession, tables: str, by: Sequence[str]) -> DataFrame:
    return fc.backtest(net_cash_flow_series(spark, tables, by), by)


def forecast_backtest(spark: SparkSession, tables: str) -> DataFrame:
    return _backtest(spark, tables, [])


def forecast_backtest_by_region(spark: SparkSession, tables: str) -> DataFrame:
    return _backtest(spark, tables, ["region"])


def forecast_backtest_by_account(spark: SparkSession, tables: str) -> DataFrame:
    return _backtest(spark, tables, ["account_id"])


def forecast_backtest_by_category(spark: SparkSession, tables: str) -> DataFrame:
    return _backtest(spark, tables, ["category"])


def forecast_backtest_by_channel(spark: SparkSession, tables: str) -> DataFrame:
    """The net-cash-flow backtest per sales channel (exact text; null channels left out)."""
    return _backtest(spark, tables, ["channel"])


def forecast_backtest_by_region_and_channel(spark: SparkSession, tables: str) -> DataFrame:
    """The net-cash-flow backtest per (region, channel) series; null keys left out."""
    return _backtest(spark, tables, ["region", "channel"])


def holt_winters_fit_by_account(spark: SparkSession, tables: str) -> DataFrame:
    """Fit and store one smoother per account with at least two seasons of training days."""
    split = fc.time_split(net_cash_flow_series(spark, tables, ["account_id"]), ["account_id"])
    model = fc.holt_winters_fit(split.where(F.col("is_train") & (F.col("n_train") >= fc.MIN_TRAIN)),
                                ["account_id"])
    path = f"{run_folder(spark, 'holt_winters_by_account')}/model"
    model.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cash_flow_outlook(spark: SparkSession, tables: str) -> DataFrame:
    """Each region's net cash flow for the next seven days, by the model that did best in its backtest."""
    path = f"{run_folder(spark, 'outlook')}/series"
    net_cash_flow_series(spark, tables, ["region"]).write.parquet(path)
    return outlook(spark.read.parquet(path), "region").select(
        "region", "step", "date", "model", "forecast", "baseline_mape", "ets_mape", "arima_mape")


def time_split(spark: SparkSession, tables: str) -> DataFrame:
    split = fc.time_split(net_cash_flow_series(spark, tables))
    return split.select("date", F.col("y").alias("net_cash_flow"), "t", "is_train")


def baseline_forecast(spark: SparkSession, tables: str) -> DataFrame:
    split = fc.time_split(net_cash_flow_series(spark, tables)).withColumn("_s", F.lit(0))
    base = fc.baseline_values(split, ["_s"])
    return (split.where(~F.col("is_train")).join(base, "_s", "left")
            .select("date", F.col("y").alias("actual"), "baseline"))


def mape(spark: SparkSession, tables: str) -> DataFrame:
    return baseline_forecast(spark, tables).agg(fc.mape_expr("actual", "baseline").alias("mape"))


def holt_winters_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the model to the training points and store it; returns the stored model."""
    split = fc.time_split(net_cash_flow_series(spark, tables))
    model = fc.holt_winters_fit(split.where("is_train"))
    path = f"{run_folder(spark, 'holt_winters')}/model"
    model.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def holt_winters_forecast(spark: SparkSession, tables: str) -> DataFrame:
    split = fc.time_split(net_cash_flow_series(spark, tables)).withColumn("_s", F.lit(0))
    model = fc.holt_winters_fit(split.where("is_train"), ["_s"])
    test = split.where(~F.col("is_train")).withColumn("step", (F.col("t") - F.col("n_train") + 1).cast("int"))
    horizon = test.groupBy("_s").agg(F.count(F.lit(1)).cast("int").alias("n_steps"))
    steps = fc.holt_winters_forecast(model, horizon, ["_s"])
    return steps.join(test.select("_s", "step", "date"), ["_s", "step"]).select("step", "date", "forecast")


def forecast_improvement(spark: SparkSession, tables: str) -> DataFrame:
    return forecast_backtest(spark, tables).select("baseline_mape", "ets_mape", "improvement_pct")


# ---- the same results stated in SQL (DuckDB over a view named txn_ledger) -------------------------

_SERIES = """
series AS (
  SELECT CAST(transaction_date AS DATE) AS date,
         CAST(COALESCE(SUM(CASE WHEN transaction_type = 'credit' THEN CAST(amount AS DECIMAL(18,2)) END), 0)
            - COALESCE(SUM(CASE WHEN transaction_type = 'debit' THEN CAST(amount AS DECIMAL(18,2)) END), 0)
           AS DOUBLE) AS y
  FROM txn_ledger WHERE transaction_type IS NOT NULL GROUP BY 1),
split AS (
  SELECT date, y, CAST(ROW_NUMBER() OVER (ORDER BY date) - 1 AS INTEGER) AS t,
         CAST(floor(COUNT(*) OVER () * 0.8) AS INTEGER) AS n_train
  FROM series),
base AS (SELECT AVG(y) AS baseline FROM split WHERE t < n_train AND t >= n_train - 7)"""

TIME_SPLIT_SQL = f"WITH {_SERIES} SELECT date, y AS net_cash_flow, t, t < n_train AS is_train FROM split"

BASELINE_FORECAST_SQL = f"""
WITH {_SERIES} SELECT date, y AS actual, baseline FROM split, base WHERE t >= n_train
"""

MAPE_SQL = f"""
WITH {_SERIES}
SELECT AVG(abs(y - baseline) / greatest(abs(y), CAST(2.220446049250313e-16 AS DOUBLE))) AS mape
FROM split, base WHERE t >= n_train
"""
