"""Short forecasts of many daily series, each by the model that its own backtest favours."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators import forecasting as fc
from ledgerlens.operators.arima import fit_arima, forecast_arima
from ledgerlens.session import run_folder

MODELS = ("baseline", "ets", "arima")


def _arima_by_series(points: DataFrame, by: str, name: str, dtype: T.DataType, result) -> DataFrame:
    """``result(ys, n_train)`` for each series of ``points`` (by, date, y, n_train); a series has one point a day."""
    schema = T.StructType([points.schema[by], T.StructField(name, dtype)])
    tasks = points.sparkSession.sparkContext.defaultParallelism

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        ys, n_train = pdf["y"].to_numpy(dtype=np.float64), int(pdf["n_train"].iloc[0])
        found = fc.fit_each(lambda series: [result(y, n_train) for y in series], [ys])
        return pd.DataFrame({by: [pdf[by].iloc[0]], name: found})

    return points.select(by, "date", "y", "n_train").repartition(tasks, by).groupBy(by).applyInPandas(fit, schema)


def _backtest_error(y: np.ndarray, n_train: int) -> float | None:
    """MAPE on the test points of a model fitted to the training points; None without either."""
    model, test = fit_arima(y[:n_train]), y[n_train:]
    if model is None or not len(test):
        return None
    error = float(np.mean(np.abs(test - forecast_arima(model, len(test))) / np.maximum(np.abs(test), fc.MAPE_EPS)))
    return error if np.isfinite(error) else None


def outlook(series: DataFrame, by: str, steps: int = 7) -> DataFrame:
    """Forecast the next ``steps`` days of every series (by, date, y): (by, step, date, model, forecast, …_mape).

    A flat baseline, Holt-Winters (ets) and ARIMA are each fitted to the first 80 %
    of a series and tested on the rest. The model with the lowest error is fitted again to the whole series.
    Ties go to the simpler model, and a series that no model could be tested on gets the baseline, the mean of its last
    seven points. ``series`` is read several times, so it should be stored.
    """
    split = fc.time_split(series, [by])
    errors = fc.backtest(series, [by]).select(by, "baseline_mape", "ets_mape").join(
        _arima_by_series(split, by, "arima_mape", T.DoubleType(), _backtest_error), by, "left")
    least = F.least(*[f"{m}_mape" for m in MODELS])
    choice = F.when(F.col("baseline_mape") == least, "baseline").when(F.col("ets_mape") == least, "ets").when(
        F.col("arima_mape") == least, "arima").otherwise("baseline")
    # One row per series, stored because every branch below reads it.
    path = run_folder(series.sparkSession, "outlook-models")
    errors.withColumn("model", choice).write.parquet(path)
    chosen = series.sparkSession.read.parquet(path)

    def of(model: str, points: DataFrame) -> DataFrame:
        return points.join(chosen.where(F.col("model") == model).select(by), by, "left_semi")

    flat = fc.tail_rows(of("baseline", series), [by], 7).groupBy(by).agg(F.avg("y").alias("forecast"))
    smoothed = fc.holt_winters_forecast(fc.holt_winters_fit(of("ets", split), [by]), steps, [by])
    ahead = _arima_by_series(of("arima", split), by, "ahead", T.ArrayType(T.DoubleType()),
                             lambda y, _: forecast_arima(fit_arima(y), steps).tolist())
    ahead = ahead.select(by, F.posexplode("ahead").alias("step", "forecast")).withColumn("step", F.col("step") + 1)
    days = F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step")
    forecasts = flat.select(by, days, "forecast").unionByName(smoothed).unionByName(ahead)
    last = series.groupBy(by).agg(F.max("date").alias("last"))
    return (chosen.join(last, by).select("*", days).join(forecasts, [by, "step"], "left")
            .withColumn("date", F.date_add("last", F.col("step"))).drop("last"))
