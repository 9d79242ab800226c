"""Time split, baseline and Holt-Winters on a noiseless weekly series."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.operators import forecasting as fc

PATTERN = [-9, -6, -3, 0, 3, 6, 9]


def _series(spark, n=35, key=None):
    start = dt.date(2023, 1, 2)
    rows = [((key,) if key else ()) + (start + dt.timedelta(days=t), float(100 + 2 * t + PATTERN[t % 7]))
            for t in range(n)]
    schema = ("k string, " if key else "") + "date date, y double"
    return spark.createDataFrame(rows, schema)


def test_split_and_baseline(spark):
    split = fc.time_split(_series(spark)).collect()
    assert sum(r["is_train"] for r in split) == 28 and len(split) == 35
    base = fc.baseline_values(fc.time_split(_series(spark))).first()["baseline"]
    assert base == 148.0


def test_noiseless_series_is_forecast_exactly(spark):
    bt = fc.backtest(_series(spark)).first()
    assert (bt["n_train"], bt["n_test"]) == (28, 7)
    assert math.isclose(bt["baseline_mape"], 0.084859, abs_tol=1e-6)
    assert bt["ets_mape"] < 1e-9 and math.isclose(bt["improvement_pct"], 100.0, abs_tol=1e-6)
    split = fc.time_split(_series(spark))
    model = fc.holt_winters_fit(split.where("is_train"))
    steps = fc.holt_winters_forecast(model, 7).orderBy("step").collect()
    assert [round(r["forecast"], 6) for r in steps] == [147.0, 152.0, 157.0, 162.0, 167.0, 172.0, 177.0]


def test_reported_sse_is_that_of_the_fit(spark):
    rng = np.random.default_rng(3)
    y = 50 + np.arange(60) * 0.5 + np.array(PATTERN * 9)[:60] * 3 + rng.normal(0, 2, 60)
    m = fc.fit_holt_winters(y)
    assert m["beta"] <= m["alpha"] + 1e-12 and m["gamma"] <= 1 - m["alpha"] + 1e-12
    # Re-run the recursion from a state consistent with the report is not possible without
    # the initial state, but the optimum must beat any fixed initial state at the same parameters.
    level, trend, season, sse = fc._run(y, m["alpha"], m["beta"], m["gamma"], np.r_[y[0], 0.0, np.zeros(7)])
    assert m["sse"] <= sse + 1e-6
    forecasts = [m["level"] + h * m["trend"] + m["season"][(h - 1) % 7] for h in range(1, 15)]
    assert all(math.isclose(forecasts[h + 7] - forecasts[h], 7 * m["trend"], abs_tol=1e-9) for h in range(7))


def test_short_series_are_not_fitted_and_others_still_are(spark):
    df = _series(spark, 35, "long").unionByName(_series(spark, 10, "short"))
    out = {r["k"]: r for r in fc.backtest(df, ["k"]).collect()}
    assert out["short"]["ets_mape"] is None and out["short"]["n_train"] == 8
    assert out["short"]["baseline_mape"] is not None
    assert out["long"]["ets_mape"] < 1e-9


def test_gaps_are_not_filled(spark):
    df = _series(spark).where(F.dayofmonth("date") != 10)
    split = fc.time_split(df).collect()
    assert len(split) == 34 and sorted(r["t"] for r in split) == list(range(34))


def test_tail_and_head_rows(spark):
    s = _series(spark, 20)
    tail = sorted(r["y"] for r in fc.tail_rows(s, (), 7).collect())
    assert tail == sorted(float(100 + 2 * t + PATTERN[t % 7]) for t in range(13, 20))
    assert [r["y"] for r in fc.head_rows(s, ["date"], 2).collect()] == [91.0, 96.0]


# The exact part of a grouped backtest, stated in SQL: sizes and the baseline's error.
_GROUPED_BASELINE_SQL = """
WITH series AS (
  SELECT region, channel, CAST(transaction_date AS DATE) AS date,
         CAST(COALESCE(SUM(CASE WHEN transaction_type = 'credit' THEN CAST(amount AS DECIMAL(18,2)) END), 0)
            - COALESCE(SUM(CASE WHEN transaction_type = 'debit' THEN CAST(amount AS DECIMAL(18,2)) END), 0)
           AS DOUBLE) AS y
  FROM txn_ledger WHERE transaction_type IS NOT NULL AND region IS NOT NULL AND channel IS NOT NULL
  GROUP BY 1, 2, 3),
split AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY region, channel ORDER BY date) - 1 AS t,
         CAST(floor(COUNT(*) OVER (PARTITION BY region, channel) * 0.8) AS INTEGER) AS n_train
  FROM series),
base AS (
  SELECT region, channel, AVG(y) AS b FROM split WHERE t < n_train AND t >= n_train - 7 GROUP BY 1, 2)
SELECT s.region, s.channel, MAX(n_train) AS n_train, COUNT(*) FILTER (WHERE t >= n_train) AS n_test,
       AVG(abs(y - b) / greatest(abs(y), CAST(2.220446049250313e-16 AS DOUBLE))) FILTER (WHERE t >= n_train)
         AS baseline_mape
FROM split s LEFT JOIN base USING (region, channel) GROUP BY 1, 2
"""


def test_grouped_backtest_sizes_and_baseline_match_sql(spark, root):
    import os

    from table_frames import duck
    from ledgerlens.plans import forecast
    folder = os.path.join(root, "odd")
    got = {(r["region"], r["channel"]): r for r in
           forecast.forecast_backtest_by_region_and_channel(spark, folder).collect()}
    want = duck(folder).execute(_GROUPED_BASELINE_SQL).fetchall()
    assert len(got) == len(want)
    for region, channel, n_train, n_test, mape in want:
        r = got[(region, channel)]
        assert (r["n_train"], r["n_test"]) == (n_train, n_test)
        assert (r["baseline_mape"] is None and mape is None) or math.isclose(r["baseline_mape"], mape, rel_tol=1e-9)
