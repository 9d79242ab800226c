"""ARIMA fits on made-up processes, guarded fits, and the choice of a model per series."""

import datetime as dt

import numpy as np
import pytest

from ledgerlens.operators import forecasting as fc
from ledgerlens.operators.arima import fit_arima, forecast_arima
from ledgerlens.operators.outlook import outlook


def test_arima_finds_an_autoregression_and_beats_the_mean():
    rng = np.random.default_rng(1)
    y = np.zeros(800)
    for t in range(1, 800):
        y[t] = 10 + 0.8 * (y[t - 1] - 10) + rng.normal()
    model = fit_arima(y[:-1])
    assert model.order[0] >= 1
    assert abs(forecast_arima(model, 1)[0] - (10 + 0.8 * (y[-2] - 10))) < 0.4
    assert abs(forecast_arima(model, 200)[-1] - 10) < 1.5


def test_arima_carries_on_a_trend_and_a_weekly_cycle():
    days = np.arange(400)
    y = 5.0 * days + np.array([0, 1, 2, 3, 50, 90, 10])[days % 7] + np.random.default_rng(2).normal(0, 0.5, 400)
    ahead = forecast_arima(fit_arima(y[:380]), 20)
    assert np.max(np.abs(ahead - y[380:])) < 10
    assert fit_arima(y[:30]) is None


def test_one_failing_series_leaves_the_others_as_they_are():
    rng = np.random.default_rng(3)
    good = [rng.normal(100, 10, 60), rng.normal(50, 5, 80)]
    alone = fc.fit_holt_winters_many(good)
    assert fc.fit_each(fc.fit_holt_winters_many, [good[0], np.array([1.0, np.inf] * 20), good[1]]) == [alone[0], None, alone[1]]

    def fit(series):
        if any(y[0] < 0 for y in series):
            raise np.linalg.LinAlgError("singular")
        return [float(y.sum()) for y in series]

    assert fc.fit_each(fit, [np.ones(2), -np.ones(2), np.ones(3)]) == [2.0, None, 3.0]


@pytest.fixture(scope="module")
def forecasts(spark):
    rng, day, rows = np.random.default_rng(4), dt.date(2023, 1, 1), []
    shapes = {"weekly": lambda t: 100 + t + 40 * (t % 7 == 5), "flat": lambda t: 100 + 9 * rng.normal()}
    for name, shape in shapes.items():
        rows += [(name, day + dt.timedelta(t), float(shape(t))) for t in range(200)]
    rows += [("short", day, 4.0), ("short", day + dt.timedelta(3), 8.0), ("broken", day, float("inf"))]
    rows += [("broken", day + dt.timedelta(t), 1.0) for t in range(1, 90)]
    series = spark.createDataFrame(rows, "region string, date date, y double")
    found = {}
    for r in sorted(outlook(series, "region").collect(), key=lambda r: r["step"]):
        found.setdefault(r["region"], []).append(r)
    return found


def test_every_series_gets_seven_days_from_its_best_model(forecasts):
    assert {k: len(v) for k, v in forecasts.items()} == dict.fromkeys(["weekly", "flat", "short", "broken"], 7)
    for rows in forecasts.values():
        errors = {m: rows[0][f"{m}_mape"] for m in ("baseline", "ets", "arima")}
        known = {m: e for m, e in errors.items() if e is not None}
        assert rows[0]["model"] == (min(known, key=known.get) if known else "baseline")
        assert [r["step"] for r in rows] == list(range(1, 8)) and all(r["forecast"] is not None for r in rows)
    weekly = forecasts["weekly"]
    assert weekly[0]["date"] == dt.date(2023, 1, 1) + dt.timedelta(200) and weekly[0]["model"] != "baseline"
    assert all(abs(r["forecast"] - (100 + t + 40 * (t % 7 == 5))) < 5 for t, r in enumerate(weekly, 200))


def test_series_without_a_backtest_get_their_recent_mean(forecasts):
    assert {(r["model"], r["forecast"]) for r in forecasts["short"]} == {("baseline", 6.0)}
    assert forecasts["broken"][0]["ets_mape"] is None and forecasts["broken"][0]["arima_mape"] is None
