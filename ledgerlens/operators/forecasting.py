"""Forecast backtests of daily series: time split, flat baseline, Holt-Winters, MAPE.

A series is one row per (by…, date) with a value ``y``; ``by`` may be empty
(one series) or name grouping columns (one series per region, account, …).
Series are bounded by the number of days, not transactions, so windows and
grouped Python over a series are bounded however large the table is, and many
series are fitted in parallel.

The Holt-Winters model has additive trend and additive season of period 7.
With ``e = y[t] - (level + trend + s[t-7])``::

    level <- level + trend + alpha·e
    trend <- trend + alpha·beta·e
    s[t]   = s[t-7] + gamma·e
    forecast(h) = level + h·trend + season[(h - 1) mod 7]

with ``season`` the last seven season terms, oldest first. Parameters lie in
[0, 1] with beta <= alpha and gamma <= 1 - alpha; together with the initial
level, trend and seven season terms they minimise the sum of squared one-step
errors. For fixed parameters the errors are linear in the initial state, so
the best initial state of every grid point is an exact least-squares solve;
the grid is then refined around the best point.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

PERIOD = 7
MIN_TRAIN = 2 * PERIOD
MAPE_EPS = 2.0 ** -52


def _keys(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Grouping columns, adding a constant series key when ``by`` is empty."""
    by = list(by)
    if by:
        return df, by
    return df.withColumn("_series", F.lit(0)), ["_series"]


def time_split(series: DataFrame, by: Sequence[str] = (), value: str = "y", fraction: float = 0.8) -> DataFrame:
    """Number each series' points t = 0, 1, … by date; the first floor(fraction·n) train.

    Adds t, n_points, n_train and is_train. Gaps in the dates are not filled.
    """
    df, keys = _keys(series, by)
    ordered = Window.partitionBy(*keys).orderBy("date")
    whole = Window.partitionBy(*keys)
    out = (df.withColumn("t", (F.row_number().over(ordered) - 1).cast("int"))
           .withColumn("n_points", F.count(F.lit(1)).over(whole).cast("int")))
    out = out.withColumn("n_train", F.floor(F.col("n_points") * F.lit(fraction)).cast("int"))
    out = out.withColumn("is_train", F.col("t") < F.col("n_train"))
    return out if list(by) else out.drop("_series")


def baseline_values(split: DataFrame, by: Sequence[str] = (), value: str = "y", k: int = 7) -> DataFrame:
    """Per series, the mean of the last ``k`` training values (all of them if fewer)."""
    df, keys = _keys(split, by)
    last = df.where(F.col("is_train") & (F.col("t") >= F.col("n_train") - F.lit(k)))
    out = last.groupBy(*keys).agg(F.avg(value).alias("baseline"))
    return out if list(by) else out.drop("_series")


def mape_expr(actual: str, forecast: str) -> F.Column:
    """Mean over rows of |y - f| / max(|y|, 2^-52), a fraction."""
    return F.avg(F.abs(F.col(actual) - F.col(forecast)) / F.greatest(F.abs(F.col(actual)), F.lit(MAPE_EPS)))


# ---- Holt-Winters fitting ------------------------------------------------------

def parameter_grid(step: float = 0.1, centre: tuple[float, float, float] | None = None,
                   radius: float | None = None) -> np.ndarray:
    """(alpha, beta, gamma) points with beta <= alpha and gamma <= 1 - alpha, on a grid."""
    def axis(c):
        if centre is None:
            return np.round(np.arange(0.0, 1.0 + 1e-9, step), 10)
        return np.round(np.arange(max(0.0, c - radius), min(1.0, c + radius) + 1e-9, step), 10)
    a_ax = axis(centre[0] if centre else None)
    b_ax = axis(centre[1] if centre else None)
    g_ax = axis(centre[2] if centre else None)
    a, b, g = np.meshgrid(a_ax, b_ax, g_ax, indexing="ij")
    pts = np.stack([a.ravel(), b.ravel(), g.ravel()], axis=1)
    ok = (pts[:, 1] <= pts[:, 0] + 1e-12) & (pts[:, 2] <= 1.0 - pts[:, 0] + 1e-12)
    return pts[ok]


def _initial_channels(lead: tuple[int, ...], period: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Level, trend and season arrays for the data channel and one channel per free initial value.

    Shifting every season term up and the level down by the same amount
    leaves every prediction unchanged, so the initial season terms are taken
    to sum to zero: channel 3+j raises season term j and lowers the last one.
    That leaves 2 + (period - 1) free values and a non-singular least-squares
    problem.
    """
    dim = 1 + period
    level = np.zeros(lead + (dim + 1,))
    trend = np.zeros(lead + (dim + 1,))
    season = np.zeros(lead + (dim + 1, period))
    level[..., 1] = 1.0
    trend[..., 2] = 1.0
    for j in range(period - 1):
        season[..., 3 + j, j] = 1.0
        season[..., 3 + j, period - 1] = -1.0
    return level, trend, season


def _solve_initial(a_mat: np.ndarray, c_vec: np.ndarray, d_val: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares free initial values and their SSE from the normal equations."""
    dim = a_mat.shape[-1]
    ridge = 1e-12 * np.trace(a_mat, axis1=-2, axis2=-1)[..., None, None] * np.eye(dim) + 1e-300 * np.eye(dim)
    x0 = -np.linalg.solve(a_mat + ridge, c_vec[..., None])[..., 0]
    sse = d_val + np.einsum("...i,...i->...", c_vec, x0)
    return x0, sse


def full_initial_state(x0: np.ndarray, period: int = PERIOD) -> np.ndarray:
    """(level, trend, s_0 … s_{period-1}) from the free initial values."""
    seasons = np.append(x0[2:], -np.sum(x0[2:]))
    return np.concatenate([x0[:2], seasons])


def _grid_sse(y: np.ndarray, params: np.ndarray, period: int = PERIOD) -> tuple[np.ndarray, np.ndarray]:
    """For every parameter point: the least-squares free initial values and their SSE.

    Runs the recursion once per point on the data channel (zero initial state)
    and one channel per free initial value (zero data). The one-step errors
    are linear in the initial state, so the normal equations give its optimum
    exactly.
    """
    g = params.shape[0]
    alpha = params[:, 0][:, None]
    ab = (params[:, 0] * params[:, 1])[:, None]
    gamma = params[:, 2][:, None]
    level, trend, season = _initial_channels((g,), period)
    errors = np.empty((y.shape[0],) + level.shape)
    for t in range(y.shape[0]):
        j = t % period
        e = -(level + trend + season[:, :, j])
        e[:, 0] += y[t]
        level += trend + alpha * e
        trend += ab * e
        season[:, :, j] += gamma * e
        errors[t] = e
    basis = errors[:, :, 1:]
    data = errors[:, :, 0]
    return _solve_initial(np.einsum("tgi,tgj->gij", basis, basis), np.einsum("tgi,tg->gi", basis, data),
                          np.einsum("tg,tg->g", data, data))


def _run(y: np.ndarray, alpha: float, beta: float, gamma: float, x0: np.ndarray, period: int = PERIOD):
    level, trend = float(x0[0]), float(x0[1])
    season = np.array(x0[2:2 + period], dtype=np.float64)
    sse = 0.0
    for t in range(y.shape[0]):
        j = t % period
        e = y[t] - (level + trend + season[j])
        sse += e * e
        level = level + trend + alpha * e
        trend = trend + alpha * beta * e
        season[j] = season[j] + gamma * e
    n = y.shape[0]
    last = [float(season[(n + k) % period]) for k in range(period)]
    return level, trend, last, sse


def fit_holt_winters(y: np.ndarray, period: int = PERIOD) -> dict | None:
    """Least-squares Holt-Winters fit of one series; None under two full seasons."""
    y = np.asarray(y, dtype=np.float64)
    if y.shape[0] < 2 * period:
        return None
    scale = max(1.0, float(np.max(np.abs(y))))
    ys = y / scale
    best = None
    grid = parameter_grid(0.2)
    for step, radius in REFINEMENTS:
        if step is not None:
            grid = parameter_grid(step, tuple(best[0]), radius)
        x0, sse = _grid_sse(ys, grid, period)
        sse = np.where(np.isfinite(sse), sse, np.inf)
        i = int(np.argmin(sse))
        if best is None or sse[i] <= best[2]:
            best = (grid[i], x0[i], float(sse[i]))
    (alpha, beta, gamma), x0, _ = best
    level, trend, season, sse = _run(y, float(alpha), float(beta), float(gamma),
                                     full_initial_state(x0) * scale, period)
    return {"alpha": float(alpha), "beta": float(beta), "gamma": float(gamma), "level": level,
            "trend": trend, "season": season, "sse": sse, "n_obs": int(y.shape[0])}


REFINEMENTS = ((None, None), (0.05, 0.1), (0.0125, 0.025))
# Working memory for one vectorised pass over several series, in float64 cells.
_BATCH_CELLS = 8_000_000


def _grid_sse_many(y: np.ndarray, mask: np.ndarray, params: np.ndarray,
                   period: int = PERIOD) -> tuple[np.ndarray, np.ndarray]:
    """``_grid_sse`` for S series at once: y and mask are (S, T), params (S, G, 3).

    Points past a series' end have a zero mask, so their errors count for nothing.
    """
    s_n, g = params.shape[0], params.shape[1]
    alpha = params[:, :, 0][:, :, None]
    ab = (params[:, :, 0] * params[:, :, 1])[:, :, None]
    gamma = params[:, :, 2][:, :, None]
    level, trend, season = _initial_channels((s_n, g), period)
    errors = np.empty((y.shape[1],) + level.shape)
    for t in range(y.shape[1]):
        j = t % period
        e = -(level + trend + season[:, :, :, j])
        e[:, :, 0] += y[:, t][:, None]
        e *= mask[:, t][:, None, None]
        level += trend + alpha * e
        trend += ab * e
        season[:, :, :, j] += gamma * e
        errors[t] = e
    # One matrix product per series and grid point gives all sums over time.
    by_point = np.ascontiguousarray(np.moveaxis(errors, 0, 2))
    sums = np.matmul(np.swapaxes(by_point, -1, -2), by_point)
    return _solve_initial(sums[..., 1:, 1:], sums[..., 1:, 0], sums[..., 0, 0])


def _padded_grids(grids: list[np.ndarray]) -> np.ndarray:
    g = max(len(x) for x in grids)
    return np.stack([np.concatenate([x, np.repeat(x[:1], g - len(x), axis=0)]) for x in grids])


def fit_holt_winters_many(series: list[np.ndarray], period: int = PERIOD) -> list[dict | None]:
    """Fit many series with one vectorised recursion per group of similar length.

    Gives the same model as ``fit_holt_winters`` for each series; None for
    series under two full seasons.
    """
    results: list[dict | None] = [None] * len(series)
    order = sorted((i for i, y in enumerate(series) if len(y) >= 2 * period), key=lambda i: len(series[i]))
    start = 0
    while start < len(order):
        t_max = len(series[order[start]])
        chunk = [order[start]]
        while start + len(chunk) < len(order):
            nxt = order[start + len(chunk)]
            width = max(t_max, len(series[nxt]))
            if width * (len(chunk) + 1) * 130 * 10 > _BATCH_CELLS:
                break
            chunk.append(nxt)
            t_max = width
        start += len(chunk)
        ys = [np.asarray(series[i], dtype=np.float64) for i in chunk]
        scales = np.array([max(1.0, float(np.max(np.abs(y)))) for y in ys])
        y_mat = np.zeros((len(chunk), t_max))
        mask = np.zeros((len(chunk), t_max))
        for k, y in enumerate(ys):
            y_mat[k, :len(y)] = y / scales[k]
            mask[k, :len(y)] = 1.0
        best: list = [None] * len(chunk)
        grids = [parameter_grid(0.2)] * len(chunk)
        for step, radius in REFINEMENTS:
            if step is not None:
                grids = [parameter_grid(step, tuple(best[k][0]), radius) for k in range(len(chunk))]
            params = _padded_grids(grids)
            x0, sse = _grid_sse_many(y_mat, mask, params, period)
            sse = np.where(np.isfinite(sse), sse, np.inf)
            for k in range(len(chunk)):
                i = int(np.argmin(sse[k]))
                if best[k] is None or sse[k, i] <= best[k][2]:
                    best[k] = (params[k, i], x0[k, i], float(sse[k, i]))
        for k, i in enumerate(chunk):
            (alpha, beta, gamma), x0k, _ = best[k]
            level, trend, season, sse_k = _run(ys[k], float(alpha), float(beta), float(gamma),
                                               full_initial_state(x0k) * scales[k], period)
            results[i] = {"alpha": float(alpha), "beta": float(beta), "gamma": float(gamma), "level": level,
                          "trend": trend, "season": season, "sse": sse_k, "n_obs": int(len(ys[k]))}
    return results


def fit_each(fit: Callable[[list[np.ndarray]], list], series: list[np.ndarray]) -> list:
    """``fit`` applied to all series at once, and to each by itself where that fails; None for series that can't be fitted.

    A series with a value that is not finite can't be fitted, and is never fitted together with others.
    """
    sound = [i for i, y in enumerate(series) if np.isfinite(y).all()]
    found: list = [None] * len(series)
    try:
        models = fit([series[i] for i in sound])
    except (ArithmeticError, ValueError, np.linalg.LinAlgError) as error:
        log.warning("%d series could not be fitted together: %s", len(sound), error)
        models = [fit_each(fit, [series[i]])[0] for i in sound] if len(sound) > 1 else [None] * len(sound)
    for i, model in zip(sound, models):
        found[i] = model
    return found


def smoother_schema(series: DataFrame, keys: Sequence[str]) -> T.StructType:
    fields = [series.schema[k] for k in keys]
    return T.StructType(fields + [
        T.StructField("alpha", T.DoubleType()), T.StructField("beta", T.DoubleType()),
        T.StructField("gamma", T.DoubleType()), T.StructField("level", T.DoubleType()),
        T.StructField("trend", T.DoubleType()), T.StructField("season", T.ArrayType(T.DoubleType())),
        T.StructField("sse", T.DoubleType()), T.StructField("n_obs", T.IntegerType()),
    ])


def holt_winters_fit(train: DataFrame, by: Sequence[str] = (), value: str = "y", period: int = PERIOD,
                     series_per_batch: int = 8) -> DataFrame:
    """Fit every series of ``train`` (rows with t and ``value``); one smoother row per series.

    Series are assigned to batches of about ``series_per_batch`` by a hash of
    their keys, so each Python call fits a bounded group of series (each at
    most one point per day) in one vectorised pass. Series with fewer than two
    seasons of points are left out, and so are those that can't be fitted.
    """
    df, keys = _keys(train, by)
    schema = smoother_schema(df, keys)
    names = list(keys)
    columns = [f.name for f in schema.fields]
    spark = df.sparkSession
    n_series = df.select(*keys).distinct().count()
    n_batches = max(1, -(-n_series // series_per_batch))
    parallelism = min(n_batches, spark.sparkContext.defaultParallelism * 2)

    def fit_batch(pdf: pd.DataFrame) -> pd.DataFrame:
        groups = [g.sort_values("t") for _, g in pdf.groupby(names, sort=False, dropna=False)]
        models = fit_each(lambda ys: fit_holt_winters_many(ys, period), [g[value].to_numpy(dtype=np.float64) for g in groups])
        rows = []
        for g, model in zip(groups, models):
            if model is not None:
                row = {k: g[k].iloc[0] for k in names}
                row.update(model)
                rows.append(row)
        return pd.DataFrame(rows, columns=columns)

    # An explicit batch column and partition count: adaptive execution keeps
    # such a repartition as it is, so the fits stay spread over the cores.
    batched = df.select(*keys, "t", value).withColumn(
        "_batch", F.pmod(F.xxhash64(*keys), F.lit(n_batches)))
    out = (batched.repartition(parallelism, "_batch")
           .groupBy("_batch").applyInPandas(fit_batch, schema))
    return out if list(by) else out.drop("_series")


def holt_winters_forecast(smoother: DataFrame, horizon: DataFrame | int, by: Sequence[str] = ()) -> DataFrame:
    """Forecast steps 1…h of every series from its final state, without refitting.

    ``horizon`` is either a number of steps for all series, or a DataFrame of
    (by…, n_steps).
    """
    by = list(by)
    if isinstance(horizon, int):
        sm = smoother.withColumn("n_steps", F.lit(horizon))
    else:
        sm = smoother.join(horizon, by) if by else smoother.join(horizon)
    steps = sm.withColumn("step", F.explode(F.sequence(F.lit(1), F.col("n_steps"))))
    forecast = (F.col("level") + F.col("step") * F.col("trend")
                + F.element_at("season", (F.pmod(F.col("step") - 1, F.lit(PERIOD)) + 1).cast("int")))
    return steps.select(*by, F.col("step").cast("int").alias("step"), forecast.alias("forecast"))


def backtest(series: DataFrame, by: Sequence[str] = (), value: str = "y", fraction: float = 0.8,
             k: int = 7) -> DataFrame:
    """Per series: n_train, n_test, baseline_mape, ets_mape and improvement_pct.

    A series that cannot be fitted (fewer than 14 training points) gets a null
    ets_mape; one without training or test points gets a null baseline_mape.
    """
    by = list(by)
    df, keys = _keys(series, by)
    split = time_split(df, keys, value, fraction)
    sizes = split.groupBy(*keys).agg(F.max("n_train").alias("n_train"),
                                     F.count_if(~F.col("is_train")).cast("int").alias("n_test"))
    base = baseline_values(split, keys, value, k)
    train = split.where(F.col("is_train") & (F.col("n_train") >= MIN_TRAIN))
    smoother = holt_winters_fit(train, keys, value)
    test = split.where(~F.col("is_train"))
    test = test.withColumn("step", F.col("t") - F.col("n_train") + 1)
    scored = (test.join(base, keys, "left").join(smoother, keys, "left")
              .withColumn("ets", F.col("level") + F.col("step") * F.col("trend")
                          + F.element_at("season", (F.pmod(F.col("step") - 1, F.lit(PERIOD)) + 1).cast("int"))))
    errors = scored.groupBy(*keys).agg(
        mape_expr(value, "baseline").alias("baseline_mape"),
        mape_expr(value, "ets").alias("ets_mape"))
    out = sizes.join(errors, keys, "left").select(
        *keys, F.col("n_train").cast("int").alias("n_train"), "n_test", "baseline_mape", "ets_mape",
        (F.try_divide(F.col("baseline_mape") - F.col("ets_mape"), F.col("baseline_mape")) * F.lit(100.0))
        .alias("improvement_pct"))
    out = out.withColumn("improvement_pct",
                         F.when(F.col("baseline_mape") != 0, F.col("improvement_pct")))
    return out if by else out.drop("_series")


def head_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a bounded top-n, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def tail_rows(series: DataFrame, by: Sequence[str] = (), k: int = 7) -> DataFrame:
    """The last ``k`` points of each series by date."""
    df, keys = _keys(series, by)
    last = Window.partitionBy(*keys).orderBy(F.desc("date"))
    out = df.withColumn("_r", F.row_number().over(last)).where(F.col("_r") <= k).drop("_r")
    return out if list(by) else out.drop("_series")
