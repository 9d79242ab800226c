"""ARIMA models of one series, fitted by least squares.

The innovations of a moving-average part aren't observed. As Hannan and
Rissanen proposed, they are estimated first, as the residuals of a long
autoregression; then the model's coefficients are one linear regression on lagged
values and lagged innovations. Differencing and lags are chosen by Akaike's
criterion. All candidates are judged by their errors on the same points.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (lags of the series, differencing, lags of the innovations); seven and eight lags carry a weekly cycle.
ORDERS = [(p, d, q) for d in (0, 1) for p in (0, 1, 2, 7, 8, 14) for q in (0, 1, 2)]
LONG_LAGS = 21
MIN_POINTS = 60


class Arima(NamedTuple):
    order: tuple[int, int, int]
    coefficients: np.ndarray  # the constant, then those of lagged values and of lagged innovations
    values: np.ndarray  # the differenced series
    innovations: np.ndarray
    last: float


def _lagged(x: np.ndarray, lags: int, start: int) -> np.ndarray:
    """Columns x[t-1] … x[t-lags] for every t from ``start``."""
    return np.column_stack([x[start - k:len(x) - k] for k in range(1, lags + 1)]) if lags else np.empty((len(x) - start, 0))


def _regress(design: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    design = np.column_stack([np.ones(len(target)), design])
    coefficients = np.linalg.lstsq(design, target, rcond=None)[0]
    return coefficients, target - design @ coefficients


def fit_arima(y: np.ndarray) -> Arima | None:
    """The best model of ``ORDERS`` for the series, or None under ``MIN_POINTS`` points."""
    if len(y) < MIN_POINTS:
        return None
    best = None
    for d in (0, 1):
        x = np.diff(y, d)
        innovations = np.zeros(len(x))
        innovations[LONG_LAGS:] = _regress(_lagged(x, LONG_LAGS, LONG_LAGS), x[LONG_LAGS:])[1]
        # Errors are compared on the same days, whether the series was differenced or not.
        start = LONG_LAGS + 3 - d
        for p, _, q in (o for o in ORDERS if o[1] == d):
            coefficients, errors = _regress(np.hstack([_lagged(x, p, start), _lagged(innovations, q, start)]), x[start:])
            criterion = len(errors) * np.log(errors @ errors / len(errors) + 1e-300) + 2 * (p + q + 1)
            if np.isfinite(criterion) and (best is None or criterion < best[0]):
                best = criterion, Arima((p, d, q), coefficients, x, innovations, float(y[-1]))
    return best and best[1]


def forecast_arima(model: Arima, steps: int) -> np.ndarray:
    """The next values of the series; innovations to come are taken as 0."""
    (p, d, q), values, innovations = model.order, list(model.values), list(model.innovations)
    for _ in range(steps):
        known = [1.0, *values[:-p - 1:-1], *innovations[:-q - 1:-1]]
        values.append(float(np.dot(model.coefficients, known)))
        innovations.append(0.0)
    ahead = np.array(values[len(model.values):])
    return model.last + np.cumsum(ahead) if d else ahead
