"""Calendar and cyclical time encodings of a transaction timestamp."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(ts: Column | str) -> Column:
    """The calendar date of a naive timestamp."""
    return F.to_date(_col(ts))


def hour_of_day(ts: Column | str) -> Column:
    return F.hour(_col(ts))


def day_of_week(ts: Column | str) -> Column:
    """Weekday with Monday as 0 through Sunday as 6."""
    return F.weekday(_col(ts))


def cyclical(value: Column, period: int) -> tuple[Column, Column]:
    """Sine and cosine of 2*pi*value/period."""
    angle = value.cast("double") * F.lit(2.0 * math.pi / period)
    return F.sin(angle), F.cos(angle)


def time_feature_columns(ts: Column | str) -> dict[str, Column]:
    """hour, hour_sin, hour_cos, day_of_week, day_of_week_sin, day_of_week_cos."""
    hour = hour_of_day(ts)
    dow = day_of_week(ts)
    hour_sin, hour_cos = cyclical(hour, 24)
    dow_sin, dow_cos = cyclical(dow, 7)
    return {
        "hour": hour.cast("int"),
        "hour_sin": hour_sin,
        "hour_cos": hour_cos,
        "day_of_week": dow.cast("int"),
        "day_of_week_sin": dow_sin,
        "day_of_week_cos": dow_cos,
    }
