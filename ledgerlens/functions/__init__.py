"""Scalar column expressions: parsing, calendar encodings and formatting."""

from ledgerlens.functions.calendar import calendar_date, cyclical, day_of_week, hour_of_day, time_feature_columns
from ledgerlens.functions.formatting import format_money
from ledgerlens.functions.parsing import (
    MISSING_TOKENS,
    coerce_amount,
    coerce_label,
    coerce_timestamp,
    is_missing,
    null_if_missing,
)

__all__ = [
    "MISSING_TOKENS", "calendar_date", "coerce_amount", "coerce_label", "coerce_timestamp",
    "cyclical", "day_of_week", "format_money", "hour_of_day", "is_missing", "null_if_missing",
    "time_feature_columns",
]
