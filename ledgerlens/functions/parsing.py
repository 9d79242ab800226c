"""Column expressions that turn verbatim extract text into typed values.

Every parser returns null on text it cannot read instead of raising, so one bad
field never fails a load. All of them are built-in Spark expressions and run
inside whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a missing value in an extract field, compared exactly
# (case-sensitive, untrimmed); the empty string is missing as well. These are
# the default missing-value tokens of the pandas CSV reader.
MISSING_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
]

# An ISO date, optionally followed by T or one space and a time with an
# optional fraction of up to six digits.
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"

# A plain decimal number: sign, digits with an optional fraction or a point
# and digits, and an optional exponent. Rejects inf, NaN, hex, separators and
# type suffixes that a bare cast would accept.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_missing(c: Column | str) -> Column:
    """True where the field is null, empty or a missing-value token."""
    c = _col(c)
    return c.isNull() | (c == F.lit("")) | c.isin(MISSING_TOKENS)


def null_if_missing(c: Column | str) -> Column:
    """The field, or null where it is missing; other text stays verbatim."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def parse_trimmed_timestamp(t: Column | str) -> Column:
    """TIMESTAMP_NTZ from already trimmed, non-missing text (null when not an existing ISO date)."""
    t = _col(t)
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def parse_trimmed_number(t: Column | str) -> Column:
    """DOUBLE from already trimmed text matching the plain number pattern, else null."""
    t = _col(t)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def coerce_timestamp(c: Column | str) -> Column:
    """Parse ISO date text to TIMESTAMP_NTZ; impossible dates and other layouts give null."""
    t = trim_space(null_if_missing(c))
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def coerce_timestamp_layouts(c: Column | str, layouts: Sequence[str]) -> tuple[Column, Column]:
    """The layout of date text and its TIMESTAMP_NTZ; both null on text that no layout can read.

    A layout spells a date with YYYY, MM and DD, such as ``DD.MM.YYYY``; a time may
    follow as in ISO dates. The first layout whose form the text has decides, so
    day and month are never swapped to make a date fit.
    """
    t = trim_space(null_if_missing(c))
    layout = parsed = F.lit(None)
    for name in reversed(layouts):
        parts = re.findall("YYYY|MM|DD", name)
        form = re.sub("YYYY|MM|DD", lambda part: f"([0-9]{{{len(part[0])}}})", re.escape(name))
        year, month, day = (f"${parts.index(part) + 1}" for part in ("YYYY", "MM", "DD"))
        form = f"^{form}([T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?)?$"
        value = F.regexp_replace(t, form, f"{year}-{month}-{day}$4").try_cast("timestamp_ntz")
        fits = t.rlike(form)
        layout = F.when(fits, F.when(value.isNotNull(), F.lit(name))).otherwise(layout)
        parsed = F.when(fits, value).otherwise(parsed)
    return layout, parsed


def coerce_amount(c: Column | str) -> Column:
    """Parse plain decimal text to DOUBLE; everything else, and overflow to infinity, gives null."""
    t = trim_space(null_if_missing(c))
    v = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def coerce_label(c: Column | str) -> Column:
    """Parse a label as a number truncated toward zero; missing or unreadable gives 0."""
    return F.coalesce(coerce_amount(c).try_cast("int"), F.lit(0))
