"""Display text for report values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_money(c: Column | str, decimals: int = 2) -> Column:
    """Thousands separators and a fixed number of decimals, e.g. 1,234,567.80 or -40.00.

    Exact to the cent when the input is a DECIMAL of that scale.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.format_number(c, decimals)
