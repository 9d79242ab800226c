"""Planting labelled outliers in a transaction table.

Whether a row is chosen, and its factor, depend only on a seed and the row's
key through a hash, so the same seed picks the same rows on any cluster and
any partitioning, and no random state is shared between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIT = float(2 ** 53)


def uniform_hash(seed: int, key: Column, salt: str = "") -> Column:
    """A value in [0, 1) drawn from a hash of (seed, salt, key)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), key)
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_UNIT)


def inject_anomalies(df: DataFrame, key: str = "transaction_id", rate: float = 0.02,
                     factors: tuple[int, int] = (5, 10), seed: int = 42) -> DataFrame:
    """Multiply about ``rate`` of the amounts by an integer factor and label those rows.

    Adds ``factor`` (null where not chosen); ``amount`` becomes the absolute
    value of the (possibly multiplied) amount and ``is_anomaly`` 1 for chosen
    rows, 0 otherwise.
    """
    lo, hi = factors
    chosen = uniform_hash(seed, F.col(key), "choose") < F.lit(float(rate))
    factor = (F.lit(lo) + F.floor(uniform_hash(seed, F.col(key), "factor") * F.lit(hi - lo + 1))).cast("int")
    return (df.withColumn("factor", F.when(chosen, factor))
            .withColumn("amount", F.abs(F.when(chosen, F.col("amount") * F.col("factor")).otherwise(F.col("amount"))))
            .withColumn("is_anomaly", F.when(chosen, F.lit(1)).otherwise(F.lit(0))))
