"""Tables that a job writes on its way, and joins that broadcast only what has been measured.

A stored table lies in the cluster's shared folder. It cuts lineage: if an
executor is lost, later steps read the table again and repeat nothing before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import run_folder

BROADCAST_BYTES = 64_000_000
ARROW_ROWS = 500
ARROW_BYTES = 32_000_000


def bound_batches(df: DataFrame) -> None:
    """Let the session send Python tasks at most ``ARROW_ROWS`` rows or ``ARROW_BYTES`` bytes at a time, as texts can be long."""
    conf = df.sparkSession.conf
    for name, limit in (("maxRecordsPerBatch", ARROW_ROWS), ("maxBytesPerBatch", ARROW_BYTES)):
        if not 0 < int(conf.get(f"spark.sql.execution.arrow.{name}").rstrip("b")) <= limit:
            conf.set(f"spark.sql.execution.arrow.{name}", str(limit))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and read it back."""
    bound_batches(df)
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_measured(wide: DataFrame, small: DataFrame, on, how: str, row_bytes: Column | int) -> DataFrame:
    """Join ``wide`` with a stored table, without moving ``wide`` where the table is small.

    The bytes of ``small`` are summed first. Up to ``BROADCAST_BYTES`` it is
    broadcast; beyond, both sides are shuffled on the key and adaptive execution
    splits hot keys.
    """
    size = row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes)
    total = small.agg(F.sum(size.cast("long"))).first()[0] or 0
    return wide.join(F.broadcast(small) if total <= BROADCAST_BYTES else small, on, how)


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions, which is sized to the data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
