"""Cutting ordered rows into chunks of bounded size, however they are spread over keys.

A window over one key runs in one task, so a key that holds a large share of
all rows has to be cut first. Equal slices of the order key's range don't do:
most rows may lie on one date. Here the rows themselves are dealt out in order,
so every chunk gets about the same number of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import run_folder

# At most this many chunks are sorted in one task.
CHUNKS_PER_TASK = 20


def ordered_chunks(df: DataFrame, key: str, order_by: Sequence[str], chunk_rows: int, n_rows: int,
                   chunk: str = "_chunk") -> DataFrame:
    """Add ``chunk``, a number that grows along (key, order_by) and has at most ``chunk_rows`` rows.

    A chunk may hold the end of one key and the start of the next, so group by
    both. Which rows share a chunk depends on a sample that Spark draws, so the
    rows are written once, to the shared folder, and read from there. ``n_rows``
    is the number of rows of ``df``; rows that are equal in ``key`` and
    ``order_by`` are dealt out evenly too.
    """
    spark = df.sparkSession
    parts = max(1, min(-(-n_rows // chunk_rows), max(-(-n_rows // (chunk_rows * CHUNKS_PER_TASK)),
                                                     spark.sparkContext.defaultParallelism)))
    order = [key, *order_by, "_arrival"]
    dealt = (df.withColumn("_arrival", F.monotonically_increasing_id())
             .repartitionByRange(parts, *order).sortWithinPartitions(*order))
    numbered = dealt.withColumn(chunk, F.floor(F.monotonically_increasing_id() / F.lit(chunk_rows)).cast("bigint"))
    path = run_folder(spark, "ordered-chunks")
    numbered.drop("_arrival").write.parquet(path)
    return spark.read.parquet(path)
