"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table with one row per distinct text, bucketed and sorted
by the SHA-256 digest of the text. A new batch is reduced to one row per digest,
anti-joined with the index by sort-merge, and what is new is appended. The index
outlives the session: opening its folder again registers the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import join_measured, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
INDEX_BUCKETS = 64


def text_digest(text: str) -> Column:
    """SHA-256 of the text with A-Z lower-cased, in UTF-8; null counts as empty."""
    folded = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    return F.unhex(F.sha2(folded.cast("binary"), 256))


def open_index(spark: SparkSession, path: str, buckets: int = INDEX_BUCKETS) -> str:
    """Register the index at ``path``, new or existing, and return its table name.

    ``buckets`` is fixed when an index is first made; give the same number later.
    """
    name = f"digest_index_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {name} (digest BINARY, keep_id BIGINT, keep_row BIGINT, batch STRING) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
    )
    return name


def deduplicate(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for every row of a batch whether it stays, and append the new texts to the index.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    Of equal texts in one batch the row with the largest id stays (a null id is
    the smallest; of fully equal rows exactly one stays). A text that an earlier
    batch brought is dropped, and ``keep_id`` names the row that stayed then.

    Returns one row per input row: id, keep_id, group_size (rows of this batch
    with the text), kept, digest, and same_id (rows of the group that share the
    staying row's id). Other input columns are not read.
    """
    spark, batch = docs.sparkSession, uuid.uuid4().hex
    rows = stored(
        docs.select(F.col(id_col).cast("long").alias("id"), text_digest(text_col).alias("digest"))
        .withColumn("row", F.monotonically_increasing_id()),
        "text-digests",
    )
    per_id = rows.groupBy("digest", "id").agg(F.max("row").alias("row"), F.count("*").alias("same_id"))
    groups = per_id.groupBy("digest").agg(
        F.max(F.struct("id", "row", "same_id")).alias("last"), F.sum("same_id").alias("group_size")
    )
    (groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
     .select("digest", F.col("last.id").alias("keep_id"), F.col("last.row").alias("keep_row"), F.lit(batch).alias("batch"))
     .write.insertInto(index))
    spark.catalog.refreshTable(index)
    decided = stored(groups.join(spark.table(index).hint("merge"), "digest"), "digest-groups")
    kept = (F.col("batch") == batch) & (F.col("row") == F.col("keep_row"))
    return join_measured(rows, decided, "digest", "inner", 96).select(
        F.col("id").alias(id_col), "keep_id", "group_size", kept.alias("kept"), "digest",
        F.col("last.same_id").alias("same_id"),
    )


def drop_copies(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns unchanged."""
    decisions = deduplicate(docs, index, id_col, text_col)
    staying = stored(
        decisions.where("kept").select(F.col(id_col).alias("_id"), F.col("digest").alias("_digest"), "same_id"), "staying-texts"
    )
    marked = docs.withColumn("_text_digest", text_digest(text_col))
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_text_digest") == F.col("_digest"))
    alone = staying.where("same_id = 1").drop("same_id")
    result = join_measured(marked, alone, same, "left_semi", 64)
    repeated = staying.where("same_id > 1").drop("same_id")
    if not repeated.isEmpty():
        once = join_measured(marked, repeated, same, "left_semi", 64).dropDuplicates([id_col, "_text_digest"])
        result = result.unionByName(once)
    return result.drop("_text_digest")
