"""Cleaning rules of the load: names, validation, coercion, invalid rows, first copies.

The order of the rules matters. Missing-value tokens become null first, then
the date, amount and label are coerced, then rows missing a key field are
dropped, and only then is each transaction id reduced to its first copy, so an
invalid first copy never hides a valid later one. "First" is the lowest value
of an explicit order column (``row_seq`` or ``(file_name, line_no)``), never
the physical order of a partition.

Deduplication is an aggregate (``min_by`` over the order key) rather than a
window, so partial aggregation collapses even an id repeated on a third of all
rows before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import (
    coerce_amount,
    coerce_timestamp,
    is_missing,
    null_if_missing,
    parse_trimmed_number,
    parse_trimmed_timestamp,
    trim_space,
)
from ledgerlens.operators.ordering import ordered_chunks
from ledgerlens.schema import KEY_COLUMNS, REQUIRED_COLUMNS, TRANSACTION_COLUMNS


class MissingColumnsError(ValueError):
    """Raised when input lacks required columns; ``missing`` lists them."""

    def __init__(self, missing: Sequence[str], where: str = "input"):
        self.missing = sorted(missing)
        super().__init__(f"{where} is missing required columns: {', '.join(self.missing)}")


def normalize_name(name: str) -> str:
    return name.strip().lower()


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names; values are untouched."""
    return df.toDF(*[normalize_name(c) for c in df.columns])


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` naming every absent column.

    Only the schema is inspected; no job is started.
    """
    missing = [c for c in required if c not in set(df.columns)]
    if missing:
        raise MissingColumnsError(missing)
    return df




def coerce_transactions(df: DataFrame) -> DataFrame:
    """Missing tokens to null, then typed date, amount and label; other text stays verbatim.

    Built in stages (null tokens, trim, parse) so that each field's text is
    cleaned once and the generated code stays small.
    """
    present = df.withColumns({c: null_if_missing(c) for c in TRANSACTION_COLUMNS})
    trimmed = present.withColumns({
        "_date_text": trim_space("transaction_date"),
        "_amount_text": trim_space("amount"),
        "_label_text": trim_space("is_anomaly"),
    })
    parsed = trimmed.withColumns({
        "transaction_date": parse_trimmed_timestamp("_date_text"),
        "amount": parse_trimmed_number("_amount_text"),
        "_label_value": parse_trimmed_number("_label_text"),
    })
    return (parsed.withColumns({
        "amount": F.when(F.abs("amount") < F.lit(float("inf")), F.col("amount")),
        "is_anomaly": F.coalesce(
            F.when(F.abs("_label_value") < F.lit(float("inf")), F.col("_label_value")).try_cast("int"), F.lit(0)),
    }).drop("_date_text", "_amount_text", "_label_text", "_label_value"))


def drop_invalid_rows(df: DataFrame, subset: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Keep rows whose key fields are all present (after coercion)."""
    cond = F.lit(True)
    for c in subset:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def raw_is_valid(prefix: str = "") -> Column:
    """Validity of a raw text row, evaluated on the verbatim fields."""
    return (~is_missing(prefix + "transaction_id") & ~is_missing(prefix + "account_id")
            & coerce_timestamp(prefix + "transaction_date").isNotNull()
            & coerce_amount(prefix + "amount").isNotNull())


def with_rejection_reason(df: DataFrame, name: str = "_reason") -> DataFrame:
    """Add the first failing rule of each raw row, or null if the row is valid.

    Rules in order: missing_transaction_id, bad_transaction_date,
    missing_account_id, bad_amount. The date and amount are trimmed once and
    parsed from that column.
    """
    staged = df.withColumns({
        "_date_text": trim_space(null_if_missing("transaction_date")),
        "_amount_text": trim_space(null_if_missing("amount")),
    })
    reason = (F.when(is_missing("transaction_id"), F.lit("missing_transaction_id"))
              .when(parse_trimmed_timestamp("_date_text").isNull(), F.lit("bad_transaction_date"))
              .when(is_missing("account_id"), F.lit("missing_account_id"))
              .when(F.abs(parse_trimmed_number("_amount_text")) < F.lit(float("inf")), F.lit(None).cast("string"))
              .otherwise(F.lit("bad_amount")))
    return staged.withColumn(name, reason).drop("_date_text", "_amount_text")


def check_primary_key(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Ids (exact text, missing tokens ignored) that occur on two or more rows: (key, n_rows)."""
    return (df.where(~is_missing(key)).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def first_copies(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Per ``key``: the order key of its first row and the number of rows.

    Returns (key, *order_by, n_copies). An aggregate, so it is partial per
    partition and exact whatever the partitioning.
    """
    order_by = list(order_by)
    order = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    agg = df.groupBy(key).agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("n_copies"))
    if len(order_by) > 1:
        return agg.select(key, *[F.col(f"_first.{c}").alias(c) for c in order_by], "n_copies")
    return agg.select(key, F.col("_first").alias(order_by[0]), "n_copies")


def dedup_keep_first(df: DataFrame, key: str = "transaction_id", order_by: Sequence[str] = ("row_seq",)) -> DataFrame:
    """Keep the first row of each ``key`` by ``order_by``; which copy wins never depends on partitioning."""
    order_by = list(order_by)
    cols = df.columns
    order = F.struct(*order_by)
    row = F.struct(*[F.col(c) for c in cols])
    agg = df.groupBy(key).agg(F.min_by(row, order).alias("_row"))
    return agg.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def clean_transactions(df: DataFrame, order_by: Sequence[str] = ("row_seq",),
                       keep: Sequence[str] = ()) -> DataFrame:
    """Verbatim extract rows to typed, valid, unique transactions.

    ``df`` must carry the ten transaction columns as text plus the order
    columns; ``keep`` names further columns carried through (e.g. the order
    columns themselves). Raises ``MissingColumnsError`` if a required column is
    absent.
    """
    df = require_columns(normalize_columns(df))
    order_by = list(order_by)
    carry = list(dict.fromkeys(list(keep) + order_by))
    typed = coerce_transactions(df.select(*carry, *[c for c in TRANSACTION_COLUMNS if c not in carry]))
    valid = drop_invalid_rows(typed)
    return dedup_keep_first(valid.select(*carry, *[c for c in TRANSACTION_COLUMNS if c not in carry]),
                            "transaction_id", order_by)


def _numbered_runs(df: DataFrame, key: str, order_by: str, content: Sequence[str], chunk_rows: int) -> DataFrame:
    """Add ``version``: the number of the row's run of equal ``content`` within its key, in order."""
    rows = df.withColumn("_said", F.struct(*content))
    large = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > chunk_rows)
    n_large = large.agg(F.sum("_n")).first()[0] or 0
    differs = lambda before, start: F.coalesce(F.col("_said") != before, F.lit(start)).cast("long")
    whole = Window.partitionBy(key).orderBy(order_by)
    small = rows.join(large.select(key), key, "left_anti") if n_large else rows
    small = small.withColumn("_new", differs(F.lag("_said").over(whole), True)).withColumn("version", F.sum("_new").over(whole))
    if not n_large:
        return small.drop("_said", "_new")
    # A key with very many rows is numbered chunk by chunk, and a small table of chunk edges links the numbers.
    chunked = ordered_chunks(rows.join(large.select(key), key, "left_semi"), key, [order_by], chunk_rows, n_large)
    inside, along = Window.partitionBy(key, "_chunk").orderBy(order_by), Window.partitionBy(key).orderBy("_chunk")
    chunked = chunked.withColumn("_new", differs(F.lag("_said").over(inside), False))
    edges = chunked.groupBy(key, "_chunk").agg(F.min_by("_said", order_by).alias("_said"), F.max_by("_said", order_by).alias("_last"),
                                               F.sum("_new").alias("_runs"))
    edges = edges.withColumn("_opens", differs(F.lag("_last").over(along), True))
    shift = F.sum(F.col("_opens") + F.col("_runs")).over(along) - F.col("_runs")
    numbered = chunked.join(edges.select(key, "_chunk", shift.alias("_shift")), [key, "_chunk"])
    numbered = numbered.withColumn("version", F.col("_shift") + F.sum("_new").over(inside))
    return small.unionByName(numbered.drop("_chunk", "_shift")).drop("_said", "_new")


def transaction_versions(df: DataFrame, key: str = "transaction_id", order_by: str = "row_seq",
                         chunk_rows: int = 200_000) -> DataFrame:
    """Every version of every re-sent transaction, from typed, valid rows.

    Rows of one id that follow each other with equal fields are copies of one
    version; a change opens the next, even back to earlier content. Null equals null.
    Returns the fields with ``version`` (from 1), ``first_row_seq``, ``last_row_seq``, ``n_copies`` and
    ``is_current``, which marks the id's last version.
    """
    content = [c for c in TRANSACTION_COLUMNS if c != key]
    runs = _numbered_runs(df.select(order_by, key, *content), key, order_by, content, chunk_rows)
    versions = runs.groupBy(key, "version").agg(
        F.min_by(F.struct(*content), order_by).alias("_said"), F.min(order_by).alias("first_row_seq"),
        F.max(order_by).alias("last_row_seq"), F.count(F.lit(1)).alias("n_copies"))
    last = runs.groupBy(key).agg(F.max("version").alias("_last"))
    return versions.join(last, key).select(
        key, F.col("version").cast("int"), *[F.col(f"_said.{c}").alias(c) for c in content],
        "first_row_seq", "last_row_seq", "n_copies", (F.col("version") == F.col("_last")).alias("is_current"))


def row_status(df: DataFrame, key: str = "transaction_id", order_by: Sequence[str] = ("row_seq",)) -> DataFrame:
    """Every raw row with ``reason``: a rejection rule, ``duplicate``, or null when loaded.

    The first valid copy of each id is found by aggregate and joined back on
    the id; the join side is one row per id, which adaptive execution turns
    into a broadcast when it is small and splits on skewed ids when it is not.
    """
    order_by = list(order_by)
    with_reason = with_rejection_reason(df)
    valid = with_reason.where(F.col("_reason").isNull())
    firsts = first_copies(valid.select(key, *order_by), key, order_by).drop("n_copies")
    firsts = firsts.select(*[F.col(c).alias(f"_first_{c}") for c in [key] + order_by])
    joined = with_reason.join(firsts, with_reason[key] == firsts[f"_first_{key}"], "left")
    is_first = F.lit(True)
    for c in order_by:
        is_first = is_first & (F.col(c) == F.col(f"_first_{c}"))
    reason = F.when(F.col("_reason").isNotNull(), F.col("_reason")).when(~is_first, F.lit("duplicate"))
    return joined.withColumn("reason", reason).drop("_reason", *[f"_first_{c}" for c in [key] + order_by])


def rejected_rows(df: DataFrame, key: str = "transaction_id", order_by: Sequence[str] = ("row_seq",)) -> DataFrame:
    """Every raw row that a load would not keep, with its first rejection reason."""
    return row_status(df, key, order_by).where(F.col("reason").isNotNull())


def load_counts(df: DataFrame, by: str = "source_file", key: str = "transaction_id",
                order_by: Sequence[str] = ("row_seq",)) -> DataFrame:
    """Per source file: rows read, dropped as invalid, dropped as repeated ids, loaded."""
    status = row_status(df.select(by, key, "transaction_date", "account_id", "amount", *order_by), key, order_by)
    return status.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("reason").isNotNull() & (F.col("reason") != "duplicate")).alias("n_invalid"),
        F.count_if(F.col("reason") == "duplicate").alias("n_duplicate"),
        F.count_if(F.col("reason").isNull()).alias("n_loaded"),
    )
