"""Per-transaction behaviour features: account counts and means, rolling z-scores, velocity.

Whole-history features (an account's row count and mean amount, how often it
used a merchant or a category, how many rows it has on a day) are counted where
the account's rows lie. For accounts too large for one task they are partial
aggregates joined back to the rows; the join sides have one row per key and are
broadcast by adaptive execution when they are small, while skewed join
partitions are split when they are not.

The rolling statistics need the rows of an account in order. A window over
the whole account would put a hot account in one task, so the rows of large
accounts are dealt out in order into chunks of bounded size, each chunk is
windowed on its own, and the few rows at the start of each chunk, whose frames
reach into the previous chunk, are recomputed from a small table of chunk
edges. The result is exact whatever the chunk sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import calendar_date, time_feature_columns
from ledgerlens.operators.ordering import ordered_chunks
from ledgerlens.schema import MONEY

FEATURE_COLUMNS = [
    "log_amount", "txn_count", "rolling_zscore", "hour_sin", "hour_cos",
    "day_of_week_sin", "day_of_week_cos", "txn_per_day", "amount_ratio",
    "merchant_freq", "category_freq",
]

# Rows per chunk of a large account, and about as many of smaller accounts in a task: a few dozen megabytes to sort.
CHUNK_ROWS = 200_000


def _mean_amount(value: str = "amount") -> Column:
    """Mean of a money column from an exact DECIMAL sum, independent of row order."""
    return F.try_divide(F.sum(F.col(value).cast(MONEY)).cast("double"), F.count(value))


def account_stats(df: DataFrame, key: str = "account_id", value: str = "amount") -> DataFrame:
    """One row per account: txn_count and mean_account_amount."""
    return df.groupBy(key).agg(F.count(value).alias("txn_count"), _mean_amount(value).alias("mean_account_amount"))


def account_txn_count(df: DataFrame, key: str = "account_id", value: str = "amount") -> DataFrame:
    """Add txn_count: the account's non-null amounts over its whole history."""
    counts = df.groupBy(key).agg(F.count(value).alias("txn_count"))
    return df.join(counts, key, "left")


def account_mean_amount(df: DataFrame, key: str = "account_id", value: str = "amount") -> DataFrame:
    """Add mean_account_amount over the account's whole history and amount_ratio."""
    means = df.groupBy(key).agg(_mean_amount(value).alias("mean_account_amount"))
    out = df.join(means, key, "left")
    return out.withColumn("amount_ratio", amount_ratio(F.col(value), F.col("mean_account_amount")))


def amount_ratio(amount: Column, mean: Column) -> Column:
    """amount / (mean + 1e-6); null where the denominator is exactly 0."""
    return F.try_divide(amount, mean + F.lit(1e-6))


def pair_counts(df: DataFrame, field: str, name: str, key: str = "account_id") -> DataFrame:
    """Rows per (key, field) over non-null ``field`` values, one row per pair."""
    return (df.where(F.col(field).isNotNull()).groupBy(key, field)
            .agg(F.count(F.lit(1)).alias(name)))


def pair_frequency(df: DataFrame, field: str, name: str, key: str = "account_id",
                   counts_from: DataFrame | None = None) -> DataFrame:
    """Add ``name``: rows of the same account with the same ``field`` (exact text); null field gives null.

    ``counts_from`` is the table the counts are taken from (default ``df``).
    """
    counts = pair_counts(counts_from if counts_from is not None else df, field, name, key)
    return df.join(counts, [key, field], "left")


def merchant_freq(df: DataFrame, key: str = "account_id") -> DataFrame:
    return pair_frequency(df, "merchant", "merchant_freq", key)


def category_freq(df: DataFrame, key: str = "account_id") -> DataFrame:
    return pair_frequency(df, "category", "category_freq", key)


def account_daily_counts(df: DataFrame, key: str = "account_id", ts: str = "transaction_date") -> DataFrame:
    """Add txn_date and txn_per_day: the account's rows on that calendar date, the row included."""
    dated = df.withColumn("txn_date", calendar_date(ts))
    counts = dated.groupBy(key, "txn_date").agg(F.count(F.lit(1)).alias("txn_per_day"))
    return dated.join(counts, [key, "txn_date"], "left")


def time_features(df: DataFrame, ts: str = "transaction_date") -> DataFrame:
    return df.withColumns(time_feature_columns(ts))


def _rolled(df: DataFrame, value: str, by: Sequence[str], order_by: Sequence[str], n: int) -> DataFrame:
    """Add rolling_mean and rolling_std over each row and the n - 1 rows before it within ``by``."""
    frame = Window.partitionBy(*by).orderBy(*order_by).rowsBetween(-(n - 1), 0)
    return df.withColumns({"rolling_mean": F.avg(value).over(frame), "rolling_std": F.stddev_samp(value).over(frame)})


def _rolled_in_chunks(chunked: DataFrame, value: str, key: str, order_by: Sequence[str], n: int) -> DataFrame:
    """``_rolled`` within ``key``, for rows that are cut into ordered chunks (``_chunk``)."""
    up = Window.partitionBy(key, "_chunk").orderBy(*order_by)
    whole = up.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = _rolled(chunked, value, [key, "_chunk"], order_by, n).withColumns(
        {"_place": F.row_number().over(up), "_size": F.count(F.lit(1)).over(whole)})
    first = F.col("_place") < n
    # The first and last n - 1 rows of every chunk, a small share of all. They
    # hold every row that the frame of a chunk's first rows can reach.
    edges = local.where(first | (F.col("_size") - F.col("_place") < n - 1))
    return local.where(~first).unionByName(_rolled(edges, value, [key], order_by, n).where(first)).drop(
        "_chunk", "_place", "_size")


def _zscore(value: str) -> Column:
    return F.when(F.col("rolling_std") > 0,
                  (F.col(value) - F.col("rolling_mean")) / F.col("rolling_std")).otherwise(F.lit(0.0))


def split_large_accounts(df: DataFrame, key: str, chunk_rows: int) -> tuple[DataFrame, DataFrame | None, int, int]:
    """The rows of all other keys, those of keys with more than ``chunk_rows`` rows (None if there are none), and both numbers.

    At most one key in ``chunk_rows`` rows is large, so their list is short.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    is_large = F.col(key).isNotNull() & (F.col("_n") > chunk_rows)
    found = counts.agg(F.sum("_n").alias("rows"), F.collect_list(F.when(is_large, F.struct(key, "_n"))).alias("large")).first()
    large, n_rows = found["large"], found["rows"] or 0
    if not large:
        return df, None, n_rows, 0
    keys = F.broadcast(df.sparkSession.createDataFrame([(r[0],) for r in large], df.select(key).schema))
    n_many = sum(r[1] for r in large)
    return df.join(keys, key, "left_anti"), df.join(keys, key, "left_semi"), n_rows - n_many, n_many


def rolling_stats(df: DataFrame, n: int = 10, order_by: Sequence[str] = ("row_seq",), key: str = "account_id",
                  value: str = "amount", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add rolling_mean, rolling_std and rolling_zscore over each row and up to n-1 rows before it.

    The frame is the row and the ``n - 1`` rows of the same ``key`` just before
    it in ``order_by`` (which must be unique within a key). rolling_std is the
    sample deviation (null for a one-row frame); rolling_zscore is
    (value - mean) / std, and 0 where that is undefined. Keys with more than
    ``chunk_rows`` rows are cut into chunks first, which are written once.
    """
    order_by = list(order_by)
    few, many, _, n_many = split_large_accounts(df, key, chunk_rows)
    rolled = _rolled(few, value, [key], order_by, n)
    if many is not None:
        chunked = ordered_chunks(many, key, order_by, chunk_rows, n_many)
        rolled = rolled.unionByName(_rolled_in_chunks(chunked, value, key, order_by, n))
    return rolled.withColumn("rolling_zscore", _zscore(value))


def _measured_in_place(df: DataFrame, order_by: Sequence[str], key: str, chunk_rows: int, n_rows: int) -> DataFrame:
    """Add the rolling statistics and whole-history counts of accounts that fit in a task, by windows within each.

    The number of tasks grows with the rows, so that each can sort its share in memory.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks = max(-(-n_rows // chunk_rows), min(cores, -(-n_rows // 10_000)), 2)
    df = df.repartition(tasks, key)
    whole = (Window.partitionBy(key).orderBy(*order_by)
             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    known = F.col(key).isNotNull()
    out = _rolled(df, "amount", [key], order_by, 10).withColumns({
        "txn_count": F.when(known, F.count("amount").over(whole)),
        "mean_account_amount": F.when(known, F.try_divide(
            F.sum(F.col("amount").cast(MONEY)).over(whole).cast("double"), F.count("amount").over(whole))),
        "txn_date": calendar_date("transaction_date")})
    for field, name in (("merchant", "merchant_freq"), ("category", "category_freq"), ("txn_date", "txn_per_day")):
        same = F.count(F.lit(1)).over(Window.partitionBy(key, field))
        out = out.withColumn(name, F.when(known & F.col(field).isNotNull(), same))
    return out


def _measured_in_chunks(df: DataFrame, order_by: Sequence[str], key: str, chunk_rows: int, n_rows: int) -> DataFrame:
    """``_measured_in_place`` for large accounts, whose counts are partial aggregates joined back.

    All is counted from the chunks as they are stored, so that the input isn't searched for large accounts again.
    """
    df = ordered_chunks(df.withColumn("txn_date", calendar_date("transaction_date")), key, order_by, chunk_rows, n_rows)
    rolled = _rolled_in_chunks(df, "amount", key, order_by, 10)
    return (rolled.join(account_stats(df, key), key, "left")
            .join(pair_counts(df, "merchant", "merchant_freq", key), [key, "merchant"], "left")
            .join(pair_counts(df, "category", "category_freq", key), [key, "category"], "left")
            .join(pair_counts(df, "txn_date", "txn_per_day", key), [key, "txn_date"], "left"))


def anomaly_features(df: DataFrame, order_by: Sequence[str] = ("row_seq",), key: str = "account_id",
                     chunk_rows: int = CHUNK_ROWS,
                     carry: Sequence[str] = ()) -> DataFrame:
    """The eleven model features, with transaction_id and is_anomaly, one row per input row.

    Rows move across the cluster once, by account, and all that depends on the
    account's other rows is found there. Only large accounts are cut into
    chunks and joined with their counts, so no task holds a whole one.
    ``carry`` names input columns passed through unchanged (prefixed ``src_``),
    so that scored rows need no join back to the input.
    """
    order_by = list(order_by)
    carry = list(carry)
    base = df.select(*dict.fromkeys(["transaction_id", "is_anomaly", key, "transaction_date", "amount", "merchant",
                                     "category", *order_by, *carry]))
    few, many, n_few, n_many = split_large_accounts(base, key, chunk_rows)
    rolled = _measured_in_place(few, order_by, key, chunk_rows, n_few)
    if many is not None:
        rolled = rolled.unionByName(_measured_in_chunks(many, order_by, key, chunk_rows, n_many))
    tf = time_feature_columns("transaction_date")
    return rolled.select(
        "transaction_id",
        F.col("is_anomaly").cast("int").alias("is_anomaly"),
        F.log1p("amount").alias("log_amount"),
        F.col("txn_count").cast("bigint").alias("txn_count"),
        _zscore("amount").alias("rolling_zscore"),
        tf["hour_sin"].alias("hour_sin"),
        tf["hour_cos"].alias("hour_cos"),
        tf["day_of_week_sin"].alias("day_of_week_sin"),
        tf["day_of_week_cos"].alias("day_of_week_cos"),
        F.col("txn_per_day").cast("bigint").alias("txn_per_day"),
        amount_ratio(F.col("amount"), F.col("mean_account_amount")).alias("amount_ratio"),
        F.col("merchant_freq").cast("bigint").alias("merchant_freq"),
        F.col("category_freq").cast("bigint").alias("category_freq"),
        *[F.col(c).alias(f"src_{c}") for c in carry],
    )
