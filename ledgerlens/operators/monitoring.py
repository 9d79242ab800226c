"""Watching the ledger: unusual KPI days and what drove them, late restatements, likely leaks and input drift."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import calendar_date, day_of_week, hour_of_day
from ledgerlens.operators.kpis import daily_kpi_aggregates, typed_sum
from ledgerlens.schema import CREDIT, DEBIT

RECENT_DAYS = 10
UNUSUAL_ZSCORE = 3 - 1e-9  # a little under 3, so that rounding can't hide a day that lies exactly on the limit
DRIVER_DIMENSIONS = ("account_id", "merchant", "category", "channel")
ROWS_PER_BUCKET = 5_000_000


def _additive_kpis() -> dict[str, Column]:
    """The KPIs that add up over parts of a day, from the sums of ``daily_kpi_aggregates``."""
    revenue, expense = F.col("revenue_dec"), F.col("expense_dec")
    return {"total_revenue": revenue, "total_expense": expense, "net_cash_flow": revenue - expense, "anomaly_count": F.col("anomaly_count")}


def _as_rows(values: dict[str, Column], kind: str) -> Column:
    """One (kpi, value) row for each named value."""
    return F.inline(F.array(*(F.struct(F.lit(name).alias("kpi"), c.cast(kind).alias("value")) for name, c in values.items())))


def _recent(key: str) -> Window:
    """The ``RECENT_DAYS`` dates with rows before each date of a region."""
    return Window.partitionBy("region", *([key] if key else [])).orderBy("date").rowsBetween(-RECENT_DAYS, -1)


def kpi_anomalies(df: DataFrame) -> DataFrame:
    """Each region's daily KPIs beside their recent level, with the days marked that depart from it.

    The level is the mean and sample deviation over the region's ten preceding
    dates that have rows. A day is unusual from three deviations on; after ten equal values,
    any other value is. Without ten preceding dates there is no level and
    nothing is unusual. Null regions are left out.
    """
    mean = F.try_divide(F.col("amount_dec").cast("double"), F.col("n_amounts"))
    daily = daily_kpi_aggregates(df, ["region"])
    values = daily.select("region", "date", _as_rows(_additive_kpis() | {"avg_transaction_value": mean}, "double"))
    recent = _recent("kpi")
    level = values.select(
        "*", (F.count(F.lit(1)).over(recent) == RECENT_DAYS).alias("_full"), F.min("value").over(recent).alias("_low"),
        F.max("value").over(recent).alias("_high"), F.avg("value").over(recent).alias("_mean"), F.stddev_samp("value").over(recent).alias("_dev"))
    flat = F.col("_low") == F.col("_high")
    level = level.select(
        "region", "date", "kpi", "value",
        F.when(F.col("_full"), F.when(flat, F.col("_low")).otherwise(F.col("_mean"))).alias("expected"),
        F.when(F.col("_full"), F.when(flat, 0.0).otherwise(F.col("_dev"))).alias("deviation"))
    zscore = F.when(F.col("deviation") > 0, (F.col("value") - F.col("expected")) / F.col("deviation"))
    unusual = F.when(F.col("deviation") == 0, F.col("value") != F.col("expected")).otherwise(F.abs("zscore") >= UNUSUAL_ZSCORE)
    return level.withColumn("zscore", zscore).withColumn("is_unusual", F.coalesce(unusual, F.lit(False)))


def kpi_anomaly_drivers(df: DataFrame, dimensions: Sequence[str] = DRIVER_DIMENSIONS) -> DataFrame:
    """Break every unusual day of an additive KPI down by the members of each dimension.

    A member's ``value`` is its KPI that day, ``expected`` its mean over the ten
    preceding dates (0 where it has no rows), and ``share`` its part of the region's
    departure from its level. Within a day and dimension, shares add up to 1.
    Null is a member of its own. Only dates behind an unusual day are broken down.
    """
    kpis = _additive_kpis()
    unusual = kpi_anomalies(df).where(F.col("is_unusual") & F.col("kpi").isin(*kpis))
    dates = df.where("region is not null").select("region", calendar_date("transaction_date").alias("date")).distinct()
    behind = dates.select("region", "date", F.collect_list("date").over(_recent("")).alias("before"))
    days = unusual.join(behind, ["region", "date"]).select(
        "region", "date", "kpi", (F.col("value") - F.col("expected")).alias("departure"), F.explode(F.concat(F.array("date"), "before")).alias("day"))
    dated = df.withColumn("day", calendar_date("transaction_date")).join(days.select("region", "day").distinct(), ["region", "day"], "left_semi")
    members = dated.select("region", "transaction_date", "transaction_type", "amount", "is_anomaly", F.inline(
        F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("member")) for d in dimensions))))
    sums = members.groupBy("region", "dimension", "member", calendar_date("transaction_date").alias("day")).agg(
        typed_sum(CREDIT).alias("revenue_dec"), typed_sum(DEBIT).alias("expense_dec"), F.sum("is_anomaly").alias("anomaly_count"))
    parts = sums.select("region", "dimension", "member", "day", _as_rows(kpis, "decimal(38,6)"))
    today = F.col("day") == F.col("date")
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("value"))), F.lit(0)).cast("double")
    found = days.join(parts, ["region", "day", "kpi"]).groupBy("region", "date", "kpi", "dimension", "member").agg(
        total(today).alias("value"), (total(~today) / RECENT_DAYS).alias("expected"), F.first("departure").alias("departure"))
    return found.withColumn("share", (F.col("value") - F.col("expected")) / F.col("departure")).drop("departure")


def kpi_restatements(df: DataFrame, file_col: str = "source_file") -> DataFrame:
    """How each day's count, revenue and expense grew with every extract that brought rows of it.

    Extracts are dated by their file name, ``extract_YYYYMMDD_NNNNNN.csv``; rows
    of other files, or of a date that doesn't exist, are left out.
    """
    digits = r"^extract_(\d{4})(\d{2})(\d{2})_\d{6}\.csv$"
    arrived = F.when(F.col(file_col).rlike(digits), F.regexp_replace(file_col, digits, "$1-$2-$3").try_cast("date"))
    dated = df.select(calendar_date("transaction_date").alias("date"), arrived.alias("extract_date"), "transaction_type", "amount")
    sums = dated.where("extract_date is not null").groupBy("date", "extract_date").agg(
        F.count(F.lit(1)).alias("n_new"), typed_sum(CREDIT).alias("_rev"), typed_sum(DEBIT).alias("_exp"))
    whole = Window.partitionBy("date")
    so_far = whole.orderBy("extract_date").rowsBetween(Window.unboundedPreceding, 0)
    return sums.select(
        "date", "extract_date", F.date_diff("extract_date", "date").alias("days_late"), "n_new", F.sum("n_new").over(so_far).alias("n_known"),
        F.sum("_rev").over(so_far).cast("double").alias("total_revenue"), F.sum("_exp").over(so_far).cast("double").alias("total_expense"),
        (F.sum("n_new").over(so_far) / F.sum("n_new").over(whole)).alias("completeness"),
        (F.col("extract_date") == F.max("extract_date").over(whole)).alias("is_latest"))


def merchants_before_fraud(df: DataFrame, within_days: int = 30) -> DataFrame:
    """Per merchant, the share of its accounts that met fraud 1 to ``within_days`` days after a visit, against the overall share.

    Fraud is a labelled row, a visit any other row with a merchant. Every fraud
    marks the days before it, so visits meet it by equality of account and date,
    and an account with very many rows is spread over its dates.
    """
    dated = df.withColumn("date", calendar_date("transaction_date"))
    days_before = F.explode(F.sequence(F.date_sub("date", within_days), F.date_sub("date", 1)))
    warned = dated.where("is_anomaly = 1").select("account_id", "date").distinct().select("account_id", days_before.alias("date")).distinct()
    visits = dated.where("is_anomaly <> 1 and merchant is not null").select("merchant", "account_id", "date").distinct()
    met = visits.join(warned.withColumn("hit", F.lit(1)), ["account_id", "date"], "left")
    accounts = met.groupBy("merchant", "account_id").agg(F.coalesce(F.max("hit"), F.lit(0)).alias("hit"))
    merchants = accounts.groupBy("merchant").agg(F.count(F.lit(1)).alias("n_accounts"), F.sum("hit").alias("n_hit"))
    overall = merchants.agg(F.sum("n_hit") / F.sum("n_accounts")).scalar()
    share = F.col("n_hit") / F.col("n_accounts")
    return merchants.select("merchant", "n_accounts", "n_hit", share.alias("hit_share"), F.try_divide(share, overall).alias("lift"))


def _running_counts(steps: DataFrame, keys: Sequence[str], cuts: Sequence[float]) -> DataFrame:
    """Add ``upto``, the sum of ``n`` over all amounts up to the row's, per ``keys``.

    Amounts are cut into ranges that are summed on their own; the totals of the
    lower ranges, one row each, are added.
    """
    splits = [-math.inf, *(sorted({c for c in cuts if math.isfinite(c)}) or [0.0]), math.inf]
    ranged = Bucketizer(splits=splits, inputCol="amount", outputCol="range").transform(steps)
    totals = ranged.groupBy(*keys, "range").agg(F.sum("n").alias("total"))
    lower = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "range", F.coalesce(F.sum("total").over(lower), F.lit(0)).alias("lower"))
    inside = Window.partitionBy(*keys, "range").orderBy("amount").rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(offsets, [*keys, "range"]).withColumn("upto", F.col("lower") + F.sum("n").over(inside)).drop("range", "lower")


def amount_drift(new: DataFrame, base: DataFrame) -> DataFrame:
    """Per month of ``new`` (month, amount), the largest gap between its share of amounts up to any x and that of ``base``."""
    summary = base.agg(F.count("amount").alias("n")).first()
    ranges = max(8, 4 * base.sparkSession.sparkContext.defaultParallelism, summary.n // ROWS_PER_BUCKET)
    cuts = base.agg(F.percentile_approx("amount", [i / ranges for i in range(1, ranges)], 10_000)).first()[0] or []
    steps = new.groupBy("month", "amount").agg(F.count(F.lit(1)).alias("n"))
    counted = base.groupBy("amount").agg(F.count(F.lit(1)).alias("n"))
    everywhere = counted.union(steps.select("amount", F.lit(0).cast("bigint"))).groupBy("amount").agg(F.sum("n").alias("n"))
    known = _running_counts(everywhere.withColumn("side", F.lit(0)), ["side"], cuts).select(
        "amount", F.col("n").alias("base_n"), F.col("upto").alias("base_upto"))
    sizes = steps.groupBy("month").agg(F.sum("n").alias("n_new"))
    both = _running_counts(steps, ["month"], cuts).join(known, "amount").join(sizes, "month")
    # Between two new amounts only the other side moves, so the gap is largest at a new amount or just below one.
    gap = lambda own, other: F.abs(own / F.col("n_new") - F.try_divide(other, F.lit(summary.n)))
    largest = F.greatest(gap(F.col("upto"), F.col("base_upto")), gap(F.col("upto") - F.col("n"), F.col("base_upto") - F.col("base_n")))
    return both.groupBy("month").agg(F.first("n_new").alias("n_new"), F.max(largest).alias("distance"))


def value_drift(new: DataFrame, base: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Per month of ``new`` and field, half the summed differences between the values' shares there and in ``base``.

    Null is a value of its own. Values that only ``base`` has are what its other shares leave over.
    """
    each = F.inline(F.array(*(F.struct(F.lit(name).alias("field"), c.cast("string").alias("value")) for name, c in fields.items())))
    known = base.select(each).groupBy("field", "value").agg(F.count(F.lit(1)).alias("base_n"))
    base_rows = known.groupBy("field").agg(F.sum("base_n").alias("base_rows"))
    counts = new.select("month", each).groupBy("month", "field", "value").agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy("month", "field").agg(F.sum("n").alias("n_new"))
    known = known.select(F.col("field").alias("_field"), F.col("value").alias("_value"), "base_n")
    met = counts.join(known, (F.col("field") == F.col("_field")) & F.col("value").eqNullSafe(F.col("_value")), "left")
    met = met.join(sizes, ["month", "field"]).join(base_rows, "field", "left")
    share, base_share = F.col("n") / F.col("n_new"), F.coalesce("base_n", F.lit(0)) / F.col("base_rows")
    distance = (F.sum(F.abs(share - base_share)) + 1 - F.sum(base_share)) / 2
    return met.groupBy("month", "field").agg(F.first("n_new").alias("n_new"), distance.alias("distance"))


def input_drift(new: DataFrame, base: DataFrame) -> DataFrame:
    """How far each month of new transactions differs from ``base``, field by field, from 0 (alike) to 1 (nothing in common).

    Without any row in ``base`` the distances are null.
    """
    dated = new.withColumn("month", F.trunc(calendar_date("transaction_date"), "month"))
    fields = {"hour": hour_of_day("transaction_date"), "day_of_week": day_of_week("transaction_date")}
    fields |= {c: F.col(c) for c in ("transaction_type", "merchant", "category", "region", "channel", "is_anomaly")}
    amounts = amount_drift(dated.select("month", "amount"), base.select("amount")).withColumn("field", F.lit("amount"))
    return amounts.unionByName(value_drift(dated, base, fields)).select("month", "field", "n_new", "distance")
