"""Cash-flow KPIs: totals, daily KPIs, the daily type pivot and net cash flow.

Direction comes from ``transaction_type`` compared as exact text: ``credit`` is
revenue and ``debit`` is expense; other values (``Credit``, ``'debit '``,
``refund``, null) add to neither but still count in averages. Money is summed as
DECIMAL so the totals are exact and do not depend on how rows are
partitioned; results are returned as DOUBLE. Every KPI is one hash aggregate
with a partial (map-side) stage, so a very large account or day never lands
whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import calendar_date
from ledgerlens.schema import CREDIT, DEBIT, MONEY


def money(c: Column | str = "amount") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def typed_sum(type_value: str, amount: str = "amount", type_col: str = "transaction_type") -> Column:
    """Exact sum of amounts whose type equals ``type_value``; 0 when there are none."""
    return F.coalesce(F.sum(F.when(F.col(type_col) == F.lit(type_value), money(amount))),
                      F.lit(0).cast(MONEY))


def _non_null(df: DataFrame, by: Sequence[str]) -> DataFrame:
    for c in by:
        df = df.where(F.col(c).isNotNull())
    return df


def with_date(df: DataFrame, ts: str = "transaction_date", name: str = "date") -> DataFrame:
    return df.withColumn(name, calendar_date(ts))


def cash_flow_totals(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue, expense and net cash flow, overall or per group of ``by`` (null groups left out)."""
    by = list(by)
    src = _non_null(df, by)
    agg = (src.groupBy(*by) if by else src.groupBy()).agg(
        typed_sum(CREDIT).alias("_rev"), typed_sum(DEBIT).alias("_exp"))
    return agg.select(
        *by,
        F.col("_rev").cast("double").alias("total_revenue"),
        F.col("_exp").cast("double").alias("total_expense"),
        (F.col("_rev") - F.col("_exp")).cast("double").alias("net_cash_flow"),
    )


def daily_kpi_aggregates(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact per-(by, date) sums kept as DECIMAL, for re-aggregation."""
    by = list(by)
    src = with_date(_non_null(df, by))
    return src.groupBy(*by, "date").agg(
        typed_sum(CREDIT).alias("revenue_dec"),
        typed_sum(DEBIT).alias("expense_dec"),
        F.sum(money("amount")).alias("amount_dec"),
        F.count("amount").alias("n_amounts"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("is_anomaly").cast("bigint").alias("anomaly_count"),
    )


def daily_kpis(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (by…, calendar date): revenue, expense, mean amount of all rows and labelled anomalies.

    Days without rows are absent, not zero; rows with a null ``by`` value are left out.
    """
    by = list(by)
    agg = daily_kpi_aggregates(df, by)
    return agg.select(
        *by,
        "date",
        F.col("revenue_dec").cast("double").alias("total_revenue"),
        F.col("expense_dec").cast("double").alias("total_expense"),
        F.try_divide(F.col("amount_dec").cast("double"), F.col("n_amounts")).alias("avg_transaction_value"),
        "anomaly_count",
    )


def daily_type_pivot(df: DataFrame, types: Sequence[str] = (CREDIT, DEBIT), by: Sequence[str] = ()) -> DataFrame:
    """Daily sums of amount, one column per listed type; a type absent that day gives 0.

    A date appears when it has at least one row with a non-null type of any value.
    """
    by = list(by)
    src = with_date(_non_null(df, by + ["transaction_type"]))
    pivoted = (src.groupBy(*by, "date")
               .pivot("transaction_type", list(types))
               .agg(F.sum(money("amount"))))
    return pivoted.select(
        *by, "date",
        *[F.coalesce(F.col(f"`{t}`"), F.lit(0).cast(MONEY)).cast("double").alias(t) for t in types])


def daily_net_cash_flow(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Credit minus debit per (by…, date), over dates that have typed rows; gaps are not filled."""
    by = list(by)
    src = with_date(_non_null(df, by + ["transaction_type"]))
    agg = src.groupBy(*by, "date").agg(typed_sum(CREDIT).alias("_c"), typed_sum(DEBIT).alias("_d"))
    return agg.select(*by, "date", (F.col("_c") - F.col("_d")).cast("double").alias("net_cash_flow"))




def account_summary(df: DataFrame, account: str = "account_id") -> DataFrame:
    """One behaviour profile per account, built from per-(account, day) partial aggregates.

    n_rows, exact revenue and expense, mean amount, distinct days, peak daily
    count and labelled anomalies. The day level is aggregated first, so the
    account level only sees one row per active day.
    """
    daily = daily_kpi_aggregates(df, [account])
    agg = daily.groupBy(account).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("revenue_dec").alias("_rev"),
        F.sum("expense_dec").alias("_exp"),
        F.sum("amount_dec").alias("_amt"),
        F.sum("n_amounts").alias("_n_amt"),
        F.count(F.lit(1)).alias("n_days"),
        F.max("n_rows").alias("max_txn_per_day"),
        F.sum("anomaly_count").alias("anomaly_count"),
    )
    return agg.select(
        account,
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("_rev").cast("double").alias("total_revenue"),
        F.col("_exp").cast("double").alias("total_expense"),
        F.try_divide(F.col("_amt").cast("double"), F.col("_n_amt")).alias("mean_amount"),
        F.col("n_days").cast("bigint").alias("n_days"),
        F.col("max_txn_per_day").cast("bigint").alias("max_txn_per_day"),
        F.col("anomaly_count").cast("bigint").alias("anomaly_count"),
    )


def kpi_report(df: DataFrame, n_days: int = 5) -> DataFrame:
    """Overall totals beside the KPIs of the ``n_days`` earliest dates.

    The totals and the first days both come from one daily aggregate; the
    totals are a single row, fetched once and attached as literals, and only
    ``n_days`` daily rows are ever ordered.
    """
    daily = daily_kpi_aggregates(df)
    row = daily.agg(
        F.coalesce(F.sum("revenue_dec"), F.lit(0).cast(MONEY)).alias("rev"),
        F.coalesce(F.sum("expense_dec"), F.lit(0).cast(MONEY)).alias("exp"),
    ).first()
    rev, exp = row["rev"], row["exp"]
    first_days = daily.orderBy("date").limit(n_days).select(
        "date",
        F.col("revenue_dec").cast("double").alias("day_revenue"),
        F.col("expense_dec").cast("double").alias("day_expense"),
        F.try_divide(F.col("amount_dec").cast("double"), F.col("n_amounts")).alias("avg_transaction_value"),
        "anomaly_count",
        F.lit(rev).cast("double").alias("total_revenue"),
        F.lit(exp).cast("double").alias("total_expense"),
        F.lit(rev - exp).cast("double").alias("net_cash_flow"),
    )
    return first_days


def formatted_totals(df: DataFrame) -> DataFrame:
    """The overall totals as display text, exact to the cent."""
    agg = df.groupBy().agg(typed_sum(CREDIT).alias("r"), typed_sum(DEBIT).alias("e"))
    return agg.select(
        F.format_number(F.col("r"), 2).alias("total_revenue"),
        F.format_number(F.col("e"), 2).alias("total_expense"),
        F.format_number(F.col("r") - F.col("e"), 2).alias("net_cash_flow"),
    )


def filter_by_type(df: DataFrame, type_value: str, type_col: str = "transaction_type") -> DataFrame:
    """Rows whose type equals ``type_value`` exactly (case and spaces count)."""
    return df.where(F.col(type_col) == F.lit(type_value))


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows, as a lazy aggregate."""
    return df.groupBy().agg(F.count(F.lit(1)).alias("n_rows"))


def monthly_kpis(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (by…, calendar month): revenue, expense, net cash flow, mean amount and labelled anomalies.

    ``month`` is the first day of the month; rows with a null ``by`` value are left out.
    """
    by = list(by)
    src = _non_null(df, by).withColumn("month", F.trunc(calendar_date("transaction_date"), "month"))
    agg = src.groupBy(*by, "month").agg(
        typed_sum(CREDIT).alias("_rev"), typed_sum(DEBIT).alias("_exp"),
        F.sum(money("amount")).alias("_amt"), F.count("amount").alias("_n"),
        F.count(F.lit(1)).alias("n_rows"), F.sum("is_anomaly").cast("bigint").alias("anomaly_count"))
    return agg.select(
        *by, "month",
        F.col("_rev").cast("double").alias("total_revenue"),
        F.col("_exp").cast("double").alias("total_expense"),
        (F.col("_rev") - F.col("_exp")).cast("double").alias("net_cash_flow"),
        F.try_divide(F.col("_amt").cast("double"), F.col("_n")).alias("avg_transaction_value"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        "anomaly_count",
    )


def merchant_profile(df: DataFrame, merchant: str = "merchant", account: str = "account_id") -> DataFrame:
    """One row per merchant (exact text, nulls left out): rows, distinct accounts, mean amount, labelled anomalies.

    Distinct accounts are counted exactly from a (merchant, account) aggregate,
    so a merchant used by every account costs one partial aggregate, not a set
    held in one task.
    """
    src = df.where(F.col(merchant).isNotNull())
    pairs = src.groupBy(merchant, account).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(money("amount")).alias("_amt"), F.count("amount").alias("_n"),
        F.sum("is_anomaly").alias("_anom"))
    agg = pairs.groupBy(merchant).agg(
        F.sum("_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_accounts"),
        F.sum("_amt").alias("_amt"), F.sum("_n").alias("_n"), F.sum("_anom").alias("_anom"))
    return agg.select(
        merchant,
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_accounts").cast("bigint").alias("n_accounts"),
        F.try_divide(F.col("_amt").cast("double"), F.col("_n")).alias("mean_amount"),
        F.col("_anom").cast("bigint").alias("anomaly_count"),
        F.try_divide(F.col("_anom").cast("double"), F.col("n_rows")).alias("anomaly_rate"),
    )


CUBE_DIMENSIONS = ("month", "region", "category", "channel")


def _prefix_orders(dims: Sequence[str]) -> list[tuple[list[str], list[int]]]:
    """A few orders of ``dims``, with sizes, such that each subset is the start of one of them, of one of its sizes."""
    left = {frozenset(c) for n in range(len(dims) + 1) for c in combinations(dims, n)}
    orders = []
    while left:
        sizes_of = lambda order: [n for n in range(len(order) + 1) if frozenset(order[:n]) in left]
        best = max(permutations(dims), key=lambda order: len(sizes_of(order)))
        orders.append((list(best), sizes_of(best)))
        left -= {frozenset(best[:n]) for n in range(len(best) + 1)}
    return orders


def kpi_cube(df: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS, account: str = "account_id") -> DataFrame:
    """Cash-flow KPIs and distinct accounts for every subset of ``dimensions``, subtotals included.

    ``grouped_by`` names a row's dimensions, joined by commas; the others are
    null. A null in the data is a value of its own. ``month`` is the first day of
    the transaction's month. An account counts once in each cell of each subset: at
    the first of its combinations there. So all measures add up, and the subtotals
    come from the small table of full combinations.
    """
    dims = list(dimensions)
    dated = df.withColumn("month", F.trunc(calendar_date("transaction_date"), "month"))
    sums = dated.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("n_rows"), typed_sum(CREDIT).alias("_rev"), typed_sum(DEBIT).alias("_exp"),
        F.sum("is_anomaly").alias("anomaly_count"))
    # Bit i of _first is set where a row is its account's first in the cell of the subset with grouping id i.
    members = dated.where(F.col(account).isNotNull()).select(account, *dims).distinct().withColumn("_first", F.lit(0).cast("bigint"))
    for order, sizes in _prefix_orders(dims):
        # These windows share one sort, by account and then by ``order``.
        first = F.col("_first")
        for size in sizes:
            place = F.row_number().over(Window.partitionBy(account, *order[:size]).orderBy(*(order[size:] or order[-1:])))
            subset = sum(1 << (len(dims) - 1 - i) for i, d in enumerate(dims) if d not in order[:size])
            first = first.bitwiseOR(F.when(place == 1, F.lit(1 << subset).cast("bigint")).otherwise(F.lit(0).cast("bigint")))
        members = members.withColumn("_first", first)
    accounts = [f"_accounts{i}" for i in range(2 ** len(dims))]
    counts = members.groupBy(*dims).agg(*[F.sum(F.shiftright("_first", i).bitwiseAND(1)).alias(c) for i, c in enumerate(accounts)])
    added = ["n_rows", "_rev", "_exp", "anomaly_count", *accounts]
    cube = sums.unionByName(counts, allowMissingColumns=True).cube(*dims).agg(
        F.grouping_id().alias("_id"), *[F.sum(c).alias(c) for c in added])
    n_accounts = F.coalesce(F.array(*accounts)[F.col("_id").cast("int")], F.lit(0))
    # The first dimension has the highest bit, which is set where it is left out.
    named = [F.when(F.col("_id").bitwiseAND(1 << (len(dims) - 1 - i)) == 0, F.lit(d)) for i, d in enumerate(dims)]
    return cube.select(
        F.concat_ws(",", *named).alias("grouped_by"), *dims, F.col("n_rows").cast("bigint"), n_accounts.alias("n_accounts"),
        F.col("_rev").cast("double").alias("total_revenue"), F.col("_exp").cast("double").alias("total_expense"),
        (F.col("_rev") - F.col("_exp")).cast("double").alias("net_cash_flow"), F.col("anomaly_count").cast("bigint"))
