"""Laws that hold for any input: generated small tables with odd values."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.operators import cleaning, kpis
from ledgerlens.operators import features as feat
from ledgerlens.schema import STORED_SCHEMA

TYPES = st.sampled_from(["credit", "debit", "Credit", "debit ", "refund", None])
ROWS = st.lists(st.tuples(
    st.integers(0, 5), st.integers(0, 20), TYPES,
    st.integers(-5000, 500000).map(lambda c: c / 100.0), st.integers(0, 1)), min_size=1, max_size=60)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _ledger(spark, rows):
    base = dt.datetime(2023, 1, 1)
    data = [(f"T{i}", base + dt.timedelta(days=d, hours=i % 24), f"A{a}", t, amt, None, None, None, None, lab, i)
            for i, (a, d, t, amt, lab) in enumerate(rows)]
    return spark.createDataFrame(data, STORED_SCHEMA)


@SETTINGS
@given(ROWS)
def test_daily_kpis_add_up_to_totals_and_ignore_partitioning(spark, rows):
    df = _ledger(spark, rows)
    totals = kpis.cash_flow_totals(df).first()
    daily = kpis.daily_kpis(df.repartition(5)).collect()
    assert math.isclose(sum(r["total_revenue"] for r in daily), totals["total_revenue"], abs_tol=1e-6)
    assert math.isclose(sum(r["total_expense"] for r in daily), totals["total_expense"], abs_tol=1e-6)
    assert sorted(map(tuple, daily)) == sorted(map(tuple, kpis.daily_kpis(df).collect()))
    summary = kpis.account_summary(df).collect()
    assert sum(r["n_rows"] for r in summary) == len(rows)


@SETTINGS
@given(ROWS)
def test_rolling_zscore_is_bounded_and_velocity_adds_up(spark, rows):
    df = _ledger(spark, rows)
    z = feat.rolling_stats(df, 10, ["row_seq"], chunk_rows=3).collect()
    assert all(abs(r["rolling_zscore"]) <= 9 / math.sqrt(10) + 1e-9 for r in z)
    counts = feat.account_daily_counts(df).collect()
    per_account = {}
    for r in counts:
        per_account.setdefault(r["account_id"], {})[r["txn_date"]] = r["txn_per_day"]
    for acct, days in per_account.items():
        assert sum(days.values()) == sum(1 for r in counts if r["account_id"] == acct)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["T1", "T2", " T1", "NA", None, ""]),
                          st.sampled_from(["2022-01-01", "bad", " 2022-01-02 ", None]),
                          st.sampled_from(["A", "NA", None]),
                          st.sampled_from(["1", "x", "1e2", "NaN", None])), min_size=1, max_size=40))
def test_cleaning_twice_changes_nothing(spark, rows):
    data = [(i, "f", tid, d, a, "debit", amt, None, None, None, None, "0") for i, (tid, d, a, amt) in enumerate(rows)]
    cols = ["row_seq", "source_file", "transaction_id", "transaction_date", "account_id", "transaction_type",
            "amount", "merchant", "category", "region", "channel", "is_anomaly"]
    raw = spark.createDataFrame(data, ", ".join(f"{c} {'bigint' if c == 'row_seq' else 'string'}" for c in cols))
    once = cleaning.clean_transactions(raw)
    as_text = once.select("row_seq", *[once[c].cast("string").alias(c) for c in once.columns if c != "row_seq"])
    twice = cleaning.clean_transactions(as_text)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert len({r["transaction_id"] for r in once.collect()}) == once.count()
