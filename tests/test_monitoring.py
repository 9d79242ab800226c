"""Monitoring rules on small made-up ledgers."""

import datetime as dt

import pytest

from ledgerlens.functions.parsing import coerce_timestamp_layouts
from ledgerlens.operators import monitoring


def test_a_date_is_never_turned_round_to_fit(spark):
    texts = {" 03/04/2023 ": ("MM/DD/YYYY", dt.datetime(2023, 3, 4)), "13/01/2023": (None, None), "2023-02-30": (None, None), "3.4.2023": (None, None),
             "03.04.2023T10:00:01.5": ("DD.MM.YYYY", dt.datetime(2023, 4, 3, 10, 0, 1, 500000)), "N/A": (None, None), None: (None, None)}
    layout, parsed = coerce_timestamp_layouts("text", ["YYYY-MM-DD", "MM/DD/YYYY", "DD.MM.YYYY"])
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", layout.alias("layout"), parsed.alias("parsed")).collect()
    assert {r.text: (r.layout, r.parsed) for r in found} == texts


LEDGER = "account_id string, merchant string, region string, transaction_date timestamp_ntz, transaction_type string, amount double, is_anomaly int"


def ledger(spark, rows):
    return spark.createDataFrame([(a, m, "north", dt.datetime(2023, 1, 1) + dt.timedelta(day), "credit", v, bad) for a, m, day, v, bad in rows], LEDGER)


def test_a_change_after_ten_equal_days_is_unusual(spark):
    rows = [("a", "m", day, 0.1, 0) for day in range(10)] + [("a", "m", 12, 0.1, 0), ("a", "m", 13, 0.2, 0)]
    found = monitoring.kpi_anomalies(ledger(spark, rows)).where("kpi = 'total_revenue'").orderBy("date").collect()
    assert [r.is_unusual for r in found] == [False] * 11 + [True]
    assert found[9].expected is None and found[11].deviation == 0 and found[11].zscore is None


def test_fraud_counts_from_the_next_day_to_the_thirtieth(spark):
    visits = [("same day", "m", 31, 1.0, 0), ("next", "m", 30, 1.0, 0), ("thirty", "m", 1, 1.0, 0), ("too early", "m", 0, 1.0, 0)]
    fraud = [(account, None, 31, 1.0, 1) for account, *_ in visits]
    row, = monitoring.merchants_before_fraud(ledger(spark, visits + fraud)).collect()
    assert (row.n_accounts, row.n_hit, row.hit_share, row.lift) == (4, 2, 0.5, 1.0)


@pytest.mark.parametrize("shift,distance", [(0, 0.0), (2, 0.5), (100, 1.0)])
def test_amount_drift_is_the_largest_gap_between_the_shares(spark, shift, distance):
    base = spark.createDataFrame([(float(i),) for i in range(4)], "amount double")
    new = spark.createDataFrame([("2023-01", float(i + shift)) for i in range(4)] * 3, "month string, amount double")
    row, = monitoring.amount_drift(new, base).collect()
    assert (row.n_new, row.distance) == (12, distance)
