"""Rolling statistics and whole-history features on small hand-made accounts."""

import math
import os
import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import features as feat
from ledgerlens.operators.ordering import ordered_chunks
from ledgerlens.sources.tables import read_table


def _frame(spark, accounts):
    rows, seq = [], 0
    for acct, amounts in accounts.items():
        for a in amounts:
            rows.append((acct, seq, float(a)))
            seq += 1
    return spark.createDataFrame(rows, "account_id string, row_seq bigint, amount double")


def _z(spark, amounts, **kw):
    df = feat.rolling_stats(_frame(spark, {"A": amounts}), 10, ["row_seq"], **kw)
    return [round(r["rolling_zscore"], 6) for r in df.orderBy("row_seq").collect()]


def test_rolling_zscore_cases(spark):
    assert _z(spark, [10, 20, 30]) == [0.0, 0.707107, 1.0]
    assert _z(spark, [5, 5, 5]) == [0.0, 0.0, 0.0]
    assert _z(spark, [1] * 9 + [100])[-1] == 2.84605
    assert _z(spark, [100] + [1] * 10)[-1] == 0.0


def test_first_row_has_null_std_and_own_mean(spark):
    df = feat.rolling_stats(_frame(spark, {"A": [3.0, 4.0]}), 10, ["row_seq"]).orderBy("row_seq").collect()
    assert df[0]["rolling_std"] is None and df[0]["rolling_mean"] == 3.0


@pytest.mark.parametrize("order_by", [["row_seq"], ["ts", "row_seq"]])
def test_chunked_large_accounts_match_whole_account_windows(spark, order_by):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        acct = "HOT" if i % 3 else f"A{rng.randint(0, 40)}"
        rows.append((acct, rng.randint(0, 10 ** 9) * 10 + i % 10, rng.choice([1.0, 2.0, rng.uniform(-5, 500)]),
                     rng.randint(0, 50)))
    df = spark.createDataFrame(rows, "account_id string, row_seq bigint, amount double, day int")
    df = df.withColumn("ts", F.timestamp_seconds(F.col("day") * 3600).cast("timestamp_ntz")).drop("day")
    whole = feat.rolling_stats(df, 10, order_by, chunk_rows=10 ** 9)
    chunked = feat.rolling_stats(df, 10, order_by, chunk_rows=25)
    cols = ["account_id", "row_seq", "rolling_mean", "rolling_std", "rolling_zscore"]
    a = sorted(tuple(r) for r in whole.select(*cols).collect())
    b = sorted(tuple(r) for r in chunked.select(*cols).collect())
    assert len(a) == len(b) == 3000
    for x, y in zip(a, b):
        assert x[:2] == y[:2]
        for p, q in zip(x[2:], y[2:]):
            assert (p is None and q is None) or math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-9)
    bound = 9 / math.sqrt(10) + 1e-9
    assert all(abs(r[4]) <= bound for r in b)


def test_whole_history_counts_ignore_null_groups(spark):
    df = spark.createDataFrame(
        [("T1", "A", "m", "c"), ("T2", "A", "m", None), ("T3", "A", None, "c"), ("T4", "B", "m", "c")],
        "transaction_id string, account_id string, merchant string, category string")
    m = {r["transaction_id"]: r["merchant_freq"] for r in feat.merchant_freq(df).collect()}
    c = {r["transaction_id"]: r["category_freq"] for r in feat.category_freq(df).collect()}
    assert m == {"T1": 2, "T2": 2, "T3": None, "T4": 1}
    assert c == {"T1": 2, "T2": None, "T3": 2, "T4": 1}


def test_amount_ratio_uses_whole_history(spark):
    df = spark.createDataFrame([("T1", "A", 10.0), ("T2", "A", 30.0)], "transaction_id string, account_id string, amount double")
    r = {x["transaction_id"]: x for x in feat.account_mean_amount(df).collect()}
    assert r["T1"]["mean_account_amount"] == 20.0
    assert math.isclose(r["T1"]["amount_ratio"], 10.0 / (20.0 + 1e-6))


def _plan(df) -> str:
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_features_shuffle_whole_rows_once_and_prune_the_scan(spark, root):
    import os
    from ledgerlens.plans import ledger_reports
    plan = _plan(ledger_reports.anomaly_features(spark, os.path.join(root, "sf0.01")))
    whole_rows = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning(account_id")]
    assert whole_rows, plan
    assert "Window [" not in plan or "partitionBy()" not in plan.replace(" ", "")
    scan = _plan(ledger_reports.cash_flow_totals(spark, os.path.join(root, "sf0.01")))
    read_schema = [line for line in scan.splitlines() if "ReadSchema" in line]
    assert read_schema and all("merchant" not in line for line in read_schema)


def test_null_order_values_are_kept_when_accounts_are_chunked(spark):
    rows = [("HOT", None if i % 50 == 0 else i, float(i % 7)) for i in range(400)]
    df = spark.createDataFrame(rows, "account_id string, row_seq bigint, amount double")
    whole = feat.rolling_stats(df, 10, ["row_seq"], chunk_rows=10 ** 9).count()
    chunked = feat.rolling_stats(df, 10, ["row_seq"], chunk_rows=30).count()
    assert whole == chunked == 400


def test_windows_of_large_accounts_are_keyed_by_chunk(spark, root):
    df = read_table(spark, os.path.join(root, "sf0.001"), "txn_ledger")
    plan = feat.rolling_stats(df, chunk_rows=100)._jdf.queryExecution().executedPlan().toString()
    assert any("Exchange hashpartitioning(account_id" in line and "_chunk" in line for line in plan.splitlines())


def test_account_with_all_rows_on_one_date_gets_even_chunks(spark):
    rows = [("HOT", 0 if i == 0 else 20_000, i, 1.0) for i in range(3000)] + [("B", i, i, 1.0) for i in range(700)]
    df = spark.createDataFrame(rows, "account_id string, day int, row_seq bigint, amount double").repartition(5)
    chunked = ordered_chunks(df, "account_id", ["day", "row_seq"], 100, len(rows)).collect()
    assert len(chunked) == len(rows)
    sizes = {}
    for r in chunked:
        sizes[r["_chunk"]] = sizes.get(r["_chunk"], 0) + 1
    assert max(sizes.values()) <= 100 and len(sizes) <= 60
    in_order = sorted(chunked, key=lambda r: (r["account_id"], r["day"], r["row_seq"]))
    assert [r["_chunk"] for r in in_order] == sorted(r["_chunk"] for r in chunked)


def test_rows_move_once_to_get_their_features(spark):
    rows = [(f"t{i}", 0, f"a{i % 3}", datetime(2024, 1, 1 + i), float(i), "m", "c", i) for i in range(9)]
    df = spark.createDataFrame(rows, "transaction_id string, is_anomaly int, account_id string, transaction_date timestamp_ntz, "
                                     "amount double, merchant string, category string, row_seq bigint")
    plan = feat.anomaly_features(df)._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan
    executed = feat.anomaly_features(df)._jdf.queryExecution().executedPlan().toString()
    assert executed.count("Exchange hashpartitioning") == 1


def test_feature_tasks_grow_with_the_rows(spark):
    rows = [(f"t{i}", 0, f"a{i % 20}", datetime(2024, 1, 1), float(i), "m", "c", i) for i in range(100)]
    df = spark.createDataFrame(rows, "transaction_id string, is_anomaly int, account_id string, transaction_date timestamp_ntz, "
                                     "amount double, merchant string, category string, row_seq bigint")
    for chunk_rows, tasks in ((5, 20), (10, 10)):
        found = feat.anomaly_features(df, chunk_rows=chunk_rows)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert re.findall(r"Exchange hashpartitioning\(account_id#\d+, (\d+)\)", plan) == [str(tasks)]
        assert found.count() == 100


def test_large_accounts_are_counted_from_their_stored_chunks(spark, tmp_path):
    rows = [(f"T{i}", 0, "big" if i % 2 else f"A{i}", datetime(2024, 1, 1 + i % 9), float(i), f"M{i % 3}", "C", i, 0) for i in range(120)]
    path = str(tmp_path / "ledger.parquet")
    spark.createDataFrame(rows, "transaction_id string, is_anomaly int, account_id string, transaction_date timestamp_ntz, amount double, "
                                "merchant string, category string, row_seq bigint, never_used int").write.parquet(path)
    found = feat.anomaly_features(spark.read.parquet(path), chunk_rows=20)
    # The whole input is read once, for the small accounts; only its scan knows the unused column.
    scans = [x for x in found._jdf.queryExecution().analyzed().toString().splitlines() if "Relation [" in x and "never_used" in x]
    assert len(scans) == 1
    big = [r for r in found.collect() if int(r.transaction_id[1:]) % 2]
    assert len(big) == 60 and {r.txn_count for r in big} == {60} and {r.merchant_freq for r in big} == {20}
