"""Cleaning and loading rules on small hand-made extracts."""

import datetime as dt
import itertools
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import coerce_amount, coerce_label, coerce_timestamp
from ledgerlens.operators import cleaning, kpis
from ledgerlens.plans import etl
from ledgerlens.schema import STORED_SCHEMA
from ledgerlens.sources import tables
from ledgerlens.sources.tables import LoadRejected, overwrite_table, table_scan

# A made-up dirty extract: repeated ids, junk values, missing keys and odd headers.
DIRTY_CSV = """ Transaction_ID ,TRANSACTION_DATE,account_id,transaction_type, Amount,merchant,category,region,channel,is_anomaly
T1,2022-01-03,A1,credit,100.50,m1,c1,r1,web,0
T1,2022-01-04,A1,debit,999,m1,c1,r1,web,0
T2,2022-01-03,A1,debit,abc,m1,c1,r1,web,0
T2,2022-01-04,A1,debit,40,m1,c1,r1,web,1.9
T3,not-a-date,A1,debit,5,m1,c1,r1,web,0
,2022-01-04,A1,debit,5,m1,c1,r1,web,0
T4,2022-01-04,NA,debit,5,m1,c1,r1,web,0
T5,2022-01-05,A2,,7,,c1,r1,web,yes
T6,2022-01-04,A2,Credit,-5,m2,c2,r2,pos,
"""

NO_CHANNEL_CSV = """transaction_id,transaction_date,account_id,transaction_type,amount,merchant,category,region,is_anomaly
T9,2022-01-03,A9,credit,1,m,c,r,0
"""


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


@pytest.fixture()
def dirty_load(spark):
    folder = tempfile.mkdtemp(prefix="extracts-")
    _write(folder, "extract_1.csv", DIRTY_CSV)
    table = os.path.join(tempfile.mkdtemp(prefix="table-"), "transactions")
    return etl.run_etl(spark, folder, table)


def test_dirty_csv_keeps_first_valid_copies(dirty_load):
    rows = {r["transaction_id"]: r for r in dirty_load.table.collect()}
    assert sorted(rows) == ["T1", "T2", "T5", "T6"]
    assert [(k, rows[k]["amount"], rows[k]["is_anomaly"]) for k in sorted(rows)] == [
        ("T1", 100.5, 0), ("T2", 40.0, 1), ("T5", 7.0, 0), ("T6", -5.0, 0)]
    assert rows["T5"]["transaction_type"] is None and rows["T5"]["merchant"] is None
    assert dirty_load.n_extracted == 9 and dirty_load.n_loaded == 4


def test_dirty_csv_kpis(dirty_load):
    t = kpis.cash_flow_totals(dirty_load.table).first()
    assert (t["total_revenue"], t["total_expense"], t["net_cash_flow"]) == (100.5, 40.0, 60.5)
    daily = {str(r["date"]): r for r in kpis.daily_kpis(dirty_load.table).collect()}
    assert [(d, r["total_revenue"], r["total_expense"], r["avg_transaction_value"], r["anomaly_count"])
            for d, r in sorted(daily.items())] == [
        ("2022-01-03", 100.5, 0.0, 100.5, 0), ("2022-01-04", 0.0, 40.0, 17.5, 1), ("2022-01-05", 0.0, 0.0, 7.0, 0)]
    net = {str(r["date"]): r["net_cash_flow"] for r in kpis.daily_net_cash_flow(dirty_load.table).collect()}
    assert net == {"2022-01-03": 100.5, "2022-01-04": -40.0}


def test_file_without_required_column_loads_nothing(spark):
    folder = tempfile.mkdtemp(prefix="extracts-")
    _write(folder, "a.csv", DIRTY_CSV)
    _write(folder, "b.csv", NO_CHANNEL_CSV)
    table = os.path.join(tempfile.mkdtemp(prefix="table-"), "transactions")
    result = etl.run_etl(spark, folder, table)
    assert [m for m in result.rejected_files.values()] == [["channel"]]
    first = sorted(map(tuple, result.table.collect()))
    assert "T9" not in {r[0] for r in first}
    again = etl.run_etl(spark, folder, table)
    assert sorted(map(tuple, again.table.collect())) == first


def test_require_columns_names_missing(spark):
    df = spark.createDataFrame([("1",)], "transaction_id string")
    with pytest.raises(cleaning.MissingColumnsError) as err:
        cleaning.require_columns(df)
    assert "channel" in err.value.missing and "transaction_id" not in err.value.missing


def test_normalize_columns_is_idempotent(spark):
    df = spark.createDataFrame([(1, 2)], "` Amount ` int, `TYPE` int")
    once = cleaning.normalize_columns(df)
    assert once.columns == ["amount", "type"]
    assert cleaning.normalize_columns(once).columns == once.columns


def test_coercion_rules(spark):
    amounts = ["1234.50", "12", "-5", " 45.10 ", "+7.25", ".5", "1e3", "abc", "12d", "NaN", "inf", "1,234.50",
               "$25.00", "0x1A", "", None, "NA", "12.", "1e999"]
    df = spark.createDataFrame([(a,) for a in amounts], "a string")
    got = [r[0] for r in df.select(coerce_amount("a")).collect()]
    assert got == [1234.5, 12.0, -5.0, 45.1, 7.25, 0.5, 1000.0] + [None] * 12

    labels = ["0", "1", "1.0", "1.9", "-0.5", "2", "yes", "true", None, "NA", " 1 "]
    df = spark.createDataFrame([(a,) for a in labels], "a string")
    assert [r[0] for r in df.select(coerce_label("a")).collect()] == [0, 1, 1, 1, 0, 2, 0, 0, 0, 0, 1]

    dates = ["2022-01-03", "2022-01-03 10:11:12", "2022-01-03T10:11:12", " 2022-01-03 ", "2022-01-03 10:11:12.123456",
             "2023-02-30", "01/03/2022", "03.01.2022", "not-a-date", "NaN", "", "2022-01-03 25:00:00"]
    df = spark.createDataFrame([(a,) for a in dates], "a string")
    got = [None if r[0] is None else r[0].isoformat(" ") for r in df.select(coerce_timestamp("a")).collect()]
    assert got == ["2022-01-03 00:00:00", "2022-01-03 10:11:12", "2022-01-03 10:11:12", "2022-01-03 00:00:00",
                   "2022-01-03 10:11:12.123456"] + [None] * 7


def _raw(spark, rows):
    cols = ["row_seq", "source_file", "transaction_id", "transaction_date", "account_id", "transaction_type",
            "amount", "merchant", "category", "region", "channel", "is_anomaly"]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'row_seq' else 'string'}" for c in cols))


def test_invalid_first_copy_does_not_hide_valid_one_and_partitioning_does_not_matter(spark):
    rows = [(i, "f1", f"T{i % 7}", "2022-01-01" if i % 3 else "bad", "A", "credit", str(i), None, None, None, None,
             "0") for i in range(200)]
    raw = _raw(spark, rows)
    a = sorted(map(tuple, cleaning.clean_transactions(raw).collect()))
    b = sorted(map(tuple, cleaning.clean_transactions(raw.repartition(13)).collect()))
    assert a == b
    firsts = {r["transaction_id"]: r["row_seq"] for r in cleaning.clean_transactions(raw).collect()}
    # T0's first copy (row 0) has a bad date; the first valid copy is row 7.
    assert firsts["T0"] == 7 and firsts["T1"] == 1


def test_rejected_rows_and_loaded_rows_add_up(spark):
    rows = [(i, f"f{i % 3}", None if i % 11 == 0 else f"T{i % 17}", "2022-01-01", "A" if i % 5 else "NA", "debit",
             "x" if i % 13 == 0 else "1.5", "m", "c", "r", "ch", "1") for i in range(300)]
    raw = _raw(spark, rows)
    clean = cleaning.clean_transactions(raw).count()
    rejected = cleaning.rejected_rows(raw)
    assert rejected.count() + clean == 300
    dup_ids = {r["transaction_id"] for r in rejected.where("reason = 'duplicate'").collect()}
    kept = {r["transaction_id"] for r in cleaning.clean_transactions(raw).collect()}
    assert dup_ids <= kept
    counts = cleaning.load_counts(raw).collect()
    assert sum(r["n_rows"] for r in counts) == 300
    assert sum(r["n_loaded"] for r in counts) == clean
    assert all(r["n_rows"] == r["n_invalid"] + r["n_duplicate"] + r["n_loaded"] for r in counts)


def test_overwrite_refuses_bad_input_and_keeps_old_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="table-"), "transactions")
    good = spark.createDataFrame([("T1", None, "A", "credit", 1.0, None, None, None, None, 0, 1)], STORED_SCHEMA)
    overwrite_table(good, path)
    dup = good.unionByName(good)
    with pytest.raises(LoadRejected):
        overwrite_table(dup, path)
    with pytest.raises(LoadRejected):
        overwrite_table(good.withColumn("extra", F.lit(1)), path)
    with pytest.raises(cleaning.MissingColumnsError):
        overwrite_table(good.drop("channel"), path)
    assert [r["transaction_id"] for r in table_scan(spark, path).collect()] == ["T1"]
    again = overwrite_table(good, path)
    assert again.count() == 1


def test_strict_load_of_invalid_file_fails_naming_columns(spark):
    folder = tempfile.mkdtemp(prefix="extracts-")
    _write(folder, "b.csv", NO_CHANNEL_CSV)
    table = os.path.join(tempfile.mkdtemp(prefix="table-"), "transactions")
    with pytest.raises(cleaning.MissingColumnsError) as err:
        etl.run_etl(spark, folder, table, strict=True)
    assert err.value.missing == ["channel"] and "b.csv" in str(err.value)
    assert not os.path.exists(table)


def test_type_filter_and_row_count(spark):
    df = spark.createDataFrame([("credit",), ("Credit",), ("debit ",), (None,), ("credit",)], "transaction_type string")
    assert kpis.filter_by_type(df, "credit").count() == 2
    assert kpis.row_count(df).first()["n_rows"] == 5


def test_load_that_fails_midway_keeps_old_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="table-"), "transactions")
    old = spark.createDataFrame([("T1", None, "A", "credit", 1.0, None, None, None, None, 0, 1)], STORED_SCHEMA)
    overwrite_table(old, path)
    failing = old.withColumn("merchant", F.when(F.col("row_seq") == 1, F.raise_error(F.lit("unreadable input"))).cast("string"))
    with pytest.raises(Exception, match="unreadable input"):
        overwrite_table(failing, path)
    assert table_scan(spark, path).count() == 1
    grown = overwrite_table(table_scan(spark, path).unionByName(old.withColumn("transaction_id", F.lit("T2"))), path)
    assert grown.count() == 2


def test_totals_of_huge_amounts_and_fractions_of_a_cent(spark):
    day = dt.datetime(2022, 1, 1)
    rows = [(day, "credit", 1e16, 0), (day, "credit", 0.001, 0), (day, "debit", 0.004, 0)]
    df = spark.createDataFrame(rows, "transaction_date timestamp_ntz, transaction_type string, amount double, is_anomaly int")
    small = kpis.cash_flow_totals(df.where("amount < 1")).first()
    assert (small["total_revenue"], small["total_expense"], small["net_cash_flow"]) == (0.001, 0.004, -0.003)
    assert kpis.cash_flow_totals(df).first()["total_revenue"] == 1e16
    assert kpis.kpi_report(df).first()["total_revenue"] == 1e16


def test_one_enormous_amount_does_not_fail_the_totals(spark):
    rows = [(dt.datetime(2022, 1, 1), "credit", 1e22, 0), (dt.datetime(2022, 1, 1), "credit", 1e25, 0)]
    df = spark.createDataFrame(rows, "transaction_date timestamp_ntz, transaction_type string, amount double, is_anomaly int")
    assert kpis.cash_flow_totals(df).first()["total_revenue"] == 1.001e25
    assert kpis.daily_kpis(df).first()["avg_transaction_value"] == 5.005e24


def test_replacement_cut_off_before_the_switch_keeps_old_rows(spark, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="table-"), "transactions")
    assert table_scan(spark, path).count() == 0
    old = spark.createDataFrame([("T1", None, "A", "credit", 1.0, None, None, None, None, 0, 1)], STORED_SCHEMA)
    overwrite_table(old, path)
    monkeypatch.setattr(tables, "refuse_repeated_keys", lambda *_: (_ for _ in ()).throw(RuntimeError("cut off")))
    with pytest.raises(RuntimeError):
        overwrite_table(old.withColumn("transaction_id", F.lit("T2")), path)
    assert [r["transaction_id"] for r in table_scan(spark, path).collect()] == ["T1"]


@pytest.mark.parametrize("chunk_rows", [200_000, 4])
def test_versions_are_runs_of_equal_rows(spark, chunk_rows):
    said = {"HOT": "aabbbaacccccccccabbbbbbb", "T2": "a", "T3": "ab", "T4": "aaa"}
    rows = [(i * 10 + n, key, dt.datetime(2022, 1, 1), "A", None, 1.0, letter, None, None, None, 0)
            for n, (key, letters) in enumerate(said.items()) for i, letter in enumerate(letters)]
    df = spark.createDataFrame(rows, "row_seq bigint, transaction_id string, transaction_date timestamp_ntz, account_id string, "
                                     "transaction_type string, amount double, merchant string, category string, region string, channel string, is_anomaly int")
    got = {(r["transaction_id"], r["version"]): (r["merchant"], r["n_copies"], r["is_current"])
           for r in cleaning.transaction_versions(df.repartition(3), chunk_rows=chunk_rows).collect()}
    want = {}
    for key, letters in said.items():
        runs = [(letter, len(list(run))) for letter, run in itertools.groupby(letters)]
        want |= {(key, i): (letter, n, i == len(runs)) for i, (letter, n) in enumerate(runs, 1)}
    assert got == want
