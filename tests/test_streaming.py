"""Streaming jobs: results equal the batch rules, also across a stop and restart."""

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from ledgerlens.operators import kpis
from ledgerlens.sources.tables import read_table
from ledgerlens.streaming import daily_kpis


def _land(df, landing, lo, hi):
    df.where((F.col("row_seq") >= lo) & (F.col("row_seq") < hi)).orderBy("row_seq").repartitionByRange(4, "row_seq").write.mode("append").parquet(landing)


def _run_in_two_phases(spark, src, run):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, table, ckpt = (os.path.join(base, p) for p in ("landing", "table", "checkpoint"))
    n = src.agg(F.max("row_seq")).first()[0] + 1
    cuts = [0, n // 5, 2 * n // 5, n // 2, 4 * n // 5, n]
    for lo, hi in zip(cuts[:3], cuts[1:4]):
        _land(src, landing, lo, hi)
    run(spark, landing, src.schema, table, ckpt)
    for lo, hi in zip(cuts[3:5], cuts[4:6]):
        _land(src, landing, lo, hi)
    run(spark, landing, src.schema, table, ckpt)
    run(spark, landing, src.schema, table, ckpt)
    return table


def test_streaming_daily_kpis_equal_batch(spark, root):
    src = read_table(spark, os.path.join(root, "sf0.001"), "txn_ledger")
    table = _run_in_two_phases(spark, src, daily_kpis.run_daily_kpi_stream)
    got = sorted(tuple(r) for r in daily_kpis.read_daily_table(spark, table).collect())
    want = sorted(tuple(r) for r in kpis.daily_kpis(src).collect())
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[0] == b[0] and a[4] == b[4]
        assert all(abs(x - y) <= 1e-9 * max(1.0, abs(y)) for x, y in zip(a[1:4], b[1:4]))


def test_files_that_wait_are_one_micro_batch(spark, tmp_path):
    for day in range(1, 5):
        spark.sql(f"select timestamp_ntz'2024-01-0{day} 10:00:00' transaction_date, 'credit' transaction_type, 1.0d amount, 0 is_anomaly") \
            .coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    schema = spark.read.parquet(f"{tmp_path}/in").schema
    daily_kpis.run_daily_kpi_stream(spark, f"{tmp_path}/in", schema, f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    assert daily_kpis.read_daily_table(spark, f"{tmp_path}/table").count() == 4
    assert [p.name for p in (tmp_path / "checkpoint" / "offsets").iterdir() if p.name.isdigit()] == ["0"]
