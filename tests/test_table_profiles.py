"""Profiles of all tables that a folder holds, against exact counts."""

import os

import duckdb

from ledgerlens.plans import tables
from ledgerlens.sources.tables import find_tables


def test_every_table_and_column_is_profiled(spark, root):
    folder = os.path.join(root, "odd")
    rows = tables.profile_catalog(spark, folder).collect()
    names = sorted(f.removesuffix(".parquet") for f in os.listdir(folder))
    assert find_tables(spark, folder) == names == sorted({r["table_name"] for r in rows})
    for name in names:
        own = sorted((r for r in rows if r["table_name"] == name), key=lambda r: r["position"])
        source = f"read_parquet('{folder}/{name}.parquet')"
        assert [r["column_name"] for r in own] == [d[0] for d in duckdb.execute(f"SELECT * FROM {source} LIMIT 0").description]
        for r in own:
            column = f'"{r["column_name"]}"'
            exact = duckdb.execute(f"SELECT COUNT(*), COUNT(*) - COUNT({column}), COUNT(DISTINCT {column}) FROM {source}").fetchone()
            assert (r["n_rows"], r["n_null"]) == exact[:2], r
            assert abs(r["n_distinct"] - exact[2]) <= 0.1 * exact[2], r


def test_a_new_table_appears_by_itself(spark, tmp_path):
    spark.createDataFrame([(1, None), (1, None)], "a int, `b.c` string").repartition(2).write.parquet(str(tmp_path / "added.parquet"))
    got = [tuple(r) for r in tables.profile_catalog(spark, str(tmp_path)).collect()]
    assert got == [("added", 1, "a", "int", 2, 0, 1), ("added", 2, "b.c", "string", 2, 2, 0)]
