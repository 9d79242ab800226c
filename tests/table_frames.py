"""DuckDB views of a folder of tables, and comparison of result frames."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["txn_ledger", "txn_raw", "extract_lines"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _missing(v) -> bool:
    if v is None or v is pd.NaT:
        return True
    try:
        return bool(pd.isna(v)) if not isinstance(v, (list, tuple)) and not hasattr(v, "tolist") else False
    except (TypeError, ValueError):
        return False


def _norm(v):
    if _missing(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (int, float)):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, float) and v == 0:
        return 0.0
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def _rows(df: pd.DataFrame, key) -> list:
    df = df.astype(object)
    df = df.sort_values(key, kind="mergesort", na_position="first",
                        key=lambda s: s.map(lambda v: (0, "") if _missing(v) else (1, v))) \
        .reset_index(drop=True)
    return [[_norm(v) for v in row] for row in df.itertuples(index=False, name=None)]


def _same(x, y, rel, abs_tol) -> bool:
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, tuple) or isinstance(y, tuple):
        return (isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y)
                and all(_same(p, q, rel, abs_tol) for p, q in zip(x, y)))
    if isinstance(x, bool) or isinstance(y, bool):
        return bool(x) == bool(y)
    if isinstance(x, (int, float)) and isinstance(y, (int, float)):
        if isinstance(x, int) and isinstance(y, int):
            return x == y
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(x, "year") and hasattr(y, "year"):
        return pd.Timestamp(x) == pd.Timestamp(y)
    return x == y


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key=None, rel=1e-9, abs_tol=1e-9):
    """Same columns, same rows (sorted by ``key`` or all columns), floats within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(actual.columns)
    key = key or cols
    a, e = _rows(actual, key), _rows(expected, key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, x, y in zip(cols, ra, re_):
            assert _same(x, y, rel, abs_tol), (c, i, x, y, dict(zip(cols, ra)), dict(zip(cols, re_)))
