"""CSV extracts: line numbering, parsing by header name, and export round trips."""

import csv
import datetime as dt
import io
import os
import random
import tempfile

import pytest

from pyspark.sql import functions as F

from ledgerlens.functions.parsing import MISSING_TOKENS
from ledgerlens.schema import REQUIRED_COLUMNS, STORED_SCHEMA, TRANSACTION_SCHEMA
from ledgerlens.sources import extracts
from ledgerlens.sources.tables import csv_sink, read_csv_export, read_table


def _brute_force_scan(rows):
    """Parse (file_name, line_no, line) rows with Python's csv module."""
    by_file = {}
    for f, n, line in rows:
        by_file.setdefault(f, {})[n] = line
    out = []
    for f, lines in by_file.items():
        header = [h.strip().lower() for h in lines[1].split(",")]
        for n, line in lines.items():
            if n == 1 or line == "":
                continue
            fields = next(csv.reader(io.StringIO(line)))
            rec = dict(zip(header, fields))
            vals = []
            for c in REQUIRED_COLUMNS:
                v = rec.get(c)
                vals.append(None if v is None or v == "" or v in MISSING_TOKENS else v)
            out.append((f, n, *vals))
    return sorted(out, key=lambda r: (r[0], r[1]))


def test_scan_matches_python_csv_reader(spark, root):
    for scale in ["sf0.01", "odd"]:
        lines = read_table(spark, os.path.join(root, scale), "extract_lines")
        got = sorted((tuple(r) for r in extracts.scan_extract_lines(extracts.distinct_lines(lines)).collect()),
                     key=lambda r: (r[0], r[1]))
        expected = _brute_force_scan([tuple(r) for r in lines.distinct().collect()])
        assert got == expected


def test_read_lines_numbers_every_line_across_blocks(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    texts = {"a.csv": [f"line {i}, {'x' * (i % 50)}" for i in range(1, 3001)], "b.csv": ["h", "", "x"]}
    for name, lines in texts.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        got = extracts.read_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for name, lines in texts.items():
        mine = sorted((r["line_no"], r["line"]) for r in got if r["file_name"].endswith(name))
        assert mine == [(i + 1, t) for i, t in enumerate(lines)]


@pytest.mark.parametrize("single_file", [True, False])
def test_csv_export_reads_back_without_loss(spark, single_file):
    # Made-up rows with commas, quotes, spaces, Unicode and microsecond timestamps.
    rows = [
        ("T2", dt.datetime(2022, 1, 3, 4, 5, 6, 123456), "A", "debit ", 12.5, 'Café "Le, Bon"', " groceries",
         None, "web", 1, 2),
        ("T1", dt.datetime(2022, 1, 1), "A", None, -3.0, "M, Inc", "c", " North", None, 0, 1),
        ("T3", dt.datetime(2024, 6, 30, 23, 59, 59), "B", "credit", 12345678.91, "x" * 310, None, "r", "c", 0, 3),
        ("T4", None, "B", "", 1e-7, 'two\nlines, "and"\r\nmore', "NA", "null", "\\", None, 5),
        ("T5", None, "B", " ", 1e300, '"', "\n", "", "a\rb", 1, 4),
    ]
    df = spark.createDataFrame(rows, STORED_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")  # so that few rows still make several part files
    try:
        csv_sink(df, path, "row_seq", single_file=single_file)
    finally:
        spark.conf.set(name, before)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert (len(files) == 1) == single_file
    back = read_csv_export(spark, path, TRANSACTION_SCHEMA).orderBy("line_no").collect()
    expected = sorted(rows, key=lambda r: r[-1])
    assert [r["line_no"] for r in back] == [2, 3, 4, 5, 6]
    assert [tuple(r)[1:] for r in back] == [r[:-1] for r in expected]


@pytest.mark.parametrize("chunk_lines", [1_000_000, 3])
def test_records_that_span_lines_match_python_csv_reader(spark, chunk_lines):
    rng = random.Random(chunk_lines)
    folder, want = tempfile.mkdtemp(prefix="records-"), []
    for name in ("a.csv", "b.csv", "plain.csv"):
        text = io.StringIO(newline="")
        writer = csv.writer(text, lineterminator="\r\n" if name == "b.csv" else "\n")
        writer.writerow(["id", "note"])
        for i in range(60):
            note = "".join(rng.choices(["a", ",", " "] if name == "plain.csv" else ["a", ",", '"', "\n", "\n\n", "\r\n"], k=rng.randint(1, 9)))
            writer.writerow([f"{name}{i}", note])
            want.append((f"{name}{i}", note))
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text.getvalue())
    records = extracts.whole_records(extracts.read_lines(spark, folder), chunk_lines)
    got = extracts.scan_extract_lines(records, ["id", "note"]).select("id", "note").collect()
    assert sorted(map(tuple, got)) == sorted(want)
