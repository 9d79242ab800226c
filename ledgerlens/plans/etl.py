"""The load: raw extract rows or CSV files → validate → coerce → drop invalid → first copies → table.

Two inputs are supported. ``txn_raw`` holds extract rows already split into
text fields, in load order ``row_seq``. A folder of CSV extract files is read
as lines (``sources.extracts.read_lines``), parsed by header name, and ordered
by ``(file_name, line_no)``. Both go through the same cleaning rules and end in
one validated overwrite of the stored table, so a rerun gives the same table.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.parsing import coerce_amount, coerce_label, coerce_timestamp, coerce_timestamp_layouts
from ledgerlens.operators import cleaning
from ledgerlens.schema import REQUIRED_COLUMNS, STORED_SCHEMA, TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from ledgerlens.sources import extracts
from ledgerlens.sources.tables import overwrite_table, read_table, replace_table, validate_for_table
from ledgerlens.session import run_folder

log = logging.getLogger(__name__)

RAW = "txn_raw"
LINES = "extract_lines"

# Date styles seen in extracts besides the ISO dates that the load itself accepts.
DATE_LAYOUTS = ("YYYY-MM-DD", "MM/DD/YYYY", "DD.MM.YYYY")

# The table loaded from CSV files keeps each row's file and line as its load order.
FILE_LOAD_SCHEMA = T.StructType(TRANSACTION_SCHEMA.fields + [
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())])


def raw_rows(spark: SparkSession, tables: str, columns=None) -> DataFrame:
    return read_table(spark, tables, RAW, columns)


# ---- single cleaning rules over txn_raw ---------------------------------------

def coerce_timestamp_report(spark: SparkSession, tables: str) -> DataFrame:
    df = raw_rows(spark, tables, ["row_seq", "transaction_date"])
    return df.select("row_seq", "transaction_date", coerce_timestamp("transaction_date").alias("parsed"))


def timestamp_layouts_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw date with the layout it is written in, to see what the load would gain by accepting more of them."""
    df = raw_rows(spark, tables, ["row_seq", "transaction_date"])
    layout, parsed = coerce_timestamp_layouts("transaction_date", DATE_LAYOUTS)
    return df.select("row_seq", "transaction_date", layout.alias("layout"), parsed.alias("parsed"))


def coerce_amount_report(spark: SparkSession, tables: str) -> DataFrame:
    df = raw_rows(spark, tables, ["row_seq", "amount"])
    return df.select("row_seq", "amount", coerce_amount("amount").alias("parsed"))


def coerce_label_report(spark: SparkSession, tables: str) -> DataFrame:
    df = raw_rows(spark, tables, ["row_seq", "is_anomaly"])
    return df.select("row_seq", "is_anomaly", coerce_label("is_anomaly").alias("parsed"))


def valid_raw_rows(spark: SparkSession, tables: str) -> DataFrame:
    df = raw_rows(spark, tables, ["row_seq", "transaction_id", "account_id", "transaction_date", "amount"])
    return df.where(cleaning.raw_is_valid()).select(
        "row_seq", "transaction_id", "account_id",
        coerce_timestamp("transaction_date").alias("transaction_date"),
        coerce_amount("amount").alias("amount"))


def repeated_ids(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.check_primary_key(raw_rows(spark, tables, ["transaction_id"]))


def first_valid_copies(spark: SparkSession, tables: str) -> DataFrame:
    valid = valid_raw_rows(spark, tables)
    return cleaning.first_copies(valid.select("transaction_id", "row_seq"), "transaction_id", ["row_seq"]).select(
        "transaction_id", "row_seq", F.col("n_copies").cast("bigint"))


def clean_raw(spark: SparkSession, tables: str) -> DataFrame:
    """Typed, valid, unique transactions from txn_raw; the lowest row_seq of each id wins."""
    raw = raw_rows(spark, tables, ["row_seq"] + TRANSACTION_COLUMNS)
    cleaned = cleaning.clean_transactions(raw, order_by=["row_seq"])
    return cleaned.select("row_seq", *[F.col(f.name).cast(f.dataType) for f in TRANSACTION_SCHEMA.fields])


def transaction_versions(spark: SparkSession, tables: str) -> DataFrame:
    """The full history of re-sent transactions, with the corrections that the load's first-copy rule discards."""
    typed = cleaning.coerce_transactions(raw_rows(spark, tables, ["row_seq"] + TRANSACTION_COLUMNS))
    return cleaning.transaction_versions(cleaning.drop_invalid_rows(typed))


def rejected_raw_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw row the load does not keep, with its first rejection reason, stored as a quarantine table."""
    raw = raw_rows(spark, tables, ["row_seq", "source_file", "transaction_id", "transaction_date",
                                   "account_id", "amount"])
    rejected = cleaning.rejected_rows(raw).select("row_seq", "source_file", "transaction_id", "reason")
    path = f"{run_folder(spark, 'quarantine')}/rejected_rows"
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_counts_per_file(spark: SparkSession, tables: str) -> DataFrame:
    raw = raw_rows(spark, tables, ["row_seq", "source_file", "transaction_id", "transaction_date",
                                   "account_id", "amount"])
    return cleaning.load_counts(raw, "source_file")


def replace_stored_table(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Clean txn_raw and replace every row of the stored table at ``path`` with the result."""
    path = path or f"{run_folder(spark, 'stored')}/transactions"
    cleaned = clean_raw(spark, tables)
    return overwrite_table(cleaned, path, STORED_SCHEMA)


# ---- CSV extract files ---------------------------------------------------------

@dataclass
class LoadResult:
    table: DataFrame
    n_extracted: int
    n_loaded: int
    rejected_files: dict[str, list[str]]


def header_summary(lines: DataFrame) -> tuple[dict[str, list[str]], int]:
    """Files whose header lacks a required column (with the names missing), and the widest header.

    Reads only line 1 of each file: one small row per file.
    """
    headers = extracts.distinct_lines(lines.where(F.col("line_no") == 1))
    rows = (extracts.missing_columns(headers)
            .join(extracts.file_headers(headers).select("file_name", F.size("columns").alias("width")), "file_name")
            .collect())
    refused = {r["file_name"]: list(r["missing_columns"]) for r in rows if not r["is_valid"]}
    return refused, max((int(r["width"]) for r in rows), default=0)


def rejected_files(lines: DataFrame) -> dict[str, list[str]]:
    return header_summary(lines)[0]


def load_extract_lines(lines: DataFrame, table: str, strict: bool = False) -> LoadResult:
    """Load extract lines into the table at ``table``, replacing all its rows.

    Files missing a required column are refused and load nothing; each is
    logged with the names it lacks. With ``strict`` the load fails instead,
    raising ``MissingColumnsError`` that names the file and its missing
    columns, before anything is written. Then rows are cleaned and the first copy
    of each id by (file_name, line_no) is kept. The rows extracted are counted
    while the table is written, so the load reads its input once.
    """
    spark = lines.sparkSession
    refused, width = header_summary(lines)
    if strict and refused:
        name = sorted(refused)[0]
        raise cleaning.MissingColumnsError(refused[name], f"extract file {name}")
    for name, missing in sorted(refused.items()):
        log.warning("extract file %s is missing required columns %s; it is not loaded", name, ", ".join(missing))
    # Identical re-sent lines need no shuffle of their own: they become identical
    # rows, which the first-copy step collapses together with other repeats.
    if refused:
        # One row per refused file, so the broadcast is bounded by the number of files.
        bad = spark.createDataFrame([(f,) for f in refused], "file_name string")
        lines = lines.join(F.broadcast(bad), "file_name", "left_anti")
    rows = extracts.scan_extract_lines(lines, REQUIRED_COLUMNS, width=max(width, len(REQUIRED_COLUMNS)))
    extracted = Observation("extracted")
    rows = rows.observe(extracted, F.count(F.lit(1)).alias("n"))
    cleaned = cleaning.clean_transactions(rows, order_by=["file_name", "line_no"])
    cleaned = cleaned.select(*[F.col(f.name).cast(f.dataType) for f in FILE_LOAD_SCHEMA.fields])
    # Cleaning keeps one row per id by construction, so only the columns are checked here.
    ordered = validate_for_table(cleaned, FILE_LOAD_SCHEMA, check_key=False)
    stored = replace_table(ordered, table)
    n_extracted = int(extracted.get.get("n", 0))
    n_loaded = stored.count()
    log.info("extracted %d rows, loaded %d", n_extracted, n_loaded)
    return LoadResult(stored, n_extracted, n_loaded, refused)


def run_etl(spark: SparkSession, csv_folder: str, table: str, strict: bool = False) -> LoadResult:
    """Load a folder of CSV extract files into the table at ``table``."""
    return load_extract_lines(extracts.whole_records(extracts.read_lines(spark, csv_folder)), table, strict)


def scan_csv_folder(spark: SparkSession, csv_folder: str, columns=REQUIRED_COLUMNS) -> DataFrame:
    """The records of a folder of CSV extract files as text: (file_name, line_no, *columns); quoted fields may span lines."""
    return extracts.scan_extract_lines(extracts.whole_records(extracts.read_lines(spark, csv_folder)), columns)


def load_extract_table(spark: SparkSession, tables: str) -> DataFrame:
    """The load applied to the ``extract_lines`` table of a folder; returns the stored rows."""
    lines = read_table(spark, tables, LINES)
    return load_extract_lines(lines, f"{run_folder(spark, 'run_etl')}/transactions").table


def scan_extracts(spark: SparkSession, tables: str) -> DataFrame:
    lines = extracts.distinct_lines(read_table(spark, tables, LINES))
    return extracts.scan_extract_lines(lines, REQUIRED_COLUMNS)


def header_report(spark: SparkSession, tables: str) -> DataFrame:
    return extracts.header_names(extracts.distinct_lines(read_table(spark, tables, LINES)))


def required_columns_report(spark: SparkSession, tables: str) -> DataFrame:
    return extracts.missing_columns(extracts.distinct_lines(read_table(spark, tables, LINES)))



# ---- the same results stated in SQL (DuckDB over views named txn_raw and extract_lines) -----------

_TOKENS = ("'#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
           "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")


def _present(c: str) -> str:
    return f"CASE WHEN {c} <> '' AND {c} NOT IN ({_TOKENS}) THEN {c} END"


def _trimmed(c: str) -> str:
    return f"regexp_replace({_present(c)}, '^\\s+|\\s+$', '', 'g')"


def _ts(c: str) -> str:
    t = _trimmed(c)
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
            f"([T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?)?') "
            f"THEN TRY_CAST(replace({t}, 'T', ' ') AS TIMESTAMP) END")


def _num(c: str) -> str:
    t = _trimmed(c)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END")


def _label(c: str) -> str:
    return f"COALESCE(TRY_CAST(trunc({_num(c)}) AS INTEGER), 0)"


_TYPED_RAW = f"""
typed AS (
  SELECT row_seq, source_file,
         {_present('transaction_id')} AS transaction_id,
         {_ts('transaction_date')} AS transaction_date,
         {_present('account_id')} AS account_id,
         {_present('transaction_type')} AS transaction_type,
         {_num('amount')} AS amount,
         {_present('merchant')} AS merchant,
         {_present('category')} AS category,
         {_present('region')} AS region,
         {_present('channel')} AS channel,
         {_label('is_anomaly')} AS is_anomaly
  FROM txn_raw),
valid AS (
  SELECT * FROM typed
  WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL AND account_id IS NOT NULL AND amount IS NOT NULL),
firsts AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY row_seq) AS copy_no FROM valid)
"""

COERCE_TIMESTAMP_SQL = f"SELECT row_seq, transaction_date, {_ts('transaction_date')} AS parsed FROM txn_raw"
TIMESTAMP_LAYOUTS_SQL = f"""
WITH t AS (
  SELECT row_seq, transaction_date, {_trimmed('transaction_date')} AS trimmed,
         CASE WHEN regexp_matches(trimmed, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'YYYY-MM-DD'
              WHEN regexp_matches(trimmed, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN 'MM/DD/YYYY'
              WHEN regexp_matches(trimmed, '^[0-9]{{2}}[.][0-9]{{2}}[.][0-9]{{4}}') THEN 'DD.MM.YYYY' END AS form
  FROM txn_raw),
iso AS (
  SELECT *, CASE form WHEN 'YYYY-MM-DD' THEN trimmed
                      WHEN 'MM/DD/YYYY' THEN concat(trimmed[7:10], '-', trimmed[1:2], '-', trimmed[4:5], trimmed[11:])
                      WHEN 'DD.MM.YYYY' THEN concat(trimmed[7:10], '-', trimmed[4:5], '-', trimmed[1:2], trimmed[11:]) END AS iso_text
  FROM t)
SELECT row_seq, transaction_date, CASE WHEN {_ts('iso_text')} IS NOT NULL THEN form END AS layout, {_ts('iso_text')} AS parsed FROM iso
"""
COERCE_AMOUNT_SQL = f"SELECT row_seq, amount, {_num('amount')} AS parsed FROM txn_raw"
COERCE_LABEL_SQL = f"SELECT row_seq, is_anomaly, {_label('is_anomaly')} AS parsed FROM txn_raw"

DROP_INVALID_ROWS_SQL = f"""
WITH {_TYPED_RAW}
SELECT row_seq, transaction_id, account_id, transaction_date, amount FROM valid
"""

CHECK_PRIMARY_KEY_SQL = f"""
SELECT transaction_id, COUNT(*) AS n_rows FROM txn_raw
WHERE {_present('transaction_id')} IS NOT NULL
GROUP BY transaction_id HAVING COUNT(*) > 1
"""

DEDUP_KEEP_FIRST_SQL = f"""
WITH {_TYPED_RAW}
SELECT transaction_id, MIN(row_seq) AS row_seq, COUNT(*) AS n_copies FROM valid GROUP BY transaction_id
"""

CLEAN_TRANSACTIONS_SQL = f"""
WITH {_TYPED_RAW}
SELECT row_seq, transaction_id, transaction_date, account_id, transaction_type, amount,
       merchant, category, region, channel, is_anomaly
FROM firsts WHERE copy_no = 1
"""

OVERWRITE_TABLE_SQL = f"""
WITH {_TYPED_RAW}
SELECT transaction_id, transaction_date, account_id, transaction_type, amount,
       merchant, category, region, channel, is_anomaly, row_seq
FROM firsts WHERE copy_no = 1
"""

TRANSACTION_VERSIONS_SQL = f"""
WITH {_TYPED_RAW},
said AS (
  SELECT *, ROW(transaction_date, account_id, transaction_type, amount, merchant, category, region, channel, is_anomaly) AS said
  FROM valid),
marked AS (
  SELECT *, CASE WHEN lag(row_seq) OVER w IS NOT NULL AND said IS NOT DISTINCT FROM lag(said) OVER w THEN 0 ELSE 1 END AS is_new
  FROM said WINDOW w AS (PARTITION BY transaction_id ORDER BY row_seq)),
runs AS (
  SELECT *, CAST(SUM(is_new) OVER (PARTITION BY transaction_id ORDER BY row_seq) AS INTEGER) AS version FROM marked),
last AS (SELECT transaction_id, MAX(version) AS last_version FROM runs GROUP BY transaction_id)
SELECT transaction_id, version, transaction_date, account_id, transaction_type, amount, merchant, category, region, channel,
       is_anomaly, MIN(row_seq) AS first_row_seq, MAX(row_seq) AS last_row_seq, COUNT(*) AS n_copies,
       version = last_version AS is_current
FROM runs JOIN last USING (transaction_id) GROUP BY ALL
"""

ETL_REJECTED_ROWS_SQL = f"""
WITH {_TYPED_RAW}
SELECT row_seq, source_file, transaction_id, reason FROM (
  SELECT t.row_seq, t.source_file, r.transaction_id,
         CASE WHEN t.transaction_id IS NULL THEN 'missing_transaction_id'
              WHEN t.transaction_date IS NULL THEN 'bad_transaction_date'
              WHEN t.account_id IS NULL THEN 'missing_account_id'
              WHEN t.amount IS NULL THEN 'bad_amount'
              WHEN f.copy_no > 1 THEN 'duplicate' END AS reason
  FROM typed t JOIN txn_raw r USING (row_seq) LEFT JOIN firsts f USING (row_seq))
WHERE reason IS NOT NULL
"""

ETL_ROW_COUNTS_SQL = f"""
WITH {_TYPED_RAW}
SELECT t.source_file,
       COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE f.row_seq IS NULL) AS n_invalid,
       COUNT(*) FILTER (WHERE f.copy_no > 1) AS n_duplicate,
       COUNT(*) FILTER (WHERE f.copy_no = 1) AS n_loaded
FROM typed t LEFT JOIN firsts f USING (row_seq)
GROUP BY t.source_file
"""

NORMALIZE_COLUMNS_SQL = """
WITH h AS (SELECT DISTINCT file_name, line FROM extract_lines WHERE line_no = 1),
names AS (SELECT file_name, string_split(line, ',') AS parts FROM h)
SELECT file_name, CAST(i AS INTEGER) AS position, parts[i] AS raw_name,
       lower(regexp_replace(parts[i], '^\\s+|\\s+$', '', 'g')) AS column_name
FROM names, range(1, len(parts) + 1) r(i)
"""

REQUIRE_COLUMNS_SQL = """
WITH h AS (SELECT DISTINCT file_name, line FROM extract_lines WHERE line_no = 1),
cols AS (SELECT file_name,
                list_transform(string_split(line, ','), lambda x: lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g'))) AS c
         FROM h),
req AS (SELECT ['account_id', 'amount', 'category', 'channel', 'is_anomaly', 'merchant', 'region',
                'transaction_date', 'transaction_id', 'transaction_type'] AS r)
SELECT file_name, list_sort(list_filter(r, lambda x: NOT list_contains(c, x))) AS missing_columns,
       len(list_filter(r, lambda x: NOT list_contains(c, x))) = 0 AS is_valid
FROM cols, req
"""

# Fields of a CSV line with a comma put in front: after each comma, a double-quoted field
# (doubled quotes inside) or text up to the next comma.
_CSV_FIELD = ',("(?:[^"]|"")*"|[^,]*)'

_SCANNED = f"""
lines AS (SELECT DISTINCT file_name, line_no, line FROM extract_lines),
headers AS (
  SELECT file_name,
         list_transform(string_split(line, ','), lambda x: lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g'))) AS cols
  FROM lines WHERE line_no = 1),
split AS (
  SELECT l.file_name, l.line_no, h.cols,
         list_transform(regexp_extract_all(',' || l.line, '{_CSV_FIELD}', 1),
                        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:len(f) - 1], '""', '"') ELSE f END) AS f
  FROM lines l JOIN headers h USING (file_name)
  WHERE l.line_no > 1 AND l.line <> ''),
scanned AS (
  SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
""" + ",\n".join(
    f"         CASE WHEN coalesce(list_position(cols, '{c}'), 0) > 0 THEN f[list_position(cols, '{c}')] END AS raw_{c}"
    for c in REQUIRED_COLUMNS) + """
  FROM split),
bound AS (
  SELECT file_name, line_no,
""" + ",\n".join(f"         {_present('raw_' + c)} AS {c}" for c in REQUIRED_COLUMNS) + """
  FROM scanned)"""

CSV_SCAN_SQL = f"""
WITH {_SCANNED}
SELECT file_name, line_no, {', '.join(REQUIRED_COLUMNS)} FROM bound
"""

RUN_ETL_SQL = f"""
WITH {_SCANNED},
complete AS (
  SELECT file_name FROM headers
  WHERE len(list_filter({list(REQUIRED_COLUMNS)}, lambda x: NOT list_contains(cols, x))) = 0),
typed AS (
  SELECT file_name, line_no, transaction_id, {_ts('transaction_date')} AS transaction_date, account_id,
         transaction_type, {_num('amount')} AS amount, merchant, category, region, channel,
         {_label('is_anomaly')} AS is_anomaly
  FROM bound WHERE file_name IN (SELECT file_name FROM complete)),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY file_name, line_no) AS copy_no
  FROM typed
  WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL AND account_id IS NOT NULL AND amount IS NOT NULL)
SELECT {', '.join(REQUIRED_COLUMNS)}, file_name, line_no FROM ranked WHERE copy_no = 1
"""
