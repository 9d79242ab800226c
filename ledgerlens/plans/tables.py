"""Table-level jobs: profiling, CSV export and read-back, outlier injection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.injection import inject_anomalies
from ledgerlens.schema import TRANSACTION_COLUMNS
from ledgerlens.session import run_folder
from ledgerlens.sources.tables import csv_sink, find_tables, profile_columns, profile_tables, read_csv_export, read_table

PROFILED = ["txn_ledger", "txn_raw", "extract_lines"]


def profile(spark: SparkSession, tables: str) -> DataFrame:
    return profile_tables({name: read_table(spark, tables, name) for name in PROFILED})


def profile_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Type, missing values and distinct values of every column of every table in the folder."""
    return profile_columns({name: read_table(spark, tables, name) for name in find_tables(spark, tables)})


def export_ledger_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Write the ledger as one headered CSV file in row_seq order and return it read back."""
    path = f"{run_folder(spark, 'csv_export')}/transactions_csv"
    ledger = read_table(spark, tables, "txn_ledger")
    csv_sink(ledger, path, "row_seq", single_file=True)
    return read_csv_export(spark, path, ledger.select(*TRANSACTION_COLUMNS).schema)


def injected_ledger(spark: SparkSession, tables: str) -> DataFrame:
    df = read_table(spark, tables, "txn_ledger", ["transaction_id", "amount"])
    return inject_anomalies(df, "transaction_id", 0.02, (5, 10), 42).select(
        "transaction_id", "factor", "amount", "is_anomaly")


# ---- the same results stated in SQL (DuckDB over views named as the tables) ----------------------

PROFILE_TABLES_SQL = """
WITH cols AS (
  SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                        WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        ELSE lower(data_type) END AS data_type,
         CAST(COUNT(*) OVER (PARTITION BY table_name) AS INTEGER) AS n_columns
  FROM information_schema.columns
  WHERE table_name IN ('txn_ledger', 'txn_raw', 'extract_lines')),
counts AS (
  SELECT 'txn_ledger' AS table_name, COUNT(*) AS n_rows FROM txn_ledger
  UNION ALL SELECT 'txn_raw', COUNT(*) FROM txn_raw
  UNION ALL SELECT 'extract_lines', COUNT(*) FROM extract_lines)
SELECT table_name, position, column_name, data_type, n_columns, n_rows FROM cols JOIN counts USING (table_name)
"""
