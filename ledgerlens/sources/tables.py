"""The stored transactions table (scan, create, validated replacement), profiles of tables, CSV export."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.cleaning import MissingColumnsError, check_primary_key
from ledgerlens.schema import STORED_SCHEMA, TRANSACTION_COLUMNS

# Which version of a replaceable table is the current one: that of the largest number.
SWITCH_SCHEMA = T.StructType([T.StructField("number", T.LongType()), T.StructField("version", T.StringType())])

CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
# What the reader takes an empty field without quotes for, so that it differs from quoted empty text.
UNQUOTED_EMPTY = "\x1a<no value>\x1a"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one Parquet table of a folder, whole or only the named columns.

    Naming columns prunes the scan to them (``ReadSchema`` shows only those).
    """
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def current_version(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """The number and folder of the version that the table at ``path`` now shows; (0, None) before the first."""
    switches = create_table(spark, f"{path}/switches", SWITCH_SCHEMA)
    row = switches.agg(F.max(F.struct("number", "version")).alias("last")).first()["last"]
    return (row["number"], f"{path}/versions/{row['version']}") if row else (0, None)


def table_scan(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
               schema: T.StructType = STORED_SCHEMA) -> DataFrame:
    """Read the stored table at ``path``, whole or only the named columns; empty if nothing was ever stored.

    The version is chosen now: a later replacement doesn't change what the result reads.
    """
    version = current_version(spark, path)[1]
    df = spark.read.schema(schema).parquet(version) if version else spark.createDataFrame([], schema)
    return df.select(*columns) if columns else df


def create_table(spark: SparkSession, path: str, schema: T.StructType = STORED_SCHEMA) -> DataFrame:
    """Create an empty table at ``path`` if nothing is stored there yet; return it.

    Writing with mode ``ignore`` leaves an existing table as it is.
    """
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


class LoadRejected(ValueError):
    """Raised when rows fail the checks made before a table is replaced."""


def validate_for_table(df: DataFrame, schema: T.StructType = STORED_SCHEMA, key: str = "transaction_id",
                       check_key: bool = True) -> DataFrame:
    """Match columns by name, refuse missing or extra columns and repeated keys.

    Returns the rows selected and cast in table order. Checking the key runs
    one aggregate job; nothing is written.
    """
    names = [f.name for f in schema.fields]
    missing = [c for c in names if c not in df.columns]
    extra = [c for c in df.columns if c not in names]
    if missing:
        raise MissingColumnsError(missing, "rows to load")
    if extra:
        raise LoadRejected(f"rows to load carry columns the table does not have: {', '.join(sorted(extra))}")
    ordered = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if check_key:
        refuse_repeated_keys(ordered, key)
    return ordered


def refuse_repeated_keys(df: DataFrame, key: str) -> None:
    """Raise ``LoadRejected`` with a few examples where ``key`` occurs more than once."""
    repeated = check_primary_key(df.select(key), key).limit(5).collect()
    if repeated:
        ids = ", ".join(str(r[key]) for r in repeated)
        raise LoadRejected(f"{key} occurs more than once, for example: {ids}")


def overwrite_table(df: DataFrame, path: str, schema: T.StructType = STORED_SCHEMA,
                    key: str = "transaction_id") -> DataFrame:
    """Replace every row of the table at ``path`` with ``df``; return the table read back.

    A load that fails or is rejected leaves the old table untouched, and
    ``df`` may read the table that it replaces. Writing the same rows twice
    gives the same table.
    """
    return replace_table(validate_for_table(df, schema, check_key=False), path, key)


def replace_table(ordered: DataFrame, path: str, key: str | None = None) -> DataFrame:
    """Write all rows once, as a new version, check that ``key`` is unique, then switch the table to it.

    The switch is one row in one small file, which appears whole or not at all, so
    ``table_scan`` finds either the old rows or the new ones whenever the job is cut off.
    Earlier versions stay under ``versions`` for readers that still use them.
    """
    spark, name = ordered.sparkSession, uuid.uuid4().hex
    version = f"{path}/versions/{name}"
    ordered.write.parquet(version)
    rows = spark.read.schema(ordered.schema).parquet(version)
    if key:
        refuse_repeated_keys(rows, key)
    number = current_version(spark, path)[0] + 1
    spark.createDataFrame([(number, name)], SWITCH_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/switches")
    return rows


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: position, name, simple type, column count, row count.

    The schema part comes from the catalog of each DataFrame; row counts are
    one aggregate per table, unioned.
    """
    spark = next(iter(tables.values())).sparkSession
    schema_rows = []
    for name, df in tables.items():
        fields = df.schema.fields
        for i, f in enumerate(fields, start=1):
            schema_rows.append((name, i, f.name, f.dataType.simpleString(), len(fields)))
    columns = spark.createDataFrame(
        schema_rows, "table_name string, position int, column_name string, data_type string, n_columns int")
    counts = None
    for name, df in tables.items():
        c = df.groupBy().agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        counts = c if counts is None else counts.unionByName(c)
    return columns.join(counts, "table_name").select(
        "table_name", "position", "column_name", "data_type", "n_columns", F.col("n_rows").cast("bigint"))


def find_tables(spark: SparkSession, folder: str) -> list[str]:
    """The names of all Parquet tables in ``folder``, be they files or folders, in order."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(folder, "*")).select("path")
    # A table's files are <name>.parquet or lie below a folder of that name.
    table = F.regexp_extract(F.regexp_replace("path", r"(\.parquet)/.*$", "$1"), r"([^/]+)\.parquet$", 1)
    return sorted(r[0] for r in files.select(table).distinct().collect())


def profile_columns(tables: Mapping[str, DataFrame], sketch_bits: int = 13) -> DataFrame:
    """One row per table and column: type, rows, nulls and about how many distinct values.

    Distinct values are counted by a HyperLogLog sketch over every row, with
    2^``sketch_bits`` registers: its standard error is about 1 %. The rest is exact. Each table is one
    aggregate, so it is read once and sends a few kilobytes per column and task.
    """
    found = None
    for name, df in tables.items():
        columns = [F.col("`" + c.replace("`", "``") + "`") for c in df.columns]
        wide = df.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count(c).alias(f"present{i}") for i, c in enumerate(columns)],
                      *[F.hll_sketch_estimate(F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), sketch_bits)).alias(f"distinct{i}")
                        for i, c in enumerate(columns)])
        entries = [F.struct(F.lit(name).alias("table_name"), F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                            F.lit(f.dataType.simpleString()).alias("data_type"), F.col("n_rows"),
                            (F.col("n_rows") - F.col(f"present{i}")).alias("n_null"), F.col(f"distinct{i}").alias("n_distinct"))
                   for i, f in enumerate(df.schema.fields)]
        part = wide.select(F.inline(F.array(*entries)))
        found = part if found is None else found.unionByName(part)
    return found


def csv_sink(df: DataFrame, path: str, order_by: str = "row_seq", single_file: bool = True,
             columns: Sequence[str] = TRANSACTION_COLUMNS) -> None:
    """Export as headered CSV in ``order_by`` order, without the order column or an index.

    Text keeps its spaces and line breaks, quotes are doubled, nulls are empty
    fields, empty text is a quoted empty field and timestamps keep microseconds.
    ``read_csv_export`` reads it back without loss. With ``single_file`` the ordered
    rows go to one file, which is necessarily written by one task; otherwise
    the export is a folder of ordered part files, each with a header, written in
    parallel.
    """
    ordered = df.orderBy(order_by).select(*columns)
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.write.mode("overwrite").options(**CSV_FORMAT).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read what ``csv_sink`` wrote: line_no, then the columns of ``schema``.

    ``line_no`` is the record's number over all part files in order, the header
    being 1; line breaks inside fields don't count. Each part file is read by
    one task, since a quoted field may span lines.
    """
    rows = spark.read.schema(schema).options(**CSV_FORMAT, multiLine=True).option("nullValue", UNQUOTED_EMPTY).csv(path)
    rows = rows.select("*", F.col("_metadata.file_name").alias("_file"), F.monotonically_increasing_id().alias("_pos"))
    parts = rows.groupBy("_file").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    # One row per part file.
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_file", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 2).alias("_shift"))
    return rows.join(parts, "_file").select((F.col("_pos") + F.col("_shift")).alias("line_no"), *schema.names)
