"""Headered CSV extract files: lines, headers and rows bound by column name.

Extract files differ in header case, spacing, column order and extra columns,
so a fixed positional schema cannot read them. The files are handled as lines
instead: ``read_lines`` turns a folder of files into ``(file_name, line_no,
line)`` rows with exact line numbers, and ``scan_extract_lines`` splits each
line with Spark's CSV parser (``from_csv``) and binds fields to names through
its own file's header. Every step is a row-wise expression or a join against
the small per-file header table, so files of any size and number are parsed in
parallel. A quoted field may span lines: ``whole_records`` puts such records
together again, which needs no more than the number of quotes before each line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import null_if_missing
from ledgerlens.schema import REQUIRED_COLUMNS
from ledgerlens.session import run_folder

LINE_COLUMNS = ["file_name", "line_no", "line"]
# Lines of one file that one task puts in order.
CHUNK_LINES = 1_000_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into (file_name, line_no, line), numbering lines from 1 per file.

    A line ends at a line feed; a carriage return before it stays in the line.

    Spark splits large files into blocks; each block's lines are numbered in
    order within their partition, and a small table of per-block line counts
    gives every block its offset in the file.
    """
    raw = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file_name", "_block").agg(
        F.min("_pos").alias("_first_pos"), F.count(F.lit(1)).alias("_n"))
    per_file = Window.partitionBy("file_name").orderBy("_block")
    blocks = blocks.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(per_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (raw.join(blocks.select("file_name", "_block", "_first_pos", "_offset"), ["file_name", "_block"])
            .select("file_name",
                    (F.col("_pos") - F.col("_first_pos") + F.col("_offset") + 1).cast("int").alias("line_no"),
                    "line"))


def whole_records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Join the lines of records whose quoted fields span lines: (file_name, line_no, line), numbered by their first line.

    A line continues a record if an odd number of double quotes comes before it
    in its file, because a quote inside a field is doubled. The quotes are first
    counted per chunk of lines, so no task orders a whole large file. Line feeds
    inside a field stay; a carriage return at a record's end goes. A quote that
    is never closed makes the rest of its file one record.
    """
    quotes = F.length("line") - F.length(F.translate("line", '"', ""))
    marked = lines.select("file_name", "line_no", "line", (quotes % 2).alias("_odd"),
                          F.floor(F.col("line_no") / F.lit(chunk_lines)).alias("_chunk"))
    ended = F.regexp_replace("line", "\\r$", "").alias("line")
    if marked.where("_odd = 1").isEmpty():
        return lines.select("file_name", "line_no", ended)
    earlier = Window.partitionBy("file_name").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    here = Window.partitionBy("file_name", "_chunk").orderBy("line_no")
    counts = marked.groupBy("file_name", "_chunk").agg(F.sum("_odd").alias("_n"))
    counts = counts.select("file_name", "_chunk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    placed = marked.join(counts, ["file_name", "_chunk"])
    placed = placed.withColumn("_inside", (F.col("_before") + F.sum("_odd").over(here) - F.col("_odd")) % 2 == 1)
    placed = placed.withColumns({
        "_first": F.max(F.when(~F.col("_inside"), F.col("line_no"))).over(here),
        "_whole": ~F.col("_inside") & ~F.coalesce(F.lead("_inside").over(here), F.lit(True))})
    # Written once, as lines that begin a record and those that continue one go different ways.
    path = run_folder(lines.sparkSession, "placed-lines")
    placed.drop("_odd", "_before", "_inside").write.parquet(path)
    placed = lines.sparkSession.read.parquet(path)
    # A record may begin in an earlier chunk.
    begun = placed.groupBy("file_name", "_chunk").agg(F.max("_first").alias("_last"))
    begun = begun.select("file_name", "_chunk", F.max("_last").over(earlier).alias("_earlier"))
    parts = placed.where(~F.col("_whole")).join(begun, ["file_name", "_chunk"])
    joined = parts.groupBy("file_name", F.coalesce("_first", "_earlier").alias("line_no")).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts"))
    joined = joined.select("file_name", "line_no", F.array_join(F.col("_parts.line"), "\n").alias("line"))
    return placed.where("_whole").select("file_name", "line_no", "line").unionByName(joined).select("file_name", "line_no", ended)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); repeated copies of a line are dropped."""
    return lines.dropDuplicates(["file_name", "line_no"])


def header_names(lines: DataFrame) -> DataFrame:
    """One row per file and header position: (file_name, position, raw_name, column_name)."""
    headers = lines.where(F.col("line_no") == 1).select("file_name", F.split("line", ",", -1).alias("names"))
    return headers.select(
        "file_name", F.posexplode("names").alias("pos", "raw_name")
    ).select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        F.lower(F.regexp_replace("raw_name", r"^\s+|\s+$", "")).alias("column_name"),
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: (file_name, columns) with normalised header names in order."""
    return (lines.where(F.col("line_no") == 1)
            .select("file_name",
                    F.transform(F.split("line", ",", -1),
                                lambda n: F.lower(F.regexp_replace(n, r"^\s+|\s+$", ""))).alias("columns")))


def missing_columns(lines: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Per file: the required names its header lacks (sorted) and whether it is valid."""
    req = F.array(*[F.lit(c) for c in sorted(required)])
    return file_headers(lines).select(
        "file_name",
        F.array_sort(F.array_except(req, F.col("columns"))).alias("missing_columns"),
    ).withColumn("is_valid", F.size("missing_columns") == 0)




def _width(lines: DataFrame) -> int:
    row = (lines.where(F.col("line_no") == 1)
           .agg(F.max(F.size(F.split("line", ",", -1))).alias("w")).first())
    return int(row["w"] or 0)


def scan_extract_lines(lines: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS,
                       width: int | None = None) -> DataFrame:
    """Parse data lines into (file_name, line_no, *columns) bound by header name.

    Fields are split on commas with double-quoted fields unquoted and doubled
    quotes undone; empty fields and missing-value tokens become null; other
    text is kept verbatim. A column absent from a file's header is null; extra
    columns are dropped; empty lines are skipped.
    """
    width = width or max(_width(lines), len(columns))
    schema = ", ".join(f"`f{i}` string" for i in range(width))
    options = {"sep": ",", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE", "nullValue": "",
               "emptyValue": "", "multiLine": "true", "lineSep": "\n"}
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    parsed = data.select(
        "file_name", "line_no",
        F.from_csv(F.col("line"), schema, options).alias("_rec"))
    # One row per file: the header position of each wanted column (0 if absent).
    headers = file_headers(lines).select(
        "file_name", *[F.array_position("columns", F.lit(c)).cast("int").alias(f"_p_{c}") for c in columns])
    fields = parsed.select("file_name", "line_no",
                           F.array(*[F.col(f"_rec.f{i}") for i in range(width)]).alias("_fields"))
    bound = fields.join(headers, "file_name").select(
        "file_name", F.col("line_no").cast("int").alias("line_no"),
        *[F.when(F.col(f"_p_{c}") > 0, F.try_element_at("_fields", F.col(f"_p_{c}"))).alias(c) for c in columns])
    return bound.withColumns({c: null_if_missing(c) for c in columns})
