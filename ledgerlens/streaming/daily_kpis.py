"""Daily KPIs kept current while transactions stream in.

The stream is grouped by calendar date with no watermark, so a row dated weeks
before the rows already seen still updates its own date; nothing is dropped
for being late. The per-date running sums live in the stream's state store
inside the checkpoint. Each micro-batch emits the dates it touched with their
new totals, and the stored daily table (partitioned by month) is updated in
place: only the touched months are rewritten (dynamic partition overwrite),
with the new totals of the touched dates. Replaying a batch after a failure
rewrites the same months with the same values, so restarts never double
count. State and the table grow with the number of calendar dates, not with
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.calendar import calendar_date
from ledgerlens.schema import CREDIT, DEBIT, MONEY
from ledgerlens.sources.tables import create_table

DAILY_TABLE_COLUMNS = ["date", "total_revenue", "total_expense", "avg_transaction_value", "anomaly_count"]


def daily_state(stream: DataFrame) -> DataFrame:
    """The streaming aggregate: exact running sums per calendar date."""
    amount = F.col("amount").cast(MONEY)
    typed = F.col("transaction_type")
    return (stream.withColumn("date", calendar_date("transaction_date"))
            .groupBy("date").agg(
                F.sum(F.when(typed == F.lit(CREDIT), amount)).alias("revenue_dec"),
                F.sum(F.when(typed == F.lit(DEBIT), amount)).alias("expense_dec"),
                F.sum(amount).alias("amount_dec"),
                F.count("amount").alias("n_amounts"),
                F.sum("is_anomaly").alias("anomaly_sum")))


def _kpi_rows(updated: DataFrame) -> DataFrame:
    zero = F.lit(0).cast(MONEY)
    return updated.select(
        "date",
        F.coalesce("revenue_dec", zero).cast("double").alias("total_revenue"),
        F.coalesce("expense_dec", zero).cast("double").alias("total_expense"),
        F.try_divide(F.col("amount_dec").cast("double"), F.col("n_amounts")).alias("avg_transaction_value"),
        F.col("anomaly_sum").cast("bigint").alias("anomaly_count"))


DAILY_TABLE_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("total_revenue", T.DoubleType()),
    T.StructField("total_expense", T.DoubleType()), T.StructField("avg_transaction_value", T.DoubleType()),
    T.StructField("anomaly_count", T.LongType()), T.StructField("month", T.StringType()),
])


def replace_dates(table: str):
    """A foreachBatch sink that updates the touched dates of the table at ``table`` in place.

    The table is partitioned by month. Each batch fetches the stored rows of
    the months it touched (at most 31 per month, so bounded by the calendar),
    replaces the updated dates and rewrites only those month partitions.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updated = [r.asDict() for r in
                   _kpi_rows(batch).withColumn("month", F.date_format("date", "yyyy-MM")).collect()]
        if not updated:
            return
        months = sorted({r["month"] for r in updated})
        dates = {r["date"] for r in updated}
        kept = [r.asDict() for r in spark.read.schema(DAILY_TABLE_SCHEMA).parquet(table)
                .where(F.col("month").isin(months)).collect() if r["date"] not in dates]
        names = [f.name for f in DAILY_TABLE_SCHEMA.fields]
        rows = [tuple(r[c] for c in names) for r in kept + updated]
        (spark.createDataFrame(rows, DAILY_TABLE_SCHEMA).repartition("month")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(table))
    return write


def run_daily_kpi_stream(spark: SparkSession, source: str, schema: T.StructType, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Process every file now available under ``source`` and stop; rerun to pick up new files.

    ``max_files_per_trigger`` splits the files over several micro-batches; by default there is one.
    """
    create_table(spark, table, DAILY_TABLE_SCHEMA)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source).select("transaction_date", "transaction_type", "amount", "is_anomaly")
    query = (daily_state(stream).writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(replace_dates(table))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_daily_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(DAILY_TABLE_SCHEMA).parquet(table).select(*DAILY_TABLE_COLUMNS)
