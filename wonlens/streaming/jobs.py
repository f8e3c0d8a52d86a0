"""Streaming jobs with exactly-once results across stops and restarts.

Progress lives in each query's checkpoint folder. Micro-batch outputs are
written under a folder named by the batch id, replacing any earlier attempt of
the same batch, so a batch replayed after a failure is not counted twice.
Aggregating jobs keep their running totals in the streaming state store and
rewrite the complete result after each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from wonlens.operators.cleaning import fill_missing_keys, within
from wonlens.schema import REGION_FILLER, SALE_COLUMNS
from wonlens.sources import csv_files

LOADED_SCHEMA = "file_name string, line_no int, " + ", ".join(f"{n} {t}" for n, t in SALE_COLUMNS)

SEVERAL_STATEFUL_STEPS = "spark.sql.streaming.statefulOperator.allowMultiple"


def _run(query_builder, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_csv_stream(files: DataFrame, dest: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Judge each landed file and append accepted rows to ``dest/sale_rows``.

    Rejected files go to ``dest/quarantine`` with their verdict. Each
    micro-batch writes ``.../batch_id=N``; a replayed batch overwrites its own
    folder, so every file is counted exactly once.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A batch may be a single split, which one task would parse alone.
        checked = csv_files.check_files(csv_files.dealt_out(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            csv_files.rows_of_checked(checked).write.mode("overwrite").parquet(f"{dest}/sale_rows/batch_id={batch_id}")
            csv_files.quarantine(checked).write.mode("overwrite").parquet(f"{dest}/quarantine/batch_id={batch_id}")
        finally:
            checked.unpersist()

    return _run(files.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def ingested_rows(spark: SparkSession, dest: str) -> DataFrame:
    """The rows ingested so far, without the batch folder column."""
    names = [c.split(" ")[0] for c in LOADED_SCHEMA.split(", ")]
    return spark.read.parquet(f"{dest}/sale_rows").select(*names)


def _write_results(stream: DataFrame, mode: str, dest: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Write each batch's result rows to a folder of its own, so that readers keep the ones before while it is written."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Not coalesce, with which a single task would also update all of the state.
        batch.repartition(1).write.mode("overwrite").parquet(f"{dest}/batch_id={batch_id}")

    return _run(stream.writeStream.outputMode(mode).foreachBatch(write_batch), checkpoint, available_now)


def _latest(spark: SparkSession, dest: str) -> DataFrame:
    """The complete result of the latest batch."""
    batches = spark.read.parquet(dest)
    return batches.where(F.col("batch_id") == batches.agg(F.max("batch_id")).first()[0])


def monthly_totals_stream(files: DataFrame, dest: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running monthly rows, valid-amount rows and totals of accepted landed files.

    Late files and late rows update their own months; nothing is dropped for
    lateness, so the state keeps one small row per month.
    """
    rows = csv_files.sale_csv_rows(files)
    valid = F.col("amount").isNotNull() & ~F.isnan("amount")
    monthly = rows.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(valid).alias("amount_rows"),
        F.sum(F.when(valid, F.col("amount"))).alias("total"),
    )
    return _write_results(monthly, "complete", dest, checkpoint, available_now)


def group_totals_stream(
    sales: DataFrame, lower: float, upper: float, dest: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running region x category totals of rows within fixed bounds."""
    kept = fill_missing_keys(sales.where(within(sales, lower, upper)))
    totals = kept.groupBy("region", "category").agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("count"))
    return _write_results(totals, "complete", dest, checkpoint, available_now)


def read_group_totals(spark: SparkSession, dest: str) -> DataFrame:
    out = _latest(spark, dest)
    return out.select("region", "category", "total", (F.col("total") / F.col("count")).alias("mean"), "count")


def read_monthly_totals(spark: SparkSession, dest: str) -> DataFrame:
    out = _latest(spark, dest)
    return out.select("month", F.col("rows").cast("bigint"), F.col("amount_rows").cast("bigint"), F.coalesce("total", F.lit(0.0)).alias("total"))


def late_totals_stream(
    arrivals: DataFrame, dest: str, checkpoint: str, delay_days: int = 7, available_now: bool = True
) -> StreamingQuery:
    """Running rows and totals per month and region of a live feed, with a bound on lateness.

    A month may close once the latest order date is ``delay_days`` past its
    end; later rows of a closed month are dropped, and its state is given up.
    Every other row counts once. Each batch writes the groups that it changed.
    """
    # The watermark follows the order dates. A month is named by its first day, up to 31 days before its end.
    ordered = arrivals.withColumn("ordered", F.col("order_date").cast("timestamp")).withWatermark("ordered", f"{delay_days + 31} days")
    rows = ordered.select(F.date_trunc("month", "ordered").alias("month"), F.coalesce("region", F.lit(REGION_FILLER)).alias("region"), "amount")
    totals = rows.withWatermark("month", "0 days").groupBy("month", "region").agg(
        F.count(F.lit(1)).alias("count"), F.sum(F.when(~F.isnan("amount"), F.col("amount"))).alias("total")
    )
    # Spark takes a second watermark only in queries with a single stateful step, as here. A query keeps the settings it started with.
    conf = arrivals.sparkSession.conf
    before = conf.get(SEVERAL_STATEFUL_STEPS)
    conf.set(SEVERAL_STATEFUL_STEPS, "false")
    try:
        return _write_results(totals, "update", dest, checkpoint, available_now)
    finally:
        conf.set(SEVERAL_STATEFUL_STEPS, before)


def read_late_totals(spark: SparkSession, dest: str) -> DataFrame:
    """The latest count and total of every month and region, closed months included."""
    last = F.max_by(F.struct("count", "total"), "batch_id")
    latest = spark.read.parquet(dest).groupBy(F.col("month").cast("date").alias("month"), "region").agg(last.alias("last"))
    return latest.select("month", "region", "last.count", "last.total")


ORDER_MESSAGE_SCHEMA = ", ".join(f"{n} {t}" for n, t in SALE_COLUMNS) + ", version int, cancelled boolean"


def order_state_stream(messages: DataFrame, dest: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the highest version of every order from messages that repeat and come in any order.

    Each batch adds one row for each order that it mentions, cancellations
    included, so that work and memory follow the batch and not all orders ever
    seen. ``read_current_orders`` reduces them to the current state.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _latest_versions(batch).write.mode("overwrite").parquet(f"{dest}/batch_id={batch_id}")

    return _run(messages.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def _latest_versions(messages: DataFrame) -> DataFrame:
    """One row per order: its highest version. Should messages of one version differ, the largest values stay."""
    names = [part.split(" ")[0] for part in ORDER_MESSAGE_SCHEMA.split(", ")]
    values = ["version", "cancelled", *[c for c in names if c not in ("order_id", "version", "cancelled")]]
    # Dealt out first: the maximum of a struct takes a sort, and a task would otherwise sort a whole part of the input.
    latest = messages.repartition("order_id").groupBy("order_id").agg(F.max(F.struct(*values)).alias("latest"))
    return latest.select("order_id", "latest.*").select(*names)


def read_current_orders(spark: SparkSession, dest: str) -> DataFrame:
    """Every order that is not cancelled, at its highest version so far."""
    latest = _latest_versions(spark.read.schema(ORDER_MESSAGE_SCHEMA).parquet(dest))
    return latest.where(~F.col("cancelled")).drop("cancelled").withColumn("amount", F.when(~F.isnan("amount"), F.col("amount")))
