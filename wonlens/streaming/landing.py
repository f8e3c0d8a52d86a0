"""Streams of landed CSV files and of sale rows.

A landing folder receives Parquet parts whose rows are landed files
(``file_name, landed_at, content``), in the order the files arrive. The
stream reads new parts in modification-time order, a bounded number per
micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LANDED_FILE_SCHEMA = "file_name string, landed_at timestamp, content binary"


def landing_stream(spark: SparkSession, folder: str, parts_per_batch: int = 1) -> DataFrame:
    """Landed files as a stream, oldest parts first."""
    return (
        spark.readStream.schema(LANDED_FILE_SCHEMA)
        .option("maxFilesPerTrigger", parts_per_batch)
        .option("latestFirst", "false")
        .parquet(folder)
    )


def table_stream(
    spark: SparkSession, folder: str, schema: StructType | str, parts_per_batch: int | None = 1, bytes_per_batch: int | None = None
) -> DataFrame:
    """Rows of a Parquet folder as a stream, a bounded number of parts per batch, or with None all parts that are there.

    ``bytes_per_batch`` bounds a batch by size instead, so that a
    table of many small parts does not take as many batches.

    Parts come in the order of their modification times. Where that is not the
    order of the rows, as in a table written by several tasks, a job that drops
    late rows needs all of them in one batch.
    """
    reader = spark.readStream.schema(schema)
    if bytes_per_batch:
        return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(folder)
    return (reader if parts_per_batch is None else reader.option("maxFilesPerTrigger", parts_per_batch)).parquet(folder)
