"""Parquet tables of sales, landed CSV files and pending orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; the folder may be any Hadoop URI."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sale_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sale_records")


def sale_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sale_csv_files")


def pending_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pending_orders")
