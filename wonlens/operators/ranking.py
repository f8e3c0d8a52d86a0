"""Places and running totals in one order over all rows, without one task that holds them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wonlens.session import shared_dir


def in_total_order(rows: DataFrame, order: Sequence[Column], amount: str) -> DataFrame:
    """Add ``place`` (from 1), ``before`` (sum of ``amount`` over the rows placed before) and ``overall`` (its sum over all).

    The rows are dealt out by ranges of the order and numbered within each
    range; the rows and amounts of the ranges before, one small row for each
    range, are added. The dealt rows are checkpointed under the shared folder,
    since a second evaluation could draw other ranges.
    """
    shared_dir(rows.sparkSession)
    dealt = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = dealt.groupBy("_range").agg(F.count("*").alias("_rows"), F.sum(amount).alias("_amount")).select(
        F.col("_range").alias("_of"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_amount").over(earlier), F.lit(0)).alias("_amount_before"),
        F.sum("_amount").over(every).alias("overall"),
    )
    inside = Window.partitionBy("_range").orderBy(*order)
    within = dealt.withColumn("_place", F.row_number().over(inside)).withColumn(
        "_within", F.coalesce(F.sum(amount).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    return within.join(ranges, F.col("_range") == F.col("_of")).select(
        *rows.columns,
        (F.col("_rows_before") + F.col("_place")).alias("place"),
        (F.col("_amount_before") + F.col("_within")).alias("before"),
        "overall",
    )
