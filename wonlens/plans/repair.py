"""Inflated amounts set back to quantity times unit price, as an alternative to dropping outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wonlens.operators import cleaning
from wonlens.operators.audit import is_inflated
from wonlens.plans.writers import default_dest, write_table


def repaired_sales(sales: DataFrame) -> DataFrame:
    """Rows with a valid amount; ``amount`` is repaired where inflated and ``original_amount`` holds what was sent."""
    worth = F.col("quantity").cast("double") * F.col("unit_price").cast("double")
    valid = sales.where(cleaning.is_valid(sales)).withColumn("original_amount", F.col("amount"))
    return valid.withColumn("amount", F.when(is_inflated(sales), worth).otherwise(F.col("amount")))


def repair_inflated_sales(spark: SparkSession, sales: DataFrame, dest: str | None = None) -> DataFrame:
    """Write the repaired sales and compare, per category, their revenue with what dropping outliers would leave."""
    path = f"{dest or default_dest(spark, 'repaired')}/repaired_sales"
    bounds = cleaning.iqr_bounds(sales)
    write_table(repaired_sales(sales), path)
    rows = cleaning.fill_missing_keys(spark.read.parquet(path))
    sent = F.col("original_amount")
    totals = rows.groupBy("category").agg(
        F.count_if(sent != F.col("amount")).alias("repaired_rows"),
        F.sum(sent).alias("raw_total"),
        F.sum("amount").alias("repaired_total"),
        F.coalesce(F.sum(F.when(sent.between(bounds.lower, bounds.upper), sent)), F.lit(0.0)).alias("kept_total"),
    )
    lost = F.when(F.col("repaired_total") != 0, 1 - F.col("kept_total") / F.col("repaired_total"))
    return totals.withColumn("lost_share", lost)
