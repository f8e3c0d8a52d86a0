"""Raw sales turned into one table to trust, with contradicting orders set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from wonlens.operators.audit import is_inflated
from wonlens.operators.quantiles import valid_double
from wonlens.operators.spellings import unify_labels
from wonlens.plans.writers import default_dest, write_table
from wonlens.schema import CATEGORICAL_COLUMNS, SALE_COLUMN_NAMES

STATUSES = ("accepted", "review")


def curate(sales: DataFrame) -> DataFrame:
    """The sales with labels unified, inflated amounts corrected, NaN amounts null, and equal rows merged.

    ``copies`` counts the rows that a row stands for, ``changed`` tells whether
    any of them was altered, and ``status`` is ``review`` where the order number
    still has other rows. Curating the result again changes nothing.
    """
    sent = [F.col(c).alias(f"_sent_{c}") for c in (*CATEGORICAL_COLUMNS, "amount")]
    labelled = unify_labels(sales.select(*SALE_COLUMN_NAMES, *sent), CATEGORICAL_COLUMNS)
    worth = F.col("quantity").cast("double") * F.col("unit_price").cast("double")
    corrected = labelled.withColumn("amount", F.when(is_inflated(labelled), worth).otherwise(valid_double(labelled, "amount")))
    altered = F.lit(False)
    for c in (*CATEGORICAL_COLUMNS, "amount"):
        altered = altered | ~F.col(c).eqNullSafe(F.col(f"_sent_{c}"))
    merged = corrected.groupBy(*SALE_COLUMN_NAMES).agg(F.count("*").alias("copies"), F.max(altered).alias("changed"))
    contested = merged.groupBy(F.col("order_id").alias("_order")).count().where("count > 1").select("_order")
    status = F.when(F.col("_order").isNull(), STATUSES[0]).otherwise(STATUSES[1])
    return merged.join(contested, F.col("order_id") == F.col("_order"), "left").withColumn("status", status).drop("_order")


def curated_sales(spark: SparkSession, sales: DataFrame, dest: str | None = None) -> DataFrame:
    """Write the accepted rows and those for review as a table each, replacing earlier ones; return both, read back."""
    base = dest or default_dest(spark, "curated")
    rows = curate(sales).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for status in STATUSES:
            write_table(rows.where(F.col("status") == status), f"{base}/{status}_sales")
    finally:
        rows.unpersist()
    return spark.read.schema(rows.schema).parquet(*[f"{base}/{status}_sales" for status in STATUSES])
