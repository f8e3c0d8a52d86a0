"""Order numbers that occur more than once: exact repeats, corrected re-sends and contradictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wonlens.schema import SALE_COLUMN_NAMES

# What a corrected re-send of an order may change.
CORRECTED = ["quantity", "amount"]


def duplicate_order_audit(sales: DataFrame) -> DataFrame:
    """One row that splits all rows into first rows of orders, repeats, re-sends and conflicts.

    Repeats agree in every column. The distinct rows of an order are re-sent if
    they differ in quantity and amount only, and conflicting otherwise. The
    smallest and the largest of the other columns tell which, so no order's
    rows are ever gathered.
    """
    distinct = sales.groupBy(*SALE_COLUMN_NAMES).agg(F.count("*").alias("copies"))
    fixed = F.struct(*[c for c in SALE_COLUMN_NAMES if c not in ("order_id", *CORRECTED)])
    orders = distinct.groupBy("order_id").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("versions"), (F.min(fixed) == F.max(fixed)).alias("same")
    )
    several, extra = F.col("versions") > 1, F.col("versions") - 1

    def total(value):
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    return orders.agg(
        total(F.col("copies")).alias("rows"),
        F.count("*").alias("orders"),
        total(F.col("copies") - F.col("versions")).alias("repeat_rows"),
        F.count_if(several & F.col("same")).alias("resent_orders"),
        total(F.when(F.col("same"), extra)).alias("resent_rows"),
        F.count_if(several & ~F.col("same")).alias("conflicting_orders"),
        total(F.when(~F.col("same"), extra)).alias("conflicting_rows"),
    )
