"""Products classed for stock planning, by their weight in sales and by how steady their demand is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wonlens.operators.ranking import in_total_order


def product_classes(
    cleaned: DataFrame, value_limits: tuple[float, float] = (0.8, 0.95), variation_limits: tuple[float, float] = (0.5, 1.0)
) -> DataFrame:
    """(product_name, rank, total, value_class, variation, demand_class), the largest total first.

    A product is in class A while the products ranked before it make up less
    than the first value limit of all sales, in B below the second, else in C.
    Its demand is X, Y or Z by the deviation of its monthly units relative to
    their mean, months without a sale counting as zero. Sales are summed per
    product and month first, so a product keeps one number for each month.
    """
    first, last = cleaned.agg(F.min("order_date"), F.max("order_date")).first()
    months = (last.year - first.year) * 12 + last.month - first.month + 1 if first else 0
    monthly = cleaned.groupBy("product_name", F.trunc("order_date", "month").alias("month")).agg(
        F.sum("amount").alias("total"), F.sum("quantity").cast("double").alias("units")
    )
    products = monthly.groupBy("product_name").agg(F.sum("total").alias("total"), F.sum("units").alias("units"), F.collect_list("units").alias("by_month"))
    mean = F.col("units") / F.lit(float(max(months, 1)))
    squares = F.aggregate("by_month", F.lit(0.0), lambda total, units: total + (units - mean) * (units - mean))
    idle = (F.lit(months) - F.size("by_month")) * mean * mean
    variation = F.when(mean != 0, F.sqrt((squares + idle) / F.lit(float(months - 1))) / mean) if months > 1 else F.lit(None).cast("double")
    ranked = in_total_order(products.select("product_name", "total", variation.alias("variation")), [F.desc("total"), F.asc("product_name")], "total")

    def classed(value, limits, names):
        return F.when(value(limits[0]), names[0]).when(value(limits[1]), names[1]).otherwise(names[2])

    return ranked.select(
        "product_name",
        F.col("place").alias("rank"),
        "total",
        classed(lambda limit: F.col("before") < F.col("overall") * limit, value_limits, "ABC").alias("value_class"),
        "variation",
        classed(lambda limit: F.col("variation") <= limit, variation_limits, "XYZ").alias("demand_class"),
    )
