"""Region and category totals as one parameterised Spark SQL query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wonlens.schema import CATEGORY_FILLER, REGION_FILLER

# Totals per (region, category) of the rows whose amount lies in [:lower, :upper];
# null keys take the filler labels. {sales} is the sales table.
GROUP_SALES_SQL = """
SELECT coalesce(region, :region_filler) AS region,
       coalesce(category, :category_filler) AS category,
       sum(amount) AS total,
       sum(amount) / count(*) AS mean,
       count(*) AS count
FROM {sales}
WHERE amount IS NOT NULL AND NOT isnan(amount)
  AND amount >= :lower AND amount <= :upper
GROUP BY coalesce(region, :region_filler), coalesce(category, :category_filler)
"""


def group_sales_sql(spark: SparkSession, sales: DataFrame, lower: float, upper: float) -> DataFrame:
    """Run the grouped totals through Spark SQL with bound parameters."""
    args = {
        "lower": float(lower),
        "upper": float(upper),
        "region_filler": REGION_FILLER,
        "category_filler": CATEGORY_FILLER,
    }
    return spark.sql(GROUP_SALES_SQL, args=args, sales=sales)
