"""wonlens: sales analytics on Spark.

Cleaning with exact IQR bounds, grouped totals and rankings, monthly trends,
hypothesis tests, chart tables, CSV intake checks, streaming intake and
regression models, all expressed as DataFrame and Spark SQL plans.
"""

from wonlens.schema import CATEGORY_FILLER, REGION_FILLER, SALE_COLUMNS

__all__ = ["CATEGORY_FILLER", "REGION_FILLER", "SALE_COLUMNS"]
