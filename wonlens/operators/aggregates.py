"""Grouped totals, rankings and top-k over cleaned sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wonlens.schema import RESULT_COLUMNS


def group_totals(df: DataFrame, keys: Sequence[str], measure: str = "amount") -> DataFrame:
    """Per key: ``total`` (sum), ``mean`` (total / count) and ``count`` (rows)."""
    return (
        df.groupBy(*keys)
        .agg(F.sum(measure).alias("total"), F.count(F.lit(1)).alias("count"))
        .select(*keys, "total", (F.col("total") / F.col("count")).alias("mean"), "count")
    )


def group_sales(cleaned: DataFrame) -> DataFrame:
    """Sales per region and category of cleaned rows."""
    return group_totals(cleaned, ["region", "category"]).select(*RESULT_COLUMNS)


def sort_groups(groups: DataFrame) -> DataFrame:
    """One total order: total descending, then region, then category by code point.

    The input has one row per group (a few hundred at most), so ranking it in
    one window partition is cheap.
    """
    order = Window.orderBy(F.col("total").desc(), F.col("region").asc(), F.col("category").asc())
    return groups.select(F.row_number().over(order).cast("int").alias("rank"), *RESULT_COLUMNS)


def top_groups(groups: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` groups of ``sort_groups``; the limit is planned as a top-k."""
    top = groups.orderBy(F.col("total").desc(), F.col("region").asc(), F.col("category").asc()).limit(n)
    return sort_groups(top)


def top_per_partition(
    df: DataFrame, partition: str, order_desc: str, tie: str, k: int, keep: Sequence[str]
) -> DataFrame:
    """Rows ranked 1..k within each partition value (descending measure, ties ascending)."""
    w = Window.partitionBy(partition).orderBy(F.col(order_desc).desc(), F.col(tie).asc())
    ranked = df.select(*df.columns, F.row_number().over(w).cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= k).select(partition, "rank", *keep)


def top_categories_per_region(groups: DataFrame, k: int = 3) -> DataFrame:
    """Within each region, the k categories with the largest totals."""
    return top_per_partition(groups, "region", "total", "category", k, ["category", "total", "count"])


def top_products_per_category(cleaned: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling products of each category.

    Totals are aggregated per (category, product) first, with map-side partial
    aggregation, so a product holding a tenth of all rows adds one row per task
    to the shuffle; the ranking window then sees one row per product.
    """
    per_product = group_totals(cleaned, ["category", "product_name"])
    return top_per_partition(per_product, "category", "total", "product_name", k, ["product_name", "total", "count"])


def group_sales_by_product(cleaned: DataFrame) -> DataFrame:
    return group_totals(cleaned, ["product_name"])


def group_sales_by_month(cleaned: DataFrame) -> DataFrame:
    with_month = cleaned.withColumn("month", F.trunc("order_date", "month"))
    return group_totals(with_month, ["month", "region", "category"])


def group_mean_spread(cleaned: DataFrame, group: str = "region") -> DataFrame:
    """Lowest and highest group mean and their relative gap (ties to the smaller label)."""
    means = cleaned.groupBy(group).agg(F.avg("amount").alias("mean"))
    low = F.min_by(F.col(group), F.struct(F.col("mean"), F.col(group)))
    high = F.min_by(F.col(group), F.struct(-F.col("mean"), F.col(group)))
    spread = means.agg(
        F.count(F.lit(1)).alias("groups"),
        low.alias("min_group"),
        F.min("mean").alias("min_mean"),
        high.alias("max_group"),
        F.max("mean").alias("max_mean"),
    )
    return spread.select(
        "groups",
        "min_group",
        "min_mean",
        "max_group",
        "max_mean",
        F.when(F.col("min_mean") != 0, (F.col("max_mean") - F.col("min_mean")) / F.col("min_mean")).alias(
            "relative_gap"
        ),
    )


def bar_chart_data(cleaned: DataFrame) -> DataFrame:
    """Totals and counts on the full region x category grid, zero for empty pairs.

    The levels come from the grouped totals, so the sales are read once. The
    grid pairs labels, not rows, and has the size of the result.
    """
    observed = cleaned.groupBy("region", "category").agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("count"))
    regions, categories = (observed.select(c).distinct() for c in ("region", "category"))
    return regions.crossJoin(categories).join(observed, on=["region", "category"], how="left").select(
        "region",
        "category",
        F.coalesce(F.col("total"), F.lit(0.0)).alias("total"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
