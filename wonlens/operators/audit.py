"""Inflated amounts: rows whose amount is 8 to 15 times quantity x unit price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wonlens.operators.cleaning import IQRBounds, fill_missing_keys, is_valid, within

INFLATION_RANGE = (8.0, 15.0)


def _ratio(df: DataFrame):
    base = F.col("quantity").cast("double") * F.col("unit_price").cast("double")
    considered = is_valid(df) & (base > 0)
    return considered, F.when(considered, F.col("amount") / base)


def is_inflated(df: DataFrame) -> Column:
    """True where the amount is valid and 8 to 15 times quantity x unit price."""
    considered, ratio = _ratio(df)
    return considered & ratio.between(*INFLATION_RANGE)


def inflated_amount_audit(df: DataFrame, bounds: IQRBounds) -> DataFrame:
    """Inflated rows among those the IQR filter keeps and among those it removes."""
    considered, ratio = _ratio(df)
    lo, hi = INFLATION_RANGE
    inflated = considered & (ratio >= lo) & (ratio <= hi)
    kept = within(df, bounds.lower, bounds.upper)
    parts = []
    for name, side in (("kept", considered & kept), ("outlier", considered & ~kept)):
        parts += [
            F.count_if(side).alias(f"{name}_rows"),
            F.count_if(side & inflated).alias(f"{name}_inflated"),
            F.min(F.when(side & inflated, ratio)).alias(f"{name}_min"),
            F.max(F.when(side & inflated, ratio)).alias(f"{name}_max"),
        ]
    agg = df.agg(*parts)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("verdict"),
                F.col(f"{name}_rows").alias("rows"),
                F.col(f"{name}_inflated").alias("inflated"),
                F.when(F.col(f"{name}_rows") > 0, F.col(f"{name}_inflated") / F.col(f"{name}_rows")).alias("inflated_share"),
                F.col(f"{name}_min").alias("min_ratio"),
                F.col(f"{name}_max").alias("max_ratio"),
            )
            for name in ("kept", "outlier")
        ]
    )
    return agg.select(F.explode(rows).alias("_r")).select("_r.*")


def inflated_by_region(df: DataFrame) -> DataFrame:
    """Share of inflated amounts per region label, before any outlier removal."""
    filled = fill_missing_keys(df)
    considered, ratio = _ratio(filled)
    lo, hi = INFLATION_RANGE
    per = filled.where(considered).groupBy("region").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if((ratio >= lo) & (ratio <= hi)).alias("inflated")
    )
    return per.select("region", "rows", "inflated", (F.col("inflated") / F.col("rows")).alias("inflated_share"))
