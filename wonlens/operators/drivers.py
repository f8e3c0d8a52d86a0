"""Why sales changed between two years: prices, volume, mix, new and lost products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wonlens.operators.spellings import label_variants
from wonlens.schema import CATEGORY_FILLER


def revenue_change_drivers(sales: DataFrame, before: int = 2023, after: int = 2024) -> DataFrame:
    """The change of each category's value (quantity times unit price) between two years, split into its causes.

    ``price_effect`` is what the units sold after cost more than before,
    ``volume_effect`` the change of units at the old mean price, ``mix_effect``
    the shift towards dearer products. These three cover products sold in both
    years; ``new_value`` and ``lost_value`` the others. Refunds are left out.
    Rows are summed per spelling and product before spellings are unified.
    """
    year, value = F.year("order_date"), F.col("quantity").cast("double") * F.col("unit_price")
    sold = sales.where(year.isin(before, after) & (F.col("quantity") >= 1) & F.coalesce(F.col("amount") >= 0, F.lit(True)))
    sums = [
        F.coalesce(F.sum(F.when(year == y, what)), F.lit(0)).alias(f"{name}{i}")
        for i, y in enumerate((before, after))
        for name, what in (("u", F.col("quantity")), ("v", value))
    ]
    spelled = sold.groupBy("category", "product_name").agg(*sums)
    names = label_variants(sales, ["category"]).select("spelling", "label")
    label = F.coalesce("label", "category", F.lit(CATEGORY_FILLER)).alias("category")
    products = spelled.join(names, F.col("category") == F.col("spelling"), "left").groupBy(label, "product_name").agg(
        *[F.sum(c).alias(c) for c in ("u0", "v0", "u1", "v1")]
    )
    kept = (F.col("u0") > 0) & (F.col("u1") > 0)

    def total(what, rows=F.lit(True)):
        return F.coalesce(F.sum(F.when(rows, what)), F.lit(0.0))

    at_old_price = F.col("u1") * F.col("v0") / F.when(kept, F.col("u0"))
    summed = products.groupBy("category").agg(
        total(F.col("v0")).alias("value_before"),
        total(F.col("v1")).alias("value_after"),
        total(F.col("v1") - at_old_price, kept).alias("price_effect"),
        total(at_old_price, kept).alias("repriced"),
        *[total(F.col(c), kept).alias(f"kept_{c}") for c in ("u0", "u1", "v0")],
        total(F.col("v1"), F.col("u0") == 0).alias("new_value"),
        total(F.col("v0"), F.col("u1") == 0).alias("lost_value"),
    )
    old_mean = F.coalesce(F.col("kept_v0") / F.when(F.col("kept_u0") > 0, F.col("kept_u0")), F.lit(0.0))
    return summed.select(
        "category",
        "value_before",
        "value_after",
        "price_effect",
        ((F.col("kept_u1") - F.col("kept_u0")) * old_mean).alias("volume_effect"),
        (F.col("repriced") - F.col("kept_u1") * old_mean).alias("mix_effect"),
        "new_value",
        "lost_value",
    )
