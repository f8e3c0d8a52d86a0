"""IQR outlier bounds, the inclusive filter, key filling and the cleaning audit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wonlens.operators.quantiles import DEFAULT_ACCURACY, approx_quantiles, exact_quantiles, valid_double
from wonlens.schema import CATEGORY_FILLER, REGION_FILLER

IQR_FACTOR = 1.5


@dataclass(frozen=True)
class IQRBounds:
    q1: float
    q3: float

    @property
    def iqr(self) -> float:
        return self.q3 - self.q1

    @property
    def lower(self) -> float:
        return self.q1 - IQR_FACTOR * self.iqr

    @property
    def upper(self) -> float:
        return self.q3 + IQR_FACTOR * self.iqr

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.q1, self.q3, self.iqr, self.lower, self.upper)],
            "q1 double, q3 double, iqr double, lower double, upper double",
        )


def is_valid(df: DataFrame, column: str = "amount") -> Column:
    """True where the value is neither null nor NaN."""
    return valid_double(df, column).isNotNull()


def iqr_bounds(df: DataFrame, column: str = "amount") -> IQRBounds:
    """Exact Q1 and Q3 of the valid values; raises ValueError when there is none."""
    q = exact_quantiles(df, [column], [0.25, 0.75]).collect()
    if not q:
        raise ValueError(f"column {column!r} has no valid (non-null, non-NaN) value")
    by_p = {row["p"]: row["value"] for row in q}
    return IQRBounds(by_p[0.25], by_p[0.75])


def approx_iqr_bounds(df: DataFrame, column: str = "amount", accuracy: int = DEFAULT_ACCURACY, group_by: Sequence[str] = ()) -> DataFrame:
    """IQR bounds from sketch quartiles, one row per group; each quartile's rank error is at most n / accuracy."""
    q = approx_quantiles(df, [column], [0.25, 0.75], group_by, accuracy)
    q1, q3 = F.col("quantiles")[0], F.col("quantiles")[1]
    return q.where(F.col("n") > 0).select(
        *group_by,
        F.col("n"),
        q1.alias("q1"),
        q3.alias("q3"),
        (q3 - q1).alias("iqr"),
        (q1 - F.lit(IQR_FACTOR) * (q3 - q1)).alias("lower"),
        (q3 + F.lit(IQR_FACTOR) * (q3 - q1)).alias("upper"),
    )


def within(df: DataFrame, lower: float, upper: float, column: str = "amount") -> Column:
    """Valid and inside ``[lower, upper]``, both ends included."""
    col = F.col(column)
    return is_valid(df, column) & (col >= F.lit(float(lower))) & (col <= F.lit(float(upper)))


def iqr_filter(df: DataFrame, lower: float, upper: float, column: str = "amount") -> DataFrame:
    """Rows whose value is valid and inside the bounds; rows are otherwise unchanged."""
    return df.where(within(df, lower, upper, column))


def fill_missing_keys(
    df: DataFrame, region_label: str = REGION_FILLER, category_label: str = CATEGORY_FILLER
) -> DataFrame:
    """Null region and category get filler labels; nothing else is touched."""
    fills = {"region": region_label, "category": category_label}
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(fills[c])).alias(c) if c in fills else F.col(c)
            for c in df.columns
        ]
    )


def clean_sales(df: DataFrame, column: str = "amount") -> tuple[DataFrame, IQRBounds]:
    """Exact IQR bounds, the inclusive filter and filled keys, in one step."""
    bounds = iqr_bounds(df, column)
    return fill_missing_keys(iqr_filter(df, bounds.lower, bounds.upper, column)), bounds


def audit_metrics(df: DataFrame, bounds: IQRBounds, column: str = "amount") -> list[Column]:
    """Aggregates that account for every row; a plan can also observe them in passing."""
    valid = is_valid(df, column)
    inside = within(df, bounds.lower, bounds.upper, column)
    return [
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(inside).alias("rows_after"),
        F.count_if(~valid).alias("missing_removed"),
        F.count_if(valid & ~inside).alias("outlier_removed"),
    ]


def removal_audit(df: DataFrame, bounds: IQRBounds, column: str = "amount") -> DataFrame:
    """One row accounting for every dropped row: missing amounts apart from outliers."""
    return df.agg(*audit_metrics(df, bounds, column)).select("*", F.lit(bounds.lower).alias("lower"), F.lit(bounds.upper).alias("upper"))


def category_bounds(df: DataFrame, group: str = "category", column: str = "amount") -> DataFrame:
    """Exact IQR bounds per group label (null group becomes its filler label)."""
    filled = fill_missing_keys(df) if group in ("region", "category") else df
    q = exact_quantiles(filled, [column], [0.25, 0.75], group_by=[group])
    wide = q.groupBy(group).agg(
        F.first("n").alias("n"),
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    return wide.select(
        group,
        F.col("n").cast(T.LongType()).alias("n"),
        "q1",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - F.lit(IQR_FACTOR) * iqr).alias("lower"),
        (F.col("q3") + F.lit(IQR_FACTOR) * iqr).alias("upper"),
    )


def removal_audit_by_group(df: DataFrame, group: str = "category", column: str = "amount") -> DataFrame:
    """Audit when each row is judged against its own group's bounds."""
    filled = fill_missing_keys(df) if group in ("region", "category") else df
    bounds = category_bounds(filled, group, column).select(group, "lower", "upper")
    joined = filled.join(bounds, on=group, how="left")
    valid = is_valid(filled, column)
    x = F.col(column)
    inside = valid & (x >= F.col("lower")) & (x <= F.col("upper"))
    return joined.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(inside).alias("rows_after"),
        F.count_if(~valid).alias("missing_removed"),
        F.count_if(valid & ~inside).alias("outlier_removed"),
    )
