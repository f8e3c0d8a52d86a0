"""Human-readable forms of group results: money labels and aligned text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wonlens.functions.labels import aligned_line, currency_label, display_width


def currency_labels(groups: DataFrame) -> DataFrame:
    """Group totals and means with Korean money labels."""
    return groups.select(
        "region",
        "category",
        "total",
        currency_label(F.col("total")).alias("total_label"),
        currency_label(F.col("mean")).alias("mean_label"),
    )


HEADER = ["rank", "region", "category", "total", "mean", "count"]
NUMBERS = [False, False, False, True, True, True]


def fixed_width_lines(top: DataFrame) -> DataFrame:
    """Aligned text lines of ranked groups: header as line 0, then one line per rank.

    Wide characters take two cells, so columns line up in a terminal. The
    input is a top-N table, so the column widths are one small aggregate.
    """
    spark = top.sparkSession
    cells = top.select(
        F.col("rank").cast("int").alias("line_no"),
        F.col("rank").cast("string").alias("c0"),
        F.col("region").alias("c1"),
        F.col("category").alias("c2"),
        currency_label(F.col("total")).alias("c3"),
        currency_label(F.col("mean")).alias("c4"),
        F.format_number(F.col("count"), 0).alias("c5"),
    )
    header = spark.createDataFrame([tuple([0] + HEADER)], "line_no int, c0 string, c1 string, c2 string, c3 string, c4 string, c5 string")
    table = header.unionByName(cells)
    widths = table.agg(*[F.max(display_width(F.col(f"c{i}"))).alias(f"w{i}") for i in range(6)]).first()
    line = aligned_line([F.col(f"c{i}") for i in range(6)], [widths[f"w{i}"] for i in range(6)], NUMBERS)
    return table.select("line_no", line.alias("line")).select("line_no", "line", display_width(F.col("line")).alias("display_width"))
