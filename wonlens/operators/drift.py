"""How far the inputs of a model have moved from the rows that it learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wonlens.operators.ranking import in_total_order
from wonlens.schema import CATEGORICAL_COLUMNS

NUMBERS = ["quantity", "unit_price", "customer_age"]


def _values(df: DataFrame, side: str) -> DataFrame:
    """How many rows hold each value of each input, counted as ``side``."""
    cells = [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("label"), F.col(c).cast("bigint").alias("number")) for c in NUMBERS]
    cells += [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label"), F.lit(None).cast("bigint").alias("number")) for c in CATEGORICAL_COLUMNS]
    counted = df.select(F.inline(F.array(*cells))).groupBy("column_name", "label", "number").count()
    return counted.select("column_name", "label", "number", *[(F.col("count") if s == side else F.lit(0)).cast("bigint").alias(s) for s in ("learned", "new")])


def scoring_drift(learned: DataFrame, new: DataFrame, limit: float = 0.2) -> DataFrame:
    """(column_name, drift, unseen_rows, drifted): the population stability index of each model input.

    A number's bin is the tenth of the learned values that it falls in, a
    text's its label; null has a bin of its own. ``unseen_rows`` counts new
    rows with a label, or a number outside the range, that was never learned.
    Both tables are reduced to counts of distinct values first, and the bins
    follow from running totals of these counts.
    """
    values = _values(learned, "learned").union(_values(new, "new")).groupBy("column_name", "label", "number").agg(
        F.sum("learned").alias("learned"), F.sum("new").alias("new")
    )
    ordered = in_total_order(values.where("number IS NOT NULL").drop("label"), [F.col("column_name"), F.col("number")], "learned")
    whole = ordered.groupBy(F.col("column_name").alias("_of")).agg(F.min("before").alias("_first"), F.sum("learned").alias("_rows"))
    below = F.col("before") - F.col("_first")
    # The i-th limit lies below a value if at least i tenths of the learned values do.
    tenth = F.least(F.floor(below * 10 / F.greatest("_rows", F.lit(1))), F.lit(9))
    outside = (F.col("learned") == 0) & ((below == 0) | (below == F.col("_rows")))
    numbers = ordered.join(whole, F.col("column_name") == F.col("_of")).select("column_name", tenth.cast("string").alias("bin"), "learned", "new", outside.alias("unseen"))
    unseen = F.col("label").isNotNull() & (F.col("learned") == 0)
    others = values.where("number IS NULL").select("column_name", F.col("label").alias("bin"), "learned", "new", unseen.alias("unseen"))
    bins = numbers.union(others).groupBy("column_name", "bin").agg(
        F.sum("learned").alias("learned"), F.sum("new").alias("new"), F.sum(F.when(F.col("unseen"), F.col("new")).otherwise(0)).alias("unseen")
    )
    sizes = bins.groupBy(F.col("column_name").alias("_of")).agg(*[(F.sum(s) + 0.5 * F.count("*")).alias(f"_{s}") for s in ("learned", "new")])
    expected, actual = ((F.col(s) + 0.5) / F.col(f"_{s}") for s in ("learned", "new"))
    drift = bins.join(sizes, F.col("column_name") == F.col("_of")).groupBy("column_name").agg(
        F.sum((actual - expected) * F.ln(actual / expected)).alias("drift"), F.sum("unseen").alias("unseen_rows")
    )
    return drift.withColumn("drifted", F.col("drift") >= limit)
