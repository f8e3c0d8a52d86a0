"""Numbers behind the distribution charts: histogram, density curve and box plots."""

from __future__ import annotations

import math

from numpy.polynomial.hermite_e import herme2poly
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wonlens.operators.quantiles import exact_quantiles


def histogram(cleaned: DataFrame, bins: int = 50, column: str = "amount") -> DataFrame:
    """Equal-width bins over [min, max]; the maximum falls in the last bin; empty bins included."""
    spark = cleaned.sparkSession
    x = F.col(column)
    span = cleaned.agg(F.min(x).alias("lo"), F.max(x).alias("hi"), F.count(x).alias("n")).first()
    lo, hi = span["lo"], span["hi"]
    schema = "bin int, bin_lo double, bin_hi double, count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    if lo == hi:
        return spark.createDataFrame([(0, float(lo), float(hi), span["n"])], schema)
    width = (hi - lo) / bins

    def edge(b):
        return F.lit(lo) + b.cast("double") * F.lit(width)

    guess = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(0)), F.lit(bins - 1)).cast("int")
    # Rounding in the division can land a value one bin off its [lo_i, hi_i) edges.
    fixed = (
        F.when((guess > 0) & (x < edge(guess)), guess - 1)
        .when((guess < bins - 1) & (x >= edge(guess + 1)), guess + 1)
        .otherwise(guess)
    )
    counts = cleaned.where(x.isNotNull()).groupBy(fixed.alias("bin")).count()
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left")
    return out.select(
        "bin",
        edge(F.col("bin")).alias("bin_lo"),
        F.when(F.col("bin") == bins - 1, F.lit(float(hi))).otherwise(edge(F.col("bin") + 1)).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


# Kernel expansion of the density curve: cells per bandwidth, and terms kept for each cell.
CELLS_PER_BANDWIDTH = 4
TERMS = 16


def density_curve(cleaned: DataFrame, points: int = 200, column: str = "amount") -> DataFrame:
    """Gaussian kernel density on an even grid, Scott's bandwidth s * n^(-1/5).

    A fast Gauss transform: one aggregate sums the first powers of the distance
    to the centre of each row's cell, a fraction of a bandwidth wide. The
    kernels of a cell then add up to a polynomial times one kernel at its
    centre. The cost beyond that aggregate depends on the number of cells,
    which grows with n^(1/5), and not on the number of distinct amounts.
    """
    spark = cleaned.sparkSession
    x = F.col(column)
    st = cleaned.agg(F.count(x).alias("n"), F.stddev_samp(x).alias("s"), F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    n, s, lo, hi = st["n"], st["s"], st["lo"], st["hi"]
    step = (hi - lo) / (points - 1) if (lo is not None and points > 1) else 0.0
    grid = spark.range(points).select(
        F.col("id").cast("int").alias("point"), (F.lit(lo if lo is not None else 0.0) + F.col("id") * F.lit(step)).alias("x")
    )
    if not n or s is None or s == 0:
        return grid.select("point", "x", F.lit(None).cast("double").alias("density"))
    h = s * n ** (-0.2)
    at = (x - F.lit(lo)) / F.lit(h)
    placed = cleaned.where(x.isNotNull()).select(F.floor(at * CELLS_PER_BANDWIDTH).alias("cell"), at.alias("at"))
    centre = (F.col("cell") + 0.5) / CELLS_PER_BANDWIDTH
    moments = placed.select("cell", (F.col("at") - centre).alias("t")).groupBy("cell").agg(*[F.sum(F.pow("t", F.lit(j))).alias(f"m{j}") for j in range(TERMS)])
    # exp(-(z - t)^2 / 2) = exp(-z^2 / 2) * sum of He_j(z) t^j / j!, with the Hermite polynomials He_j.
    hermite = [herme2poly([0] * j + [1]) for j in range(TERMS)]
    factors = [
        sum((F.col(f"m{j}") * float(hermite[j][k] / math.factorial(j)) for j in range(k, TERMS) if hermite[j][k]), F.lit(0.0)).alias(f"c{k}")
        for k in range(TERMS)
    ]
    cells = moments.select("cell", *factors).withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    cells = cells.withColumn("z", F.col("point") * F.lit(step / h) - centre)
    total = F.col(f"c{TERMS - 1}")
    for k in reversed(range(TERMS - 1)):
        total = total * F.col("z") + F.col(f"c{k}")
    sums = cells.groupBy("point").agg(F.sum(total * F.exp(-0.5 * F.col("z") * F.col("z"))).alias("k"))
    scale = 1.0 / (n * h * math.sqrt(2.0 * math.pi))
    return grid.join(sums, "point", "left").select(
        "point", "x", (F.coalesce(F.col("k"), F.lit(0.0)) * F.lit(scale)).alias("density")
    )


def box_stats(cleaned: DataFrame, group: str = "region", column: str = "amount") -> DataFrame:
    """Per group: exact quartiles, Tukey whiskers within the group and the outlier count."""
    q = exact_quantiles(cleaned, [column], [0.25, 0.5, 0.75], group_by=[group])
    quart = q.groupBy(group).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name) for p, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]],
    )
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(
        group, "n", "q1", "median", "q3", (F.col("q1") - 1.5 * iqr).alias("_lf"), (F.col("q3") + 1.5 * iqr).alias("_hf")
    )
    x = F.col(column)
    # Null-safe on both joins: rows without a label are a group of their own.
    limits = fences.select(F.col(group).alias("_group"), "_lf", "_hf")
    joined = cleaned.where(x.isNotNull()).select(group, column).join(limits, F.col(group).eqNullSafe(F.col("_group")))
    whiskers = joined.groupBy(group).agg(
        F.min(F.when(x >= F.col("_lf"), x)).alias("whisker_low"),
        F.max(F.when(x <= F.col("_hf"), x)).alias("whisker_high"),
        F.count_if((x < F.col("_lf")) | (x > F.col("_hf"))).alias("outliers"),
    )
    whiskers = whiskers.withColumnRenamed(group, "_group")
    return fences.join(whiskers, F.col(group).eqNullSafe(F.col("_group"))).select(
        group, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("outliers").cast("bigint").alias("outliers"),
    )
