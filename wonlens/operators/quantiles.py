"""Exact and approximate quantiles that stay distributed.

Spark's exact ``percentile`` aggregate buffers every value of a group in one
task, which does not survive a group holding a third of a very large table.
``exact_quantiles`` instead takes two passes with partial aggregation. The
first is a mergeable ``percentile_approx`` sketch, which puts a narrow bracket
around each wanted rank. The second counts each row once: under its value where
it lies in a bracket, else under the gap between two brackets. Running totals
of these counts give the exact ranks. The path is the same for every size.

Quantiles use linear interpolation at position ``h = (n - 1) p`` of the
sorted values, counted from 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default relative rank error of the bracketing sketch (1 / accuracy).
DEFAULT_ACCURACY = 10_000


def valid_double(df: DataFrame, column: str) -> Column:
    """The column as double, with NaN turned into null."""
    kind = df.schema[column].dataType
    col = F.col(column)
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(col), col.cast("double"))
    return col.cast("double")


def long_values(df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into ``(*group_by, column_name, x)``, keeping valid values only."""
    keys = [F.col(g) for g in group_by]
    if len(columns) == 1:
        c = columns[0]
        out = df.select(*keys, F.lit(c).alias("column_name"), valid_double(df, c).alias("x"))
    else:
        cells = F.array(
            *[F.struct(F.lit(c).alias("column_name"), valid_double(df, c).alias("x")) for c in columns]
        )
        out = df.select(*keys, F.explode(cells).alias("_cell")).select(
            *group_by, "_cell.column_name", "_cell.x"
        )
    return out.where(F.col("x").isNotNull())


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    group_by: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Approximate quantiles with rank error at most ``n / accuracy``.

    Returns ``(*group_by, column_name, n, quantiles)`` where ``quantiles`` is an
    array aligned with ``probabilities``; ``n`` is exact.
    """
    long = long_values(df, columns, group_by)
    return long.groupBy(*group_by, "column_name").agg(
        F.count("x").alias("n"),
        F.percentile_approx("x", list(probabilities), accuracy).alias("quantiles"),
    )


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    group_by: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Exact linearly interpolated quantiles per group and column.

    Returns one row per ``(*group_by, column_name, p)`` with columns
    ``n`` (valid values) and ``value``. Null and NaN values are left out; a
    group and column without any valid value has no row.
    """
    probabilities = sorted({float(p) for p in probabilities})
    keys = [f"k{i}" for i in range(len(group_by))]
    rows = df.select(
        *[F.col(g).alias(k) for g, k in zip(group_by, keys)], *[valid_double(df, c).alias(f"x{i}") for i, c in enumerate(columns)]
    )

    # Three times the sketch's error to each side; as fractions of the group.
    reach = 3.0 / accuracy
    probes = [min(1.0, max(0.0, p + side)) for p in probabilities for side in (-reach, reach)]
    sketch = rows.groupBy(*keys).agg(
        *[F.count(f"x{i}").alias(f"n{i}") for i in range(len(columns))],
        *[F.percentile_approx(f"x{i}", probes, accuracy).alias(f"q{i}") for i in range(len(columns))],
    )
    if keys:
        found = sketch.select(*[F.col(k).alias(f"of_{k}") for k in keys], *sketch.columns[len(keys) :])
        same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
        rows, one = rows.join(found, same), None
    else:
        one = sketch.first()

    def cell(i: int) -> Column:
        """Where a value counts: gap number, and the value itself if it lies in a bracket."""
        x = F.col(f"x{i}")
        n = F.lit(one[f"n{i}"]) if one else F.col(f"n{i}")
        ends = F.array(*[F.lit(q) for q in one[f"q{i}"] or []]).cast("array<double>") if one else F.col(f"q{i}")
        # A bracket reaches at least two ranks to each side; where the sketch cannot promise that, it takes all values.
        sure = n * F.lit(reach) >= 6
        gap, inside = F.lit(0), F.lit(False)
        for t in range(len(probabilities)):
            low, high = F.get(ends, F.lit(2 * t)), F.get(ends, F.lit(2 * t + 1))
            gap = gap + F.when(sure & (x > high), 1).otherwise(0)
            inside = inside | ~sure | ((x >= low) & (x <= high))
        return F.struct(F.lit(i).alias("c"), n.alias("n"), gap.alias("gap"), F.when(inside, x).alias("v"), x.isNotNull().alias("valid"))

    cells = rows.select(*keys, cell(0).alias("cell")) if len(columns) == 1 else rows.select(*keys, F.explode(F.array(*map(cell, range(len(columns))))).alias("cell"))
    cells = cells.select(*keys, "cell.*").where("valid").groupBy(*keys, "c", "n", "gap", "v").count()
    # A gap's rows lie below the bracket that follows it. The running total streams over sorted rows and holds none of them.
    up_to = Window.partitionBy(*keys, "c").orderBy("gap", F.col("v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = cells.withColumn("end", F.sum("count").over(up_to)).withColumn("start", F.col("end") - F.col("count"))

    def at(position: Column) -> Column:
        return F.max(F.when((F.col("start") <= position) & (position < F.col("end")), F.col("v")))

    places = [(F.col("n") - 1) * F.lit(p) for p in probabilities]
    picked = ranked.groupBy(*keys, "c", "n").agg(
        *[at(F.floor(h)).alias(f"a{t}") for t, h in enumerate(places)], *[at(F.ceil(h)).alias(f"b{t}") for t, h in enumerate(places)]
    )

    def value(t: int) -> Column:
        a, b = F.col(f"a{t}"), F.col(f"b{t}")
        missed = F.raise_error(F.lit("a rank lies outside its bracket")).cast("double")
        return F.when(a.isNull() | b.isNull(), missed).when(a == b, a).otherwise(a + (b - a) * (places[t] - F.floor(places[t])))

    names = F.array(*[F.lit(c) for c in columns])
    values = F.array(*[F.struct(F.lit(p).alias("p"), value(t).alias("value")) for t, p in enumerate(probabilities)])
    out = picked.select(*[F.col(k).alias(g) for g, k in zip(group_by, keys)], F.get(names, "c").alias("column_name"), "n", F.explode(values).alias("q"))
    return out.select(*group_by, "column_name", "q.p", "n", "q.value")
