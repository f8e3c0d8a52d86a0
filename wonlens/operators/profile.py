"""Table profile, missing-value counts and numeric summaries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wonlens.operators.quantiles import exact_quantiles, valid_double

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _missing(df: DataFrame, c: str):
    kind = df.schema[c].dataType
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def count_metrics(df: DataFrame) -> list[Column]:
    """Aggregates of which ``profile_table`` and ``null_counts`` are made; a plan can also observe them in passing."""
    return [F.count(F.lit(1)).alias("rows"), *[F.count_if(~_missing(df, c)).alias(f"filled_{i}") for i, c in enumerate(df.columns)]]


def profile_table(df: DataFrame, counts: Mapping[str, int] | None = None) -> DataFrame:
    """Per column: position, name, declared type, table rows and non-missing values. One pass, or none with ``counts`` given."""
    counts = counts or df.agg(*count_metrics(df)).first().asDict()
    rows = [(i + 1, f.name, f.dataType.simpleString(), counts["rows"], counts[f"filled_{i}"]) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string, rows bigint, non_missing bigint")


def null_counts(df: DataFrame, counts: Mapping[str, int] | None = None) -> DataFrame:
    """Nulls per column; NaN counts as missing in double columns. One pass, or none with ``counts`` given."""
    counts = counts or df.agg(*count_metrics(df)).first().asDict()
    rows = [(c, counts["rows"] - counts[f"filled_{i}"]) for i, c in enumerate(df.columns)]
    return df.sparkSession.createDataFrame(rows, "column_name string, nulls bigint")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def moment_metrics(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Aggregates of each column's valid values: count, mean, std, min and max, named by statistic and column."""
    out = []
    for c in columns:
        x = valid_double(df, c)
        std = F.when(F.count(x) >= 2, F.stddev_samp(x))
        out += [v.alias(f"{name}_{c}") for name, v in (("count", F.count(x)), ("mean", F.avg(x)), ("std", std), ("min", F.min(x)), ("max", F.max(x)))]
    return out


def describe(df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()) -> DataFrame:
    """count, mean, sample std, min, exact q25/q50/q75 and max per column (and group).

    Moments come from one aggregate; quartiles from the distributed exact
    quantile operator. Columns (or groups) without a valid value get count 0
    and null statistics.
    """
    group_by = list(group_by)
    keys = [*group_by, "column_name"]
    each = [F.struct(F.lit(c).alias("column_name"), *[F.col(f"{name}_{c}").alias(name) for name in ("count", "mean", "std", "min", "max")]) for c in columns]
    moments = df.groupBy(*group_by).agg(*moment_metrics(df, columns)).select(*group_by, F.inline(F.array(*each)))
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75], group_by=group_by)
    quartiles = q.groupBy(*keys).agg(*[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name) for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]])
    return moments.join(quartiles, on=keys, how="left").select(*keys, "count", "mean", "std", "min", "q25", "q50", "q75", "max")
