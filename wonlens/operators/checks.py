"""Canonical form, comparison and invariant checks of group results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wonlens.schema import RESULT_COLUMNS

RANKED_COLUMNS = ["rank"] + RESULT_COLUMNS


def normalize_result(groups: DataFrame) -> DataFrame:
    """Canonical column order and types, with ``row_no`` from 0 in ranking order."""
    typed = groups.select(
        F.col("region").cast("string").alias("region"),
        F.col("category").cast("string").alias("category"),
        F.col("total").cast("double").alias("total"),
        F.col("mean").cast("double").alias("mean"),
        F.col("count").cast("bigint").alias("count"),
    )
    order = Window.orderBy(F.col("total").desc(), F.col("region").asc(), F.col("category").asc())
    return typed.select((F.row_number().over(order) - 1).cast("int").alias("row_no"), *RESULT_COLUMNS)


def compare_results(
    a: DataFrame,
    b: DataFrame,
    keys: Sequence[str] = ("region", "category"),
    columns: Sequence[str] = ("total", "mean", "count"),
    rtol: float = 1e-9,
    atol: float = 1e-9,
) -> DataFrame:
    """Every difference between two keyed results, ignoring column types.

    Values differ when ``|a - b| > atol + rtol * |b|``; null equals only null.
    A key present on one side only gives a ``presence`` row. Keys match
    exactly and null-safely.
    """
    keys, columns = list(keys), list(columns)
    left = a.select(*keys, *[F.col(c).cast("double").alias(f"a_{c}") for c in columns], F.lit(1.0).alias("a_presence"))
    right = b.select(
        *[F.col(k).alias(f"_bk_{k}") for k in keys],
        *[F.col(c).cast("double").alias(f"b_{c}") for c in columns],
        F.lit(1.0).alias("b_presence"),
    )
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_bk_{k}"))
    joined = left.join(right, cond, "full_outer")
    key_cols = [F.coalesce(F.col(k), F.col(f"_bk_{k}")).alias(k) for k in keys]
    both = F.col("a_presence").isNotNull() & F.col("b_presence").isNotNull()

    def differs(c: str):
        x, y = F.col(f"a_{c}"), F.col(f"b_{c}")
        one_null = x.isNull() != y.isNull()
        far = F.abs(x - y) > F.lit(atol) + F.lit(rtol) * F.abs(y)
        return one_null | (x.isNotNull() & y.isNotNull() & far)

    diffs = [
        F.when(both & differs(c), F.struct(F.lit(c).alias("column_name"), F.col(f"a_{c}").alias("value_a"), F.col(f"b_{c}").alias("value_b")))
        for c in columns
    ]
    diffs.append(
        F.when(
            ~both,
            F.struct(F.lit("presence").alias("column_name"), F.col("a_presence").alias("value_a"), F.col("b_presence").alias("value_b")),
        )
    )
    exploded = joined.select(*key_cols, F.explode(F.filter(F.array(*diffs), lambda d: d.isNotNull())).alias("_d"))
    return exploded.select(*keys, "_d.column_name", "_d.value_a", "_d.value_b")


def results_agree(a: DataFrame, b: DataFrame, **kwargs) -> tuple[bool, str]:
    """(True, '') when the results match, else (False, a reason naming the first differences)."""
    diffs = compare_results(a, b, **kwargs).limit(5).collect()
    if not diffs:
        return True, ""
    return False, "; ".join(
        f"{tuple(r[k] for k in r.asDict() if k not in ('column_name', 'value_a', 'value_b'))} {r['column_name']}: {r['value_a']} != {r['value_b']}"
        for r in diffs
    )


def verify_results(ranked: DataFrame, audit: DataFrame, raise_on_failure: bool = True) -> DataFrame:
    """Five invariants of a ranked group result, each with passed and the actual values.

    Raises AssertionError naming the failed checks when ``raise_on_failure``.
    """
    spark = ranked.sparkSession
    cols_ok = ranked.columns == RANKED_COLUMNS
    order = Window.orderBy("rank")
    have = set(ranked.columns)
    if {"rank", "total", "mean", "count"} <= have:
        prev = F.lag("total").over(order)
        stepped = ranked.select("rank", "total", "mean", "count", (F.col("total") > prev).alias("_rise"))
        s = stepped.agg(
            F.sum("count").alias("count_sum"),
            F.count_if(F.col("_rise")).alias("rises"),
            F.count_if(
                F.abs(F.col("mean") * F.col("count") - F.col("total")) > F.lit(1e-9) * F.abs(F.col("total")) + F.lit(1e-6)
            ).alias("bad_means"),
            F.count(F.lit(1)).alias("groups"),
        ).first()
    else:
        s = None
    au = audit.select("rows_after", "lower", "upper").first()
    checks = [
        ("columns", cols_ok, f"columns are {ranked.columns}, expected {RANKED_COLUMNS}"),
    ]
    if s is None:
        checks += [
            ("counts_add_up", False, "count column missing"),
            ("totals_descend", False, "rank or total column missing"),
        ]
    else:
        checks += [
            (
                "counts_add_up",
                (s["count_sum"] or 0) == au["rows_after"],
                f"sum of count = {s['count_sum']}, rows_after = {au['rows_after']}",
            ),
            ("totals_descend", s["rises"] == 0, f"{s['rises']} of {s['groups']} groups have a larger total than the group ranked before"),
        ]
    checks.append(("bounds_ordered", au["lower"] <= au["upper"], f"lower = {au['lower']}, upper = {au['upper']}"))
    if s is None:
        checks.append(("mean_times_count", False, "mean or count column missing"))
    else:
        checks.append(("mean_times_count", s["bad_means"] == 0, f"{s['bad_means']} groups where mean x count differs from total"))
    failed = [name for name, ok, _ in checks if not ok]
    if failed and raise_on_failure:
        details = "; ".join(d for name, ok, d in checks if not ok)
        raise AssertionError(f"failed checks {failed}: {details}")
    return spark.createDataFrame([(n, bool(ok), d) for n, ok, d in checks], "check string, passed boolean, detail string")
