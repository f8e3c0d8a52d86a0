"""Distributed exact quantiles against numpy on skewed, tied and grouped data."""

from __future__ import annotations

import numpy as np
import pytest

from wonlens.operators import quantiles


def _numpy_quantile(values, p):
    return float(np.quantile(np.array(values, dtype=float), p, method="linear"))


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_quantiles_match_numpy_with_heavy_ties(spark, seed):
    rng = np.random.default_rng(seed)
    hot = [7.0] * 3000
    tail = [float(v) for v in rng.lognormal(10, 2, 4000).round(0)]
    small = [float(v) for v in rng.integers(0, 5, 2000)]
    values = hot + tail + small
    rng.shuffle(values)
    df = spark.createDataFrame([(v, "g" if i % 3 else "h") for i, v in enumerate(values)], "x double, grp string")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r["p"]): r["value"] for r in quantiles.exact_quantiles(df.repartition(5), ["x"], probs).collect()}
    for p in probs:
        assert got[p] == pytest.approx(_numpy_quantile(values, p), rel=1e-12, abs=1e-9)
    grouped = quantiles.exact_quantiles(df, ["x"], [0.25, 0.75], group_by=["grp"]).collect()
    for r in grouped:
        vals = [v for i, v in enumerate(values) if ("g" if i % 3 else "h") == r["grp"]]
        assert r["value"] == pytest.approx(_numpy_quantile(vals, r["p"]), rel=1e-12, abs=1e-9)
        assert r["n"] == len(vals)


def test_misses_of_a_coarse_sketch_are_resolved_exactly(spark):
    values = [float(v) for v in range(1000)] + [500.0] * 200
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = {r["p"]: r["value"] for r in quantiles.exact_quantiles(df, ["x"], [0.1, 0.5, 0.9], accuracy=2).collect()}
    for p, v in got.items():
        assert v == pytest.approx(_numpy_quantile(values, p))


def test_nulls_and_nan_are_left_out(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (3.0,)], "x double")
    r = quantiles.exact_quantiles(df, ["x"], [0.5]).first()
    assert r["n"] == 2 and r["value"] == 2.0


def test_single_value_and_empty_group(spark):
    df = spark.createDataFrame([(5.0, "a"), (None, "b")], "x double, g string")
    got = quantiles.exact_quantiles(df, ["x"], [0.25, 0.75], group_by=["g"]).collect()
    assert [(r["g"], r["value"]) for r in got] == [("a", 5.0), ("a", 5.0)]


def test_approx_quantiles_are_within_the_rank_error(spark):
    values = list(np.random.default_rng(3).normal(0, 1, 20000))
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    r = quantiles.approx_quantiles(df, ["x"], [0.25, 0.75], accuracy=10000).first()
    ordered = np.sort(values)
    n = len(values)
    for p, v in zip([0.25, 0.75], r["quantiles"]):
        ranks = np.nonzero(ordered == v)[0]
        assert ranks.size and min(abs(ranks - p * (n - 1))) <= 0.001 * n


def test_many_targets_over_many_values_in_groups_and_columns(spark):
    """Brackets far narrower than the groups, some of them overlapping; a null group and a column with nulls."""
    rng = np.random.default_rng(5)
    x = [*rng.normal(100, 30, 59_000).round(2), *[42.0] * 5000, *[-0.0, 0.0, 1e300, -1e300] * 250]
    rows = [(float(v), None if i % 7 == 0 else int(v * 10) if abs(v) < 1e9 else 3, ("a", "b", None)[i % 3]) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "x double, y int, g string").repartition(6)
    probs = [0.0, 0.05, 0.0501, 0.25, 0.5, 0.95, 1.0]
    for group_by in ([], ["g"]):
        got = quantiles.exact_quantiles(df, ["x", "y"], probs, group_by=group_by).collect()
        assert len(got) == len(probs) * 2 * (3 if group_by else 1)
        for r in got:
            column = 0 if r["column_name"] == "x" else 1
            values = [row[column] for row in rows if row[column] is not None and (not group_by or row[2] == r["g"])]
            assert r["n"] == len(values) and r["value"] == pytest.approx(_numpy_quantile(values, r["p"]), rel=1e-12)


def test_rows_are_not_multiplied_by_targets(spark):
    """Each row counts once, however many quantiles are asked for; only the list of results is unfolded."""
    plan = quantiles.exact_quantiles(spark.range(1000), ["id"], [0.1, 0.5, 0.9])._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Generate") == 1
