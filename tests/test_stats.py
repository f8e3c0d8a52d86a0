"""t-tests, chi-square tests, correlations and verdict texts against hand-derived values."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import sale_row
from wonlens.operators import cleaning, stats
from wonlens.schema import sale_schema


def _regularized_gamma_q(a: float, x: float) -> float:
    """Upper regularised gamma by series and continued fraction (reference for the tests)."""
    if x < a + 1:
        term = total = 1.0 / a
        n = a
        for _ in range(10000):
            n += 1
            term *= x / n
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return 1.0 - total * math.exp(-x + a * math.log(x) - math.lgamma(a))
    b, c, d = x + 1 - a, 1e300, 1 / (x + 1 - a)
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = 1 / (d if abs(d) > 1e-300 else 1e-300)
        c = b + an / c
        c = c if abs(c) > 1e-300 else 1e-300
        step = d * c
        h *= step
        if abs(step - 1) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def _student_two_sided(t: float, df: float) -> float:
    """Two-sided t p-value by numerical integration of the density (reference for the tests)."""
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    def f(u):
        return c * (1 + u * u / df) ** (-(df + 1) / 2)

    a, b, n = 0.0, abs(t), 20000
    h = (b - a) / n
    s = f(a) + f(b) + sum((4 if k % 2 else 2) * f(a + k * h) for k in range(1, n))
    return 1 - 2 * (s * h / 3)


def test_welch_and_student_on_the_spring_sales(spring):
    cleaned, _ = cleaning.clean_sales(spring)
    a, b = (np.array([r[0] for r in cleaned.where(F.col("region") == label).select("amount").collect()]) for label in ("서울", "부산"))
    va, vb, na, nb = a.var(ddof=1), b.var(ddof=1), len(a), len(b)
    se = va / na + vb / nb
    w = stats.ttest(cleaned, "서울", "부산").first()
    assert math.isclose(w["statistic"], (a.mean() - b.mean()) / math.sqrt(se), rel_tol=1e-9)
    assert math.isclose(w["df"], se**2 / ((va / na) ** 2 / (na - 1) + (vb / nb) ** 2 / (nb - 1)), rel_tol=1e-9)
    assert math.isclose(w["pvalue"], _student_two_sided(w["statistic"], w["df"]), abs_tol=1e-6)
    pooled = ((na - 1) * va + (nb - 1) * vb) / (na + nb - 2)
    s = stats.ttest(cleaned, "서울", "부산", equal_var=True).first()
    assert s["df"] == na + nb - 2
    assert math.isclose(s["statistic"], (a.mean() - b.mean()) / math.sqrt(pooled * (1 / na + 1 / nb)), rel_tol=1e-9)
    assert math.isclose(s["pvalue"], _student_two_sided(s["statistic"], s["df"]), abs_tol=1e-6)


def test_absent_label_lists_present_ones(spring):
    cleaned, _ = cleaning.clean_sales(spring)
    with pytest.raises(ValueError, match="labels present.*대구"):
        stats.ttest(cleaned, "서울", "제주")


def plain_chi2(rows):
    """The statistic of (a, b) labels, straight from its definition."""
    n, seen = len(rows), Counter(rows)
    left, right = Counter(a for a, _ in rows), Counter(b for _, b in rows)
    return sum((seen[a, b] - left[a] * right[b] / n) ** 2 / (left[a] * right[b] / n) for a in left for b in right)


def test_chi2_of_regions_and_categories(spring):
    cleaned, _ = cleaning.clean_sales(spring)
    rows = [tuple(r) for r in cleaned.select("region", "category").collect()]
    r = stats.chi2_test(cleaned).first()
    want = plain_chi2(rows)
    assert r["n"] == len(rows) and r["dof"] == 9
    assert math.isclose(r["statistic"], want, rel_tol=1e-9) and math.isclose(r["cramers_v"], math.sqrt(want / len(rows) / 3), rel_tol=1e-9)
    assert r["associated"] is True


def test_expected_counts_beyond_the_range_of_integers(spark):
    margins = spark.createDataFrame([(20_000_000_000, 20_000_000_000, 40_000_000_000)], "r bigint, c bigint, n bigint")
    assert margins.select(stats.expected_count(F.col("r"), F.col("c"), F.col("n"))).first()[0] == 1e10


def _table(spark, cells):
    rows, i = [], 0
    for (region, category), n in cells.items():
        for _ in range(n):
            i += 1
            rows.append(sale_row(i, region, category, 1.0))
    return spark.createDataFrame(rows, sale_schema())


def test_two_by_two_uses_yates_and_v_uses_the_plain_statistic(spark):
    df = _table(spark, {("서울", "전자"): 10, ("서울", "의류"): 20, ("부산", "전자"): 30, ("부산", "의류"): 25})
    r = stats.chi2_test(df).first()
    n = 85
    expected = {(0, 0): 30 * 40 / n, (0, 1): 30 * 45 / n, (1, 0): 55 * 40 / n, (1, 1): 55 * 45 / n}
    observed = {(0, 0): 10, (0, 1): 20, (1, 0): 30, (1, 1): 25}
    plain = sum((observed[k] - expected[k]) ** 2 / expected[k] for k in observed)
    yates = sum(max(abs(observed[k] - expected[k]) - 0.5, 0) ** 2 / expected[k] for k in observed)
    assert math.isclose(plain, 3.505892, abs_tol=1e-6)
    assert r["dof"] == 1 and math.isclose(r["statistic"], yates, rel_tol=1e-12)
    assert math.isclose(r["pvalue"], _regularized_gamma_q(0.5, yates / 2), rel_tol=1e-9)
    assert math.isclose(r["cramers_v"], math.sqrt(plain / n), rel_tol=1e-12)


def test_empty_cells_count_in_the_grid(spark):
    df = _table(spark, {("서울", "전자"): 5, ("서울", "의류"): 3, ("부산", "전자"): 4, ("대구", "식품"): 2})
    table = stats.contingency_table(df).collect()
    assert len(table) == 9 and sum(r["observed"] for r in table) == 14
    assert math.isclose(sum(r["expected"] for r in table), 14.0)
    r = stats.chi2_test(df).first()
    plain = sum((t["observed"] - t["expected"]) ** 2 / t["expected"] for t in table)
    assert math.isclose(r["statistic"], plain) and r["dof"] == 4
    assert math.isclose(r["pvalue"], _regularized_gamma_q(2.0, plain / 2), rel_tol=1e-9)


def test_one_level_is_an_error(spark):
    df = _table(spark, {("서울", "전자"): 5, ("서울", "의류"): 3})
    with pytest.raises(ValueError, match="at least 2 levels"):
        stats.chi2_test(df)


def test_column_pairs_cover_six_pairs_and_single_levels(spring):
    cleaned, _ = cleaning.clean_sales(spring)
    pairs = stats.chi2_column_pairs(cleaned, ["region", "category", "payment_method", "customer_gender"]).collect()
    assert sorted((r["column_a"], r["column_b"]) for r in pairs) == sorted([
        ("region", "category"),
        ("region", "payment_method"),
        ("region", "customer_gender"),
        ("category", "payment_method"),
        ("category", "customer_gender"),
        ("payment_method", "customer_gender"),
    ])
    by = {(r["column_a"], r["column_b"]): r for r in pairs}
    rows = [tuple(r) for r in cleaned.select("region", "category").collect()]
    assert math.isclose(by[("region", "category")]["statistic"], plain_chi2(rows), rel_tol=1e-9)


def test_pairs_of_regions_skip_degenerate_groups(spark):
    rows = [sale_row(i, "서울", "전자", float(i)) for i in range(1, 6)] + [sale_row(9, "제주", "전자", 3.0)]
    rows += [sale_row(10 + i, "부산", "전자", float(2 * i)) for i in range(1, 6)]
    pairs = {(r["group_a"], r["group_b"]): r for r in stats.ttest_pairs(spark.createDataFrame(rows, sale_schema())).collect()}
    assert set(pairs) == {("부산", "서울"), ("부산", "제주"), ("서울", "제주")}
    assert pairs[("서울", "제주")]["statistic"] is None and pairs[("서울", "제주")]["n_b"] == 1
    assert pairs[("부산", "서울")]["pvalue"] is not None


def test_verdict_texts(spark, spring):
    cleaned, _ = cleaning.clean_sales(spring)
    verdicts = {r["test"]: r for r in stats.test_verdicts(stats.ttest(cleaned), stats.chi2_test(cleaned)).collect()}
    t, c = verdicts["ttest"], verdicts["chi2"]
    assert t["significant"] is False and "0.05" in t["interpretation"] and "no evidence" in t["interpretation"]
    assert "equal" not in t["interpretation"] and "not proof" in t["interpretation"]
    assert c["significant"] is True and "association" in c["interpretation"] and "independent" not in c["interpretation"]


def test_correlation_is_symmetric_with_unit_diagonal(spring):
    cleaned, _ = cleaning.clean_sales(spring)
    m = {(r["column_a"], r["column_b"]): r["correlation"] for r in stats.correlation_matrix(cleaned, ["quantity", "unit_price", "amount"]).collect()}
    assert len(m) == 9 and m[("amount", "amount")] == 1.0
    assert m[("quantity", "amount")] == m[("amount", "quantity")]


def test_constant_column_has_null_correlation(spark):
    rows = [sale_row(i, "서울", "전자", float(i), customer_age=40) for i in range(1, 6)]
    m = {(r["column_a"], r["column_b"]): r["correlation"] for r in stats.correlation_matrix(spark.createDataFrame(rows, sale_schema()), ["customer_age", "amount"]).collect()}
    assert m[("customer_age", "amount")] is None and m[("customer_age", "customer_age")] is None


def test_interaction_share_matches_numpy(spring):
    cleaned, _ = cleaning.clean_sales(spring)
    r = stats.interaction_share(cleaned).first()
    rows = cleaned.select("quantity", "unit_price").collect()
    q = np.array([x[0] for x in rows], float)
    p = np.array([x[1] for x in rows], float)
    share = np.var((q - q.mean()) * (p - p.mean()), ddof=1) / np.var(q * p, ddof=1)
    assert math.isclose(r["share"], share, rel_tol=1e-9) and math.isclose(r["r2_cap"], 1 - share, rel_tol=1e-9)
