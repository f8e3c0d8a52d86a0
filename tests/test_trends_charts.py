"""Monthly tables and chart data on the three-hundred-row fixture."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from tests.conftest import sale_row
from wonlens.operators import aggregates, charts, cleaning, trends
from wonlens.schema import sale_schema


def plain_months(cleaned):
    """Total and days with sales of January, February and March, added up row by row."""
    totals, days = {1: 0.0, 2: 0.0, 3: 0.0}, {1: set(), 2: set(), 3: set()}
    for r in cleaned.select("order_date", "amount").collect():
        totals[r["order_date"].month] += r["amount"]
        days[r["order_date"].month].add(r["order_date"])
    return np.array(list(totals.values())), [len(d) for d in days.values()]


def test_monthly_totals_and_leap_february(spring):
    cleaned, _ = cleaning.clean_sales(spring)
    totals, seen = plain_months(cleaned)
    monthly = sorted(trends.monthly_sales(cleaned).collect(), key=lambda r: r["month"])
    assert [r["month"] for r in monthly] == [dt.date(2024, m, 1) for m in (1, 2, 3)]
    assert [r["days"] for r in monthly] == [31, 29, 31]
    assert np.allclose([r["total"] for r in monthly], totals) and np.allclose([r["daily_avg"] for r in monthly], totals / [31, 29, 31])
    observed = sorted(trends.monthly_sales(cleaned, observed_days=True).collect(), key=lambda r: r["month"])
    assert [r["days"] for r in observed] == seen


def test_variation_lowest_months_and_index(spring):
    cleaned, _ = cleaning.clean_sales(spring)
    monthly = trends.monthly_sales(cleaned)
    totals, _ = plain_months(cleaned)
    daily = totals / np.array([31, 29, 31])
    v = trends.monthly_variation(monthly).first()
    assert v["months"] == 3
    assert math.isclose(v["cv_total"], totals.std(ddof=1) / totals.mean(), rel_tol=1e-9)
    assert math.isclose(v["cv_daily"], daily.std(ddof=1) / daily.mean(), rel_tol=1e-9)
    for measure, values in (("total", totals), ("daily_avg", daily)):
        low = trends.lowest_months(monthly, measure).orderBy("rank").collect()
        assert [r["month"].month for r in low] == list(np.argsort(values) + 1)
    index = trends.monthly_trend_index(monthly).collect()
    assert math.isclose(sum(r["total_index"] for r in index), 3.0) and math.isclose(sum(r["daily_index"] for r in index), 3.0)


def test_one_month_has_no_variation(spark):
    rows = [sale_row(i, "서울", "전자", 10.0 * i) for i in range(1, 4)]
    v = trends.monthly_variation(trends.monthly_sales(spark.createDataFrame(rows, sale_schema()))).first()
    assert v["months"] == 1 and v["cv_total"] is None and v["cv_daily"] is None


def test_histogram_counts_every_row_and_puts_the_maximum_last(spring):
    cleaned, _ = cleaning.clean_sales(spring)
    bins = charts.histogram(cleaned, 10).orderBy("bin").collect()
    amounts = [r[0] for r in cleaned.select("amount").collect()]
    assert len(bins) == 10 and sum(b["count"] for b in bins) == len(amounts)
    want, _ = np.histogram(amounts, bins=10, range=(min(amounts), max(amounts)))
    assert [b["count"] for b in bins] == list(want)
    assert bins[-1]["bin_hi"] == max(amounts) and bins[0]["bin_lo"] == min(amounts)


def test_histogram_of_a_constant_column(spark):
    rows = [sale_row(i, "서울", "전자", 5.0) for i in range(4)]
    bins = charts.histogram(spark.createDataFrame(rows, sale_schema())).collect()
    assert [(b["bin"], b["count"]) for b in bins] == [(0, 4)]


def test_density_matches_a_direct_sum(spring):
    cleaned, _ = cleaning.clean_sales(spring)
    a = np.array([r[0] for r in cleaned.select("amount").collect()])
    h = a.std(ddof=1) * len(a) ** (-0.2)
    curve = charts.density_curve(cleaned, 25).orderBy("point").collect()
    xs = np.linspace(a.min(), a.max(), 25)
    want = np.exp(-0.5 * ((xs[:, None] - a[None, :]) / h) ** 2).sum(axis=1) / (len(a) * h * math.sqrt(2 * math.pi))
    for r, x, d in zip(curve, xs, want):
        assert math.isclose(r["x"], x, rel_tol=1e-12) and math.isclose(r["density"], d, rel_tol=1e-9)


def test_box_stats_whiskers_are_within_the_group(spark):
    values = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 100.0]
    rows = [sale_row(i, "서울", "전자", v) for i, v in enumerate(values)]
    r = charts.box_stats(spark.createDataFrame(rows, sale_schema())).first()
    assert (r["n"], r["q1"], r["median"], r["q3"]) == (9, 3.0, 5.0, 7.0)
    assert (r["whisker_low"], r["whisker_high"], r["outliers"]) == (1.0, 8.0, 1)


def test_bar_chart_grid_includes_empty_pairs(twelve):
    cleaned, _ = cleaning.clean_sales(twelve)
    grid = {(r["region"], r["category"]): (r["total"], r["count"]) for r in aggregates.bar_chart_data(cleaned).collect()}
    assert len(grid) == 9 and grid[("미상", "의류")] == (0.0, 0) and grid[("부산", "의류")] == (1400.0, 2)


def test_top_k_within_partitions(twelve):
    groups = aggregates.group_sales(cleaning.clean_sales(twelve)[0])
    top = aggregates.top_categories_per_region(groups, 2).collect()
    by = {(r["region"], r["rank"]): r["category"] for r in top}
    assert by[("서울", 1)] == "전자" and by[("서울", 2)] == "미분류" and ("서울", 3) not in by
    assert by[("미상", 1)] == "미분류" and by[("미상", 2)] == "전자"


def test_box_stats_keep_the_group_without_label(spark):
    rows = [sale_row(i, "서울", "전자", float(i), customer_gender=None if i > 5 else "M") for i in range(1, 11)]
    boxes = {r["customer_gender"]: r for r in charts.box_stats(spark.createDataFrame(rows, sale_schema()), "customer_gender").collect()}
    assert set(boxes) == {"M", None}
    assert (boxes[None]["n"], boxes[None]["median"], boxes[None]["whisker_low"], boxes[None]["whisker_high"]) == (5, 8.0, 6.0, 10.0)
