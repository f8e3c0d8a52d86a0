"""Bounds, filter, filled keys and audit on hand-computed inputs."""

from __future__ import annotations

import math
import unicodedata

import numpy as np

import pytest
from pyspark.sql import functions as F

from tests.conftest import sale_row
from wonlens.operators import aggregates, cleaning
from wonlens.schema import sale_schema


def test_quartiles_of_twelve_rows(twelve):
    b = cleaning.iqr_bounds(twelve)
    assert (b.q1, b.q3, b.iqr, b.lower, b.upper) == (350.0, 850.0, 500.0, -400.0, 1600.0)


def test_quartiles_one_to_nine_and_hundred(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 5, 6, 7, 8, 9, 100]], "amount double")
    b = cleaning.iqr_bounds(df)
    assert (b.q1, b.q3) == (3.25, 7.75)


def test_no_valid_amount_is_an_error(spark):
    df = spark.createDataFrame([sale_row(1, "서울", "전자", None), sale_row(2, "서울", "전자", float("nan"))], sale_schema())
    with pytest.raises(ValueError, match="no valid"):
        cleaning.clean_sales(df)


def test_clean_keeps_ten_and_fills_keys(twelve):
    cleaned, _ = cleaning.clean_sales(twelve)
    rows = {r["order_id"]: r for r in cleaned.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]
    assert rows[6]["region"] == "미상" and rows[7]["category"] == "미분류"
    assert rows[8]["region"] == "미상" and rows[8]["category"] == "미분류"


def test_removal_audit_reasons_add_up(twelve):
    b = cleaning.iqr_bounds(twelve)
    a = cleaning.removal_audit(twelve, b).first()
    assert (a["rows_before"], a["rows_after"], a["missing_removed"], a["outlier_removed"]) == (12, 10, 1, 1)


def test_groups_of_twelve_rows_in_rank_order(twelve):
    cleaned, _ = cleaning.clean_sales(twelve)
    ranked = aggregates.sort_groups(aggregates.group_sales(cleaned)).orderBy("rank").collect()
    got = [(r["region"], r["category"], r["total"], r["count"]) for r in ranked]
    assert got == [
        ("부산", "의류", 1400.0, 2),
        ("서울", "전자", 1300.0, 3),
        ("미상", "미분류", 800.0, 1),
        ("서울", "미분류", 700.0, 1),
        ("미상", "전자", 600.0, 1),
        ("부산", "전자", 400.0, 1),
        ("서울", "의류", 300.0, 1),
    ]
    assert math.isclose(ranked[1]["mean"], 1300 / 3)
    filler_total = sum(r["total"] for r in ranked if r["region"] == "미상" or r["category"] == "미분류")
    assert filler_total == 2100.0


def test_bounds_and_kept_rows_of_the_spring_sales(spring):
    amounts = {r["order_id"]: r["amount"] for r in spring.select("order_id", "amount").collect()}
    q1, q3 = np.percentile([a for a in amounts.values() if a is not None], [25, 75])
    b = cleaning.iqr_bounds(spring)
    assert math.isclose(b.q1, q1) and math.isclose(b.q3, q3)
    assert math.isclose(b.lower, q1 - 1.5 * (q3 - q1)) and math.isclose(b.upper, q3 + 1.5 * (q3 - q1))
    kept = {r["order_id"] for r in cleaning.clean_sales(spring)[0].select("order_id").collect()}
    assert kept == {i for i, a in amounts.items() if a is not None and b.lower <= a <= b.upper}
    assert 25 not in kept and 40 not in kept and len(kept) > 250  # no amount; bulk order


def test_bounds_are_inclusive_and_nan_is_missing(spark):
    # Made-up values placed exactly on the bounds, plus NaN and negative amounts.
    values = [0.0, 10.0, 10.0, 20.0, 20.0, 30.0, float("nan"), None, -5.0]
    df = spark.createDataFrame([sale_row(i, "서울", "전자", v) for i, v in enumerate(values)], sale_schema())
    kept = cleaning.iqr_filter(df, 0.0, 20.0).select("order_id").collect()
    assert sorted(r[0] for r in kept) == [0, 1, 2, 3, 4]
    assert cleaning.iqr_filter(df, 20.0, 0.0).count() == 0


def test_labels_stay_exact(spark):
    # Made-up label variants: trailing space and decomposed Hangul.
    decomposed = "서울"
    rows = [sale_row(1, "서울", "전자", 10.0), sale_row(2, "서울 ", "전자", 10.0), sale_row(3, decomposed, "", 10.0)]
    df = spark.createDataFrame(rows, sale_schema())
    filled = cleaning.fill_missing_keys(df).orderBy("order_id").collect()
    assert [r["region"] for r in filled] == ["서울", "서울 ", decomposed]
    assert filled[2]["category"] == ""
    assert aggregates.group_sales(cleaning.fill_missing_keys(df)).count() == 3


def test_tied_totals_break_by_region_then_category(spark):
    rows = [sale_row(1, "부산", "의류", 100.0), sale_row(2, "부산", "가구", 100.0), sale_row(3, "광주", "의류", 100.0)]
    groups = aggregates.group_sales(spark.createDataFrame(rows, sale_schema()))
    ranked = [(r["region"], r["category"]) for r in aggregates.sort_groups(groups).orderBy("rank").collect()]
    assert ranked == [("광주", "의류"), ("부산", "가구"), ("부산", "의류")]


def test_result_does_not_depend_on_partitioning(spring):
    a = aggregates.group_sales(cleaning.clean_sales(spring)[0]).collect()
    b = aggregates.group_sales(cleaning.clean_sales(spring.repartition(7, F.col("order_id")))[0]).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_per_category_audit_adds_up(spring):
    audit = cleaning.removal_audit_by_group(spring, "category").collect()
    for r in audit:
        assert r["rows_before"] == r["rows_after"] + r["missing_removed"] + r["outlier_removed"]
    assert sum(r["rows_before"] for r in audit) == 300
