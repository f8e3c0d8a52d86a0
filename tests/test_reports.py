"""Money labels, display widths, aligned lines and result checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import sale_row
from wonlens.functions.labels import currency_label, display_width
from wonlens.operators import aggregates, checks, cleaning, reports
from wonlens.schema import sale_schema


@pytest.mark.parametrize(
    "value,label",
    [
        (74_992_750_244, "749.9억원"),
        (2_495_267, "249.5만원"),
        (1_234_500_000_000, "1.23조원"),
        (5_000, "5,000원"),
        (99_999_999, "10,000.0만원"),
        (-2_495_267, "-249.5만원"),
        (0, "0원"),
    ],
)
def test_currency_label(spark, value, label):
    got = spark.createDataFrame([(float(value),)], "x double").select(currency_label(F.col("x"))).first()[0]
    assert got == label


@pytest.mark.parametrize("text,width", [("서울", 4), ("seoul", 5), ("가A", 3), ("", 0), ("ｆｕｌｌ", 8)])
def test_display_width(spark, text, width):
    got = spark.createDataFrame([(text,)], "t string").select(display_width(F.col("t"))).first()[0]
    assert got == width


def test_fixed_width_lines_line_up(twelve):
    groups = aggregates.group_sales(cleaning.clean_sales(twelve)[0])
    lines = reports.fixed_width_lines(aggregates.top_groups(groups, 10)).orderBy("line_no").collect()
    assert [r["line_no"] for r in lines] == list(range(8))
    assert len({r["display_width"] for r in lines}) == 1
    # "rank  region  category" is as wide as "1     부산    의류      ", where each Korean character takes two cells.
    assert lines[1]["line"].startswith("1     부산    의류      ")
    assert lines[0]["line"].startswith("rank") and "1,400원" in lines[1]["line"]


@pytest.fixture()
def groups(twelve):
    return aggregates.group_sales(cleaning.clean_sales(twelve)[0])


def test_comparison_finds_the_raised_total(groups):
    b = groups.withColumn("total", F.when(F.col("region") == "부산", F.col("total") + 1000).otherwise(F.col("total")))
    diffs = checks.compare_results(groups, b.withColumn("count", F.col("count").cast("double"))).collect()
    assert {(r["region"], r["category"], r["column_name"]) for r in diffs} == {("부산", "의류", "total"), ("부산", "전자", "total")}
    assert checks.compare_results(groups, groups).count() == 0
    ok, reason = checks.results_agree(groups, b)
    assert not ok and "total" in reason


def test_comparison_reports_missing_keys_and_nulls(groups, spark):
    fewer = groups.where(F.col("region") != "서울")
    diffs = checks.compare_results(groups, fewer).collect()
    assert {r["column_name"] for r in diffs} == {"presence"} and len(diffs) == 3
    nulled = groups.withColumn("mean", F.when(F.col("region") == "부산", F.lit(None)).otherwise(F.col("mean")))
    assert checks.compare_results(groups, nulled).where("column_name = 'mean'").count() == 2


def test_invariants_pass_and_each_tampering_is_caught(twelve, spark):
    cleaned, bounds = cleaning.clean_sales(twelve)
    ranked = aggregates.sort_groups(aggregates.group_sales(cleaned))
    audit = cleaning.removal_audit(twelve, bounds)
    assert all(r["passed"] for r in checks.verify_results(ranked, audit).collect())
    tampered = {
        "counts_add_up": ranked.withColumn("count", F.when(F.col("rank") == 1, F.col("count") + 1).otherwise(F.col("count"))),
        "totals_descend": ranked.withColumn("rank", F.lit(8) - F.col("rank")),
        "columns": ranked.withColumnRenamed("total", "sum"),
        "mean_times_count": ranked.withColumn("mean", F.col("mean") * 2),
    }
    for check, frame in tampered.items():
        with pytest.raises(AssertionError, match=check):
            checks.verify_results(frame, audit)
    swapped = audit.select("rows_after", F.col("upper").alias("lower"), F.col("lower").alias("upper"))
    with pytest.raises(AssertionError, match="bounds_ordered"):
        checks.verify_results(ranked, swapped)


def test_normalized_rows_are_numbered_from_zero(groups):
    rows = checks.normalize_result(groups).orderBy("row_no").collect()
    assert [r["row_no"] for r in rows] == list(range(7))
    assert rows[0]["region"] == "부산" and rows[0]["category"] == "의류"


def test_mean_spread_ties_go_to_the_smaller_label(spark):
    rows = [sale_row(1, "부산", "전자", 10.0), sale_row(2, "광주", "전자", 10.0), sale_row(3, "서울", "전자", 30.0)]
    r = aggregates.group_mean_spread(spark.createDataFrame(rows, sale_schema())).first()
    assert (r["groups"], r["min_group"], r["min_mean"], r["max_group"], r["relative_gap"]) == (3, "광주", 10.0, "서울", 2.0)
