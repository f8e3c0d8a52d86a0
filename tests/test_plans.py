"""Physical plans: bounds reach the scan, only needed columns are read, no Python runs per row."""

from __future__ import annotations

from wonlens.operators import aggregates, cleaning
from wonlens.plans.outlier_report import file_scan_route
from wonlens.plans.sql_route import group_sales_sql
from wonlens.sources.tables import sale_records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bounds_are_pushed_to_the_scan(spark, sf001):
    plan = _plan(file_scan_route(spark, sf001, -100.0, 5000.0))
    assert "PushedFilters: [IsNotNull(amount), GreaterThanOrEqual(amount,-100.0), LessThanOrEqual(amount,5000.0)]" in plan
    assert "ReadSchema: struct<region:string,category:string,amount:double>" in plan


def test_sql_route_plans_like_the_dataframe_route(spark, sf001):
    sales = sale_records(spark, sf001)
    plan = _plan(group_sales_sql(spark, sales, -100.0, 5000.0))
    assert "GreaterThanOrEqual(amount,-100.0)" in plan and "HashAggregate" in plan


def test_no_python_in_the_main_plans(spark, sf001):
    sales = sale_records(spark, sf001)
    cleaned = cleaning.iqr_filter(sales, 0.0, 1e6)
    for df in [aggregates.group_sales(cleaning.fill_missing_keys(cleaned)), aggregates.top_products_per_category(cleaned)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
        assert "partial_sum" in plan or "partial_count" in plan
