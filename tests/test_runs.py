"""End-to-end runs and their failure rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import sale_row
from wonlens.operators import checks, cleaning
from wonlens.plans import analysis_run, outlier_report
from wonlens.schema import sale_schema


def test_outlier_report_on_sf001(spark, sf001, tmp_path):
    dest = str(tmp_path / "report")
    r = outlier_report.run(spark, sf001, dest).first()
    assert r["rows_before"] == r["rows_after"] + r["missing_removed"] + r["outlier_removed"]
    assert r["routes_agree"] and r["checks_passed"] and r["groups"] > 0
    assert r["top_total_label"].endswith("원")
    for table in ["profile", "null_counts", "numeric_summary", "ranked_groups", "summary", "route_differences"]:
        assert os.path.isdir(os.path.join(dest, table)), table


def test_report_fails_without_a_kept_row(spark, tmp_path):
    folder = tmp_path / "tables"
    # Made-up table whose amounts are all missing.
    rows = [sale_row(i, "서울", "전자", None) for i in range(5)]
    spark.createDataFrame(rows, sale_schema()).write.parquet(str(folder / "sale_records.parquet"))
    with pytest.raises(ValueError, match="no valid"):
        outlier_report.run(spark, str(folder), str(tmp_path / "out"))
    assert not os.path.exists(tmp_path / "out" / "summary")


def test_broken_invariant_writes_no_report(spark, sf001, tmp_path, monkeypatch):
    real = checks.verify_results

    def broken(ranked, audit, raise_on_failure=True):
        return real(ranked.withColumn("mean", F.col("mean") * 2), audit, raise_on_failure)

    monkeypatch.setattr(outlier_report.checks, "verify_results", broken)
    with pytest.raises(AssertionError, match="mean_times_count"):
        outlier_report.run(spark, sf001, str(tmp_path / "out"))
    assert not os.path.exists(tmp_path / "out" / "summary")


def test_disagreeing_routes_still_write_the_report(spark, sf001, tmp_path, monkeypatch):
    real = outlier_report.group_sales_sql

    def off_by_one(spark_, sales, lower, upper):
        return real(spark_, sales, lower, upper).withColumn("total", F.col("total") + 1)

    monkeypatch.setattr(outlier_report, "group_sales_sql", off_by_one)
    with pytest.raises(AssertionError, match="differ between routes"):
        outlier_report.run(spark, sf001, str(tmp_path / "out"))
    assert os.path.isdir(tmp_path / "out" / "summary")
    assert spark.read.parquet(str(tmp_path / "out" / "route_differences")).count() > 0


def test_failed_chart_does_not_stop_the_run(spark, monkeypatch, tmp_path, spring):
    tables = analysis_run.chart_tables

    def with_broken(cleaned, monthly):
        out = tables(cleaned, monthly)
        out["histogram"] = lambda: (_ for _ in ()).throw(RuntimeError("chart failed"))
        return out

    monkeypatch.setattr(analysis_run, "chart_tables", with_broken)
    cleaned, _ = cleaning.clean_sales(spring)
    from wonlens.operators import trends

    status = {r["chart"]: r for r in analysis_run.write_charts(spark, cleaned, trends.monthly_sales(cleaned), str(tmp_path)).collect()}
    assert not status["histogram"]["written"] and status["density_curve"]["written"]


def test_a_fault_in_the_shared_operators_shows_between_routes(spark, sf001, tmp_path, monkeypatch):
    real = outlier_report.aggregates.group_sales
    monkeypatch.setattr(outlier_report.aggregates, "group_sales", lambda rows: real(rows.where("region != '서울'")))
    monkeypatch.setattr(outlier_report.checks, "verify_results", lambda *args, **more: spark.createDataFrame([("none", True)], "check string, passed boolean"))
    with pytest.raises(AssertionError, match="differ between routes"):
        outlier_report.run(spark, sf001, str(tmp_path / "out"))
    differing = spark.read.parquet(str(tmp_path / "out" / "route_differences")).select("route").distinct().collect()
    assert {r["route"] for r in differing} == {"file_scan", "sql"}
