"""Whole jobs on a folder of small tables, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import TWELVE, sale_row
from wonlens import jobs
from wonlens.operators import models
from wonlens.plans import analysis_run
from wonlens.schema import SALE_COLUMN_NAMES, sale_schema

# Made-up landed files: one good, one without rows, one with a line too short, one empty.
HEADER = ",".join(SALE_COLUMN_NAMES)
LINES = [
    "1,2024-01-02,서울,전자,\"컵, 대\",1,10,카드,30,F,10.0",
    "2,2024-01-02,서울,전자,컵,1,20,카드,30,F,20.0",
    "3,2024-01-02,,전자,컵,1,30,카드,30,F,30.0",
    "4,2024-01-02,부산,의류,컵,1,40,카드,30,F,NaN",
    "5,2024-01-02,부산,의류,컵,1,9999,카드,30,F,9999.0",
]
FILES = {"good.csv": [HEADER, *LINES], "bare.csv": [HEADER], "short.csv": [HEADER, LINES[0], "1,2"], "empty.csv": []}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    # The first ten have amounts 100 to 1000, in turn by men and women.
    rows = [sale_row(*r, customer_gender="MF"[r[0] % 2]) for r in TWELVE]
    spark.createDataFrame(rows, sale_schema()).write.parquet(f"{path}/sale_records.parquet")
    files = [(name, dt.datetime(2024, 1, 3, hour), "\n".join(lines).encode()) for hour, (name, lines) in enumerate(FILES.items())]
    spark.createDataFrame(files, "file_name string, landed_at timestamp, content binary").write.parquet(f"{path}/sale_csv_files.parquet")
    return path


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_totals_of_landed_files(spark, folder):
    # Of 10, 20, 30 and 9999 the quartiles are 17.5 and 2522.25, so that 9999 is out.
    want = [("미상", "전자", 30.0, 30.0, 1), ("서울", "전자", 30.0, 15.0, 2)]
    assert rows(jobs.group_sales_csv(spark, folder)) == want
    assert rows(jobs.group_sales_csv(spark, folder, 0.0, 100.0)) == want


def test_quarantine_summary(spark, folder):
    assert [r[:3] for r in rows(jobs.csv_quarantine_summary(spark, folder))] == [("empty_file", 1, 0), ("malformed", 1, 2), ("no_rows", 1, 0), ("ok", 1, 5)]


def test_ttest_between_men_and_women(spark, folder):
    # Men hold 200, 400 .. 1000, women 100, 300 .. 900: means 600 and 500, both with variance 100,000.
    r = jobs.ttest_gender(spark, folder).first()
    assert r["statistic"] == pytest.approx(100 / (2 * 100_000 / 5) ** 0.5) and r["pvalue"] == pytest.approx(0.63053, abs=1e-4)


def test_approximate_box_numbers_of_few_rows_are_values_of_the_group(spark, folder):
    found = {r["region"]: tuple(r)[1:] for r in jobs.approx_box_stats(spark, folder).collect()}
    assert found == {"서울": (5, 200.0, 300.0, 700.0), "부산": (3, 400.0, 500.0, 900.0), "미상": (2, 600.0, 600.0, 800.0)}


def test_analysis_run(spark, spring, tmp_path, monkeypatch):
    spring.write.parquet(f"{tmp_path}/sale_records.parquet")
    monkeypatch.setattr(models, "boosted_estimator", lambda seed: models.GBTRegressor(featuresCol="features", labelCol=models.LABEL, maxIter=3, seed=seed))
    r = analysis_run.run(spark, str(tmp_path), f"{tmp_path}/out").first()
    audit = jobs.removal_audit(spark, str(tmp_path)).first()
    ttest = jobs.ttest(spark, str(tmp_path)).first()
    chi2 = jobs.chi2_test(spark, str(tmp_path)).first()
    assert (r["rows_before"], r["rows_after"], r["months"]) == (300, audit["rows_after"], 3)
    assert (r["ttest_pvalue"], r["ttest_significant"]) == (pytest.approx(ttest["pvalue"]), ttest["pvalue"] < 0.05)
    assert (r["chi2_statistic"], r["chi2_associated"]) == (pytest.approx(chi2["statistic"]), chi2["pvalue"] < 0.05)
    assert r["reload_ok"] and r["best_model"] == ("linear" if r["linear_r2"] >= r["boosted_r2"] else "boosted")
    assert all(c["written"] for c in spark.read.parquet(f"{tmp_path}/out/chart_status").collect())

    def full(*args):
        raise OSError("no space left")

    monkeypatch.setattr(models, "save_and_reload", full)
    with pytest.raises(OSError, match="no space"):
        analysis_run.run(spark, str(tmp_path), f"{tmp_path}/failed")
    assert (tmp_path / "failed" / "chart_status").exists() and not (tmp_path / "failed" / "summary").exists()
