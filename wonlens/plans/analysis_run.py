"""End-to-end analysis run.

Clean the sales, write the monthly and chart tables, test the Seoul and
Busan means and the region x category association, train the linear and
boosted models on one hold-out split, then save the best with its
preparation, reload it and check that it predicts identically.

Failure rules: a failed chart table is recorded and the run goes on; a failed
model save or a prediction mismatch after reload stops the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from wonlens.operators import aggregates, charts, cleaning, models, stats, trends
from wonlens.plans.writers import default_dest, write_table
from wonlens.schema import MEASURE_COLUMNS
from wonlens.sources.tables import sale_records

RESULT_SCHEMA = (
    "rows_before bigint, rows_after bigint, months bigint, ttest_statistic double, ttest_pvalue double, "
    "ttest_significant boolean, chi2_statistic double, chi2_pvalue double, chi2_associated boolean, "
    "linear_r2 double, boosted_r2 double, best_model string, reload_ok boolean"
)


def chart_tables(cleaned: DataFrame, monthly: DataFrame) -> dict:
    return {
        "monthly_trend_index": lambda: trends.monthly_trend_index(monthly),
        "histogram": lambda: charts.histogram(cleaned),
        "box_stats": lambda: charts.box_stats(cleaned),
        "density_curve": lambda: charts.density_curve(cleaned),
        "correlation_matrix": lambda: stats.correlation_matrix(cleaned, MEASURE_COLUMNS),
        "bar_chart_data": lambda: aggregates.bar_chart_data(cleaned),
    }


def write_charts(spark: SparkSession, cleaned: DataFrame, monthly: DataFrame, dest: str) -> DataFrame:
    """Write every chart table; a failure is recorded, not raised."""
    status = []
    for name, build in chart_tables(cleaned, monthly).items():
        try:
            write_table(build(), f"{dest}/charts/{name}")
            status.append((name, True, None))
        except Exception as exc:
            status.append((name, False, str(exc).splitlines()[0][:500]))
    frame = spark.createDataFrame(status, "chart string, written boolean, error string")
    write_table(frame, f"{dest}/chart_status")
    return frame


def run(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    dest = dest or default_dest(spark, "sales_analysis_run")
    sales = sale_records(spark, folder)
    cleaned, bounds = cleaning.clean_sales(sales)
    cleaned = cleaned.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        audit = cleaning.removal_audit(sales, bounds).first()
        monthly = trends.monthly_sales(cleaned)
        write_table(monthly, f"{dest}/monthly_sales")
        monthly = spark.read.parquet(f"{dest}/monthly_sales")
        write_charts(spark, cleaned, monthly, dest)

        tt = stats.ttest(cleaned, "서울", "부산", "region").first()
        chi = stats.chi2_test(cleaned, "region", "category").first()
        split = models.split_rows(cleaned)
        trained = models.train_models(split)
        best = trained.best
        test = split.where(F.col("split") == "test").drop("split")
        check = models.save_and_reload(trained.models[best], f"{dest}/best_model", test).first()
        row = (
            audit["rows_before"], audit["rows_after"], monthly.count(), tt["statistic"], tt["pvalue"], tt["significant"],
            chi["statistic"], chi["pvalue"], chi["associated"], trained.metrics["linear"][0], trained.metrics["boosted"][0],
            best, check["reload_ok"],
        )
    finally:
        cleaned.unpersist()
    result = spark.createDataFrame([row], RESULT_SCHEMA)
    write_table(result, f"{dest}/summary")
    return spark.read.schema(RESULT_SCHEMA).parquet(f"{dest}/summary")
