"""Runnable jobs: each takes a session and the folder holding the tables.

Every job reads the Parquet tables it needs from ``folder`` and returns its
result as a DataFrame. Jobs that write tables or models put them under the
session's shared folder (``spark.checkpoint.dir``) unless given a destination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wonlens.operators import (
    aggregates, audit, charts, checks, cleaning, demand, drift, drivers, models, month_close, orders, products, profile, quantiles, reports, spellings,
    stats, trends,
)
from wonlens.plans import analysis_run, curation, outlier_report, repair, writers
from wonlens.plans.sql_route import group_sales_sql as sql_route
from wonlens.schema import CATEGORICAL_COLUMNS, MEASURE_COLUMNS, NUMERIC_COLUMNS
from wonlens.session import shared_dir
from wonlens.sources import csv_files
from wonlens.sources.single_csv import load_single_csv
from wonlens.sources.tables import pending_orders, read_table, sale_csv_files, sale_records

QUANTILE_PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
# Rank error allowed by the approximate jobs, as a share of n.
APPROX_RANK_ERROR = 0.001


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_sales(sale_records(spark, folder))[0]


def _groups(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.group_sales(_cleaned(spark, folder))


# Cleaning -----------------------------------------------------------------


def iqr_bounds(spark: SparkSession, folder: str, column: str = "amount") -> DataFrame:
    return cleaning.iqr_bounds(sale_records(spark, folder), column).to_frame(spark)


def fill_missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.fill_missing_keys(sale_records(spark, folder))


def iqr_filter(spark: SparkSession, folder: str, lower: float | None = None, upper: float | None = None) -> DataFrame:
    sales = sale_records(spark, folder)
    if lower is None or upper is None:
        b = cleaning.iqr_bounds(sales)
        lower = b.lower if lower is None else lower
        upper = b.upper if upper is None else upper
    return cleaning.iqr_filter(sales, lower, upper)


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _cleaned(spark, folder)


def removal_audit(spark: SparkSession, folder: str) -> DataFrame:
    sales = sale_records(spark, folder)
    return cleaning.removal_audit(sales, cleaning.iqr_bounds(sales))


def inflated_amount_audit(spark: SparkSession, folder: str) -> DataFrame:
    sales = sale_records(spark, folder)
    return audit.inflated_amount_audit(sales, cleaning.iqr_bounds(sales))


def inflated_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return audit.inflated_by_region(sale_records(spark, folder))


def iqr_bounds_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.category_bounds(sale_records(spark, folder), "category")


def removal_audit_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.removal_audit_by_group(sale_records(spark, folder), "category")


def approx_iqr_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.approx_iqr_bounds(sale_records(spark, folder), accuracy=int(10 / APPROX_RANK_ERROR))


def approx_group_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """IQR bounds per category from sketch quartiles, in one pass over the sales."""
    filled = cleaning.fill_missing_keys(sale_records(spark, folder))
    return cleaning.approx_iqr_bounds(filled, accuracy=int(10 / APPROX_RANK_ERROR), group_by=["category"])


def repair_inflated_sales(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    return repair.repair_inflated_sales(spark, sale_records(spark, folder), dest)


def duplicate_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    return orders.duplicate_order_audit(sale_records(spark, folder))


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    return spellings.label_variants(sale_records(spark, folder), CATEGORICAL_COLUMNS)


def curated_sales(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    return curation.curated_sales(spark, sale_records(spark, folder), dest)


# Profiles and quantiles ---------------------------------------------------


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_table(sale_records(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.null_counts(sale_records(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return profile.describe(sale_records(spark, folder), NUMERIC_COLUMNS)


def describe_by_region(spark: SparkSession, folder: str) -> DataFrame:
    filled = cleaning.fill_missing_keys(sale_records(spark, folder))
    return profile.describe(filled, ["amount"], group_by=["region"]).drop("column_name")


def exact_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return quantiles.exact_quantiles(sale_records(spark, folder), MEASURE_COLUMNS, QUANTILE_PROBABILITIES).select(
        "column_name", "p", "n", "value"
    )


def approx_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    q = quantiles.approx_quantiles(_cleaned(spark, folder), ["amount"], [0.25, 0.5, 0.75], ["region"], accuracy=int(10 / APPROX_RANK_ERROR))
    return q.select(
        "region",
        "n",
        F.col("quantiles")[0].alias("q1"),
        F.col("quantiles")[1].alias("median"),
        F.col("quantiles")[2].alias("q3"),
    )


# Groups and rankings ------------------------------------------------------


def group_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _groups(spark, folder)


def group_sales_sql(spark: SparkSession, folder: str, lower: float | None = None, upper: float | None = None) -> DataFrame:
    sales = sale_records(spark, folder)
    if lower is None or upper is None:
        b = cleaning.iqr_bounds(sales)
        lower = b.lower if lower is None else lower
        upper = b.upper if upper is None else upper
    return sql_route(spark, sales, lower, upper)


def group_sales_csv(
    spark: SparkSession, folder: str, lower: float | None = None, upper: float | None = None, dest: str | None = None
) -> DataFrame:
    """Totals from the landed files.

    With both bounds given this is one plan from the files to the totals.
    Otherwise the files are parsed once into a written table, since the bounds
    need their own passes over the rows.
    """
    files = sale_csv_files(spark, folder)
    if lower is not None and upper is not None:
        rows = csv_files.sale_csv_rows(csv_files.dealt_out(files))
    else:
        rows = writers.load_landed_files(spark, files, dest)
        b = cleaning.iqr_bounds(rows)
        lower = b.lower if lower is None else lower
        upper = b.upper if upper is None else upper
    return aggregates.group_sales(cleaning.fill_missing_keys(cleaning.iqr_filter(rows, lower, upper)))


def single_csv_group_sales(spark: SparkSession, path: str, lower: float, upper: float) -> DataFrame:
    """Ranked group totals of the one CSV file at ``path``, however large."""
    rows = load_single_csv(spark, path)
    return aggregates.sort_groups(aggregates.group_sales(cleaning.fill_missing_keys(cleaning.iqr_filter(rows, lower, upper))))


def normalize_result(spark: SparkSession, folder: str) -> DataFrame:
    return checks.normalize_result(_groups(spark, folder))


def sort_groups(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.sort_groups(_groups(spark, folder))


def top_groups(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return aggregates.top_groups(_groups(spark, folder), n)


def group_mean_spread(spark: SparkSession, folder: str, group: str = "region") -> DataFrame:
    return aggregates.group_mean_spread(_cleaned(spark, folder), group)


def bar_chart_data(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.bar_chart_data(_cleaned(spark, folder))


def currency_labels(spark: SparkSession, folder: str) -> DataFrame:
    return reports.currency_labels(_groups(spark, folder))


def fixed_width_export(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return reports.fixed_width_lines(aggregates.top_groups(_groups(spark, folder), n))


def compare_results(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the group result with a copy whose top group is raised by 1000."""
    a = _groups(spark, folder)
    top = aggregates.top_groups(a, 1).select("region", "category", F.lit(True).alias("_top"))
    b = (
        a.join(top, ["region", "category"], "left")
        .select(
            "region",
            "category",
            F.when(F.col("_top"), F.col("total") + 1000).otherwise(F.col("total")).alias("total"),
            "mean",
            F.col("count").cast("double").alias("count"),
        )
    )
    return checks.compare_results(a, b)


def verify_results(spark: SparkSession, folder: str) -> DataFrame:
    sales = sale_records(spark, folder)
    cleaned, bounds = cleaning.clean_sales(sales)
    ranked = aggregates.sort_groups(aggregates.group_sales(cleaned))
    return checks.verify_results(ranked, cleaning.removal_audit(sales, bounds))


def group_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.group_sales_by_month(_cleaned(spark, folder))


def group_sales_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.group_sales_by_product(_cleaned(spark, folder))


def product_classes(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_classes(_cleaned(spark, folder))


def top_categories_per_region(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return aggregates.top_categories_per_region(_groups(spark, folder), k)


def top_products_per_category(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return aggregates.top_products_per_category(_cleaned(spark, folder), k)


# Monthly trends -----------------------------------------------------------


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_sales(_cleaned(spark, folder))


def monthly_sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_sales(_cleaned(spark, folder), by=["region"])


def monthly_variation(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_variation(trends.monthly_sales(_cleaned(spark, folder)))


def lowest_months(spark: SparkSession, folder: str) -> DataFrame:
    return trends.lowest_months(trends.monthly_sales(_cleaned(spark, folder)), "total")


def lowest_months_daily_avg(spark: SparkSession, folder: str) -> DataFrame:
    return trends.lowest_months(trends.monthly_sales(_cleaned(spark, folder)), "daily_avg")


def monthly_trend_index(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_trend_index(trends.monthly_sales(_cleaned(spark, folder)))


def next_month_demand(spark: SparkSession, folder: str) -> DataFrame:
    return demand.next_month_demand(sale_records(spark, folder))


def month_close_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return month_close.month_close_forecast(read_table(spark, folder, "sale_arrivals"))


def revenue_change_drivers(spark: SparkSession, folder: str, before: int = 2023, after: int = 2024) -> DataFrame:
    return drivers.revenue_change_drivers(sale_records(spark, folder), before, after)


# Statistics ---------------------------------------------------------------


def ttest(spark: SparkSession, folder: str, group_a: str = "서울", group_b: str = "부산") -> DataFrame:
    return stats.ttest(_cleaned(spark, folder), group_a, group_b, "region")


def ttest_gender(spark: SparkSession, folder: str) -> DataFrame:
    return stats.ttest(_cleaned(spark, folder), "M", "F", "customer_gender")


def ttest_region_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return stats.ttest_pairs(_cleaned(spark, folder), "region")


def contingency_table(spark: SparkSession, folder: str) -> DataFrame:
    return stats.contingency_table(_cleaned(spark, folder), "region", "category")


def chi2_test(spark: SparkSession, folder: str) -> DataFrame:
    return stats.chi2_test(_cleaned(spark, folder), "region", "category")


def chi2_column_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return stats.chi2_column_pairs(_cleaned(spark, folder), CATEGORICAL_COLUMNS)


def test_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = _cleaned(spark, folder)
    return stats.test_verdicts(stats.ttest(cleaned), stats.chi2_test(cleaned))


def interaction_share(spark: SparkSession, folder: str) -> DataFrame:
    return stats.interaction_share(_cleaned(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return stats.correlation_matrix(_cleaned(spark, folder), MEASURE_COLUMNS)


# Chart tables -------------------------------------------------------------


def histogram(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    return charts.histogram(_cleaned(spark, folder), bins)


def density_curve(spark: SparkSession, folder: str, points: int = 200) -> DataFrame:
    return charts.density_curve(_cleaned(spark, folder), points)


def box_stats(spark: SparkSession, folder: str, group: str = "region") -> DataFrame:
    return charts.box_stats(_cleaned(spark, folder), group)


# CSV intake ---------------------------------------------------------------


def csv_file_check(spark: SparkSession, folder: str) -> DataFrame:
    return csv_files.csv_file_check(sale_csv_files(spark, folder))


def csv_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    return csv_files.csv_schema_check(sale_csv_files(spark, folder))


def csv_quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    checked = csv_files.check_files(csv_files.dealt_out(sale_csv_files(spark, folder)))
    return checked.groupBy("verdict").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("data_lines").cast("bigint").alias("data_lines"),
        F.max("landed_at").alias("last_landed_at"),
    )


def sale_csv_load(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    return writers.load_landed_files(spark, sale_csv_files(spark, folder), dest)


# Writers ------------------------------------------------------------------


def write_cleaned_sales(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    return writers.write_cleaned_sales(spark, sale_records(spark, folder), dest)


def write_results(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    sales = sale_records(spark, folder)
    cleaned, bounds = cleaning.clean_sales(sales)
    outputs = [
        writers.Output("group_sales", aggregates.sort_groups(aggregates.group_sales(cleaned)), required=True),
        writers.Output("removal_audit", cleaning.removal_audit(sales, bounds), required=True),
        writers.Output("monthly_sales", trends.monthly_sales(cleaned), required=False),
    ]
    return writers.write_results(spark, outputs, dest)


# Models -------------------------------------------------------------------


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return models.split_rows(_cleaned(spark, folder))


def feature_prep(spark: SparkSession, folder: str) -> DataFrame:
    split = models.split_rows(_cleaned(spark, folder))
    return models.describe_prep(models.feature_prep().fit(split.where(F.col("split") == "train")), spark)


def _trained(spark: SparkSession, folder: str, which=("linear", "boosted")):
    split = models.split_rows(_cleaned(spark, folder))
    return split, models.train_models(split, which)


def linear_regression(spark: SparkSession, folder: str) -> DataFrame:
    return models.metrics_frame(_trained(spark, folder, ("linear",))[1], spark)


def boosted_regression(spark: SparkSession, folder: str) -> DataFrame:
    return models.metrics_frame(_trained(spark, folder, ("boosted",))[1], spark)


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return models.comparison_frame(_trained(spark, folder)[1], spark)


def batch_predict(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Price the pending orders. The model is trained once for the same sales and kept under ``store``."""
    model = models.best_model(models.split_rows(_cleaned(spark, folder)), store or f"{shared_dir(spark)}/models")
    return models.predict(model, pending_orders(spark, folder))


def scoring_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Pending orders against the sales that the models learn from, before missing labels are filled."""
    return drift.scoring_drift(iqr_filter(spark, folder), pending_orders(spark, folder))


def model_roundtrip(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    split, trained = _trained(spark, folder)
    path = dest or writers.default_dest(spark, "best_model")
    test = split.where(F.col("split") == "test").drop("split")
    return models.save_and_reload(trained.models[trained.best], path, test)


# End-to-end runs ----------------------------------------------------------


def outlier_group_report(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    return outlier_report.run(spark, folder, dest)


def sales_analysis_run(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    return analysis_run.run(spark, folder, dest)
