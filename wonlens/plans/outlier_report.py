"""End-to-end outlier and group report.

Profile the sales, compute exact IQR bounds, total the kept rows per region
and category three ways (DataFrame operators, totals by band of amounts straight
from the file, and Spark SQL), compare the routes, verify the invariants of the ranked
result, then write the tables and a one-row summary.

Failure rules: no valid amount or no kept row fails the run; a broken
invariant fails it and writes no report; disagreeing routes still write the
report, then fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wonlens.functions.labels import currency_label
from wonlens.operators import aggregates, checks, cleaning, profile
from wonlens.operators.quantiles import exact_quantiles
from wonlens.plans.sql_route import group_sales_sql
from wonlens.plans.writers import default_dest, write_table
from wonlens.schema import CATEGORY_FILLER, NUMERIC_COLUMNS, REGION_FILLER
from wonlens.sources.tables import sale_records

QUARTILES = (0.25, 0.5, 0.75)
#: Won in a band of amounts.
BAND_WIDTH = 100_000
NUMERIC_SUMMARY_SCHEMA = "column_name string, count bigint, mean double, std double, min double, q25 double, q50 double, q75 double, max double"
SUMMARY_SCHEMA = (
    "rows_before bigint, rows_after bigint, missing_removed bigint, outlier_removed bigint, lower double, "
    "upper double, groups bigint, routes_agree boolean, checks_passed boolean, top_region string, "
    "top_category string, top_total double, top_count bigint, top_total_label string"
)


def file_scan_route(spark: SparkSession, folder: str, lower: float, upper: float) -> DataFrame:
    """Totals straight from the file, added up from those of bands of amounts.

    The bounds reach the scan as pushed filters. It shares no step with the
    other routes, so a fault in one of them shows as a difference.
    """
    scan = spark.read.parquet(f"{folder.rstrip('/')}/sale_records.parquet").where(F.col("amount").between(lower, upper))
    band = F.floor(F.col("amount") / BAND_WIDTH)
    bands = scan.groupBy("region", "category", band).agg(F.sum("amount").alias("total"), F.count("amount").alias("count"))
    labels = [F.ifnull("region", F.lit(REGION_FILLER)).alias("region"), F.ifnull("category", F.lit(CATEGORY_FILLER)).alias("category")]
    sums = bands.groupBy(*labels).agg(F.sum("total").alias("total"), F.sum("count").alias("count"))
    return sums.select("region", "category", "total", (F.col("total") / F.col("count")).alias("mean"), "count")


def run(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Write the tables of the report under ``dest`` and return its one-row summary.

    The sales are read five times: twice for the exact quartiles, which also
    give the bounds, and once for each route. Whatever else is counted is
    observed while the first route runs.
    """
    dest = dest or default_dest(spark, "outlier_group_report")
    sales = sale_records(spark, folder)
    quartiles = {(r["column_name"], r["p"]): r["value"] for r in exact_quantiles(sales, NUMERIC_COLUMNS, QUARTILES).collect()}
    if ("amount", 0.25) not in quartiles:
        raise ValueError("column 'amount' has no valid (non-null, non-NaN) value")
    bounds = cleaning.IQRBounds(quartiles["amount", 0.25], quartiles["amount", 0.75])

    seen = Observation()
    metrics = [*profile.count_metrics(sales), *profile.moment_metrics(sales, NUMERIC_COLUMNS), *cleaning.audit_metrics(sales, bounds)]
    kept = cleaning.iqr_filter(sales.observe(seen, *metrics), bounds.lower, bounds.upper)
    write_table(aggregates.group_sales(cleaning.fill_missing_keys(kept)), f"{dest}/group_totals")
    by_frame = spark.read.parquet(f"{dest}/group_totals")
    a = seen.get

    write_table(profile.profile_table(sales, a), f"{dest}/profile")
    write_table(profile.null_counts(sales, a), f"{dest}/null_counts")
    summary = [(c, *[a[f"{name}_{c}"] for name in ("count", "mean", "std", "min")], *[quartiles.get((c, p)) for p in QUARTILES], a[f"max_{c}"]) for c in NUMERIC_COLUMNS]
    write_table(spark.createDataFrame(summary, NUMERIC_SUMMARY_SCHEMA), f"{dest}/numeric_summary")
    if a["rows_after"] == 0:
        raise ValueError(f"no row lies within the bounds [{bounds.lower}, {bounds.upper}]")

    by_scan = file_scan_route(spark, folder, bounds.lower, bounds.upper)
    by_sql = group_sales_sql(spark, sales, bounds.lower, bounds.upper)
    diffs = checks.compare_results(by_frame, by_scan).withColumn("route", F.lit("file_scan")).unionByName(
        checks.compare_results(by_frame, by_sql).withColumn("route", F.lit("sql"))
    )
    write_table(diffs, f"{dest}/route_differences")
    routes_agree = spark.read.parquet(f"{dest}/route_differences").isEmpty()

    ranked = aggregates.sort_groups(by_frame)
    audit = spark.createDataFrame([(a["rows_after"], bounds.lower, bounds.upper)], "rows_after bigint, lower double, upper double")
    verdicts = checks.verify_results(ranked, audit, raise_on_failure=False)
    failed = [r["check"] for r in verdicts.collect() if not r["passed"]]
    if failed:
        raise AssertionError(f"invariants broken, no report written: {failed}")

    write_table(ranked, f"{dest}/ranked_groups")
    ranked_back = spark.read.parquet(f"{dest}/ranked_groups")
    top = ranked_back.where(F.col("rank") == 1).select(
        "region", "category", "total", "count", currency_label(F.col("total")).alias("label")
    ).first()
    groups = ranked_back.count()
    summary = spark.createDataFrame(
        [
            (
                a["rows_before"], a["rows_after"], a["missing_removed"], a["outlier_removed"], bounds.lower, bounds.upper,
                groups, routes_agree, True, top["region"], top["category"], top["total"], top["count"], top["label"],
            )
        ],
        SUMMARY_SCHEMA,
    )
    write_table(summary, f"{dest}/summary")
    if not routes_agree:
        raise AssertionError(f"group totals differ between routes; see {dest}/route_differences")
    return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{dest}/summary")
