"""Streaming intake and running totals: equal to the batch jobs, also across stops and replays."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import spring_rows
from tests.test_csv_files import CASES, HEADER, make_files
from wonlens.operators import aggregates, cleaning
from wonlens.schema import sale_schema
from wonlens.streaming import jobs
from wonlens.streaming.landing import landing_stream, table_stream


def _good_file(day: int, n: int) -> bytes:
    # Made-up sale lines of one day; some order dates are late.
    lines = [HEADER]
    for i in range(n):
        date = dt.date(2024, 3, day) - dt.timedelta(days=40 * (i % 7 == 0))
        lines.append(f"{day * 1000 + i},{date},서울,전자,상품 {i},{i % 5 + 1},1000,카드,30,M,{(i % 5 + 1) * 1000}.0")
    return ("\n".join(lines) + "\n").encode()


@pytest.fixture()
def landed(spark):
    items = list(CASES.items()) + [(f"good_{d}.csv", _good_file(d, 30)) for d in range(1, 9)]
    return make_files(spark, items)


def _stage(files, landing, names):
    files.where(F.col("file_name").isin(names)).coalesce(1).write.mode("append").parquet(landing)


def _drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    # The batch ran but its commit was lost, as after a crash: the restart replays it.
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_group_stream_equals_batch_with_fixed_bounds(spark, tmp_path):
    sales = spark.createDataFrame(spring_rows(), sale_schema())
    bounds = cleaning.iqr_bounds(sales)
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    parts = sales.withColumn("_part", F.col("order_id") % 4)
    for k in range(2):
        parts.where(F.col("_part") == k).drop("_part").coalesce(1).write.mode("append").parquet(landing)
    jobs.group_totals_stream(table_stream(spark, landing, sale_schema()), bounds.lower, bounds.upper, out, ckpt).awaitTermination()
    for k in range(2, 4):
        parts.where(F.col("_part") == k).drop("_part").coalesce(1).write.mode("append").parquet(landing)
    _drop_last_commit(ckpt)
    jobs.group_totals_stream(table_stream(spark, landing, sale_schema()), bounds.lower, bounds.upper, out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in jobs.read_group_totals(spark, out).collect())
    want = sorted(tuple(r) for r in aggregates.group_sales(cleaning.clean_sales(sales)[0]).collect())
    assert got == want


def test_late_rows_of_open_months_all_count(spark, tmp_path):
    """Five batches with a stop in between: only rows of closed months may be missing, and no row counts twice."""
    schema = "order_date date, region string, amount double, arrived_at timestamp"

    def batch(*rows):
        # Made-up arrivals: (order date, region, amount).
        made = [(dt.date.fromisoformat(day), region, amount, dt.datetime(2024, 9, 1)) for day, region, amount in rows]
        spark.createDataFrame(made, schema).coalesce(1).write.mode("append").parquet(landing)

    def run():
        jobs.late_totals_stream(table_stream(spark, landing, schema), out, ckpt, delay_days=7).awaitTermination()

    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    batch(("2024-05-03", "서울", 10.0), ("2024-05-31", None, float("nan")))
    run()
    batch(("2024-06-06", "서울", 5.0))  # May is open until an order of 7 June or later
    run()
    batch(("2024-05-01", "서울", 1.0), ("2024-05-02", None, None))
    run()
    _drop_last_commit(ckpt)
    batch(("2024-06-30", "서울", 7.0))
    run()
    batch(("2024-05-20", "서울", 1000.0), ("2024-06-01", "서울", 2.0), ("2024-05-20", "부산", 1000.0))  # May has closed
    run()
    got = {(str(r["month"]), r["region"]): (r["count"], r["total"]) for r in jobs.read_late_totals(spark, out).collect()}
    assert got == {("2024-05-01", "서울"): (2, 11.0), ("2024-05-01", "미상"): (2, None), ("2024-06-01", "서울"): (3, 14.0)}


def test_many_small_parts_make_one_batch(spark, tmp_path):
    sales = spark.createDataFrame(spring_rows(), sale_schema())
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    sales.repartition(6).write.parquet(landing)
    stream = table_stream(spark, landing, sale_schema(), bytes_per_batch=1 << 30)
    jobs.group_totals_stream(stream, 0.0, 1e12, out, str(tmp_path / "ckpt")).awaitTermination()
    assert [name for name in os.listdir(out) if name.startswith("batch_id=")] == ["batch_id=0"]
    assert jobs.read_group_totals(spark, out).agg(F.sum("count")).first()[0] == sales.where("amount > 0").count()


def test_one_landed_part_is_parsed_by_several_tasks(spark, landed, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    landed.coalesce(1).write.parquet(landing)
    jobs.ingest_csv_stream(landing_stream(spark, landing), out, str(tmp_path / "ckpt")).awaitTermination()
    written = [name for name in os.listdir(f"{out}/sale_rows/batch_id=0") if name.startswith("part-")]
    assert len(written) > 1


def test_orders_are_dealt_out_before_they_are_sorted(spark):
    messages = spark.createDataFrame([], jobs.ORDER_MESSAGE_SCHEMA)
    plan = jobs._latest_versions(messages)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange", 1)
    assert "Aggregate" in above and "Aggregate" not in below and "Sort" not in below
