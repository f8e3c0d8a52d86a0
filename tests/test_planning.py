"""Order state, forecasts at a month's close, product classes, curation, drift and ranking, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import sale_row
from wonlens.operators import drift, drivers, month_close, products, ranking
from wonlens.plans import curation
from wonlens.schema import SALE_COLUMN_NAMES, sale_schema
from wonlens.streaming import jobs
from wonlens.streaming.landing import table_stream


def test_places_and_totals_run_over_all_ranges(spark):
    draw = random.Random(5)
    rows = [(f"n{i:04}", draw.choice([0, 0, 0, *range(50)])) for i in range(3000)]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ordered = ranking.in_total_order(spark.createDataFrame(rows, "name string, size int"), [F.desc("size"), F.asc("name")], "size")
        got = [tuple(r) for r in ordered.orderBy("place").collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    want, total = [], 0
    for place, (name, size) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), 1):
        want.append((name, size, place, total, sum(s for _, s in rows)))
        total += size
    assert got == want
    assert ranking.in_total_order(spark.createDataFrame([], "name string, size int"), [F.asc("name")], "size").count() == 0


def test_products_are_classed_by_weight_and_steadiness(spark):
    def sales(name, amount, units):
        return [sale_row(m, "서울", "전자", amount, product_name=name, quantity=u, order_date=dt.date(2024, m, 3)) for m, u in enumerate(units, 1) if u]

    rows = sales("a", 20.0, [5, 5, 5, 5]) + sales("b", 15.0, [9, 0, 0, 0]) + sales("c", 2.5, [1, 3, 0, 0]) + sales("d", 15.0, [0, 0, 0, 1])
    got = {r["product_name"]: tuple(r)[1:] for r in products.product_classes(spark.createDataFrame(rows, sale_schema())).collect()}
    assert got["a"] == (1, 80.0, "A", 0.0, "X") and got["b"] == (2, 15.0, "A", 2.0, "Z") and got["d"][:3] == (3, 15.0, "B")
    assert got["c"] == (4, 5.0, "C", pytest.approx(math.sqrt(2)), "Z")
    one_month = products.product_classes(spark.createDataFrame(rows[:1], sale_schema())).first()
    assert tuple(one_month) == ("a", 1, 20.0, "A", None, "Z")
    assert products.product_classes(spark.createDataFrame([], sale_schema())).count() == 0


def test_drivers_add_up_to_the_change(spark):
    def sale(year, name, units, price, amount=1.0, category="전자"):
        return sale_row(1, "서울", category, amount, product_name=name, quantity=units, unit_price=price, order_date=dt.date(year, 5, 1))

    rows = [
        sale(2023, "a", 10, 100), sale(2024, "a", 5, 120), sale(2023, "b", 10, 300), sale(2024, "b", 20, 300, None), sale(2023, "lost", 1, 70),
        sale(2024, "new", 2, 40, float("nan")), sale(2024, "refund", 3, 10, -30.0), sale(2024, "a", -1, 100), sale(2022, "a", 9, 9), sale(2024, "x", 1, 5, category=None),
    ]
    got = {r["category"]: tuple(r)[1:] for r in drivers.revenue_change_drivers(spark.createDataFrame(rows, sale_schema())).collect()}
    # 20 units at a mean of 200 became 25 units, worth 6500 at the old prices.
    assert got == {"전자": (4070.0, 6680.0, 100.0, 1000.0, 1500.0, 80.0, 70.0), "미분류": (0.0, 5.0, 0.0, 0.0, 0.0, 5.0, 0.0)}


def test_drift_sees_shifted_and_unseen_values(spark):
    learned = [sale_row(i, "서울", "전자", 1.0, quantity=i, customer_age=None) for i in range(1, 101)]
    new = [sale_row(i, "제주" if i == 1 else "서울", "전자", 1.0, quantity=i + 90, customer_age=None) for i in range(1, 21)]
    frames = [spark.createDataFrame(rows, sale_schema()) for rows in (learned, new)]
    got = {r["column_name"]: r for r in drift.scoring_drift(*frames).collect()}
    assert len(got) == 7 and got["quantity"]["unseen_rows"] == 10 and got["quantity"]["drifted"] and got["region"]["unseen_rows"] == 1
    shares = [(10.5 / 105, 0.5 / 25)] * 9 + [(10.5 / 105, 20.5 / 25)]
    assert got["quantity"]["drift"] == pytest.approx(sum((a - e) * math.log(a / e) for e, a in shares))
    assert got["customer_age"]["drift"] == 0 and not got["customer_age"]["drifted"]


def test_curated_sales_stay_as_they_are(spark, tmp_path):
    rows = [
        sale_row(1, "서울", "전자", 1000.0), sale_row(1, "서울", "전자", 1000.0), sale_row(1, "서울 ", "전자", 9000.0), sale_row(2, "서울", None, float("nan")),
        sale_row(3, "부산", "전자", 500.0), sale_row(3, "부산", "전자", 700.0), sale_row(4, "부산", "전자", -1000.0),
    ]
    for _ in range(2):  # a rerun replaces both tables
        out = curation.curated_sales(spark, spark.createDataFrame(rows, sale_schema()), str(tmp_path))
    got = sorted((r["order_id"], r["region"], r["amount"], r["copies"], r["changed"], r["status"]) for r in out.where("amount IS NOT NULL").collect())
    assert got == [
        (1, "서울", 1000.0, 3, True, "accepted"), (3, "부산", 500.0, 1, False, "review"), (3, "부산", 700.0, 1, False, "review"),
        (4, "부산", -1000.0, 1, False, "accepted"),
    ]
    assert out.where("amount IS NULL AND changed AND copies = 1").count() == 1
    assert spark.read.parquet(str(tmp_path / "review_sales")).count() == 2
    again = curation.curate(out.select(*SALE_COLUMN_NAMES))
    assert again.where("changed OR copies > 1").count() == 0 and again.count() == 5


def arrivals(spark, later=1.0):
    """A hundred lines a day for three months; one in twenty comes up to forty days late."""
    draw, rows = random.Random(3), []
    for day in range(91):
        ordered = dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
        for _ in range(100):
            arrived = ordered + dt.timedelta(days=draw.uniform(2, 40) if draw.random() < 0.05 else draw.random())
            amount = 10.0 * (later if arrived >= dt.datetime(2024, 3, 1) else 1)
            rows.append((ordered.date(), arrived.replace(tzinfo=dt.timezone.utc), amount))
    rows += [(dt.date(2024, 1, 5), rows[0][1], None), (dt.date(2024, 1, 5), rows[0][1], float("nan"))]
    return spark.createDataFrame(rows, "order_date date, arrived_at timestamp, amount double")


def test_a_close_is_forecast_from_what_has_arrived(spark):
    got, other = ({str(r["month"]): r for r in month_close.month_close_forecast(arrivals(spark, later)).collect()} for later in (1.0, 7.0))
    assert sorted(got) == ["2024-01-01", "2024-02-01", "2024-03-01"]
    assert [got[m]["final_total"] for m in sorted(got)] == [31000.0, 29000.0, 31000.0]
    assert sum(abs(r["predicted_total"] - r["final_total"]) for r in got.values()) < sum(r["final_total"] - r["known_total"] for r in got.values()) / 2
    for month in ("2024-01-01", "2024-02-01"):
        assert other[month]["predicted_total"] == pytest.approx(got[month]["predicted_total"], rel=1e-12)
        assert other[month]["final_total"] > got[month]["final_total"]


@pytest.mark.parametrize("seed", [1, 2])
def test_order_state_does_not_depend_on_the_order_of_messages(spark, tmp_path, seed):
    messages = []
    for order in range(60):
        row = sale_row(order, None if order % 7 == 0 else "서울", "전자", float("nan") if order % 11 == 0 else 5.0)
        for version in range(1, 2 + order % 3):
            messages += [(*row[:-1], row[-1] * version, version, order % 6 == 2 and version == 3)] * 2
    random.Random(seed).shuffle(messages)
    landing, out, progress = (str(tmp_path / name) for name in ("landing", "out", "progress"))
    half = len(messages) // 2
    for part in (messages[:half], messages[half:]):  # a stop and a restart between the halves
        spark.createDataFrame(part, jobs.ORDER_MESSAGE_SCHEMA).repartition(3).write.mode("append").parquet(landing)
        jobs.order_state_stream(table_stream(spark, landing, jobs.ORDER_MESSAGE_SCHEMA), out, progress).awaitTermination()
    got = {r["order_id"]: r for r in jobs.read_current_orders(spark, out).collect()}
    assert sorted(got) == [order for order in range(60) if order % 6 != 2]
    assert all(r["version"] == 1 + order % 3 and r["amount"] == (None if order % 11 == 0 else 5.0 * r["version"]) for order, r in got.items())
    assert got[7]["region"] is None and "cancelled" not in jobs.read_current_orders(spark, out).columns
