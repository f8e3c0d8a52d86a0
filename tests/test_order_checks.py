"""Order repeats, label spellings, amount repair, demand forecasts and per-category approximate bounds, on hand-made sales."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import sale_row
from wonlens import jobs
from wonlens.operators import cleaning, demand, orders, spellings
from wonlens.plans import repair
from wonlens.schema import sale_schema
from wonlens.sources.single_csv import load_single_csv

HEADER = "order_id,order_date,region,category,product_name,quantity,unit_price,payment_method,customer_age,customer_gender,amount"


def test_repeats_resends_and_conflicts_add_up(spark):
    rows = [
        sale_row(1, "서울", "전자", float("nan")),
        sale_row(1, "서울", "전자", float("nan")),
        sale_row(2, None, "전자", 10.0),
        sale_row(2, None, "전자", 20.0, quantity=2),
        sale_row(2, None, "전자", 20.0, quantity=2),
        sale_row(3, "서울", "전자", 10.0),
        sale_row(3, None, "전자", 10.0),
        sale_row(3, None, "전자", 11.0),
        sale_row(4, "서울", "전자", None),
    ]
    found = orders.duplicate_order_audit(spark.createDataFrame(rows, sale_schema()))
    assert found.first().asDict() == {
        "rows": 9, "orders": 4, "repeat_rows": 2, "resent_orders": 1, "resent_rows": 1, "conflicting_orders": 1, "conflicting_rows": 2
    }
    assert tuple(orders.duplicate_order_audit(found.sparkSession.createDataFrame([], sale_schema())).first()) == (0,) * 7


def test_spellings_point_to_the_most_frequent_one(spark):
    decomposed = "서울"  # 서울 in single letters
    values = [("서울", "M"), ("서울", "m"), ("서울 ", "m"), (decomposed, None), ("　서울", "M"), ("부산", "M")]
    df = spark.createDataFrame(values, "region string, gender string")
    got = {tuple(r) for r in spellings.label_variants(df, ["region", "gender"]).collect()}
    assert got == {("region", "서울 ", "서울", 1), ("region", decomposed, "서울", 1), ("region", "　서울", "서울", 1), ("gender", "m", "M", 2)}


def test_repaired_rows_are_written_beside_the_original_amount(spark, tmp_path):
    normal = [sale_row(i, "서울", "전자", 1000.0) for i in range(8)]
    odd = [sale_row(8, "서울", "전자", 8000.0), sale_row(9, "서울", None, 15000.0), sale_row(10, "서울", "전자", 16000.0), sale_row(11, "서울", "전자", None)]
    # The quartiles are 1000 and 4500, so that the amount of 8000 lies within the bounds.
    got = repair.repair_inflated_sales(spark, spark.createDataFrame(normal + odd, sale_schema()), str(tmp_path))
    assert {r["category"]: tuple(r)[1:] for r in got.collect()} == {
        "전자": (1, 32000.0, 25000.0, 16000.0, 1 - 16000 / 25000),
        "미분류": (1, 15000.0, 1000.0, 0.0, 1.0),
    }
    written = spark.read.parquet(str(tmp_path / "repaired_sales"))
    assert written.count() == 11 and written.where("original_amount != amount").count() == 2


def test_forecast_uses_earlier_months_only(spark):
    def sales(last_units):
        months = [("2024-01-15", "전자", 31), ("2024-02-10", "전자", 58), ("2024-02-29", "의류", 1), ("2024-03-05", "전자", last_units)]
        rows = [sale_row(i, "서울", c, 1.0, order_date=dt.date.fromisoformat(d), quantity=q) for i, (d, c, q) in enumerate(months)]
        return {(r["category"], str(r["month"])): (r["units"], r["predicted"]) for r in demand.next_month_demand(spark.createDataFrame(rows, sale_schema())).collect()}

    got, other = sales(100), sales(7)
    assert len(got) == 14
    assert got["전자", "2024-01-01"] == (31, 0.0) and got["전자", "2024-02-01"] == (58, pytest.approx(29.0))
    assert got["전자", "2024-03-01"] == (100, pytest.approx(89 / 60 * 31)) and got["의류", "2024-03-01"] == (0, pytest.approx(31 / 60))
    assert got["전자", "2024-04-01"] == (None, pytest.approx(189 / 91 * 30)) and got["전자", "2023-10-01"] == (0, 0.0)
    assert all(other[k][1] == got[k][1] for k in got if k[1] <= "2024-03-01")


def test_approximate_bounds_keep_their_rank_error(spark):
    big = spark.range(20_000).select(F.lit("전자").alias("category"), F.lit("서울").alias("region"), F.col("id").cast("double").alias("amount"))
    small = spark.createDataFrame([(None, "서울", x) for x in (4.0, 1.0, 3.0, 2.0, None, float("nan"))], "category string, region string, amount double")
    rows = {r["category"]: r for r in cleaning.approx_iqr_bounds(cleaning.fill_missing_keys(big.union(small)), accuracy=10_000, group_by=["category"]).collect()}
    assert rows["전자"]["n"] == 20_000 and abs(rows["전자"]["q1"] - 0.25 * 19_999) <= 21 and abs(rows["전자"]["q3"] - 0.75 * 19_999) <= 21
    assert (rows["미분류"]["n"], rows["미분류"]["q1"], rows["미분류"]["q3"]) == (4, 1.0, 3.0)


def _line(number, region, category, amount):
    return f'{number},2024-01-02,{region},{category},"상품, ""큰"" 것",1,1000,카드,30,M,{amount}'


def test_one_large_file_is_read_in_several_splits(spark, tmp_path):
    path = tmp_path / "all.csv"
    # Made-up lines; a blank line first, and Windows line ends.
    lines = [_line(i, "서울 " if i % 3 else "", "전자", "NaN" if i % 10 == 0 else f"{i}.0") for i in range(1, 3001)]
    path.write_bytes("\r\n".join(["", "﻿" + HEADER, *lines, ""]).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert load_single_csv(spark, str(path)).rdd.getNumPartitions() > 4
        got = [tuple(r) for r in jobs.single_csv_group_sales(spark, str(path), 5, 2999).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    named = [i for i in range(5, 3000) if i % 10 and i % 3]
    unnamed = [i for i in range(5, 3000) if i % 10 and not i % 3]
    assert got == [
        (rank, region, "전자", float(sum(x)), sum(x) / len(x), len(x)) for rank, region, x in ((1, "서울 ", named), (2, "미상", unnamed))
    ]


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        (b"", "empty_file"),
        (HEADER.encode(), "no_rows"),
        (f"{HEADER}\n{_line(1, '서울', '전자', 1)}\n".encode("cp949"), "bad_encoding"),
        (b"order_id,region\n1,x\n", "missing_column: .*category.*amount"),
        (f"{HEADER}\n{_line(1, '서울', '전자', 1)},9\n".encode(), "malformed: 1 "),
        (f"{HEADER}\n{_line(1, '서울', '전자', '만원')}\n".encode(), "non_numeric: 1 "),
        (f"{HEADER}\n{HEADER}\n".encode(), "non_numeric: 1 "),
    ],
)
def test_a_bad_large_file_is_refused(spark, tmp_path, content, problem):
    # Deliberately broken files, made up for this test.
    (tmp_path / "bad.csv").write_bytes(content)
    with pytest.raises(ValueError, match=problem):
        load_single_csv(spark, str(tmp_path / "bad.csv"))


def test_an_absent_large_file_is_an_os_error(spark, tmp_path):
    with pytest.raises(OSError, match="no such file"):
        load_single_csv(spark, str(tmp_path / "none.csv"))
