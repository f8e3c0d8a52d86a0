"""Shared fixtures: one local Spark session, the test-data folder and small hand-made sale tables."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import SparkSession

from wonlens.schema import sale_schema


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("wonlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def sale_row(order_id, region, category, amount, **over):
    row = {
        "order_id": order_id,
        "order_date": dt.date(2024, 1, 1),
        "region": region,
        "category": category,
        "product_name": f"상품_{order_id}",
        "quantity": 1,
        "unit_price": 1000,
        "payment_method": "카드",
        "customer_age": 30,
        "customer_gender": "M",
        "amount": amount,
    }
    row.update(over)
    return tuple(row[f.name] for f in sale_schema().fields)


# Twelve sale rows with null keys, a null amount and one large outlier.
TWELVE = [
    (1, "서울", "전자", 100.0),
    (2, "서울", "전자", 200.0),
    (3, "서울", "의류", 300.0),
    (4, "부산", "전자", 400.0),
    (5, "부산", "의류", 500.0),
    (6, None, "전자", 600.0),
    (7, "서울", None, 700.0),
    (8, None, None, 800.0),
    (9, "부산", "의류", 900.0),
    (10, "서울", "전자", 1000.0),
    (11, "서울", "전자", None),
    (12, "부산", "전자", 100000.0),
]


@pytest.fixture(scope="session")
def twelve(spark):
    return spark.createDataFrame([sale_row(*r) for r in TWELVE], sale_schema())


def spring_rows():
    """Three hundred made-up sales of spring 2024.

    Each region prefers a category but sells the others too. Every 25th sale has
    no amount, every 40th is a bulk order far outside the usual range, and
    prices come in round steps, so that amounts tie.
    """
    draw = random.Random(2024)
    regions, categories = ["서울", "부산", "대구"], ["전자", "의류", "식품"]
    rows = []
    for number in range(1, 301):
        region = draw.choices([0, 1, 2, None], [50, 25, 20, 5])[0]
        category = region if region is not None and draw.random() < 0.4 else draw.choice([0, 1, 2, None])
        quantity, price = draw.randint(1, 12), 2500 * draw.randint(1, 20)
        rows.append(
            sale_row(
                number,
                None if region is None else regions[region],
                None if category is None else categories[category],
                None if number % 25 == 0 else float(quantity * price * (50 if number % 40 == 0 else 1)),
                order_date=dt.date(2024, 1, 1) + dt.timedelta(days=draw.randrange(91)),
                quantity=quantity,
                unit_price=price,
                payment_method=draw.choice(["카드", "현금"]),
                customer_age=draw.randint(18, 79),
                customer_gender=draw.choice(["M", "F", None]),
            )
        )
    return rows


@pytest.fixture(scope="session")
def spring(spark):
    return spark.createDataFrame(spring_rows(), sale_schema())
