"""Column layout and labels of the sales tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven sale columns in stored order, with their SQL type names.
SALE_COLUMNS: list[tuple[str, str]] = [
    ("order_id", "bigint"),
    ("order_date", "date"),
    ("region", "string"),
    ("category", "string"),
    ("product_name", "string"),
    ("quantity", "int"),
    ("unit_price", "bigint"),
    ("payment_method", "string"),
    ("customer_age", "int"),
    ("customer_gender", "string"),
    ("amount", "double"),
]
SALE_COLUMN_NAMES: list[str] = [name for name, _ in SALE_COLUMNS]

# Labels given to null group keys: region "unknown", category "uncategorised".
REGION_FILLER = "미상"
CATEGORY_FILLER = "미분류"

# Columns a CSV file must carry for the cleaning and grouping jobs.
REQUIRED_CSV_COLUMNS = ["region", "category", "amount"]

NUMERIC_COLUMNS = ["order_id", "quantity", "unit_price", "customer_age", "amount"]
MEASURE_COLUMNS = ["quantity", "unit_price", "customer_age", "amount"]
CATEGORICAL_COLUMNS = ["region", "category", "payment_method", "customer_gender"]

# Columns of a group result, in canonical order.
RESULT_COLUMNS = ["region", "category", "total", "mean", "count"]

ALPHA = 0.05


def sale_schema() -> T.StructType:
    return T.StructType(
        [T.StructField(name, T._parse_datatype_string(kind), True) for name, kind in SALE_COLUMNS]
    )
