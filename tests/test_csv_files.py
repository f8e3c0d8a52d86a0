"""CSV file verdicts and typed loading, checked against Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F
from wonlens.sources.single_csv import load_single_csv

HEADER = "order_id,order_date,region,category,product_name,quantity,unit_price,payment_method,customer_age,customer_gender,amount"
LINE = "5000000000001,2024-03-15,서울,전자,상품 A,2,1000,카드,30,M,2000.0"
REQUIRED = ["region", "category", "amount"]
TYPES = {
    "order_id": int, "quantity": int, "unit_price": int, "customer_age": int, "amount": float,
}


def plain_python_check(content: bytes):
    """The file rules written plainly in Python: (verdict, data_lines, header, rows)."""
    lines = [l for l in (l[:-1] if l.endswith(b"\r") else l for l in content.split(b"\n")) if l]
    data = lines[1:]
    if len(content) == 0:
        return "empty_file", 0, None, []
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_encoding", len(data), None, []
    lines = [l for l in (l[:-1] if l.endswith("\r") else l for l in text.removeprefix("\ufeff").split("\n")) if l]
    header = next(csv.reader([lines[0]]))
    data = lines[1:]
    if not data:
        return "no_rows", 0, header, []
    if any(c not in header for c in REQUIRED):
        return "missing_column", len(data), header, []
    parsed = [next(csv.reader([l])) if l else [""] for l in data]
    if any(len(f) != len(header) for f in parsed):
        return "malformed", len(data), header, []
    ai = header.index("amount")

    def numeric(v):
        if v == "NaN":
            return True
        try:
            float(v)
        except ValueError:
            return False
        return not any(ch.isalpha() for ch in v.lower().replace("e", ""))

    if any(f[ai] != "" and not numeric(f[ai]) for f in parsed):
        return "non_numeric", len(data), header, []
    return "ok", len(data), header, parsed


def make_files(spark, items):
    rows = [(name, dt.datetime(2024, 1, 1, 0, 0, i), content) for i, (name, content) in enumerate(items)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, content binary")


# Made-up landed files, each showing one of the file-level defects.
BOM = "﻿"
CASES = {
    "ok.csv": (BOM + HEADER + "\n" + LINE + "\n").encode(),
    "no_bom_crlf.csv": (HEADER + "\r\n" + LINE + "\r\n" + LINE + "\r\n").encode(),
    "reordered.csv": ("amount,region,category,order_id\n2000.0,부산,의류,7\n,,,8\n").encode(),
    "quoted.csv": (HEADER + '\n5,2024-01-02,서울,전자,"상품, ""특가""",1,1000,카드,30,M,1000.0\n').encode(),
    "nan_amount.csv": (HEADER + "\n" + LINE.replace("2000.0", "NaN") + "\n").encode(),
    "empty.csv": b"",
    "header_only.csv": (BOM + HEADER + "\n").encode(),
    "cp949.csv": (HEADER + "\n" + LINE + "\n").encode("cp949"),
    "missing_amount.csv": "order_id,region,category\n1,서울,전자\n".encode(),
    "long_row.csv": ("a,b,region,category,amount\n1,2,서울,전자,10,extra,more\n").encode(),
    "short_row.csv": (HEADER + "\n5000000000001,2024-03-15,서울\n").encode(),
    "text_amount.csv": (HEADER + "\n" + LINE.replace("2000.0", "백만원") + "\n").encode(),
    "blank_lines.csv": (HEADER + "\n\n" + LINE + "\n\n").encode(),
}


def _typed(name, value):
    if value == "":
        return None
    if name == "order_date":
        try:
            return dt.date.fromisoformat(value)
        except ValueError:
            return None
    if name in TYPES:
        try:
            v = TYPES[name](value)
        except ValueError:
            return None
        return None if isinstance(v, float) and math.isnan(v) else v
    return value


HEADER = "order_id,order_date,region,category,product_name,quantity,unit_price,payment_method,customer_age,customer_gender,amount"


def one_sale(product: str) -> str:
    return f"7,2024-01-02,서울,전자,{product},1,5,현금,30,F,5.0"


@pytest.mark.parametrize("split_bytes", ["64", "700", "1000000"])
def test_fields_with_line_ends_load_in_parallel(spark, tmp_path, split_bytes):
    """Records of up to several splits, whatever the size of the splits."""
    names = ["컵", "two\nlines", 'a "quoted"\n\n\r\nword,\n', "\n" * 5, 'x"', "long\n" * 200, " 'plain' ", '"'] * 5
    path = tmp_path / "sales.csv"
    with open(path, "w", encoding="utf-8-sig", newline="") as file:
        writer = csv.writer(file, lineterminator="\r\n")
        writer.writerow(["order_id", "product_name", "region", "category", "amount"])
        writer.writerows([i, name, "서울", "", i / 2] for i, name in enumerate(names))
    keys = {"spark.sql.files.maxPartitionBytes": split_bytes, "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in keys}
    try:
        for key, value in keys.items():
            spark.conf.set(key, value)
        rows = load_single_csv(spark, str(path), line_ends=True).collect()
        path.write_text(path.read_text(encoding="utf-8") + '9,"never closed\nat all', encoding="utf-8")
        with pytest.raises(ValueError, match="inside a quoted field"):
            load_single_csv(spark, str(path), line_ends=True)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {r["order_id"]: (r["product_name"], r["region"], r["category"], r["amount"]) for r in rows} == {i: (n, "서울", None, i / 2) for i, n in enumerate(names)}
    assert len(rows) == len(names)
