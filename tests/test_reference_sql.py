"""Every job that has reference SQL returns what DuckDB computes from the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from wonlens import jobs
from wonlens.reference_sql import reference_sql

TABLES = ["sale_records", "sale_csv_files", "pending_orders"]


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return (math.isnan(a) and math.isnan(b)) or abs(a - b) <= 1e-9 * max(abs(a), abs(b)) + 1e-9
    return a == b


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_equals_reference_sql(spark, duck, name):
    folder, con = duck
    want = _sorted(con.execute(reference_sql()[name]).fetchall())
    frame = getattr(jobs, name)(spark, folder)
    got = _sorted([tuple(r) for r in frame.collect()])
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(x, y) for x, y in zip(g, w)), (g, w)
    assert [c.lower() for c in frame.columns] == [d[0].lower() for d in con.execute(reference_sql()[name]).description]
