"""Whitening and the metric range join against numpy on made-up vectors, odd ones among them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wonlens.llm.metric_join import near_vectors
from wonlens.llm.spectrum import count_above, leading_eigenpairs, tridiagonal
from wonlens.llm.whitening import fit_whitening, identity_error, whitened

ODD = [None, [], [None, 1.0, 0.0], [float("nan"), 1.0, 0.0], [float("inf"), 1.0, 0.0]]


@pytest.fixture(scope="module")
def vectors():
    """300 vectors of six dimensions in groups of near copies, some equal, some without id or label, and odd ones."""
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(40, 6))
    out = []
    for i in range(300):
        vector = centres[int(draw.integers(40)) if i % 3 else 0] + draw.normal(size=6) * draw.choice([0, 0.05, 0.3])
        out.append((None if i % 50 == 7 else i, vector.tolist(), None if i % 20 == 3 else "ab"[i % 9 == 0]))
    odd = [(1000 + i, v, "a") for i, v in enumerate([*ODD, [0.0] * 6, [1.0, 0.0], [1.0, 0.1]])]
    return [*out, *odd, out[0], out[0]]


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame([(*v, 5) for v in vectors], "vec_id long, embedding array<double>, label string, n_links int").repartition(3)


def linked(rows, least):
    """(vec_id, n_links, component_id, kept) by comparing all pairs."""

    def near(a, b):
        if a[2] is None or a[2] != b[2] or not a[1] or not b[1] or len(a[1]) != len(b[1]) or None in a[1] or None in b[1]:
            return False
        size = np.linalg.norm(a[1]) * np.linalg.norm(b[1])
        return bool(np.isfinite(size) and size > 0 and np.dot(a[1], b[1]) / size >= least)

    links = [[j for j, b in enumerate(rows) if j != i and near(a, b)] for i, a in enumerate(rows)]
    name = [np.inf if r[0] is None else r[0] for r in rows]
    while (new := [min([name[i], *(name[j] for j in links[i])]) for i in range(len(rows))]) != name:
        name = new
    return [(r[0], len(links[i]), None if name[i] == np.inf else name[i], r[0] == name[i]) for i, r in enumerate(rows)]


@pytest.mark.parametrize("block", [16, 1024])
def test_links_equal_all_pairs(table, vectors, block):
    found = [tuple(r) for r in near_vectors(table, 0.93, block).collect()]
    assert sorted(map(str, found)) == sorted(map(str, linked(vectors, 0.93)))


def test_links_of_no_vectors(table):
    assert near_vectors(table.limit(0), 0.93).collect() == []


def test_leading_eigenpairs():
    draw = np.random.default_rng(3)
    for size in (1, 2, 5, 30):
        turn = np.linalg.qr(draw.normal(size=(size, size)))[0]
        for values in (draw.random(size), draw.choice([0.0, 1.0, 1.0, 2.0], size), 10.0 ** -np.arange(size)):
            matrix = turn * values @ turn.T
            matrix = (matrix + matrix.T) / 2
            wanted = np.sort(values)[::-1][:8]
            found, rows = leading_eigenpairs(matrix, 8)
            assert np.allclose(found, wanted[: len(found)], atol=1e-13) and (wanted[len(found) :] < 1e-11).all()
            assert np.allclose(rows @ rows.T, np.eye(len(rows)), atol=1e-9)
            assert np.allclose(matrix @ rows.T, rows.T * found, atol=1e-13)
            assert count_above(*tridiagonal(matrix), 0.55) == (values > 0.55).sum()


def test_whitening(spark, vectors, table):
    rows = table.select("vec_id", F.transform("embedding", lambda x: x + 1000).alias("vector"), F.lit("kept").alias("whitened"), "label")
    fits = fit_whitening(rows, 4)
    found = whitened(rows, fits)
    assert found.columns == ["vec_id", "vector", "label", "whitened"]
    assert identity_error(found, 4) < 1e-9

    usable = [v for _, v, _ in vectors if v and len(v) == 6 and np.isfinite(v).all()]
    values = np.linalg.eigvalsh(np.cov(np.array(usable).T, bias=True))[::-1]
    assert fits[6].n == len(usable) and np.allclose(fits[6].values, values[:4]) and np.isclose(fits[6].variance, values.sum())
    assert sorted(fits) == [2, 6]
    assert found.count() == len(usable) + 2  # two vectors of two dimensions

    empty = whitened(rows.limit(0), fit_whitening(rows.limit(0)))
    assert empty.collect() == [] and identity_error(empty) == 0
    one = spark.createDataFrame([(1, [2.0, 3.0])], "vec_id long, vector array<double>")
    assert [r["whitened"] for r in whitened(one, fit_whitening(one)).collect()] == [[]]
