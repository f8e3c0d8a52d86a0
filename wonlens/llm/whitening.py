"""Whitening: vectors turned and scaled so that their leading components have variance one and no correlation."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wonlens.llm.spectrum import leading_eigenpairs
from wonlens.llm.vectors import finite, matrices


@dataclass
class Whitening:
    """What was learnt from ``n`` vectors of one length."""

    n: int
    sums: np.ndarray  # of each dimension; exact for whole numbers up to 2 ** 53
    values: np.ndarray  # variances along the components, falling
    components: np.ndarray  # a unit vector in each row
    variance: float  # of all dimensions together

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.n) @ self.components.T / np.sqrt(self.values)


def _totals(vectors: DataFrame, tally: Callable[[np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """Sums of ``tally`` over all vectors, by their length. It turns a matrix of vectors into a list of sums.

    Each task sends its sums once; they meet in a grouping, so the driver gets
    one number for each place in the list, however many tasks there are.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, matrix in matrices(batch.column(0)):
                found = tally(matrix)
                sums[matrix.shape[1]] = sums.get(matrix.shape[1], 0) + found
        for length, found in sums.items():
            columns = [pa.array(np.full(len(found), length)), pa.array(np.arange(len(found))), pa.array(found.astype(float))]
            yield pa.record_batch(columns, ["length", "place", "value"])

    rows = vectors.mapInArrow(add, "length long, place long, value double").groupBy("length", "place").agg(F.sum("value").alias("value")).collect()
    out: dict[int, np.ndarray] = {}
    for length in {r["length"] for r in rows}:
        own = sorted((r["place"], r["value"]) for r in rows if r["length"] == length)
        out[length] = np.array([value for _, value in own])
    return out


def fit_whitening(vectors: DataFrame, components: int = 8) -> dict[int, Whitening]:
    """Learn from the whole column ``vector``, apart for each length that vectors have (as a rule there is one).

    Null and empty vectors and those with null or non-finite entries are left out. The
    first pass takes the means, the second the products of centred values.
    Components without variance are left out, so there may be fewer than asked.
    """
    vectors = vectors.select("vector").where(finite(F.col("vector")))
    sums = _totals(vectors, lambda m: np.append(m.sum(axis=0), len(m)))
    means = {length: s[:-1] / s[-1] for length, s in sums.items()}

    def products(matrix: np.ndarray) -> np.ndarray:
        centred = matrix - means[matrix.shape[1]]
        return (centred.T @ centred)[np.triu_indices(matrix.shape[1])]

    out = {}
    for length, found in _totals(vectors, products).items():
        n = sums[length][-1]
        covariance = np.zeros((length, length))
        covariance[np.triu_indices(length)] = found / n
        covariance += np.triu(covariance, 1).T
        out[length] = Whitening(int(n), sums[length][:-1], *leading_eigenpairs(covariance, components), float(np.trace(covariance)))
    return out


def whitened(vectors: DataFrame, fits: dict[int, Whitening]) -> DataFrame:
    """The rows with a finite ``vector``, not empty, and their leading components in the array ``whitened``.

    Other columns stay; one already called ``whitened`` is replaced. Rows of a
    length that was not learnt are left out; an empty table stays empty.
    """
    rows = vectors.drop("whitened").where(finite(F.col("vector")) & F.size("vector").isin([*fits]))

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list = [None] * len(batch)
            for at, matrix in matrices(batch.column("vector")):
                for i, row in zip(at, fits[matrix.shape[1]](matrix), strict=True):
                    out[i] = row
            yield pa.record_batch([*batch.columns, pa.array(out, pa.list_(pa.float64()))], [*batch.schema.names, "whitened"])

    return rows.mapInArrow(turn, rows.withColumn("whitened", F.array(F.lit(0.0))).schema)


def identity_error(rows: DataFrame, components: int = 8) -> float:
    """How far the covariance of ``whitened`` is from the identity: the largest absolute difference of an entry, 0 without rows."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    entry = [F.get("whitened", F.lit(i)) for i in range(components)]
    found = rows.groupBy(F.size("vector")).agg(*[F.covar_pop(entry[i], entry[j]) for i, j in pairs]).collect()
    return max((abs(value - (i == j)) for row in found for (i, j), value in zip(pairs, row[1:], strict=True) if value is not None), default=0.0)
