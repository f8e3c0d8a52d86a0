"""Near-duplicate vectors: all pairs within an angle, found exactly by a range join in the space of directions.

The angle between vectors is a metric. Pivots split the vectors of a group into
cells, each with its nearest pivot. By the triangle inequality, a vector can have a partner
in another cell only if its angle to that cell's pivot is at most the cell's
radius plus the range, and at most its angle to its own pivot plus twice the
range. Only such vectors are copied to meet another cell. Cells are cut into blocks of
bounded size, and each pair of blocks is compared in a task of its own.

A task sends on no pairs: it counts each vector's links and names one member for
each set of linked vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wonlens.llm.components import connected_components
from wonlens.llm.storage import stored
from wonlens.llm.vectors import finite, matrices

#: Vectors in a block, about. A task holds two blocks and their products.
BLOCK = 1024
#: Cells of a group at most. Larger cells have more blocks.
PIVOTS = 64
#: Added to ranges, so that rounding of an angle excludes nothing.
SLACK = 1e-6


def _pivots(nodes: DataFrame, most: int) -> list[np.ndarray]:
    """Up to ``most`` vectors that lie far from each other, chosen from a sample of a few times as many."""
    rows = nodes.orderBy(F.xxhash64("vector")).select("vector").limit(8 * most).collect()
    sample = [np.array(r["vector"], float) for r in rows]
    longest = max(map(len, sample), default=0)
    unit = np.array([np.pad(v / np.linalg.norm(v), (0, longest - len(v))) for v in sample])
    chosen, nearest = [0] if sample else [], np.full(len(sample), -2.0)
    while len(chosen) < min(most, len(sample)):
        nearest = np.maximum(nearest, unit @ unit[chosen[-1]])
        nearest[chosen] = 2
        chosen.append(int(nearest.argmin()))
    return [sample[i] for i in chosen]


def _placed(nodes: DataFrame, pivots: list[np.ndarray]) -> DataFrame:
    """Add ``angles`` to the first ``cells`` pivots. A pivot is cut or filled up to the vector's length."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list = [None] * len(batch)
            cells = batch.column("cells").to_pylist()
            for at, matrix in matrices(batch.column("vector")):
                width = matrix.shape[1]
                fitted = np.array([np.pad(p[:width], (0, max(0, width - len(p)))) for p in pivots])
                sizes = np.linalg.norm(fitted, axis=1)
                unit = fitted / np.where(sizes, sizes, 1)[:, None]
                angles = np.arccos((matrix @ unit.T / np.linalg.norm(matrix, axis=1)[:, None]).clip(-1, 1))
                for i, row in zip(at, angles, strict=True):
                    out[i] = row[: cells[i]]
            yield pa.record_batch([*batch.columns, pa.array(out, pa.list_(pa.float64()))], [*batch.schema.names, "angles"])

    return nodes.mapInArrow(measure, nodes.withColumn("angles", F.array(F.lit(0.0))).schema)


def _sets(near: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The connected sets (rows, columns) of a table that says which rows and columns are linked."""
    waiting = near.any(axis=1)
    while waiting.any():
        rows, columns = np.zeros(near.shape[0], bool), np.zeros(near.shape[1], bool)
        new = np.zeros_like(rows)
        new[waiting.argmax()] = True
        while new.any():
            rows |= new
            reached = near[new].any(axis=0) & ~columns
            columns |= reached
            new = near[:, reached].any(axis=1) & ~rows
        waiting &= ~rows
        yield np.flatnonzero(rows), np.flatnonzero(columns)


def _links(left: pd.DataFrame, right: pd.DataFrame, least: float) -> pd.DataFrame:
    """(node, links, root): each vector's number of links between two blocks, and one node of its connected set."""
    a, b = (np.stack(side["vector"].to_numpy()).astype(float) for side in (left, right))
    near = a @ b.T >= least * np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
    ids, others = left["node"].to_numpy(), right["node"].to_numpy()
    links, back = near @ right["copies"].to_numpy(), left["copies"].to_numpy() @ near
    roots, ends = ids.copy(), others.copy()
    for rows, columns in _sets(near):
        roots[rows] = ends[columns] = ids[rows[0]]
    found = [pd.DataFrame({"node": ids, "links": links, "root": roots})]
    if left is not right:
        found.append(pd.DataFrame({"node": others, "links": back, "root": ends}))
    found = pd.concat(found)
    return found[found["links"] > 0]


def near_vectors(embeddings: DataFrame, least: float, block: int = BLOCK) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row: vectors with the same ``label`` and a cosine of ``least`` or more are linked.

    n_links counts the other rows linked directly, component_id is the smallest
    vec_id reachable by links, and the row of that id is kept. ``least`` lies
    below 1. Vectors of different length are not linked. Rows without a label are components of their
    own, and so are vectors that are null, empty or all zeros, or hold null or
    non-finite entries. A row without vec_id links others and is never kept.
    Repeated rows are linked with each other. An empty table gives an empty
    result.

    Equal vectors are compared once, however many rows hold them.
    """
    spark = embeddings.sparkSession
    reach = acos(least) + SLACK
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label").alias("label"), F.col("embedding").alias("vector"))
    usable = F.col("label").isNotNull() & finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    rows = stored(rows.withColumn("vector", F.when(usable, F.col("vector"))), "vectors")
    distinct = rows.where("vector IS NOT NULL").groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    nodes = stored(distinct.withColumn("node", F.monotonically_increasing_id()).withColumn("length", F.size("vector")), "distinct_vectors")

    sizes = nodes.groupBy("label", "length").agg(F.least(F.ceil(F.count("*") / block), F.lit(PIVOTS)).cast("int").alias("cells"))
    placed = _placed(nodes.select("node", "copies", "label", "length", "vector").join(stored(sizes, "cells"), ["label", "length"]), _pivots(nodes, PIVOTS))
    own = F.array_min("angles")
    placed = stored(placed.withColumn("cell", F.array_position("angles", own).cast("int") - 1).withColumn("angle", own), "placed_vectors")

    # One row for each group of vectors, with at most PIVOTS cells in it.
    cells = placed.groupBy("label", "length", "cell").agg(F.max("angle").alias("radius"), F.ceil(F.count("*") / block).alias("blocks"))
    cells = cells.groupBy("label", "length").agg(F.collect_list(F.struct("cell", "radius", "blocks")).alias("others"))
    met = placed.join(stored(cells, "cell_sizes"), ["label", "length"])

    near = F.filter("others", lambda o: (F.get("angles", o["cell"]) <= o["radius"] + reach) & (F.get("angles", o["cell"]) <= F.col("angle") + 2 * reach))
    blocks = F.flatten(F.transform(near, lambda o: F.transform(F.sequence(F.lit(0).cast("long"), o["blocks"] - 1), lambda b: F.struct(o["cell"].alias("cell"), b.alias("block")))))
    count = F.element_at(F.filter("others", lambda o: o["cell"] == F.col("cell")), 1)["blocks"]
    met = met.withColumn("mine", F.struct("cell", F.pmod(F.xxhash64("node"), count).alias("block"))).withColumn("other", F.explode(blocks))
    pairs = met.select("node", "copies", "vector", "label", "length", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), (F.col("mine") <= F.col("other")).alias("first"))

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        left, right = pair[pair["first"]], pair[~pair["first"]]
        if pair["low"].iat[0] == pair["high"].iat[0]:
            right = left
        if left.empty or right.empty:
            return pd.DataFrame({"node": [], "links": [], "root": []}).astype("int64")
        return _links(left, right, least)

    found = stored(pairs.groupBy("label", "length", "low", "high").applyInPandas(compare, "node long, links long, root long"), "vector_links")
    groups = connected_components(found.select("node", "root"))
    links = found.groupBy("node").agg((F.sum("links") - 1).alias("n_links"))  # each vector is near itself
    named = nodes.select("node", "first", "label", "vector").join(links, "node").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    named = stored(named.select("label", "vector", "first", "n_links", "group"), "linked_vectors")
    names = stored(named.groupBy("group").agg(F.min("first").alias("component_id")), "component_names")
    named = stored(named.join(names, "group").select("label", "vector", "n_links", "component_id"), "named_vectors")

    own_id = F.when(F.col("vector").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    joined = rows.join(named, ["label", "vector"], "left")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own_id.alias("component_id"), F.coalesce(F.col("vec_id") == own_id, F.lit(False)).alias("kept")
    )
