"""Nearest vectors by cosine: a set of queries searched against all rows, block by block."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wonlens.llm.storage import stored

#: Distinct vectors in a block, about. A task holds one block of queries and one of candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192
QUERIES_AT_ONCE = 256


def _usable(vector: Column) -> Column:
    """Not null or empty, without null or non-finite components, and not all zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _search(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best candidates of each query within one pair of blocks, ties to the smaller id."""
    if queries.empty or candidates.empty:
        return pd.DataFrame({"query": [], "node": [], "score": []}).astype({"query": "int64", "node": "int64"})
    ids = candidates["node"].to_numpy()
    vectors, wanted = (np.stack(side["vector"].to_numpy()).astype(float) for side in (candidates, queries))
    lengths, own = np.linalg.norm(vectors, axis=1), np.linalg.norm(wanted, axis=1)
    unit = vectors / lengths[:, None]
    found = []
    for at in range(0, len(wanted), QUERIES_AT_ONCE):
        near = (wanted[at : at + QUERIES_AT_ONCE] @ unit.T / own[at : at + QUERIES_AT_ONCE, None]).round(12)
        least = np.partition(near, -k, axis=1)[:, -k] if near.shape[1] > k else np.full(len(near), -2.0)
        for i, row in enumerate(near, at):
            best = np.flatnonzero(row >= least[i - at])
            best = best[np.lexsort((ids[best], -row[best]))[:k]]
            exact = (vectors[best] * wanted[i]).sum(axis=1) / (lengths[best] * own[i])
            found.append(pd.DataFrame({"query": queries["node"].iat[i], "node": ids[best], "score": exact}))
    return pd.concat(found)


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k rows of largest cosine, the query itself left out.

    ``is_query`` is a condition on ``vec_id``. Ties go to the smaller vec_id. Vectors that
    are null, zero, or hold null or non-finite components take no part. A vector
    is compared with those of its own length. With fewer than k candidates, all
    are returned.

    Equal vectors are searched once, however many rows hold them: each distinct
    vector stands for its k + 1 smallest ids, which is as many as a result can
    name. A block of queries meets each block of candidates in a task of its own.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector")).where(_usable(F.col("vector")))
    nodes = stored(rows.groupBy("vector").agg(F.min("vec_id").alias("node")), "distinct_vectors")
    # Each task drops what is beyond the k + 1 smallest ids before rows of equal vectors meet.
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    named = rows.withColumn("_nth", nth).where(F.col("_nth") <= k + 1).drop("_nth").join(nodes, "vector").select("node", "vec_id")
    asked = stored(rows.where(is_query).join(nodes, "vector").select(F.col("vec_id").alias("query_id"), F.col("node").alias("query")), "queries")
    queries = nodes.join(asked.select(F.col("query").alias("node")).distinct(), "node", "left_semi")

    query_blocks, blocks = (max(1, -(-df.count() // size)) for df, size in ((queries, QUERY_BLOCK), (nodes, CANDIDATE_BLOCK)))
    number = F.xxhash64("node")
    left = queries.withColumn("q", F.pmod(number, F.lit(query_blocks))).withColumn("c", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    # Renamed, so that Spark tells the two sides of the table apart.
    others = nodes.select(F.col("node").alias("node"), F.col("vector").alias("vector"))
    right = others.withColumn("c", F.pmod(number, F.lit(blocks))).withColumn("q", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))))
    pairs = left.groupBy("q", "c", F.size("vector")).cogroup(right.groupBy("q", "c", F.size("vector")))
    found = pairs.applyInPandas(lambda a, b: _search(a, b, k + 1), "query long, node long, score double")
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "node"))
    found = stored(found.withColumn("_nth", best).where(F.col("_nth") <= k + 1).drop("_nth"), "near_vectors")

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    expanded = asked.join(found.join(named, "node"), "query").where("vec_id != query_id")
    return expanded.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
