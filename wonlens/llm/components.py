"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wonlens.llm.storage import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hook(edges: DataFrame, onto_larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node among itself and its neighbours.

    The smallest neighbour is a map-side combined minimum and comes back by a
    join, which Spark splits where one node has very many neighbours.
    """
    near = _both_ways(edges) if onto_larger else edges
    least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    linked = near.join(least, "a")
    if onto_larger:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b"))).where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge; a component is named by its smallest node.

    ``edges`` has two columns of one orderable type; direction, repeats and
    self-loops do not matter, and rows with a null are left out. Alternates
    two steps that hook neighbours onto smaller nodes (Kiveris et al., 2014)
    until every component is a star; each step writes its edges, so the plan
    does not grow. Components of any size stay distributed.
    """
    left, right = (F.col(c) for c in edges.columns[:2])
    edges = stored(edges.where(left != right).select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).distinct(), "edges")
    mark = None
    while True:
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            break
        mark = now
        edges = stored(_hook(_hook(edges, True), False), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
