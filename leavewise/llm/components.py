"""Connected components of an undirected graph held in a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.operators.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (``a``, ``b``, longs): ``node`` and ``component``, its smallest reachable node.

    Alternates two rewrites that pull every node towards the smallest node it can see,
    until the edges form stars. The number of steps grows with the logarithm of the
    graph's size. Nodes without an edge don't appear; self-edges are ignored.
    """
    edges = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        # Every node's larger neighbours are tied to the smallest node around it.
        wide = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Then its smaller neighbours, and itself, are tied to the smallest of them.
        lowest = wide.groupBy("a").agg(F.min("b").alias("low"))
        near = wide.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = written(near.where("a != b").distinct(), "edges")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
