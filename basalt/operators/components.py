"""Connected components of a graph, by joins and aggregations only.

Two steps alternate until no edge changes, which takes a number of rounds that grows
with the logarithm of the longest chain:

* Every node links its larger neighbours to the smallest node it knows.
* Every node links its smaller neighbours, and itself, to the smallest one.

In the end each node has one edge, to the smallest node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basalt.session import stored


def _linked(edges: DataFrame, both: bool) -> DataFrame:
    """One of the two steps over edges (high, low)."""
    seen = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if both:
        seen = seen.union(edges.select("low", "high"))
    least = seen.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    # Both sides are tables, so Spark can split the edges of a node that has very many.
    least = stored(least, "least")
    joined = seen.join(least, "node")
    if both:
        return joined.where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    return joined.where("other != least").select(F.col("other").alias("high"), F.col("least").alias("low")).union(least.select("node", "least"))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node with an edge to another; component is the smallest node reached."""
    edges = stored(edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "edges")
    state = None
    while True:
        edges = stored(_linked(stored(_linked(edges, True).where("high != low").distinct(), "edges"), False).where("high != low").distinct(), "edges")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38, 0)"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct())
