"""Connected components of a large graph.

Edges lead from a node to a smaller one.  Every round

1. brings each node's edges together and lets a task shorten all it holds to stars,
2. sends each edge on to where its end leads.

The number of edges doesn't grow, and after a few rounds each node has a single edge,
to its component's smallest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edges that a task shortens at a time.
CHUNK = 1 << 21
#: Tasks are fewer than the session's shuffle partitions where these would get fewer edges each.
TASK_EDGES = 1 << 16


def smallest_reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the edges (a, b) in order, and the smallest node that each is connected with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while np.any((up := root[root]) != root):
            root = up
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    return nodes, nodes[root]


def _stars(batches):
    """Shorten edges, sorted by ``near``, chunk by chunk; ``own`` marks the one edge of a node whose edges are all there."""

    def shorten(near: np.ndarray, far: np.ndarray) -> pa.RecordBatch:
        nodes, low = smallest_reached(near, far)
        moved = nodes != low
        return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(low[moved]), pa.array(np.isin(nodes[moved], near))], ["near", "far", "own"])

    held, waiting = [], 0
    for batch in batches:
        held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
        waiting += batch.num_rows
        if waiting >= CHUNK:
            near, far = (np.concatenate(x) for x in zip(*held))
            last = int(np.searchsorted(near, near[-1]))
            if last:
                yield shorten(near[:last], far[:last])
            held, waiting = [(near[last:], far[last:])], len(near) - last
    if held:
        yield shorten(*(np.concatenate(x) for x in zip(*held)))


def _kept(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """The component of every node that has an edge to a smaller one.

    ``edges`` has two long columns, a and b; rows may repeat, and those with a null
    or with a = b are ignored.  Returns node and component, the smallest node reached.
    A node may be the smaller end of any number of edges.  Those whose larger end it is
    meet in one task: where they may be very many, shorten them with
    ``smallest_reached`` in the tasks that find them.
    Tables go to new folders under ``folder``, which executors must share.
    """
    edges = _kept(edges.where("a != b").select(F.greatest("a", "b").alias("near"), F.least("a", "b").alias("far")), f"{folder}/edges")
    most = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    k = 0
    while True:
        tasks = min(most, edges.count() // TASK_EDGES + 1)
        stars = edges.select("near", "far").repartition(tasks, "near").sortWithinPartitions("near").mapInArrow(_stars, "near long, far long, own boolean")
        # Read from a table, the edges to a node with very many can be split over several tasks by the join.
        stars = _kept(stars, f"{folder}/{k}-stars")
        onward = stars.where("own").select(F.col("near").alias("end"), F.col("far").alias("next"))
        moved = stars.join(onward, F.col("far") == F.col("end"), "left")
        edges = _kept(moved.select("near", F.coalesce("next", "far").alias("far"), (F.col("own") & F.col("next").isNull()).alias("final")), f"{folder}/{k}")
        if edges.where("not final").isEmpty():
            return edges.select(F.col("near").alias("node"), F.col("far").alias("component"))
        k += 1
