"""Connected components of an undirected graph.

Every round first contracts bounded chunks of edges where they lie, which
leaves one edge per node and chunk.  It then points each node to the smallest of
its neighbours below it, links those neighbours with each other, and lets
every node skip to the node its pointer points to.  The edges turn into stars around
the smallest node of each component within a few rounds.

Nodes are grouped by their own id, never by the node they point to, so a component
that holds a large share of all nodes is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqframe.llm.storage import Workspace

#: Edges contracted at once in one task.
CHUNK_EDGES = 1_000_000


def least_connected(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct nodes of some edges, and the smallest node connected with each."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        one, two = root[left], root[right]
        if np.array_equal(one, two):
            return nodes, nodes[root]
        np.minimum.at(root, np.maximum(one, two), np.minimum(one, two))
        while not np.array_equal(root, above := root[root]):
            root = above


def _contracted(edges: DataFrame) -> DataFrame:
    """Equivalent edges, at most one per node and chunk, from each node to a smaller one."""

    def star(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b = (np.concatenate([batch.column(i).to_numpy() for batch in held]) for i in (0, 1))
        nodes, least = least_connected(a, b)
        above = nodes != least
        return pa.RecordBatch.from_arrays([pa.array(nodes[above]), pa.array(least[above])], names=["a", "b"])

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= CHUNK_EDGES:
                yield star(held)
                held = []
        if held:
            yield star(held)

    return edges.mapInArrow(contract, "a bigint, b bigint")


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of an edge.

    ``edges`` has two columns of whole numbers; direction, repeats and loops do
    not matter, edges with a null end are left out.
    """
    current = edges.toDF("a", "b").where("a is not null and b is not null and a != b")
    stored = None
    while True:
        below = _contracted(current).groupBy("a").agg(F.min("b").alias("b"), F.collect_set("b").alias("all"))
        below = workspace.store(below)
        above = below.select(F.col("a").alias("at"), F.col("b").alias("next"))
        skipped = below.join(above, F.col("b") == F.col("at"), "left")
        skipped = skipped.select("a", F.coalesce("next", "b").alias("b"), F.col("next").isNotNull().alias("moved"))
        linked = below.where("size(all) > 1").select(F.explode("all").alias("a"), "b", F.lit(True).alias("moved"))
        following = workspace.store(skipped.union(linked.where("a != b")))
        for done in (stored, below):
            if done is not None:
                workspace.drop(done)
        stored, current = following, following.select("a", "b")
        if following.where("moved").isEmpty():
            break
    found = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.union(current.select("b", "b").distinct())
