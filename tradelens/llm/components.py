"""Connected components of large graphs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.session import checkpoint_root

#: So many edges fit one task, which then needs no rounds.
TASK_EDGES = 4_000_000


def joined_up(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of edges a, b, and the smallest node that each can reach."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while len(a):
        # Hang each root onto the smallest root that it has an edge with, then shorten all paths.
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        open_ = high != low
        a, b = a[open_], b[open_]
        np.minimum.at(root, high[open_], low[open_])
        while (further := root[root] != root).any():
            root[further] = root[root[further]]
    return nodes, nodes[root]


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for the nodes of edges ``a``, ``b``.

    Up to TASK_EDGES edges are joined up by one task.  More of them go through rounds of two
    steps that hang each node's neighbours onto the smallest of them until nothing changes; a
    path of n nodes needs about log n rounds.  Edges and rounds are checkpointed, so a lost
    executor costs one round at most.  Loops and repeated edges are ignored; no edges give no
    rows.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select("a", "b").checkpoint()
    if edges.count() > TASK_EDGES:
        return _in_rounds(edges)

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.asarray(batch.column(0)), np.asarray(batch.column(1))) for batch in batches]
        if rows:
            columns = joined_up(*(np.concatenate(column) for column in zip(*rows)))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "component"])

    return edges.where("a != b").repartition(1).mapInArrow(join_up, "node long, component long").checkpoint()


def _in_rounds(edges: DataFrame) -> DataFrame:

    def hang(pairs: DataFrame) -> DataFrame:
        """Each row of u's neighbours v, with the smallest among u and all of them."""
        least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        return pairs.join(least, "u")

    current = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    state = None
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        current = hang(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        tied = hang(current)
        current = tied.select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .unionByName(tied.select("u", F.col("m").alias("v"))).where("u > v").distinct().checkpoint()
        now = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    roots = current.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
