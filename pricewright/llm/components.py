"""Distributed connected components for graphs that do not fit on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from pricewright.llm.frames import checkpoint_and_cleanup

EDGE_SCHEMA = "node long, root long"
EDGES_PER_CONTRACTION = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in the two-column `edges` to its `root`, the smallest node in its component.

    Each iteration co-locates a node's edges and contracts every partition into stars. Pointer jumping then moves
    each edge to its root's root, so the iteration count is logarithmic in the length of the longest path. Edges are
    partitioned by their leaf node, which spreads even a very large star across all tasks and avoids skew.
    """
    edges = edges.toDF("node", "root").mapInArrow(_contract_partition, EDGE_SCHEMA)
    while True:
        edges = checkpoint_and_cleanup(
            edges.repartition("node")
            .distinct()
            .mapInArrow(_contract_partition, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges
        next_roots_df = checkpoint_and_cleanup(
            edges.groupBy(col("node").alias("root")).agg(F.min("root").alias("onward"))
        )
        edges = edges.join(next_roots_df, "root", "left").select(
            "node", coalesce("onward", "root").alias("root")
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root points to another node."""
    endpoints_df = edges.select("node").union(edges.select("root").distinct())
    return endpoints_df.groupBy("node").count().filter("count > 1").count() == 0


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.column_stack([column.to_numpy() for column in batch.columns]))
        num_edges += len(batch)
        if num_edges >= EDGES_PER_CONTRACTION:
            yield _contract_to_stars(np.vstack(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _contract_to_stars(np.vstack(buffer))


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Return edges with the same connectivity in which each node points directly to its component's smallest node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    is_leaf = parent != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[parent[is_leaf]]})
