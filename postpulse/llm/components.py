"""Distributed connected components for graphs that may not fit in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.corpus import SaveFn, prepare_for_skew_join

_EDGES_PER_MERGE = 1_000_000
_EDGE_SCHEMA = "node LONG, parent LONG"


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node, numbered from 0, with the smallest node in its connected component."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root[root], root):
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return root


def _to_star_edges(edges: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Rewrite the edges so that each node points to the smallest node in its component, preserving connectivity."""
    endpoints = np.concatenate(
        [batch[name].to_numpy() for name in ("node", "parent") for batch in edges]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    parents = nodes[label_components(len(nodes), *node_indices.reshape(2, -1))]
    return pa.record_batch(
        {"node": nodes[parents != nodes], "parent": parents[parents != nodes]}
    )


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered, n_edges = [], 0
    for batch in batches:
        buffered.append(batch)
        n_edges += len(batch)
        if n_edges >= _EDGES_PER_MERGE:
            yield _to_star_edges(buffered)
            buffered, n_edges = [], 0
    if buffered:
        yield _to_star_edges(buffered)


def connected_components(edges: DataFrame, save: SaveFn) -> DataFrame:
    """Map each `node` to its `parent`, the smallest node in its component. These root nodes get no row of their own.

    `edges` has two columns of node ids. Each iteration merges the edges within a task into stars, then applies
    pointer jumping to link every node to its grandparent. Edges are merged map-side and then partitioned by their
    larger endpoint, so the centre of a large star does not cause partition skew.
    """
    merged = edges.toDF("node", "parent").mapInArrow(_merge_locally, _EDGE_SCHEMA)
    while True:
        stars = save(
            merged.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_merge_locally, _EDGE_SCHEMA)
        )
        grandparents = stars.groupBy(F.col("node").alias("parent")).agg(
            F.min("parent").alias("grandparent"), F.max("parent").alias("other")
        )
        joined = stars.join(prepare_for_skew_join(grandparents), "parent", "left")
        non_root_parents = joined.filter(F.col("grandparent").isNotNull()).select(
            "parent"
        )
        multi_parent_nodes = grandparents.filter(
            F.col("grandparent") != F.col("other")
        ).select("parent")
        if non_root_parents.union(multi_parent_nodes).isEmpty():
            return stars.distinct()
        merged = joined.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )
        merged = merged.mapInArrow(_merge_locally, _EDGE_SCHEMA)
