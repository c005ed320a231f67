"""Compute connected components from an edge list."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from spendscape.llm.frames import materialize_lookup
from spendscape.sources.scratch import materialize


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; ``root`` is its component's smallest node.

    ``edges`` has two bigint columns, in either order. Self-loops and duplicates are ignored. Each
    iteration contracts up to ``links_per_task`` edges at a time within each partition, then applies
    the small-star and large-star steps of Kiveris et al. (2014) across partitions. The iteration
    count is logarithmic in the component size, and no step collects a node's adjacency list.
    """
    edges = materialize(edges.toDF("node", "root"))
    while True:
        n_partitions = max(1, math.ceil(edges.count() / links_per_task))
        contracted_df = edges.coalesce(n_partitions).mapInArrow(
            lambda batches: map(
                _contract_to_stars, _iter_edge_chunks(batches, links_per_task)
            ),
            "node bigint, root bigint",
        )
        edges = materialize(contracted_df)
        if _is_star_forest(edges):
            return edges
        edges = materialize(_compress_paths(materialize(_link_to_min_root(edges))))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, as_node, as_root)"
    )
    counts_df = endpoints.groupBy("id").agg(expr("sum(as_node) + max(as_root) AS n"))
    return counts_df.filter("n > 1").isEmpty()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return materialize_lookup(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _link_to_min_root(edges: DataFrame) -> DataFrame:
    """Link each node and its other roots to the node's smallest root."""
    joined_df = edges.join(_min_root_per_node(edges), "node")
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Replace each node's root with that root's own smallest root, if it has one."""
    grandparents = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined_df = edges.join(grandparents, "root", "left")
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root").distinct()


def _iter_edge_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[np.ndarray]:
    """Yield a partition's edges as arrays of shape ``(2, n)``, with ``n <= chunk_size``."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, np.stack(batch.columns)])
        while buffer.shape[1] >= chunk_size:
            yield buffer[:, :chunk_size]
            buffer = buffer[:, chunk_size:]
    yield buffer


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Contract each component to a star in which all other nodes point to the smallest one."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes[roots] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )
