"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources.scratch import Workspace

EDGES_PER_BATCH = 1 << 20


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node ``0 .. n_nodes - 1``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _to_star_edges(edges: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [batch[col_name].to_numpy() for col_name in ("node", "root") for batch in edges]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[find_local_roots(len(nodes), *np.split(node_indices, 2))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges, in bounded chunks, into star graphs with the same connectivity."""
    buffered_batches = []
    for batch in batches:
        buffered_batches.append(batch)
        if sum(map(len, buffered_batches)) >= EDGES_PER_BATCH:
            yield _to_star_edges(buffered_batches)
            buffered_batches = []
    if buffered_batches:
        yield _to_star_edges(buffered_batches)


def connected_components(edges: DataFrame, scratch: Workspace) -> DataFrame:
    """Return ``node, root`` for every non-root node, where ``root`` is the smallest node in its component.

    ``edges`` holds undirected edges in the long columns ``node`` and ``root``. The edge count never grows,
    the number of iterations is polylogarithmic, and adjacency lists are never materialized.
    """
    while True:
        rebalanced_df = scratch.coalesced(
            edges.select("node", "root").hint("rebalance", "node")
        )
        edges = scratch.store(
            rebalanced_df.mapInArrow(_contract_edges, "node long, root long")
        )
        # Add a self-loop for each root. The stars have converged once no node points to two different roots.
        edges_by_node = edges.union(edges.select("root", "root")).groupBy("node")
        root_ranges = edges_by_node.agg(
            F.min("root").alias("lowest"), F.max("root").alias("highest")
        )
        root_updates = scratch.store(
            root_ranges.filter("lowest < highest").select(
                F.col("node").alias("root"), "lowest"
            )
        )
        if root_updates.isEmpty():
            return edges.groupBy("node").agg(F.min("root").alias("root"))
        edges = edges.join(root_updates, "root", "left").select(
            "node", F.coalesce("lowest", "root").alias("root")
        )
