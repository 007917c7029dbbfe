"""Evaluate decision trees on one Arrow batch to compute leaf values and exact Shapley values."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum splits per subtree lookup table, so that a row's split decisions fit into one byte.
BRANCH_SPLITS = 8
# Lookup tables take about 130 KB for a tree with 64 leaves. Beyond this cache limit they are rebuilt for each batch.
MAX_KEPT_TREES = 1_000


class Node(NamedTuple):
    """A split node, or a leaf if ``feature`` is None. ``cover`` is the number of training rows that reached it.

    Nulls go left if ``null_left``, numbers if at most ``threshold``, and strings if they are in ``categories``.
    """

    tree_no: int
    node_no: int
    feature: str | None = None
    threshold: float | None = None
    categories: Sequence[str] | None = None
    null_left: bool | None = None
    left_no: int | None = None
    right_no: int | None = None
    leaf_value: float | None = None
    cover: int = 1


Tree = Mapping[int, Node]
# Numeric columns are arrays with NaN for null. String columns are dictionary-encoded, with null as a dictionary entry.
Batch = Mapping[str, np.ndarray | pa.DictionaryArray]


def _goes_left(node: Node, batch: Batch) -> np.ndarray:
    column = batch[node.feature]
    if node.threshold is not None:
        return (
            ~(column > node.threshold) if node.null_left else column <= node.threshold
        )
    dictionary = column.dictionary
    in_categories = pc.is_in(dictionary, pa.array(node.categories, dictionary.type))
    left_mask = pc.if_else(dictionary.is_null(), bool(node.null_left), in_categories)
    return left_mask.to_numpy(zero_copy_only=False).take(column.indices.to_numpy())


def leaf_values(tree: Tree, batch: Batch) -> np.ndarray:
    """Return the value of the leaf that each row reaches."""
    values = []
    index_type = np.min_scalar_type(len(tree)).type

    def find_leaf_indices(node: Node) -> np.ndarray:
        if node.feature is None:
            values.append(node.leaf_value)
            return index_type(len(values) - 1)
        left = find_leaf_indices(tree[node.left_no])
        right = find_leaf_indices(tree[node.right_no])
        return right - _goes_left(node, batch) * (right - left)

    leaf_indices = find_leaf_indices(tree[0])
    return np.take(values, leaf_indices)


class SubtreeShapTable(NamedTuple):
    """A subtree's contribution to each feature's Shapley value, indexed by a row's decisions at ``splits``.

    Bit ``i`` of an index into the ``values`` arrays is set if the row goes left at split ``i``.
    """

    splits: Sequence[Node]
    values: Mapping[str, np.ndarray]


# Maps each node number to a mask of the rows that go left at that node.
SplitDecisions = Mapping[int, np.ndarray]
# Maps each feature on the path to a node to the row mask and the fraction of cover that pass its splits.
Path = Mapping[str, tuple[np.ndarray, float]]


def _step(path: Path, node: Node, child: Node, turns: SplitDecisions) -> Path:
    mask, cover_fraction = path.get(node.feature, (True, 1.0))
    child_mask = (
        turns[node.node_no] if child.node_no == node.left_no else ~turns[node.node_no]
    )
    return {
        **path,
        node.feature: (mask & child_mask, cover_fraction * child.cover / node.cover),
    }


def _iter_leaf_paths(
    tree: Tree, node_path: Sequence[Node], turns: SplitDecisions
) -> Iterator[tuple[float, Path]]:
    """Yield the value and path of each leaf under the last node of ``node_path``, which starts at the root."""
    path = {}
    for node, child in pairwise(node_path):
        path = _step(path, node, child, turns)
    stack = [(node_path[-1], path)]
    while stack:
        node, path = stack.pop()
        if node.feature is None:
            yield node.leaf_value, path
        else:
            stack += [
                (tree[no], _step(path, node, tree[no], turns))
                for no in (node.left_no, node.right_no)
            ]


def _iter_leaf_contributions(
    tree: Tree,
    node_path: Sequence[Node],
    turns: SplitDecisions,
    quadrature: dict[int, tuple],
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield per-row Shapley contributions for each leaf under ``node_path`` and each feature on that leaf's path."""
    for value, path in _iter_leaf_paths(tree, node_path, turns):
        if not (depth := len(path)):
            continue
        if depth not in quadrature:
            quadrature[depth] = np.polynomial.legendre.leggauss((depth + 1) // 2)
        points, weights = quadrature[depth]
        masks, cover_fractions = zip(*path.values(), strict=True)

        bits = (1 << np.arange(depth)).astype(np.min_scalar_type(1 << depth))
        pattern_indices = sum(
            mask * bit for mask, bit in zip(masks, bits, strict=True)
        ).astype(np.intp)
        if 1 << depth <= max(len(pattern_indices), 256):
            patterns = np.arange(1 << depth)
        else:
            patterns, pattern_indices = np.unique(pattern_indices, return_inverse=True)

        zero_fractions = np.array(cover_fractions)[:, None]
        deltas = (patterns & bits[:, None] > 0) - zero_fractions
        factors = zero_fractions + deltas * ((points[:, None, None] + 1) / 2)
        leave_one_out = factors.prod(axis=1, keepdims=True) / factors
        table = (
            value * deltas * (leave_one_out * (weights[:, None, None] / 2)).sum(axis=0)
        )
        for feature, by_pattern in zip(path, table, strict=True):
            yield feature, by_pattern.take(pattern_indices)


def _collect_subtree_splits(tree: Tree, node: Node) -> list[Node]:
    if node.feature is None:
        return []
    return [
        node,
        *_collect_subtree_splits(tree, tree[node.left_no]),
        *_collect_subtree_splits(tree, tree[node.right_no]),
    ]


def _tabulate(
    tree: Tree, quadrature: dict[int, tuple]
) -> tuple[list[SubtreeShapTable], list[list[Node]]]:
    """Build lookup tables for the largest subtrees that depend on at most ``BRANCH_SPLITS`` splits.

    Also return the paths to any leaves that are too deep for a table.
    """
    subtree_tables = []
    deep_paths = []
    stack = [[tree[0]]]
    while stack:
        *ancestors, node = node_path = stack.pop()
        splits = ancestors + _collect_subtree_splits(tree, node)
        if len(splits) <= BRANCH_SPLITS:
            patterns, values = np.arange(1 << len(splits)), {}
            turns = {
                split.node_no: patterns & (1 << bit) > 0
                for bit, split in enumerate(splits)
            }
            for feature, contribution in _iter_leaf_contributions(
                tree, node_path, turns, quadrature
            ):
                values[feature] = values.get(feature, 0.0) + contribution
            subtree_tables.append(SubtreeShapTable(splits, values))
        elif node.feature is None:
            deep_paths.append(node_path)
        else:
            stack += [[*node_path, tree[no]] for no in (node.left_no, node.right_no)]
    return subtree_tables, deep_paths


def shapley_values(
    trees: Sequence[Tree],
    batch: Batch,
    features: Sequence[str],
    rows: int,
    tables: dict[int, tuple] | None = None,
) -> np.ndarray:
    """Compute path-dependent Shapley values (Lundberg et al. 2020) as an array of shape (features, rows).

    A leaf's weight in the value of a feature coalition is a product with one factor per feature on its path.
    For a feature in the coalition, the factor is 1 if the row passes its splits and 0 otherwise; for any other
    feature, it is the fraction of cover that passes. The Shapley value of such a game is the integral of a
    polynomial (Owen 1972), which Gaussian quadrature evaluates exactly. It is computed once per pass/fail
    pattern, summed over each subtree's leaves and looked up for every row. ``tables`` caches these sums for
    later batches of the same trees.
    """
    result = np.zeros((len(features), rows))
    totals = dict(zip(features, result, strict=True))
    tables = {} if tables is None else tables
    quadrature = {}
    for tree_no, tree in enumerate(trees):
        subtree_tables, deep_paths = tables.get(tree_no) or _tabulate(tree, quadrature)
        if tree_no < MAX_KEPT_TREES:
            tables[tree_no] = subtree_tables, deep_paths
        turns = {
            node.node_no: _goes_left(node, batch)
            for node in _collect_subtree_splits(tree, tree[0])
        }
        for splits, values in subtree_tables:
            bits = (
                turns[split.node_no].view(np.uint8) * np.uint8(1 << bit)
                for bit, split in enumerate(splits)
            )
            pattern_indices = sum(bits, np.zeros(rows, np.uint8)).astype(np.intp)
            for feature, by_pattern in values.items():
                totals[feature] += by_pattern.take(pattern_indices)
        for node_path in deep_paths:
            for feature, contribution in _iter_leaf_contributions(
                tree, node_path, turns, quadrature
            ):
                totals[feature] += contribution
    return result
