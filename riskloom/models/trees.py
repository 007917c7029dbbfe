"""A boosted-tree ensemble.

Ensembles run to many thousands of nodes, far more than generated code can hold, so they are applied to
Arrow batches. Only the columns that the trees split on are sent to Python, and nothing is shuffled.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import sql_double
from riskloom.functions.reasons import MIN_CONTRIBUTION
from riskloom.functions.text import NULL_CATEGORY
from riskloom.kernels.trees import Batch, Node, Tree, leaf_values, shapley_values
from riskloom.models.base import Model


class CategoryRate(NamedTuple):
    """The number that the trees see in place of a category. Category None stands for all unlisted text."""

    feature: str
    category: str | None
    rate: float


def _decode(
    column: pa.Array, rates: dict[str | None, float] | None
) -> np.ndarray | pa.DictionaryArray:
    if pa.types.is_floating(column.type):
        return column.to_numpy(zero_copy_only=False)
    text = column.dictionary_encode(null_encoding="encode")
    if rates is None:
        return text
    entries = text.dictionary.fill_null(NULL_CATEGORY).to_pylist()
    return np.take(
        [rates.get(entry, rates[None]) for entry in entries], text.indices.to_numpy()
    )


def _to_row_lists(columns: np.ndarray) -> pa.ListArray:
    width, rows = columns.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, columns.T.ravel()
    )


@dataclass(frozen=True, kw_only=True)
class TreeEnsemble(Model):
    """Log-odds are the intercept plus the value of the leaf reached in each tree."""

    flavor = "trees"

    nodes: Sequence[Node]
    category_rates: Sequence[CategoryRate] = ()

    @property
    def trees(self) -> list[Tree]:
        """Each tree's nodes by number; node 0 is the root."""
        by_tree = defaultdict(dict)
        for node in self.nodes:
            by_tree[node.tree_no][node.node_no] = node
        return [by_tree[tree_no] for tree_no in sorted(by_tree)]

    @property
    def text_inputs(self) -> frozenset[str]:
        split_on_text = {
            node.feature
            for node in self.nodes
            if node.feature and node.threshold is None
        }
        return frozenset(
            split_on_text | {entry.feature for entry in self.category_rates}
        )

    @property
    def base_value(self) -> float:
        """The mean log-odds of the training rows. A row's contributions add up to its distance from it."""
        return self.intercept + sum(
            node.leaf_value * node.cover / tree[0].cover
            for tree in self.trees
            for node in tree.values()
            if node.feature is None
        )

    def _on_batches(
        self, df: DataFrame, compute: Callable[[Batch, int], pa.Array], result_type: str
    ) -> Column:
        used = (
            sorted({node.feature for node in self.nodes if node.feature})
            or self.feature_names[:1]
        )
        rates = defaultdict(dict)
        for feature, category, rate in self.category_rates:
            rates[feature][category] = rate

        def apply_trees(*columns: pa.Array) -> pa.Array:
            batch = {
                name: _decode(column, rates.get(name))
                for name, column in zip(used, columns, strict=True)
            }
            return compute(batch, len(columns[0]))

        joined = self.looked_up(df).items()
        inputs = self.inputs(df) | {
            name: f"coalesce({rate}, {sql_double(rates[name][None])})"
            for name, rate in joined
        }
        return F.arrow_udf(apply_trees, result_type)(
            *[F.expr(inputs[name]) for name in used]
        )

    def log_odds(self, df: DataFrame) -> Column:
        trees = self.trees
        intercept = float(self.intercept)

        def add_leaves(batch: Batch, rows: int) -> pa.Array:
            return pa.array(
                sum(
                    (leaf_values(tree, batch) for tree in trees),
                    np.full(rows, intercept),
                )
            )

        return self._on_batches(df, add_leaves, "double")

    def staged_log_odds(self, df: DataFrame) -> Column:
        """An array with the log-odds after the first tree, after the first two, and so on."""
        trees = self.trees
        intercept = float(self.intercept)

        def add_leaves(batch: Batch, rows: int) -> pa.Array:
            leaves = [np.broadcast_to(leaf_values(tree, batch), rows) for tree in trees]
            return _to_row_lists(intercept + np.cumsum(leaves, axis=0))

        return self._on_batches(df, add_leaves, "array<double>")

    def contributions(self, df: DataFrame) -> Column:
        trees = self.trees
        features = self.feature_names
        tables = {}

        def attribute(batch: Batch, rows: int) -> pa.Array:
            values = shapley_values(trees, batch, features, rows, tables)
            return _to_row_lists(
                np.where(np.abs(values) < MIN_CONTRIBUTION, 0.0, values)
            )

        return self._on_batches(df, attribute, "array<double>")
