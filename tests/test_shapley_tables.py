"""Tests that Shapley lookup tables are cached across batches, up to the cache size limit."""

import random

import numpy as np
import pytest

from riskloom.kernels import trees as kernel
from tests.test_trees import random_ensemble, brute_force_shapley

FEATURE_NAMES = ["a", "b", "c", "d"]


@pytest.mark.parametrize("depth", [4, 12])
def test_batches_reuse_cached_tables_up_to_tree_limit(monkeypatch, depth):
    model = random_ensemble(random.Random(3), FEATURE_NAMES, depth, 4)
    table_cache = {}
    tabulated_trees = []
    original_tabulate = kernel._tabulate
    monkeypatch.setattr(kernel, "MAX_KEPT_TREES", 3)
    monkeypatch.setattr(
        kernel,
        "_tabulate",
        lambda *args: tabulated_trees.append(args[0][0].tree_no)
        or original_tabulate(*args),
    )

    for batch in (
        np.random.default_rng(3)
        .integers(0, 4, (2, 15, len(FEATURE_NAMES)))
        .astype(float)
    ):
        actual = kernel.shapley_values(
            model.trees,
            dict(zip(FEATURE_NAMES, batch.T, strict=True)),
            FEATURE_NAMES,
            len(batch),
            table_cache,
        )
        expected = [
            brute_force_shapley(
                model, dict(zip(FEATURE_NAMES, row, strict=True)), FEATURE_NAMES
            )
            for row in batch
        ]
        assert np.allclose(actual.T, expected, rtol=0, atol=1e-12)
    assert tabulated_trees == [0, 1, 2, 3, 3]
