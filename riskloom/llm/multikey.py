"""Count frequent prefixes of suffixes using multikey three-way quicksort (Bentley and Sedgewick, 1997)."""

from typing import NamedTuple

import numpy as np

from riskloom.llm.batches import lengths_to_offsets

END_OF_SUFFIX = -1


class Prefixes(NamedTuple):
    """Prefix ``i`` starts at ``pointers[i]``, has ``lengths[i]`` words and occurs ``counts[i]`` times in its group."""

    pointers: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


def find_frequent_prefixes(
    word_ids: np.ndarray, pointers: np.ndarray, group_sizes: np.ndarray, min_count: int
) -> Prefixes:
    """Return the distinct prefixes shared by at least ``min_count`` suffixes of a group, in arbitrary order.

    Word ids are non-negative. Each suffix runs from its pointer to the next ``END_OF_SUFFIX``, which bounds the depth.
    Each partition is split three ways by comparing the word at its current depth with a pivot. The size of the equal
    partition is a prefix count, and only that partition advances to the next word. Partitions smaller than
    ``min_count`` cannot contain a frequent prefix and are pruned. Each step is vectorized over all active partitions.
    """
    rng = np.random.default_rng(0)
    results = [(np.zeros(0, np.int64),) * 3]
    cursors, sizes, depths = pointers, group_sizes, np.zeros(len(group_sizes), np.int64)
    while True:
        is_active = sizes >= max(min_count, 1)
        cursors, sizes, depths = (
            cursors[np.repeat(is_active, sizes)],
            sizes[is_active],
            depths[is_active],
        )
        if not len(sizes):
            return Prefixes(*map(np.concatenate, zip(*results, strict=True)))

        starts, keys = lengths_to_offsets(sizes)[:-1], word_ids.take(cursors)
        pivots = np.sort(
            keys[starts + rng.integers(sizes, size=(3, len(sizes)))], axis=0
        )[1]
        pivot_per_key = np.repeat(pivots, sizes)
        split_indices = list(
            map(
                np.flatnonzero,
                [
                    keys < pivot_per_key,
                    (keys == pivot_per_key) & (keys > END_OF_SUFFIX),
                    keys > pivot_per_key,
                ],
            )
        )
        less, equal, greater = (cursors.take(indices) for indices in split_indices)
        n_less, n_equal, n_greater = (
            np.diff(indices.searchsorted(starts), append=len(indices))
            for indices in split_indices
        )

        frequent = np.flatnonzero(n_equal >= max(min_count, 1))
        results.append(
            (
                equal[lengths_to_offsets(n_equal)[frequent]] - depths[frequent],
                depths[frequent] + 1,
                n_equal[frequent],
            )
        )
        cursors, sizes = np.concatenate([less, equal + 1, greater]), np.concatenate(
            [n_less, n_equal, n_greater]
        )
        depths = np.concatenate([depths, depths + 1, depths])
