"""A run-length index (r-index) over a few megabytes of passages, used to compute their matching statistics.

The index stores the run-length encoded Burrows-Wheeler transform (BWT) and samples the suffix array only at run
boundaries (Gagie, Navarro and Prezza, 2018). More repetitive input produces fewer runs.
"""

from dataclasses import dataclass

import numpy as np

from riskloom.llm.batches import run_bounds

# Symbols are byte values plus one, reserving zero as the passage terminator. Seven symbols fit in one sort key.
SYMBOL_BITS = 9
KEY_SYMBOLS = 7


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    n = len(text)
    keys = np.zeros(n, np.int64)
    for offset in range(KEY_SYMBOLS):
        keys <<= SYMBOL_BITS
        keys[: max(n - offset, 0)] |= text[offset:] + 1
    suffix_array = np.argsort(keys).astype(np.int32)
    keys = keys[suffix_array]
    suffixes = suffix_array
    rows = np.arange(n, dtype=np.int32)
    ranks = np.zeros(n + 1, np.int32)
    prefix_length = KEY_SYMBOLS
    while True:
        bounds = run_bounds(keys)
        sizes = np.diff(bounds)
        rank = np.repeat(rows[bounds[:-1]] + 1, sizes)
        ranks[suffixes] = rank
        if len(sizes) == len(rows):
            return suffix_array
        tied = np.flatnonzero(np.repeat(sizes > 1, sizes))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[tied].astype(np.int64) << 32 | ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        sort_order = np.argsort(keys, kind="stable")
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        prefix_length = 2 * prefix_length
        suffix_array[rows] = suffixes


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each position pair, up to ``max_length`` or the passage end."""
    lengths = np.zeros(len(left), np.int32)
    active = np.arange(len(left))
    for length in range(1, max_length + 1):
        symbols = text[left]
        matching = np.flatnonzero((symbols == text[right]) & (symbols != 0))
        if not len(matching):
            break
        active = active[matching]
        left = left[matching] + 1
        right = right[matching] + 1
        lengths[active] = length
    return lengths


@dataclass(frozen=True)
class RunLengthIndex:
    """Run-length encoded BWT in which run ``j`` is the symbol ``heads[j]`` repeated ``lengths[j]`` times.

    ``firsts`` and ``lasts`` are the suffix array samples at the first and last row of each run. The rest of the suffix
    array is discarded.
    """

    text: np.ndarray
    heads: np.ndarray
    lengths: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray

    @classmethod
    def build(cls, data: np.ndarray, offsets: np.ndarray) -> "RunLengthIndex":
        """Index the passages ``data[offsets[i]:offsets[i + 1]]``. Requires at least one passage."""
        text = np.insert(data.astype(np.int16) + 1, offsets[1:], 0)
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        bounds = run_bounds(bwt)
        return cls(
            text,
            bwt[bounds[:-1]],
            np.diff(bounds),
            suffix_array[bounds[:-1]],
            suffix_array[bounds[1:] - 1],
        )

    def matching_statistics(self, max_length: int) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each byte, capped at ``max_length``.

        The longest match is with the suffix in the row above or below. The text is scanned backwards. Within a run, the
        adjacent suffix is preceded by the same byte, so the match length grows by one. At a run boundary, the new
        neighbour comes from the sampled end of the nearest run of that byte, so text is only compared at boundaries.
        """
        runs_by_head = np.argsort(self.heads, kind="stable")
        prev_runs = runs_by_head[:-1]
        next_runs = runs_by_head[1:]
        lcp_above, lcp_below = np.zeros((2, len(runs_by_head)), np.int32)
        lcp_above[next_runs] = _common_prefix_lengths(
            self.text, self.lasts[prev_runs] - 1, self.firsts[next_runs] - 1, max_length
        )
        lcp_below[prev_runs] = lcp_above[next_runs]

        positions = np.arange(len(self.text), dtype=np.int32)

        def compute_match_ends(samples: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            ends = np.where(self.text == 0, positions, len(positions))
            ends[samples - 1] = positions[samples - 1] + lengths
            return np.minimum.accumulate(ends[::-1])[::-1]

        ends = np.maximum(
            compute_match_ends(self.firsts, lcp_above),
            compute_match_ends(self.lasts, lcp_below),
        )
        return np.minimum(ends - positions, max_length)[self.text != 0]
