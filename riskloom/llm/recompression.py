"""Recompression (Jez, 2015): replace runs and pairs of symbols with new symbols in alternating rounds.

A run round replaces each run of the same symbol. A pair round partitions the symbols into left and right sets, and
replaces each left symbol followed by a right symbol. Both depend only on adjacent symbols, so equal substrings are
compressed identically except at their boundaries: they have the same *interior* symbols in every round.

A symbol's name is a 128-bit hash of the symbols it replaces, and one bit of that hash selects its side in a pair round.
Names are therefore consistent across tasks, and no dictionary has to be shuffled between rounds.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

from riskloom.llm.batches import run_bounds, splitmix64

LANES = 2
MAX_WINDOW = 1 << 15

_START_BITS = 24
_WIDTH_BITS = 16
_LOT_BITS = 15
_FIT_LEVELS = 255
_FAR = 1 << 28


class CompressionRound(NamedTuple):
    """Mapping from a round's output symbols (``names``) to its input symbols (``old_names``).

    Output symbol ``i`` replaces the input range ``bounds[i]:bounds[i + 1]``. It is produced wherever the context
    ``needs_from[i]:needs_to[i]`` occurs. ``merged`` holds the indices of output symbols that replace multiple inputs.
    """

    old_names: np.ndarray
    bounds: np.ndarray
    needs_from: np.ndarray
    needs_to: np.ndarray
    merged: np.ndarray
    names: np.ndarray


def _chain_hashes(
    digests: np.ndarray, symbols: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return splitmix64(splitmix64(digests + counts.astype(np.uint64) + 1) + symbols)


def compress(symbols: np.ndarray, round_no: int) -> CompressionRound:
    """Apply one compression round, merging runs if ``round_no`` is even and pairs otherwise."""
    if round_no % 2 == 0:
        bounds = run_bounds(*symbols)
        lookbehind = 1
        lookahead = 1
    else:
        is_left = (symbols[0] >> (round_no // 2 % 64) & 1).astype(bool)
        is_boundary = np.ones(len(is_left) + 1, bool)
        is_boundary[1:-1] = ~is_left[:-1] | is_left[1:]
        bounds = np.flatnonzero(is_boundary)
        lookbehind = ~is_left.take(bounds[:-1])
        lookahead = is_left.take(bounds[1:] - 1)
    starts, sizes = bounds[:-1], np.diff(bounds)
    merged = np.flatnonzero(sizes > 1)
    new_symbols = symbols.take(starts, axis=1)
    last_symbols = symbols.take(bounds[merged + 1] - 1, axis=1)
    new_symbols[:, merged] = _chain_hashes(
        new_symbols.take(merged, axis=1), last_symbols, sizes[merged]
    )
    return CompressionRound(
        symbols,
        bounds,
        starts - lookbehind,
        bounds[1:] + lookahead,
        merged,
        new_symbols,
    )


class Recompression:
    """Lazily computed compression rounds for a sequence of fewer than 2 ** 24 words."""

    def __init__(self, word_hashes: np.ndarray):
        self.n_words = word_hashes.shape[1]
        self._rounds = [compress(word_hashes, 0)]

    def round(self, round_no: int) -> CompressionRound:
        """Return the round with this zero-based index, computing and caching it if needed."""
        while len(self._rounds) <= round_no:
            self._rounds.append(compress(self._rounds[-1].names, len(self._rounds)))
        return self._rounds[round_no]

    def substring_names(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a fingerprint for each word range. Equal word sequences have equal fingerprints.

        Each round strips the boundary symbols that could merge with symbols outside the substring, until the interior
        is empty. The stripped symbols fully determine the substring and are independent of its context.
        """
        fingerprints = np.zeros((LANES, len(starts)), np.uint64)
        active = np.flatnonzero(starts < ends)
        left, right = starts[active], ends[active]
        for step in map(self.round, count()):
            inner_left = step.needs_from.searchsorted(left)
            inner_right = step.needs_to.searchsorted(right, "right")
            left_cut = np.minimum(step.bounds[inner_left], right)
            right_cut = np.maximum(step.bounds[inner_right], left_cut)
            digests = fingerprints.take(active, axis=1)
            for position, n_stripped in (left, left_cut - left), (
                right - 1,
                right - right_cut,
            ):
                digests = _chain_hashes(
                    digests,
                    step.old_names.take(position, axis=1) * (n_stripped > 0),
                    n_stripped,
                )
            fingerprints[:, active] = digests
            remaining = np.flatnonzero(inner_left < inner_right)
            if not len(remaining):
                return fingerprints
            active = active[remaining]
            left = inner_left[remaining]
            right = inner_right[remaining]

    def anchors(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word range of the anchor for each sliding window, or an empty range if it has no anchor.

        The anchor is a high-level interior symbol, so equal windows have the same anchor at the same offset. Symbols
        whose context spans half the window are preferred: they rarely match by chance, and many adjacent windows
        select the same one.
        """
        candidates = []
        starts = np.arange(self.n_words)
        ends = np.arange(1, self.n_words + 1)
        for step in map(self.round, count()):
            starts = np.append(starts, -_FAR).take(step.needs_from)
            ends = np.append(ends, _FAR).take(step.needs_to - 1)
            widths = ends - starts
            eligible = step.merged[
                (widths[step.merged] <= window_size)
                & (4 * widths[step.merged] >= window_size)
            ]
            fit_score = (
                _FIT_LEVELS
                - _FIT_LEVELS
                * np.abs(2 * widths[eligible] - window_size)
                // window_size
            )
            tiebreaker = (step.names[1, eligible] >> 64 - _LOT_BITS).astype(np.int64)
            candidates.append(
                (
                    (fit_score << _LOT_BITS | tiebreaker) << _WIDTH_BITS
                    | widths[eligible]
                )
                << _START_BITS
                | starts[eligible]
            )
            if widths.min() >= window_size:
                break
        candidates = np.concatenate(candidates)
        n_windows = self.n_words - window_size + 1
        starts, ends = _decode_claim_ranges(candidates)
        first_windows = np.maximum(ends - window_size, 0)
        last_windows = np.minimum(starts, n_windows - 1)
        return _decode_claim_ranges(
            _max_over_ranges(candidates, first_windows, last_windows + 1, n_windows)
        )


def _decode_claim_ranges(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = packed & (1 << _START_BITS) - 1
    return starts, starts + (packed >> _START_BITS & (1 << _WIDTH_BITS) - 1)


def _max_over_ranges(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """For each of ``size`` positions, return the maximum value whose range covers it, or 0 if there is none.

    Works like a sparse table in reverse: each range is split into two overlapping power-of-two ranges, which are then
    halved down to single positions.
    """
    levels = np.frexp(ends - starts)[1] - 1
    maxima = np.zeros(size, np.int64)
    for level in range(levels.max(initial=0), -1, -1):
        length = 1 << level
        indices = np.flatnonzero(levels == level)
        maxima[length:] = np.maximum(maxima[length:], maxima[:-length])
        np.maximum.at(maxima, starts[indices], values[indices])
        np.maximum.at(maxima, ends[indices] - length, values[indices])
    return maxima
