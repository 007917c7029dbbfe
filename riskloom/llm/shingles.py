"""Compute 64-bit hashed word shingles for a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.llm.batches import (
    byte_view,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets(NamedTuple):
    """Shingle hashes per text. Set ``i`` is ``tokens[offsets[i]:offsets[i + 1]]``, sorted ascending and never empty."""

    tokens: np.ndarray
    offsets: np.ndarray


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the word offsets of each text."""
    data, text_offsets = byte_view(texts)
    is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1

    # Read words in 8-byte chunks; the left shift discards any bytes past the end of the word.
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    n_chunks = (ends - starts + 7) >> 3
    chunk_indices = concat_ranges(0, n_chunks)
    chunk_starts = np.repeat(starts, n_chunks) + 8 * chunk_indices
    remaining = (np.repeat(ends, n_chunks) - chunk_starts).astype(np.uint64)
    chunk_hashes = splitmix64(
        (uint64_view[chunk_starts] << (64 - 8 * np.minimum(remaining, 8)))
        + remaining * _HASH_MULTIPLIER
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(chunk_hashes)])
    return np.diff(prefix_sums[lengths_to_offsets(n_chunks)]), np.searchsorted(
        starts, text_offsets
    )


def build_shingle_sets(texts: pa.Array, n_words: int) -> ShingleSets:
    """Return the distinct ``n_words``-word shingles of each text. A text with fewer words yields a single shingle."""
    word_hashes, word_offsets = _hash_words(texts)
    word_counts = np.diff(word_offsets)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, n_words))
    padded = np.zeros(padded_offsets[-1] + n_words, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(n_words):
        rolling_hashes = (
            rolling_hashes * _HASH_MULTIPLIER + padded[i : i + padded_offsets[-1]]
        )

    n_shingles = np.diff(padded_offsets) - (n_words - 1)
    tokens = splitmix64(rolling_hashes[concat_ranges(padded_offsets[:-1], n_shingles)])
    offsets = lengths_to_offsets(n_shingles)
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        tokens[start:end].sort()
    is_first_occurrence = np.ones(len(tokens), bool)
    is_first_occurrence[1:] = tokens[1:] != tokens[:-1]
    is_first_occurrence[offsets[:-1]] = True
    return ShingleSets(
        tokens[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]
    )
