"""Tokenize and hash batches of text directly on the Arrow buffer, without creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.llm.batches import (
    byte_view,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    build_string_array,
)

WHITE_SPACE = b" \t\n\v\f\r"


def byte_membership_mask(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are in ``byte_set``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_set for byte in range(256))), bool
    )


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has the words from ``offsets[t]`` to ``offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Split ``texts`` into words on ASCII ``separators``. The array must not contain nulls."""
        data, text_bounds = byte_view(texts)
        in_word = ~byte_membership_mask(data, separators)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_bounds))

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        word_and_gap_offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return build_string_array(self.data, word_and_gap_offsets).take(
            2 * np.arange(len(self.starts))
        )

    def digests(self, n_hashes: int) -> np.ndarray:
        """Return ``n_hashes`` rows of independent 64-bit word hashes. Every byte is hashed, regardless of word length."""
        n_chunks = (self.ends - self.starts + 7) // 8
        chunk_starts = np.repeat(self.starts, n_chunks) + 8 * concat_ranges(0, n_chunks)
        bytes_left = (np.repeat(self.ends, n_chunks) - chunk_starts).astype(np.uint64)
        uint64_view = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )
        chunks = uint64_view[chunk_starts] << 8 * (8 - np.minimum(bytes_left, 8))
        seeds = splitmix64(np.arange(1, n_hashes + 1, dtype=np.uint64))[:, None]
        return np.add.reduceat(
            splitmix64(chunks + splitmix64(bytes_left + seeds)),
            lengths_to_offsets(n_chunks)[:-1],
            axis=1,
        )
