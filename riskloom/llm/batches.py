"""Arrow and NumPy helpers for processing bounded batches of rows inside a Spark task."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BatchTask = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def with_memory_release(task: BatchTask) -> BatchTask:
    """Wrap ``task`` so that the worker releases unused memory to the OS when it finishes.

    Spark reuses Python workers across tasks, so they would otherwise hold on to their peak memory alongside the JVM.
    """

    @wraps(task)
    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    return wrapper


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and zero-based value offsets of a string or binary array without nulls."""
    large_binary = values.cast(pa.large_binary())
    _, offsets_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_string_array(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 ``data`` and value ``offsets``, without copying the data."""
    offsets_buffer = pa.py_buffer(np.ascontiguousarray(offsets, np.int64))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    ).cast(pa.string())


def build_list_array(
    parent_indices: np.ndarray, n_lists: int, values: pa.Array
) -> pa.Array:
    """Group ``values`` into ``n_lists`` lists by ``parent_indices``, which must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32), values
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finalizer to distribute them uniformly."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def iter_chunk_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges of consecutive segments totalling at most ``max_size``. A larger one gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` in ``column``, or else a single oversized value."""
    for batch in batches:
        for start, end in iter_chunk_ranges(byte_view(batch[column])[1], max_bytes):
            yield batch[start:end]


def group_bounds(keys: pa.Array) -> np.ndarray:
    """Return the ``run_bounds`` of an Arrow column, or of the fields of a struct. Nulls compare equal."""
    fields = keys.flatten() if pa.types.is_struct(keys.type) else [keys]
    return run_bounds(
        *[
            pc.dictionary_encode(field, null_encoding="encode").indices.to_numpy()
            for field in fields
        ]
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``key`` so that no group spans batches, and yield each batch with its ``group_bounds``.

    This allows many small groups to be processed at once. The caller must ensure that group sizes are bounded.
    """
    pending_group = None
    for batch in filter(len, batches):
        batch = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        bounds = group_bounds(batch[key])[:-1]
        pending_group = batch[bounds[-1] :]
        if len(bounds) > 1:
            yield batch[: bounds[-1]], bounds
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])
