"""Substring deduplication: use recompression to remove long word sequences that occur in an earlier document.

Every window of consecutive words has an anchor, a high-level symbol shared by identical windows. Adjacent windows with
the same anchor form a *window range*, and the corpus is reduced to one small row per range. Three rounds of shuffles
follow, each processing only what the previous round left unresolved:

1. If an anchor occurs in only one document, none of its windows are duplicates. This resolves most of the text.
2. A range whose fingerprint occurs in an earlier document is a full duplicate. This resolves the interior of long
   duplicate passages.
3. Where different ranges share an anchor, as at the edges of a duplicate passage, their individual windows are
   fingerprinted and compared.

Documents are never compared pairwise: each round only finds the first document with a given fingerprint, using map-side
partial aggregation. The cost per copy is therefore the same whether a passage occurs in two documents or in a million.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    split_batches_by_bytes,
    byte_view,
    build_list_array,
    lengths_to_offsets,
    iter_chunk_ranges,
    run_bounds,
    build_string_array,
)
from riskloom.llm.frames import (
    prepare_for_python_tasks,
    row_key,
    task_count,
    clean_text_column,
    column_type_ddl,
    unique_column_name,
    with_column_no_inline,
)
from riskloom.llm.recompression import LANES, MAX_WINDOW, Recompression
from riskloom.llm.words import Words
from riskloom.sources.scratch import Workspace, materialize_to_parquet, workspace

WINDOW_WORDS = 50
BATCH_BYTES = 1 << 19
# Longer texts are recompressed in overlapping sections to bound memory usage per task.
WINDOWS_AT_ONCE = 1 << 17

SPANS_TYPE = "array<struct<start: int, end: int>>"
_FINGERPRINT_COLUMNS = ["name_high", "name_low"]


def dedup_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return all rows and columns of ``docs``, removing passages that also occur in a document with a smaller id.

    A word is removed if it is part of ``window`` consecutive words that also occur in such a document. Words are
    compared verbatim, ignoring the whitespace between them, and always against the original input. Sequences are
    considered equal if their 128-bit fingerprints match. The remaining text keeps its formatting.

    Adds three columns, overwriting any with the same name: ``n_words`` (of the original text), ``n_removed``, and
    ``removed_spans``, the maximal removed ranges as zero-based word indices with an exclusive ``end``.

    Null text stays null and has zero words. Texts shorter than the window are unchanged, and long texts are never
    truncated. Rows that share an id, including duplicate rows, are not deduplicated against each other. Rows with a
    null id are excluded from the comparison. Empty input returns no rows.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"A window has 1 to {MAX_WINDOW} words, not {window}.")
    texts = docs.select(
        row_key(id_col, text_col).alias("key"),
        clean_text_column(text_col).alias("text"),
    )
    key_col, spans_col, result_col = (
        unique_column_name(docs, prefix) for prefix in ("key", "spans", "cut")
    )
    duplicate_spans_df = _find_duplicate_spans(
        texts.filter(F.col("key.id").isNotNull()), window
    ).toDF(key_col, spans_col)
    joined_df = docs.join(
        duplicate_spans_df.hint("shuffle_hash"),
        row_key(id_col, text_col) == F.col(key_col),
        "left",
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans_in_chunks,
        f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, text string",
    )
    output_columns = {
        name: F.col(result_col)[name]
        for name in ("n_words", "n_removed", "removed_spans")
    }
    output_columns[text_col] = F.when(
        F.col(text_col).isNotNull(), F.col(result_col)["text"]
    )
    return (
        with_column_no_inline(
            joined_df,
            result_col,
            remove_spans_udf(clean_text_column(text_col), spans_col),
        )
        .withColumns(output_columns)
        .drop(key_col, spans_col, result_col)
    )


def _find_duplicate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return ``key, spans`` for texts with passages from an earlier text. Spans are word ranges and may overlap."""
    doc_id = F.col("key.id")
    fingerprint_schema = f"key {column_type_ddl(texts, 'key')}, start int, end int, name_high long, name_low long"
    with workspace(texts.sparkSession) as scratch:
        ranges_df = scratch.store(
            prepare_for_python_tasks(texts).mapInArrow(
                partial(_fingerprint_window_ranges, window),
                f"{fingerprint_schema}, anchor long",
            )
        )
        has_multiple_fingerprints = (F.min("name_high") < F.max("name_high")) | (
            F.min("name_low") < F.max("name_low")
        )
        anchor_stats_df = ranges_df.groupBy("anchor").agg(
            (F.min(doc_id) < F.max(doc_id)).alias("shared"),
            has_multiple_fingerprints.alias("contested"),
        )
        candidates_df = ranges_df.join(
            scratch.store(anchor_stats_df.filter("shared").drop("shared")), "anchor"
        ).drop("anchor")

        flagged_df = scratch.store(
            _with_duplicate_flag(scratch.store(candidates_df), scratch)
        )
        unresolved_spans_df = (
            flagged_df.filter("contested and not repeated")
            .groupBy("key")
            .agg(_collect_spans(0))
        )
        unresolved_texts_df = texts.join(
            scratch.store(unresolved_spans_df).hint("shuffle_hash"), "key"
        )
        windows_df = scratch.store(
            unresolved_texts_df.repartition(task_count(texts)).mapInArrow(
                partial(_fingerprint_windows, window), fingerprint_schema
            )
        )

        duplicates_df = (
            flagged_df.drop("contested")
            .unionByName(_with_duplicate_flag(windows_df, scratch))
            .filter("repeated")
        )
        return materialize_to_parquet(
            duplicates_df.groupBy("key").agg(_collect_spans(window - 1))
        )


def _collect_spans(end_padding: int) -> Column:
    return F.collect_set(
        F.struct("start", (F.col("end") + end_padding).alias("end"))
    ).alias("spans")


def _with_duplicate_flag(fingerprints_df: DataFrame, scratch: Workspace) -> DataFrame:
    """Flag rows as ``repeated`` if their fingerprint occurs in an earlier document.

    Both sides of the join are materialized so that skewed keys can be split.
    """
    doc_id = F.col("key.id")
    id_bounds_df = fingerprints_df.groupBy(_FINGERPRINT_COLUMNS).agg(
        F.min(doc_id).alias("first"), F.max(doc_id).alias("last")
    )
    first_ids_df = scratch.store(
        id_bounds_df.filter(F.col("first") < F.col("last")).drop("last")
    )
    is_duplicate = F.coalesce(doc_id > F.col("first"), F.lit(False))
    return (
        fingerprints_df.join(first_ids_df, _FINGERPRINT_COLUMNS, "left")
        .withColumn("repeated", is_duplicate)
        .drop("first", *_FINGERPRINT_COLUMNS)
    )


def _iter_sections(
    words: Words, window_mask: np.ndarray, window: int
) -> Iterator[tuple[int, np.ndarray, Recompression]]:
    """Yield ``(word offset, relative window starts, recompression)`` per section with windows in ``window_mask``."""
    digests = words.digests(LANES)
    for offset in range(0, len(window_mask), WINDOWS_AT_ONCE):
        if len(
            starts := np.flatnonzero(window_mask[offset : offset + WINDOWS_AT_ONCE])
        ):
            yield offset, starts, Recompression(
                digests[:, offset : offset + WINDOWS_AT_ONCE + window - 1]
            )


def _build_fingerprint_columns(
    keys: pa.Array,
    words: Words,
    starts: np.ndarray,
    ends: np.ndarray,
    fingerprints: np.ndarray,
) -> dict:
    """Build the key, span and fingerprint columns for window ranges given as batch-level word indices."""
    row_indices = words.offsets.searchsorted(starts, "right") - 1
    start, end = (
        (positions - words.offsets[row_indices]).astype(np.int32)
        for positions in (starts, ends)
    )
    return {
        "key": keys.take(row_indices),
        "start": start,
        "end": end,
        **dict(zip(_FINGERPRINT_COLUMNS, fingerprints.view(np.int64), strict=True)),
    }


def _fingerprint_window_ranges(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
        words = Words.of(batch["text"])
        words_remaining = np.repeat(
            words.offsets[1:], np.diff(words.offsets)
        ) - np.arange(len(words.starts))
        for offset, window_starts, section in _iter_sections(
            words, words_remaining >= window, window
        ):
            anchor_starts, anchor_ends = (
                positions[window_starts] for positions in section.anchors(window)
            )
            bounds = run_bounds(
                anchor_starts,
                anchor_ends,
                window_starts + words_remaining[offset + window_starts],
            )
            starts = window_starts[bounds[:-1]]
            ends = window_starts[bounds[1:] - 1] + 1
            fingerprints = section.substring_names(starts, ends + window - 1)
            anchors = section.substring_names(
                anchor_starts[bounds[:-1]], anchor_ends[bounds[:-1]]
            )[0]
            columns = _build_fingerprint_columns(
                batch["key"], words, offset + starts, offset + ends, fingerprints
            )
            yield pa.record_batch({**columns, "anchor": anchors.view(np.int64)})


def _span_coverage_mask(words: Words, spans: pa.ListArray) -> np.ndarray:
    """Return a boolean mask of the words in a batch that are covered by one of their text's spans."""
    base_offsets = np.repeat(
        words.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(
            base_offsets + positions.to_numpy(), minlength=len(words.starts) + 1
        )
        for positions in spans.flatten().flatten()
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _fingerprint_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
        words = Words.of(batch["text"])
        for offset, starts, section in _iter_sections(
            words, _span_coverage_mask(words, batch["spans"]), window
        ):
            fingerprints = section.substring_names(starts, starts + window)
            yield pa.record_batch(
                _build_fingerprint_columns(
                    batch["key"],
                    words,
                    offset + starts,
                    offset + starts + 1,
                    fingerprints,
                )
            )


def _remove_spans_in_chunks(texts: pa.Array, spans: pa.Array) -> pa.Array:
    chunk_ranges = iter_chunk_ranges(byte_view(texts)[1], BATCH_BYTES)
    return pa.concat_arrays(
        [
            _remove_spans(texts[start:end], spans[start:end])
            for start, end in chunk_ranges
        ]
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Remove each run of words covered by ``spans``, along with its trailing whitespace."""
    words = Words.of(texts)
    text_offsets = byte_view(texts)[1]
    removed_indices = np.flatnonzero(_span_coverage_mask(words, spans))
    row_indices = words.offsets.searchsorted(removed_indices, "right") - 1
    runs = run_bounds(removed_indices - np.arange(len(removed_indices)), row_indices)
    starts = removed_indices[runs[:-1]]
    ends = removed_indices[runs[1:] - 1] + 1
    run_row_indices = row_indices[runs[:-1]]

    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends],
        text_offsets[run_row_indices + 1],
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    retained_bytes = words.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    cumulative_bytes_removed = lengths_to_offsets(byte_ends - byte_starts)[
        run_row_indices.searchsorted(np.arange(len(text_offsets)))
    ]

    relative_bounds = [
        (positions - words.offsets[run_row_indices]).astype(np.int32)
        for positions in (starts, ends)
    ]
    columns = {
        "n_words": np.diff(words.offsets),
        "n_removed": np.bincount(row_indices, minlength=len(texts)),
        "removed_spans": build_list_array(
            run_row_indices,
            len(texts),
            pa.StructArray.from_arrays(relative_bounds, ["start", "end"]),
        ),
        "text": build_string_array(
            retained_bytes, text_offsets - cumulative_bytes_removed
        ),
    }
    return pa.record_batch(columns).to_struct_array()
