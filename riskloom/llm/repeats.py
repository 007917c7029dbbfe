"""Find and remove long byte strings that occur more than once in a corpus, using run-length indexes.

An index of the whole corpus does not fit in one task, so the corpus is sharded without losing any matches. Each window
of ``min_bytes`` has an anchor (minimizer): its fixed-length substring with the lowest hash. Equal windows have equal
anchors, so a window with a unique anchor cannot repeat, and any other window has all its repeats in its anchor's shard.
The shard key comes from the first passage that contains the anchor. This colocates duplicates and near-duplicates as
long segments, the repetitive input that a run-length index handles best. Anchors that are too frequent for one shard
are replaced with longer ones, up to the whole window.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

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
    concat_ranges,
    run_bounds,
    rebatch_by_group,
)
from riskloom.llm.frames import (
    prepare_for_python_tasks,
    colocate_groups,
    let,
    row_key,
    column_type_ddl,
    unique_column_name,
    with_column_no_inline,
)
from riskloom.llm.run_index import RunLengthIndex
from riskloom.sources.scratch import Workspace, materialize_to_parquet, workspace

SPANS_SCHEMA = "array<struct<start: int, end: int>>"
INDEX_BYTES = 1 << 19
POSITION_BITS = 18
LAST_SHARD_WINDOWS = 64


@dataclass(frozen=True)
class RepeatParams:
    """``min_bytes`` is the minimum repeat length. The other fields limit shard size and do not affect the result."""

    min_bytes: int = 200
    passage_bytes: int = 4096
    anchor_limit: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.min_bytes, self.passage_bytes) < 1
            or self.min_bytes + self.passage_bytes > 1 << POSITION_BITS
        ):
            raise ValueError(f"Impossible parameters: {self}")

    def anchor_lengths(self) -> list[int]:
        """Return the anchor lengths to try, in bytes, from shortest to longest."""
        return sorted(
            {max(1, round(fraction * self.min_bytes)) for fraction in (0.32, 0.84, 1)}
        )


def find_repeated_spans(
    docs: DataFrame,
    params: RepeatParams = RepeatParams(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_bytes``, ``spans`` to remove and remaining bytes (``kept``) for each input row.

    A byte is removed if it is part of a ``min_bytes`` substring that also occurs at another position, in the same text
    or a different one. All occurrences are removed, including the first. Spans are sorted, maximal, end-exclusive
    ranges of UTF-8 bytes and may split a character. Null text is treated as empty, duplicate rows count as repeats of
    each other, and ids may be null or non-unique. Other columns are ignored.
    """
    texts = _select_keyed_bytes(docs, id_col, text_col)
    with_spans = texts.join(_find_repeats(texts, params), "key", "left")

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "data", 1 << 22):
            spans = [
                _merge_spans(row_spans) for row_spans in batch["spans"].to_pylist()
            ]
            kept_bytes = [
                b"".join(_slices_between_spans(*row))
                for row in zip(batch["data"].to_pylist(), spans, strict=True)
            ]
            columns = {
                "id": batch["id"],
                "n_bytes": np.diff(byte_view(batch["data"])[1]),
                "spans": pa.array(
                    spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
                ),
                "kept": pa.array(kept_bytes, pa.binary()),
            }
            yield pa.record_batch(columns)

    schema = f"id {column_type_ddl(docs, id_col)}, n_bytes long, spans {SPANS_SCHEMA}, kept binary"
    return (
        with_spans.select("key.id", "data", "spans")
        .mapInArrow(remove_spans, schema)
        .withColumnRenamed("id", id_col)
    )


def remove_repeats(
    docs: DataFrame,
    params: RepeatParams = RepeatParams(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the spans reported by ``find_repeated_spans`` from each text, preserving all rows and columns.

    A character split by a span boundary is removed entirely. Null texts and texts without repeats are unchanged.
    """

    @F.arrow_udf("string")
    def remove_spans(data: pa.Array, spans: pa.Array) -> pa.Array:
        def decode_remaining(text: bytes, row_spans: list[dict]) -> str:
            return "".join(
                part.decode(errors="ignore")
                for part in _slices_between_spans(text, _merge_spans(row_spans))
            )

        rows = zip(data.to_pylist(), spans.to_pylist(), strict=True)
        return pa.array(
            [
                decode_remaining(text, row_spans) if row_spans else None
                for text, row_spans in rows
            ],
            pa.string(),
        )

    key_col, spans_col, deduped_col = (
        unique_column_name(docs, base_name) for base_name in ("key", "spans", "rest")
    )
    repeats = _find_repeats(_select_keyed_bytes(docs, id_col, text_col), params).toDF(
        key_col, spans_col
    )
    with_spans = docs.join(repeats, row_key(id_col, text_col) == F.col(key_col), "left")
    deduped_text = remove_spans(
        F.when(F.col(spans_col).isNotNull(), F.col(text_col).cast("binary")), spans_col
    )
    return (
        with_column_no_inline(with_spans, deduped_col, deduped_text)
        .withColumn(text_col, F.coalesce(deduped_col, text_col))
        .drop(key_col, spans_col, deduped_col)
    )


def _select_keyed_bytes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    data = F.coalesce(text_col, F.lit("")).cast("binary")
    return docs.select(row_key(id_col, text_col).alias("key"), data.alias("data"))


def _merge_spans(spans: list[dict] | None) -> list[dict]:
    """Sort spans by start and merge those that are adjacent or overlapping."""
    merged = []
    for span in sorted(spans or [], key=lambda span: span["start"]):
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _slices_between_spans(data: bytes, spans: list[dict]) -> list[bytes]:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(data)]
    return [data[start:end] for start, end in zip(starts, ends, strict=True)]


def _find_repeats(texts: DataFrame, params: RepeatParams) -> DataFrame:
    """Return ``key, spans`` for each text that contains a repeat. The spans may overlap."""
    last_window = F.length("data") - params.min_bytes
    offsets = F.explode(
        F.sequence(F.lit(0), last_window, F.lit(params.passage_bytes))
    ).alias("offset")
    data = F.substring(
        "data", F.col("offset") + 1, params.passage_bytes + params.min_bytes - 1
    )
    exploded = (
        prepare_for_python_tasks(texts)
        .filter(last_window >= 0)
        .select("key", "data", offsets)
    )
    passages = exploded.select(
        F.struct("key", "offset").alias("passage"),
        data.alias("data"),
        F.lit(1).alias("copies"),
    )
    with workspace(texts.sparkSession) as work:
        passage_spans = _find_passage_spans(
            passages, params.anchor_lengths(), params, work
        )
        span = F.struct(
            *[
                (F.col("passage.offset") + F.col(bound)).alias(bound)
                for bound in ("start", "end")
            ]
        )
        return materialize_to_parquet(
            passage_spans.groupBy("passage.key").agg(
                F.collect_list(span).alias("spans")
            )
        )


def _find_passage_spans(
    passages: DataFrame,
    anchor_lengths: Sequence[int],
    params: RepeatParams,
    work: Workspace,
) -> DataFrame:
    """Return ``passage, start, end`` for each repeat in ``passages``, which has columns ``passage, data, copies``."""
    anchor_bytes, *remaining_lengths = anchor_lengths
    segments = work.store(
        _shard_candidate_segments(passages, anchor_bytes, params, work)
    )
    deduped = segments.groupBy("stretch", "shard").agg(
        F.first("data").alias("data"), F.sum("copies").alias("copies")
    )
    deduped = deduped.withColumnRenamed("stretch", "passage")

    spans = _search_shards(deduped.filter("shard is not null"), params.min_bytes)
    if (
        remaining_lengths
        and not (
            unsharded := work.store(deduped.filter("shard is null").drop("shard"))
        ).isEmpty()
    ):
        spans = spans.union(
            _find_passage_spans(unsharded, remaining_lengths, params, work)
        )
    spans = work.store(spans.toDF("stretch", "start", "end"))
    segment_spans = segments.select("passage", "offset", "stretch").join(
        spans, "stretch"
    )
    return segment_spans.select(
        "passage",
        *[(F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "end")],
    )


def _shard_candidate_segments(
    passages: DataFrame, anchor_bytes: int, params: RepeatParams, work: Workspace
) -> DataFrame:
    """Return the passage segments that may contain repeats. ``shard`` is null if the anchor is too frequent."""

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "data", 1 << 22):
            anchor_runs = [
                _compute_anchor_runs(chunk["data"], anchor_bytes, params.min_bytes)
                for chunk in split_batches_by_bytes([batch], "data", 1 << 16)
            ]
            yield batch.drop_columns("data").append_column(
                "anchors", pa.concat_arrays(anchor_runs)
            )

    passthrough_ddl = f"passage {column_type_ddl(passages, 'passage')}, copies {column_type_ddl(passages, 'copies')}"
    anchors_ddl = (
        "anchors array<struct<anchor: long, first: int, last: int, places: int>>"
    )
    with_anchors = work.store(
        passages.select("passage", "copies", "data").mapInArrow(
            find_anchors, f"{passthrough_ddl}, {anchors_ddl}"
        )
    )
    anchors = with_anchors.select("passage", "copies", F.inline("anchors"))

    n_occurrences = F.sum(F.col("copies") * F.col("places"))
    if anchor_bytes < params.min_bytes:
        shard = F.when(
            n_occurrences <= params.anchor_limit, F.min(F.xxhash64("passage"))
        )
    else:
        # With full-window anchors, a segment covers only a few adjacent windows of the first passage, and identical
        # segments are deduplicated. Shards therefore stay small no matter how frequent their windows are.
        shard = F.min(
            F.shiftleft(F.xxhash64("passage"), POSITION_BITS)
            + F.floor(F.col("first") / LAST_SHARD_WINDOWS)
        )
    repeated_anchors = (
        anchors.groupBy("anchor")
        .agg(n_occurrences.alias("uses"), shard.alias("shard"))
        .filter("uses > 1")
    )
    windows = let(
        F.sort_array(F.collect_set(F.struct("first", "last", "shard"))),
        _merge_adjacent_windows,
    ).alias("windows")
    candidate_windows = (
        anchors.join(work.store(repeated_anchors).hint("shuffle_hash"), "anchor")
        .groupBy("passage")
        .agg(windows)
    )

    data = F.substring(
        "data", F.col("first") + 1, F.col("last") - F.col("first") + params.min_bytes
    )
    segments = passages.join(candidate_windows.hint("shuffle_hash"), "passage").select(
        "*", F.inline_outer("windows")
    )
    segments = segments.select(
        "passage", F.col("first").alias("offset"), "shard", "copies", data.alias("data")
    )
    return segments.withColumn("stretch", F.unhex(F.sha1("data")))


def _merge_adjacent_windows(windows: Column) -> Column:
    """Merge adjacent window ranges that belong to the same shard. The input must be sorted in ascending order."""

    def can_merge(left: Column, right: Column) -> Column:
        return (left["last"] + 1).eqNullSafe(right["first"]) & left["shard"].eqNullSafe(
            right["shard"]
        )

    run_starts = F.filter(
        windows, lambda window, i: ~can_merge(F.get(windows, i - 1), window)
    )
    run_ends = F.filter(
        windows, lambda window, i: ~can_merge(window, F.get(windows, i + 1))
    )
    return F.zip_with(
        run_starts, run_ends, lambda start, end: start.withField("last", end["last"])
    )


def _compute_anchor_runs(
    passages: pa.Array, anchor_bytes: int, min_bytes: int
) -> pa.Array:
    """Return each passage's runs of consecutive windows that share an ``anchor``.

    ``first`` and ``last`` are the start offsets of a run's first and last window, and ``places`` is the number of
    anchor occurrences in the run.
    """
    data, offsets = byte_view(passages)
    hashes, width = data.astype(np.uint64), 1
    while width < anchor_bytes:
        step = min(width, anchor_bytes - width)
        hashes = (
            hashes[:-step] * np.uint64(pow(0x9E3779B97F4A7C15, 2 * width + 1, 1 << 64))
            + hashes[step:]
        )
        width += step
    # Pack the position into the low bits so that hash ties resolve to the leftmost occurrence.
    minimizers = (
        hashes * np.uint64(0xBF58476D1CE4E5B9) >> POSITION_BITS << POSITION_BITS
    )
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    while width < min_bytes:
        step = min(width - anchor_bytes + 1, min_bytes - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    n_windows = np.diff(offsets) - (min_bytes - 1)
    is_run_start = np.append(True, minimizers[1:] != minimizers[:-1])
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    passage_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts - offsets[passage_idx] < n_windows[passage_idx]
    starts, passage_idx = starts[in_bounds], passage_idx[in_bounds]
    anchors = (minimizers[starts] >> POSITION_BITS).astype(np.int64)
    bounds = run_bounds(passage_idx, anchors)
    starts, passage_idx, anchors = (
        starts[bounds[:-1]],
        passage_idx[bounds[:-1]],
        anchors[bounds[:-1]],
    )
    last_starts = (
        np.minimum(
            np.append(starts[1:], len(data)) - offsets[passage_idx],
            n_windows[passage_idx],
        )
        - 1
    )
    fields = [
        anchors,
        *(
            values.astype(np.int32)
            for values in (starts - offsets[passage_idx], last_starts, np.diff(bounds))
        ),
    ]
    return build_list_array(
        passage_idx,
        len(passages),
        pa.StructArray.from_arrays(fields, ["anchor", "first", "last", "places"]),
    )


def _mark_repeated_windows(
    shards: pa.RecordBatch, bounds: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return a mask of the byte positions where a repeated window starts, for a batch of complete shards."""
    data, offsets = byte_view(shards["data"])
    sizes = np.diff(offsets)
    has_duplicates = shards["copies"].to_numpy() > 1
    is_repeated = np.zeros(len(data), bool)
    # Identical passages arrive deduplicated and repeat in full, so a shard with only such passages needs no index.
    needs_index = np.repeat(
        ~np.logical_and.reduceat(has_duplicates, bounds[:-1]), np.diff(bounds)
    )
    if needs_index.any():
        byte_mask = np.repeat(needs_index, sizes)
        index = RunLengthIndex.build(
            data[byte_mask], lengths_to_offsets(sizes[needs_index])
        )
        is_repeated[byte_mask] = index.matching_statistics(min_bytes) == min_bytes
    is_repeated[
        concat_ranges(
            offsets[:-1][has_duplicates], sizes[has_duplicates] - (min_bytes - 1)
        )
    ] = True
    return is_repeated


def _search_shards(passages: DataFrame, min_bytes: int) -> DataFrame:
    """Index complete shards in small batches and return the spans where the matching statistics reach ``min_bytes``."""

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shards, bounds in rebatch_by_group(batches, "shard"):
            for lo, hi in iter_chunk_ranges(
                byte_view(shards["data"])[1][bounds], INDEX_BYTES
            ):
                batch = shards[bounds[lo] : bounds[hi]]
                offsets = byte_view(batch["data"])[1]
                windows = np.flatnonzero(
                    _mark_repeated_windows(
                        batch, bounds[lo : hi + 1] - bounds[lo], min_bytes
                    )
                )
                passage_idx = np.searchsorted(offsets, windows, "right") - 1
                runs = run_bounds(passage_idx, windows - np.arange(len(windows)))
                starts = (windows - offsets[passage_idx]).astype(np.int32)
                spans = {
                    "start": starts[runs[:-1]],
                    "end": starts[runs[1:] - 1] + min_bytes,
                }
                yield pa.record_batch(
                    {"passage": batch["passage"].take(passage_idx[runs[:-1]]), **spans}
                )

    return colocate_groups(passages, "shard").mapInArrow(
        find_spans, "passage binary, start int, end int"
    )
