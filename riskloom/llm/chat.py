"""Format conversations as training texts with a loss mask, using vectorized operations on Arrow byte buffers.

Each turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Roles and texts are
escaped by inserting a backslash after every ``<`` that precedes ``|`` or a backslash, so content cannot inject control
tokens. Removing the backslash after each ``<`` restores the original. A newline in a role is encoded as ``<|nl|>``.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.llm.batches import (
    byte_view,
    build_list_array,
    lengths_to_offsets,
    iter_chunk_ranges,
    concat_ranges,
    build_string_array,
    rebatch_by_group,
)
from riskloom.llm.frames import let, clean_text_column, column_type_ddl
from riskloom.operators.ordering import with_running_totals
from riskloom.sources.small_tables import null_safe_join, materialize_lookup_table

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ROLE_BREAK = "<|nl|>"
BUFFER_BYTES = 1 << 20
SPANS_SCHEMA = "array<struct<start: long, end: long>>"

_DIGESTS = ("turns_sha256", "loss_sha256")
_COUNTS = ("n_turns", "loss_chars", "formatted_chars")
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)


def escape(content: Column) -> Column:
    """Escape ``content`` so that it contains no control tokens."""
    return F.replace(
        F.replace(content, F.lit("<\\"), F.lit("<\\\\")), F.lit("<|"), F.lit("<\\|")
    )


def unescape(content: str) -> str:
    """Reverse ``escape``."""
    return content.replace("<\\", "<")


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into its original ``(role, text)`` pairs."""
    return [
        (unescape(role.replace(ROLE_BREAK, "\n")), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def format_conversations(
    turns: DataFrame, *, trained_role: str = "assistant", part_turns: int = 512
) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows into ``conv_id, part, whole, n_turns, text, loss_spans``.

    Each output row holds up to ``part_turns`` consecutive turns of a conversation, and ``part`` is its 0-based index.
    ``whole`` is true if the conversation fits in a single row. ``loss_spans`` holds one UTF-8 byte range, with an
    exclusive ``end``, for the content of each ``trained_role`` turn.

    Null roles and texts are treated as empty. Rows with a null ``conv_id`` form one conversation. Null turns sort last,
    ties are broken by role and then text, and duplicate rows are kept as separate turns. Texts are never truncated.
    Other columns are ignored, and empty input returns no rows.
    """
    cleaned_df = turns.select(
        "conv_id",
        "turn",
        clean_text_column("role").alias("role"),
        clean_text_column("text").alias("text"),
    )
    turn_order = [F.asc_nulls_last("turn"), F.col("role"), F.col("text")]

    def format_parts(numbered_df: DataFrame, whole: bool) -> DataFrame:
        keyed_df = numbered_df.withColumn(
            "part", F.struct("conv_id", F.col("number").cast("long").alias("number"))
        )
        segments_df = (
            keyed_df.repartition("part")
            .sortWithinPartitions("part", *turn_order)
            .select(
                "part",
                F.replace(escape(F.col("role")), F.lit("\n"), F.lit(ROLE_BREAK)).alias(
                    "role"
                ),
                escape(F.col("text")).alias("text"),
                (F.col("role") == trained_role).alias("trained"),
            )
        )
        schema = f"part {column_type_ddl(segments_df, 'part')}, n_turns long, text string, loss_spans {SPANS_SCHEMA}"
        part_cols = [
            "part.conv_id",
            F.col("part.number").alias("part"),
            F.lit(whole).alias("whole"),
        ]
        return segments_df.mapInArrow(_assemble_parts, schema).select(
            *part_cols, "n_turns", "text", "loss_spans"
        )

    # Only multi-part conversations need their turns ranked, and the ranking is distributed across tasks.
    long_conv_ids = materialize_lookup_table(
        cleaned_df.groupBy("conv_id").count().where(F.col("count") > part_turns)
    )
    short_df, long_df = (
        null_safe_join(cleaned_df, long_conv_ids, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    long_df = long_df.withColumns(
        {"turns": F.lit(1), "copy": F.monotonically_increasing_id()}
    )
    ranked_df = with_running_totals(
        long_df, ["conv_id"], [*turn_order, F.col("copy")], ["turns"]
    )
    multi_part_df = format_parts(
        ranked_df.withColumn("number", F.expr(f"(turns_so_far - 1) div {part_turns}")),
        whole=False,
    )
    return format_parts(short_df.withColumn("number", F.lit(0)), whole=True).union(
        multi_part_df
    )


def _assemble_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, bounds in rebatch_by_group(batches, "part"):
        for first, last in iter_chunk_ranges(
            byte_view(batch["text"])[1][bounds], BUFFER_BYTES
        ):
            yield _assemble_batch(
                batch[bounds[first] : bounds[last]],
                bounds[first : last + 1] - bounds[first],
            )


def _assemble_batch(turns: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
    """Scatter the five segments of every turn into one buffer and return each part as a slice of it."""

    def constant_array(text: str) -> pa.Array:
        return pa.repeat(text, len(turns))

    columns = [
        constant_array(TURN_START),
        turns["role"],
        constant_array("\n"),
        turns["text"],
        constant_array(TURN_END),
    ]
    segments = [byte_view(column) for column in columns]
    lengths = np.column_stack([np.diff(offsets) for _, offsets in segments])
    output_offsets = lengths_to_offsets(lengths.ravel())
    starts = output_offsets[:-1].reshape(lengths.shape)

    buffer = pa.allocate_buffer(output_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for segment_idx, (data, offsets) in enumerate(segments):
        for first, last in iter_chunk_ranges(offsets, BUFFER_BYTES):
            chunk_starts = starts[first:last, segment_idx]
            chunk_lengths = lengths[first:last, segment_idx]
            # A single segment can be very large, so use a slice instead of a per-byte index array.
            dest = (
                concat_ranges(chunk_starts, chunk_lengths)
                if last - first > 1
                else slice(chunk_starts[0], chunk_starts[0] + chunk_lengths[0])
            )
            output[dest] = data[offsets[first] : offsets[last]]

    trained_rows = np.flatnonzero(turns["trained"].to_numpy(zero_copy_only=False))
    part_offsets = output_offsets[bounds * len(segments)]
    part_indices = np.searchsorted(bounds, trained_rows, "right") - 1
    text_starts, text_ends = starts[trained_rows, -2:].T - part_offsets[part_indices]
    spans = pa.StructArray.from_arrays([text_starts, text_ends], ["start", "end"])
    parts = {
        "part": turns["part"].take(bounds[:-1]),
        "n_turns": np.diff(bounds),
        "text": build_string_array(buffer, part_offsets),
        "loss_spans": build_list_array(part_indices, len(bounds) - 1, spans),
    }
    return pa.record_batch(parts)


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Compute counts and checksums of ``format_conversations`` output to verify that nothing was lost or injected.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over each turn's role, newline, text and newline;
    ``loss_chars`` and ``loss_sha256`` over the unescaped text in the loss spans; and ``formatted_chars``. Parts are
    parsed in parallel. Hashing is sequential, so each multi-part conversation streams through one task for that step.
    """
    turns = F.filter(
        F.split("text", re.escape(TURN_END)), lambda turn: turn.startswith(TURN_START)
    )
    contents = F.transform(
        "turns",
        lambda turn: F.concat(F.substr(turn, F.lit(len(TURN_START) + 1)), F.lit("\n")),
    )
    unescaped_turns = _unescape_column(
        F.replace(F.array_join(contents, ""), F.lit(ROLE_BREAK), F.lit("\n"))
    )

    def extract_loss_text(text_bytes: Column) -> Column:
        span_bytes = F.transform(
            "loss_spans",
            lambda span: F.substring(text_bytes, span.start + 1, span.end - span.start),
        )
        return F.array_join(
            F.transform(span_bytes, lambda x: _unescape_column(x.cast("string"))), ""
        )

    parsed_df = formatted.withColumns(
        {"turns": turns, "loss": let(F.col("text").cast("binary"), extract_loss_text)}
    ).select(
        "conv_id",
        "part",
        "whole",
        F.size("turns").cast("long").alias("n_turns"),
        unescaped_turns.cast("binary").alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.col("loss").cast("binary").alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    single_part_df = (
        parsed_df.where("whole")
        .drop("part", "whole")
        .withColumns({name: F.sha2(name, 256) for name in _DIGESTS})
    )
    multi_part_df = (
        parsed_df.where("not whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part_df.union(
        multi_part_df.mapInArrow(
            partial(_aggregate_parts, to_arrow_schema(single_part_df.schema)),
            single_part_df.schema,
        )
    )


def _unescape_column(content: Column) -> Column:
    return F.replace(content, F.lit("<\\"), F.lit("<"))


def _aggregate_parts(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    for conv_id, conv_parts in groupby(parts, lambda part: part["conv_id"]):
        digests, counts = {name: hashlib.sha256() for name in _DIGESTS}, Counter()
        for part in conv_parts:
            counts.update({name: part[name] for name in _COUNTS})
            for name, digest in digests.items():
                digest.update(part[name])
        row = {"conv_id": conv_id, **counts} | {
            name: digest.hexdigest() for name, digest in digests.items()
        }
        yield pa.RecordBatch.from_pylist([row], schema)
