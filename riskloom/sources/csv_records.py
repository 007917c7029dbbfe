"""Read complete CSV records in parallel, including records with line breaks in quoted fields.

A line break is inside a field if and only if an odd number of quotes precedes it in its file. A first pass counts the
quotes in every file split to determine whether each split starts inside a field. Tasks then merge their lines locally,
and only the records that cross a split boundary are shuffled.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.sources.small_tables import collect_small

# At about 128 MB per split, this limit allows several hundred terabytes of input.
MAX_SPLITS_PER_FILE_SCAN = 4_000_000

_FRAGMENT_SCHEMA = "file string, split long, first boolean, opens boolean, closes boolean, record string"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line``, keeping carriage returns, with its ``file``, ``split`` and quote parity (``odd``)."""
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        (quote_count % 2 == 1).alias("odd"),
        F.make_valid_utf8("value").alias("line"),
    )


def find_multiline_splits(lines: DataFrame) -> dict[str, list[int]]:
    """Map each file with line breaks or U+0000 in its fields to its splits that have an odd quote count."""
    has_break = F.col("odd") | F.instr("line", "\r").between(1, F.length("line") - 1)
    has_break_or_nul = F.col("line").contains('"') & has_break | F.col("line").contains(
        "\0"
    )
    parity = (
        lines.filter(has_break_or_nul)
        .groupBy("file", "split")
        .agg(F.count_if("odd") % 2)
    )
    by_file = groupby(
        sorted(collect_small(parity, "file splits", MAX_SPLITS_PER_FILE_SCAN)),
        lambda row: row["file"],
    )
    return {
        file: [split for _, split, is_odd in file_splits if is_odd]
        for file, file_splits in by_file
    }


def _flag_split_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a ``first`` column that flags the first line of each split."""
    prev_key = None
    for batch in filter(len, batches):
        files = batch["file"]
        splits = batch["split"].to_numpy()
        key_changed = pc.not_equal(files[1:], files[:-1]).to_numpy(
            zero_copy_only=False
        ) | (splits[1:] != splits[:-1])
        yield batch.append_column(
            "first", pa.array(np.append((files[0], splits[0]) != prev_key, key_changed))
        )
        prev_key = files[-1], splits[-1]


def _build_record_fragments(
    lines: pa.RecordBatch, odd_splits: dict[str, list[int]]
) -> tuple[pa.RecordBatch, int]:
    """Merge a batch that starts at a split or record boundary into record fragments.

    Also return the index of the line where the last fragment starts.
    """
    is_odd, is_first = (
        lines[name].to_numpy(zero_copy_only=False) for name in ("odd", "first")
    )
    in_quotes = np.logical_xor.accumulate(is_odd) ^ is_odd
    for start in np.flatnonzero(is_first):
        file = lines["file"][start].as_py()
        split = lines["split"][start].as_py()
        in_quotes[start:] ^= (
            in_quotes[start] != bisect_left(odd_splits.get(file, ()), split) % 2
        )
    offsets = np.append(np.flatnonzero(is_first | ~in_quotes), len(lines)).astype(
        np.int32
    )
    first_lines = lines.select(["file", "split", "first"]).take(offsets[:-1])
    record = pc.binary_join(pa.ListArray.from_arrays(offsets, lines["line"]), "\n")
    columns = [
        *first_lines.columns,
        in_quotes[offsets[:-1]] == 0,
        (in_quotes == is_odd)[offsets[1:] - 1],
        record,
    ]
    return (
        pa.record_batch(
            columns, [*first_lines.schema.names, "opens", "closes", "record"]
        ),
        offsets[-2],
    )


def _rejoin(
    odd_splits: dict[str, list[int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the lines of each record. A record that spans multiple splits yields one fragment per split."""
    pending_lines = None
    for lines in _flag_split_starts(batches):
        lines = (
            lines
            if pending_lines is None
            else pa.concat_batches([pending_lines, lines])
        )
        fragments, last_start = _build_record_fragments(lines, odd_splits)
        pending_lines = lines[last_start:]
        yield fragments[:-1]
    if pending_lines is not None:
        yield _build_record_fragments(pending_lines, odd_splits)[0]


def assemble_records(lines: DataFrame, odd_splits: dict[str, list[int]]) -> DataFrame:
    """Return ``file``, ``is_header`` and ``record`` (without its line ending) for each non-blank record."""
    if unclosed_files := [
        file for file, splits in odd_splits.items() if len(splits) % 2
    ]:
        raise ValueError(f"A quote is never closed in {unclosed_files[0]}.")
    fragments = lines.mapInArrow(partial(_rejoin, odd_splits), _FRAGMENT_SCHEMA)
    records = fragments = fragments.withColumn(
        "is_header", F.col("first") & (F.col("split") == 0)
    )
    if any(odd_splits.values()):
        record_number = F.count_if("opens").over(
            Window.partitionBy("file").orderBy("split", F.desc("first"))
        )
        incomplete = fragments.filter("not (opens and closes)").withColumn(
            "number", record_number
        )
        sorted_fragments = F.sort_array(F.collect_list(F.struct("split", "record")))[
            "record"
        ]
        merged = incomplete.groupBy("file", "number").agg(
            F.max("is_header").alias("is_header"),
            F.array_join(sorted_fragments, "\n").alias("record"),
        )
        records = fragments.filter("opens and closes").unionByName(
            merged, allowMissingColumns=True
        )
    record = F.substr(
        "record",
        F.lit(1),
        F.length("record") - F.col("record").endswith("\r").cast("int"),
    )
    return records.select("file", "is_header", record.alias("record")).filter(
        F.trim("record") != ""
    )
