"""Compute exact counts of all frequent phrases in a corpus by suffix sorting.

Every word starts a suffix, which ends after ``max_words`` words or at the next punctuation. Suffixes are partitioned by
their first word, so all occurrences of a phrase land in one partition (``route``) and are counted by multikey quicksort.

To mitigate skew, suffixes that start with a hot word are partitioned by their first two words, those that start with a
hot pair by three, and so on. Hot phrases are therefore spread over many partitions, and their partial counts are summed
afterwards. Hot phrases are estimated up front by sampling, which only affects load balancing and never the counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    split_batches_by_bytes,
    byte_view,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    splitmix64,
    rebatch_by_group,
)
from riskloom.llm.frames import (
    prepare_for_python_tasks,
    colocate_groups,
    clean_text_column,
)
from riskloom.llm.multikey import END_OF_SUFFIX, Prefixes, find_frequent_prefixes
from riskloom.llm.words import Words, byte_membership_mask
from riskloom.sources.scratch import materialize_to_parquet, workspace

BLANKS, STOPS = b" \t", b".,;:!?\n\v\f\r"
UNDETERMINED_LANG = "und"
BATCH_BYTES = 1 << 21
# Maximum number of hot-phrase hashes to broadcast (32 MB). The most frequent phrases are kept.
MAX_HOT_PHRASES = 1 << 22

_SHUFFLE_BLOCK_SCHEMA = "route struct<lang: string, number: long>, words binary, lengths binary, n_crowded binary"


@dataclass(frozen=True)
class CountParams:
    """Phrase counting parameters.

    A phrase has at most ``max_words`` words and is frequent if it occurs at least ``min_count`` times.
    ``route_suffixes`` is the target number of suffixes per partition.
    """

    min_count: int = 100
    max_words: int = 5
    route_suffixes: int = 400_000

    def __post_init__(self) -> None:
        if (
            min(self.min_count, self.route_suffixes) < 1
            or not 1 <= self.max_words <= 255
        ):
            raise ValueError(f"Impossible parameters: {self}")


class PhraseCounts(NamedTuple):
    """Materialized tables of frequent phrases (``lang, phrase, n_words, count``) and word totals (``lang, total``)."""

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame,
    params: CountParams = CountParams(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> PhraseCounts:
    """Count the words and phrases that occur at least ``min_count`` times per language, including overlapping matches.

    ASCII letters are lowercased, words are split on spaces and tabs, and phrases never span a line break or any of
    ``.,;:!?``. The words of a phrase are joined by a single space. Null text is treated as empty and a null language as
    ``und``. Texts and words may be any length, and rows are not deduplicated. Ids are only used for load balancing, so
    they may be null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    lang = F.make_valid_utf8(
        F.coalesce(F.col(lang_col).cast("string"), F.lit(UNDETERMINED_LANG))
    )
    seeds = F.xxhash64(lang).alias("lang_seed"), F.xxhash64(id_col, text_col).alias(
        "row_seed"
    )
    texts = prepare_for_python_tasks(
        docs.select(
            lang.alias("lang"), clean_text_column(text_col).alias("text"), *seeds
        )
    )
    with workspace(docs.sparkSession) as work:
        load_estimates = texts.mapInArrow(
            partial(_estimate_prefix_loads, params), "lang string, lead long, n long"
        )
        prefix_loads = work.store(
            load_estimates.groupBy("lang", "lead").agg(F.sum("n").alias("total"))
        )
        totals = materialize_to_parquet(
            prefix_loads.filter("lead is null").drop("lead")
        )
        n_routes = math.ceil(
            (totals.agg(F.sum("total")).first()[0] or 1) / params.route_suffixes
        )
        hot_prefixes = prefix_loads.filter(
            F.col("lead").isNotNull() & (4 * F.col("total") > params.route_suffixes)
        )
        hot_hashes = (
            hot_prefixes.orderBy(F.desc("total"), "lead")
            .limit(MAX_HOT_PHRASES)
            .toArrow()["lead"]
            .to_numpy()
        )
        hot_hashes_bc = docs.sparkSession.sparkContext.broadcast(
            np.sort(hot_hashes.view(np.uint64))
        )

        shuffle_blocks = texts.mapInArrow(
            partial(_partition_suffixes, params.max_words, n_routes, hot_hashes_bc),
            _SHUFFLE_BLOCK_SCHEMA,
        )
        partition_counts = colocate_groups(shuffle_blocks, "route").mapInArrow(
            partial(_count_partition_phrases, params.min_count),
            "lang string, phrase string, n_words long, count long",
        )
        phrases = partition_counts.groupBy("lang", "phrase", "n_words").agg(
            F.sum("count").alias("count")
        )
        return PhraseCounts(
            materialize_to_parquet(phrases.filter(F.col("count") >= params.min_count)),
            totals,
        )


class _Suffixes:
    """The suffixes in a batch of texts, one per word.

    ``lengths`` holds their word counts, ``leads`` their running prefix hashes, and ``lots`` deterministic pseudorandom
    values used for sampling and salting.
    """

    def __init__(self, batch: pa.RecordBatch, max_words: int):
        self.words = words = Words.of(pc.ascii_lower(batch["text"]), BLANKS + STOPS)
        self.owners = words.owners()
        self._digests = words.digests(1)[0]
        positions = np.arange(len(words.starts))
        is_segment_start = np.zeros(len(positions) + 1, bool)
        stop_offsets = np.flatnonzero(byte_membership_mask(words.data, STOPS))
        is_segment_start[words.offsets] = is_segment_start[
            words.starts.searchsorted(stop_offsets)
        ] = True
        segment_bounds = np.flatnonzero(is_segment_start)
        self.lengths = np.minimum(
            np.repeat(segment_bounds[1:], np.diff(segment_bounds)) - positions,
            max_words,
        )
        self.leads = batch["lang_seed"].to_numpy().view(np.uint64)[self.owners]
        suffix_seeds = (batch["row_seed"].to_numpy() - words.offsets[:-1])[
            self.owners
        ] + positions
        self.lots = splitmix64(suffix_seeds.view(np.uint64))

    def extend_leads(self, indices: np.ndarray, depth: int) -> np.ndarray:
        """Extend the given suffixes' prefix hashes by the word at ``depth``; return the indices that have that word."""
        indices = indices[self.lengths[indices] > depth]
        self.leads[indices] = splitmix64(
            self.leads[indices] + self._digests[indices + depth]
        )
        return indices


def _estimate_prefix_loads(
    params: CountParams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's exact word count (with a null ``lead``) and sampled estimates of suffixes per prefix hash."""
    sample_weight = max(1, params.route_suffixes // 256)
    for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
        suffixes = _Suffixes(batch, params.max_words)
        n_words = np.diff(suffixes.words.offsets)
        yield pa.record_batch(
            {
                "lang": batch["lang"],
                "lead": pa.nulls(len(batch), pa.int64()),
                "n": n_words,
            }
        )
        sampled = np.flatnonzero(suffixes.lots <= (2**64 - 1) // sample_weight)
        for depth in range(params.max_words):
            sampled = suffixes.extend_leads(sampled, depth)
            lang = batch["lang"].take(suffixes.owners[sampled])
            prefix_hashes = suffixes.leads[sampled].view(np.int64)
            yield pa.record_batch(
                {
                    "lang": lang,
                    "lead": prefix_hashes,
                    "n": np.full(len(sampled), sample_weight),
                }
            )


def _build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _partition_suffixes(
    max_words: int, n_routes: int, crowded: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack one shuffle block per batch and partition, holding each suffix's words, length and hot-prefix length."""
    hot_hashes = np.append(crowded.value, ~np.uint64(0))
    for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
        suffixes = _Suffixes(batch, max_words)
        languages = pc.dictionary_encode(batch["lang"])
        unassigned = np.arange(len(suffixes.lengths))
        hot_lengths = np.zeros(len(suffixes.lengths), np.uint8)
        for depth in range(max_words):
            unassigned = suffixes.extend_leads(unassigned, depth)
            prefix_hashes = suffixes.leads[unassigned]
            unassigned = unassigned[
                hot_hashes[hot_hashes.searchsorted(prefix_hashes)] == prefix_hashes
            ]
            hot_lengths[unassigned] += 1
        # A suffix whose prefixes are all hot only contributes to partial counts, so it can go to any partition.
        partition_ids = (
            np.where(hot_lengths == suffixes.lengths, suffixes.lots, suffixes.leads)
            % n_routes
        ).astype(np.int64)
        partition_keys = (
            languages.indices.to_numpy().astype(np.int64)[suffixes.owners] * n_routes
            + partition_ids
        )

        order = np.argsort(
            partition_keys.astype(np.min_scalar_type(partition_keys.max(initial=0))),
            kind="stable",
        )
        block_bounds = run_bounds(partition_keys[order])
        lengths = suffixes.lengths[order]
        delimited_words = pc.binary_join_element_wise(
            suffixes.words.spellings(), "", " "
        )
        data, word_offsets = byte_view(
            delimited_words.take(concat_ranges(order, lengths))
        )
        first_suffixes = order[block_bounds[:-1]]
        route_fields = {
            "lang": batch["lang"].take(suffixes.owners[first_suffixes]),
            "number": partition_ids[first_suffixes],
        }
        columns = {
            "route": pa.record_batch(route_fields).to_struct_array(),
            "words": _build_binary_array(
                data, word_offsets[lengths_to_offsets(lengths)[block_bounds]]
            ),
            "lengths": _build_binary_array(lengths.astype(np.uint8), block_bounds),
            "n_crowded": _build_binary_array(hot_lengths[order], block_bounds),
        }
        yield pa.record_batch(columns)


def _count_partition_phrases(
    min_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield complete counts for frequent phrases local to a partition, and partial counts for hot phrases."""
    for blocks, group_bounds in rebatch_by_group(batches, "route"):
        (data, _), (hot_lengths, _) = byte_view(blocks["words"]), byte_view(
            blocks["n_crowded"]
        )
        lengths, block_offsets = byte_view(blocks["lengths"])
        delimited_words = _build_binary_array(
            data, np.append(0, np.flatnonzero(data == ord(" ")) + 1)
        )
        suffix_offsets = lengths_to_offsets(lengths)
        partition_offsets = block_offsets[group_bounds]
        word_ids = np.insert(
            pc.dictionary_encode(delimited_words).indices.to_numpy(),
            suffix_offsets[1:],
            END_OF_SUFFIX,
        )
        pointers = suffix_offsets[:-1] + np.arange(len(lengths))

        frequent = find_frequent_prefixes(
            word_ids, pointers, np.diff(partition_offsets), min_count
        )
        is_complete = (
            frequent.lengths > hot_lengths[pointers.searchsorted(frequent.pointers)]
        )
        hot_indices = np.flatnonzero(hot_lengths)
        word_ids[pointers + hot_lengths] = END_OF_SUFFIX
        hot_prefixes = find_frequent_prefixes(
            word_ids,
            pointers[hot_indices],
            np.diff(hot_indices.searchsorted(partition_offsets)),
            1,
        )

        prefixes = Prefixes(
            *(
                np.append(frequent_field[is_complete], hot_field)
                for frequent_field, hot_field in zip(
                    frequent, hot_prefixes, strict=True
                )
            )
        )
        suffix_indices = pointers.searchsorted(prefixes.pointers)
        phrase_bytes, word_offsets = byte_view(
            delimited_words.take(
                concat_ranges(suffix_offsets[suffix_indices], prefixes.lengths)
            )
        )
        phrases = _build_binary_array(
            phrase_bytes, word_offsets[lengths_to_offsets(prefixes.lengths)]
        ).cast(pa.string())
        columns = {
            "lang": blocks["route"]
            .field("lang")
            .take(block_offsets.searchsorted(suffix_indices, "right") - 1),
            "phrase": pc.ascii_rtrim(phrases, " "),
            "n_words": prefixes.lengths,
            "count": prefixes.counts,
        }
        yield pa.record_batch(columns)
