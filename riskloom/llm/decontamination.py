"""Find benchmark items in documents by approximate substring matching within an edit distance.

If an item is split into ``k + 1`` pieces, at least one piece is unchanged after ``k`` edits, so exact hits on the
pieces locate every match. Hits are verified with Myers' bit-parallel edit distance (1999) in two stages (Navarro and
Baeza-Yates, 1999). By the same pigeonhole argument, some section of ``g`` adjacent pieces has fewer than ``g`` edits.
A section fits in a machine word, so hits are first checked against their sections in vectorized batches, leaving few
candidates to verify against the full item.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import split_batches_by_bytes, lengths_to_offsets
from riskloom.llm.frames import (
    prepare_for_python_tasks,
    row_key,
    clean_text_column,
    column_type_ddl,
    unique_column_name,
)
from riskloom.sources.scratch import materialize_to_parquet, workspace
from riskloom.sources.small_tables import create_local_df, materialize_lookup_table

WORD_BITS = 64
HITS_PER_BATCH = 1 << 14
# The section filter compares only the low bits of characters, so it can underestimate a distance but not overestimate.
ALPHABET_SIZE = 128


@dataclass(frozen=True)
class MatchParams:
    """Matching settings. An item of ``n`` characters matches with up to ``floor(error_rate * n)`` edits.

    The benchmark is broadcast in blocks of about ``block_chars`` characters, with one pass over the documents per block.
    """

    error_rate: float = 0.1
    block_chars: int = 2_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1 or self.block_chars < 1:
            raise ValueError(f"Impossible parameters: {self}")


def normalize(text: str) -> str:
    """Lowercase ``text`` and collapse whitespace for comparison."""
    return " ".join(text.lower().split())


def edit_distances(match_masks: Iterable, length, full_mask) -> Iterator:
    """For each text character, yield the minimum edit distance between a pattern and any substring ending there.

    ``match_masks`` holds one bitmask per text character, marking the pattern positions that match it. ``full_mask``
    has the low ``length`` bits set. Values are either all arbitrary-precision integers or all arrays of machine words,
    which run many searches at once.
    """
    v_pos = full_mask
    v_neg = full_mask ^ full_mask
    distance = length
    top_bit = length - 1
    for match_mask in match_masks:
        x_vertical = match_mask | v_neg
        x_horizontal = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
        h_pos = v_neg | ~(x_horizontal | v_pos)
        h_neg = v_pos & x_horizontal
        distance = distance + (h_pos >> top_bit & 1) - (h_neg >> top_bit & 1)
        yield distance
        h_pos = h_pos << 1
        v_pos = (h_neg << 1 | ~(x_vertical | h_pos)) & full_mask
        v_neg = h_pos & x_vertical


def _encode_chars(text: str) -> np.ndarray:
    return (np.frombuffer(text.encode("utf-32-le"), np.uint32) % ALPHABET_SIZE).astype(
        np.uint8
    )


class ItemMatcher:
    """Searches normalized texts for one block of normalized items."""

    def __init__(self, items: list[str], error_rate: float):
        self.items = items
        self.budgets = [math.floor(error_rate * len(item) + 1e-9) for item in items]
        sections = []
        postings_by_piece = defaultdict(list)
        for item_idx, (item, max_edits) in enumerate(
            zip(items, self.budgets, strict=True)
        ):
            piece_bounds = [
                len(item) * k // (max_edits + 1) for k in range(max_edits + 2)
            ]
            n_sections = math.ceil(
                (max_edits + 1)
                / max(1, WORD_BITS // math.ceil(len(item) / (max_edits + 1)))
            )
            for first, last in pairwise(
                (max_edits + 1) * k // n_sections for k in range(n_sections + 1)
            ):
                section = item[piece_bounds[first] : piece_bounds[last]][:WORD_BITS]
                for start, end in pairwise(piece_bounds[first : last + 1]):
                    posting = (
                        item_idx,
                        end,
                        len(sections),
                        end - piece_bounds[first],
                        len(section),
                        last - first - 1,
                    )
                    postings_by_piece[item[start:end]].append(posting)
                sections.append(section)

        self.masks = np.zeros((len(sections), ALPHABET_SIZE), np.uint64)
        for masks, section in zip(self.masks, sections, strict=True):
            np.bitwise_or.at(
                masks,
                _encode_chars(section),
                1 << np.arange(len(section), dtype=np.uint64),
            )
        self.uses = np.array(list(chain.from_iterable(postings_by_piece.values())))
        self.use_offsets = lengths_to_offsets(
            [len(postings) for postings in postings_by_piece.values()]
        )
        self.pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_idx, piece in enumerate(postings_by_piece):
            self.pieces.add_word(piece, piece_idx)
        self.pieces.make_automaton()

    def search(self, texts: list[str]) -> dict[tuple[int, int], int]:
        """Return the minimum edit distance for each ``(text index, item index)`` pair within the item's edit budget."""
        joined_text = "\n".join(texts)
        offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        char_codes = _encode_chars(joined_text)
        candidate_starts = defaultdict(set)
        for ends, postings in self._hits(joined_text):
            is_candidate = self._section_fits(char_codes, ends, *postings[:, 2:].T)
            ends, (item_indices, piece_ends) = (
                ends[is_candidate],
                postings[is_candidate, :2].T,
            )
            text_indices = np.searchsorted(offsets, ends) - 1
            starts = ends - piece_ends - offsets[text_indices]
            for text_idx, item_idx, start in zip(
                text_indices.tolist(),
                item_indices.tolist(),
                starts.tolist(),
                strict=True,
            ):
                candidate_starts[text_idx, item_idx].add(start)
        distances = {
            (text_idx, item_idx): self._distance(texts[text_idx], item_idx, starts)
            for (text_idx, item_idx), starts in candidate_starts.items()
        }
        return {
            pair: distance
            for pair, distance in distances.items()
            if distance <= self.budgets[pair[1]]
        }

    def _hits(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of piece end offsets in ``text`` and their postings, one per occurrence in an item."""
        hits = chain.from_iterable(self.pieces.iter(text))
        while len(flat_hits := np.fromiter(islice(hits, 2 * HITS_PER_BATCH), np.int64)):
            ends = flat_hits[::2] + 1
            piece_indices = flat_hits[1::2]
            hit_offsets = lengths_to_offsets(
                self.use_offsets[piece_indices + 1] - self.use_offsets[piece_indices]
            )
            for batch_start in range(0, hit_offsets[-1], HITS_PER_BATCH):
                positions = np.arange(
                    batch_start, min(batch_start + HITS_PER_BATCH, hit_offsets[-1])
                )
                hit_indices = np.searchsorted(hit_offsets, positions, "right") - 1
                yield ends[hit_indices], self.uses[
                    self.use_offsets[piece_indices[hit_indices]]
                    + positions
                    - hit_offsets[hit_indices]
                ]

    def _section_fits(
        self, char_codes, ends, section_indices, piece_ends, lengths, max_edits
    ) -> np.ndarray:
        """Return whether the section around each hit matches within that section's edit budget."""
        starts = ends - piece_ends - max_edits
        mask_offsets = section_indices * ALPHABET_SIZE
        masks = self.masks.ravel()
        steps = range((lengths + 2 * max_edits).max())
        match_masks = (
            masks.take(mask_offsets + char_codes.take(starts + step, mode="clip"))
            for step in steps
        )
        lengths = lengths.astype(np.uint64)
        return (
            reduce(
                np.minimum,
                edit_distances(
                    match_masks, lengths, ~np.uint64(0) >> (WORD_BITS - lengths)
                ),
            )
            <= max_edits
        )

    def _distance(self, text: str, item_idx: int, starts: set[int]) -> int:
        """Return the item's minimum edit distance near the candidate starts, merging windows to avoid rescanning."""
        item = self.items[item_idx]
        max_edits = self.budgets[item_idx]
        masks = defaultdict(int)
        for position, char in enumerate(item):
            masks[char] |= 1 << position
        windows = []
        for start in sorted(starts):
            if not windows or start - max_edits > windows[-1][1]:
                windows.append([max(start - max_edits, 0), 0])
            windows[-1][1] = start + len(item) + max_edits
        window_masks = (
            map(masks.__getitem__, text[start:end]) for start, end in windows
        )
        return min(
            min(edit_distances(match_masks, len(item), (1 << len(item)) - 1))
            for match_masks in window_masks
        )


def _iter_item_blocks(items: DataFrame, params: MatchParams) -> Iterator[pa.Table]:
    """Yield distinct ``item_id, text`` rows in blocks of bounded size, normalizing texts and skipping empty ones."""
    items = items.distinct()
    n_blocks = math.ceil(
        (items.agg(F.sum(F.length("text") + 1)).first()[0] or 0) / params.block_chars
    )
    for block_idx in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_idx
        ).toArrow()
        texts = [normalize(text) for text in block["text"].to_pylist()]
        is_non_empty = list(map(bool, texts))
        if any(is_non_empty):
            yield pa.table({"item_id": block["item_id"], "text": texts}).filter(
                is_non_empty
            )


def _search_block(
    texts: DataFrame, broadcast_block: Broadcast, error_rate: float, schema: str
) -> DataFrame:
    def match_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, item_ids = None, broadcast_block.value["item_id"].combine_chunks()
        for batch in split_batches_by_bytes(batches, "text", 1 << 21):
            matcher = matcher or ItemMatcher(
                broadcast_block.value["text"].to_pylist(), error_rate
            )
            if matches := matcher.search(
                [normalize(text) for text in batch["text"].to_pylist()]
            ):
                row_indices, item_indices = np.array(list(matches)).T
                columns = {
                    "key": batch["key"].take(row_indices),
                    "item_id": item_ids.take(item_indices),
                    "distance": pa.array(matches.values(), pa.int32()),
                    "item_chars": pa.array(
                        [len(matcher.items[item_idx]) for item_idx in item_indices],
                        pa.int32(),
                    ),
                }
                yield pa.record_batch(columns)

    return texts.mapInArrow(match_items, schema)


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    params: MatchParams,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Materialize one ``key, item_id, distance, item_chars`` row for each matching document and item."""
    texts = prepare_for_python_tasks(
        docs.select(
            row_key(id_col, text_col).alias("key"),
            clean_text_column(text_col).alias("text"),
        )
    )
    schema = f"key {column_type_ddl(texts, 'key')}, item_id {column_type_ddl(benchmark, 'item_id')}, distance int, item_chars int"
    spark = docs.sparkSession
    with workspace(spark) as scratch:
        matches_df = create_local_df(spark, [], schema)
        for block in _iter_item_blocks(
            benchmark.select("item_id", clean_text_column("text").alias("text")), params
        ):
            broadcast_block = spark.sparkContext.broadcast(block)
            matches_df = matches_df.union(
                scratch.store(
                    _search_block(texts, broadcast_block, params.error_rate, schema)
                )
            )
            broadcast_block.destroy()
        return materialize_to_parquet(
            matches_df.groupBy("key", "item_id").agg(*_best_match_aggregates())
        )


def _best_match_aggregates() -> list[Column]:
    return [
        F.min("distance").alias("distance"),
        F.max("item_chars").alias("item_chars"),
    ]


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    params: MatchParams = MatchParams(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the document id, ``item_id``, minimum ``distance`` and ``item_chars`` for each item found in a document.

    Items of any length are searched. Very short items can cause false positives; use ``item_chars`` to identify them.
    Matching ignores case and repeated whitespace, and a match can occur anywhere in a text of any length. Null and
    empty texts on either side never match. Duplicate rows count once, ids may be null, and other columns are ignored.
    Returns no rows if either input is empty.
    """
    return _find_matches(docs, benchmark, params, id_col, text_col).select(
        F.col("key.id").alias(id_col), "item_id", "distance", "item_chars"
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    params: MatchParams = MatchParams(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Summarize ``find_benchmark_matches`` for every row of ``docs``.

    Returns the document id, ``contaminated``, ``n_items``, the ``distance`` of the closest item and the length of the
    longest item (``item_chars``). The last two are null for uncontaminated rows.
    """
    matches_df = _find_matches(docs, benchmark, params, id_col, text_col)
    matches_df = matches_df.groupBy("key").agg(
        F.count("*").alias("n_items"), *_best_match_aggregates()
    )
    return (
        docs.select(row_key(id_col, text_col).alias("key"))
        .join(matches_df, "key", "left")
        .select(
            F.col("key.id").alias(id_col),
            F.col("n_items").isNotNull().alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            "distance",
            "item_chars",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    params: MatchParams = MatchParams(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs``, with all their columns, for which ``find_benchmark_matches`` finds no match.

    Null and empty texts are kept, duplicate rows are kept or dropped together, and an empty benchmark drops nothing.
    """
    key_col = unique_column_name(docs, "key")
    matched_keys = _find_matches(docs, benchmark, params, id_col, text_col).select(
        F.col("key").alias(key_col)
    )
    return docs.join(
        materialize_lookup_table(matched_keys),
        row_key(id_col, text_col) == F.col(key_col),
        "left_anti",
    )
