"""Count tokens per document without materializing the documents' token ids.

A byte-level BPE tokenizer splits text into pre-tokens and never merges across them. Each distinct pre-token in the
corpus is therefore tokenized once, and its token count is joined to the per-document pre-token frequencies and summed.
"""

import json
import os
import re
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from riskloom.llm.batches import (
    split_batches_by_bytes,
    byte_view,
    build_list_array,
    lengths_to_offsets,
    build_string_array,
)
from riskloom.llm.frames import (
    prepare_for_python_tasks,
    task_count,
    clean_text_column,
    column_type_ddl,
)
from riskloom.sources.scratch import materialize_to_parquet, workspace
from riskloom.sources.small_tables import collect_small

BATCH_BYTES = 1 << 22
MAX_LOCAL_PRETOKENS = 1 << 20
MAX_COMMON_BYTES = 64

UNKNOWN, LETTER, NUMBER, OTHER, SPACE, SPECIAL = range(6)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _get_validated_special_tokens(tokenizer_json: str) -> list[str]:
    """Validate that the tokenizer is compatible with ``PreTokenizer`` and return its added tokens."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    is_standard_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        not is_standard_byte_level
        or config.get("normalizer")
        or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens)
    ):
        raise ValueError(
            "Only byte-level tokenizers with the standard split pattern and no normalizer are supported."
        )
    return [token["content"] for token in added_tokens]


class PreTokenizer:
    """Vectorized byte-level pre-tokenizer that splits batches of texts based on the classes of adjacent characters.

    Unlike the standard split pattern, it keeps an apostrophe with the letters that follow it and does not separate
    adjacent special tokens. The tokenizer splits these when it encodes each pre-token, so the totals are the same.
    """

    def __init__(self, special_tokens: list[str]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self.special = re.compile(
            b"|".join(re.escape(token.encode()) for token in longest_first) or b"(?!)"
        )
        self.classes = np.zeros(0x110000, np.uint8)

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Return each code point's character class by probing ``tokenizers``, which has its own Unicode tables."""
        classes = self.classes.take(code_points)
        if classes.all():
            return classes
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.flatnonzero(np.bincount(code_points[classes == UNKNOWN])):
            matching_classes = (
                char_class
                for char_class, sample in {LETTER: "a", NUMBER: "1", OTHER: "!"}.items()
                if len(pre_tokenize(sample + chr(code_point))) == 1
            )
            self.classes[code_point] = next(matching_classes, SPACE)
        return self.classes.take(code_points)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all pre-tokens and the pre-token offsets of each text."""
        data, offsets = byte_view(texts)
        raw_bytes = data.tobytes()
        code_points = np.frombuffer(raw_bytes.decode().encode("utf-32-le"), np.uint32)
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        classes = self._classify(code_points)
        text_starts = np.searchsorted(char_offsets, offsets)
        if self.special.search(raw_bytes):
            for start, end in zip(offsets[:-1], offsets[1:], strict=True):
                for match in self.special.finditer(raw_bytes, start, end):
                    classes[slice(*np.searchsorted(char_offsets, match.span()))] = (
                        SPECIAL
                    )

        boundaries = np.ones(len(code_points) + 1, bool)
        boundaries[1:-1] = (classes[1:] != classes[:-1]) & ~(
            (code_points[:-1] == ord("'")) & (classes[1:] == LETTER)
        )
        # The last whitespace before a regular character is split from its run; a space attaches to that character.
        follows_whitespace = np.zeros(len(code_points) + 1, bool)
        follows_whitespace[1:-1] = (classes[:-1] == SPACE) & (classes[1:] < SPACE)
        follows_whitespace[text_starts] = False
        boundaries[1:] &= ~(follows_whitespace[1:] & (code_points == ord(" ")))
        boundaries[:-1] |= follows_whitespace[1:]
        boundaries[text_starts] = True
        boundaries = np.flatnonzero(boundaries)
        return build_string_array(data, char_offsets[boundaries]), np.searchsorted(
            boundaries, text_starts
        )


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    n_common: int = 200_000,
) -> DataFrame:
    """Return the id, ``n_bytes`` and ``n_tokens`` of each row in ``docs``. Counts match the ``tokenizers`` library.

    No tokens are added and no padding or truncation is applied. A special token within a text counts as one token. Null
    text is treated as empty. Duplicate rows and rows with null or duplicate ids are each counted separately. Other
    columns are ignored.

    Up to ``n_common`` of the most frequent short pre-tokens are broadcast and joined map-side. This avoids shuffling
    the hot keys, which also make up most of the text. The remaining pre-tokens go through a regular join.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    special_tokens = _get_validated_special_tokens(tokenizer_json)
    texts = prepare_for_python_tasks(
        docs.select(
            F.col(id_col).alias("id"), clean_text_column(text_col).alias("text")
        )
    )
    with workspace(docs.sparkSession) as scratch:
        vocabulary_df = scratch.store(
            _with_token_counts(
                _count_corpus_pretokens(texts, special_tokens), tokenizer_json
            )
        )
        doc_counts_df = _count_document_pretokens(
            texts, special_tokens, _collect_top_pretokens(vocabulary_df, n_common)
        )
        doc_counts_df = scratch.store(
            doc_counts_df.withColumn("row", F.monotonically_increasing_id())
        )

        rare_df = doc_counts_df.select("row", F.inline("rare")).join(
            vocabulary_df.select("pretoken", "pieces"), "pretoken"
        )
        rare_df = rare_df.groupBy("row").agg(
            F.sum(F.col("frequency") * F.col("pieces")).alias("rare_tokens")
        )
        n_tokens = F.col("common_tokens") + F.zeroifnull("rare_tokens")
        totals_df = doc_counts_df.join(rare_df, "row", "left").select(
            F.col("id").alias(id_col), "n_bytes", n_tokens.alias("n_tokens")
        )
        return materialize_to_parquet(totals_df)


def _collect_top_pretokens(vocabulary_df: DataFrame, max_entries: int) -> pa.Table:
    """Collect up to ``max_entries`` of the most frequent short pre-tokens with their token counts.

    The frequency cutoff comes from a histogram, which avoids sorting the vocabulary.
    """
    short_df = vocabulary_df.filter(F.octet_length("pretoken") <= MAX_COMMON_BYTES)
    binned_df = short_df.withColumn("grade", F.floor(8 * F.log2("frequency")))
    histogram = sorted(
        collect_small(binned_df.groupBy("grade").count(), "frequency grades"),
        reverse=True,
    )
    top_bins = [
        bin_id
        for (bin_id, _), n in zip(
            histogram, accumulate(n for _, n in histogram), strict=True
        )
        if n <= max_entries
    ]
    return (
        binned_df.filter(F.col("grade").isin(top_bins))
        .select("pretoken", "pieces")
        .toArrow()
    )


def _count_corpus_pretokens(texts: DataFrame, special_tokens: list[str]) -> DataFrame:
    """Return each distinct ``pretoken`` with its corpus-wide ``frequency``."""

    def merge_counts(counts: list[pa.Array]) -> list[pa.RecordBatch]:
        table = pa.Table.from_struct_array(pa.chunked_array(counts))
        table = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        return (
            table.select(["values", "counts_sum"])
            .rename_columns(["pretoken", "frequency"])
            .to_batches()
        )

    def count_partition_pretokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = PreTokenizer(special_tokens)
        counts = []
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            counts.append(pc.value_counts(pre_tokenizer.split(batch["text"])[0]))
            if sum(map(len, counts)) >= MAX_LOCAL_PRETOKENS:
                yield from merge_counts(counts)
                counts = []
        if counts:
            yield from merge_counts(counts)

    partial_counts_df = texts.select("text").mapInArrow(
        count_partition_pretokens, "pretoken string, frequency long"
    )
    return (
        partial_counts_df.repartition(task_count(texts), "pretoken")
        .groupBy("pretoken")
        .agg(F.sum("frequency").alias("frequency"))
    )


def _with_token_counts(vocabulary_df: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add a ``pieces`` column with the number of BPE tokens in each pre-token."""
    tokenizer_broadcast = vocabulary_df.sparkSession.sparkContext.broadcast(
        tokenizer_json
    )

    def append_token_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            token_counts = [
                len(tokenizer.encode(text, add_special_tokens=False))
                for text in batch["pretoken"].to_pylist()
            ]
            yield batch.append_column("pieces", pa.array(token_counts, pa.int64()))

    return vocabulary_df.mapInArrow(
        append_token_counts, "pretoken string, frequency long, pieces long"
    )


def _count_document_pretokens(
    texts: DataFrame, special_tokens: list[str], common_table: pa.Table
) -> DataFrame:
    """For each text, sum the token counts of pre-tokens in ``common_table`` and list the ``rare`` ones' frequencies."""
    common_broadcast = texts.sparkSession.sparkContext.broadcast(common_table)

    def join_common_pretokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = PreTokenizer(special_tokens)
        common_pretokens = common_broadcast.value["pretoken"].combine_chunks()
        token_counts = np.append(common_broadcast.value["pieces"].to_numpy(), 0)
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            pretokens, offsets = pre_tokenizer.split(batch["text"])
            lookup_indices = (
                pc.index_in(pretokens, common_pretokens).fill_null(-1).to_numpy()
            )
            unmatched = np.flatnonzero(lookup_indices < 0)
            rare_pretokens = pc.dictionary_encode(pretokens.take(unmatched))
            packed_keys = (
                np.searchsorted(offsets, unmatched, "right") - 1
            ) << 32 | rare_pretokens.indices.to_numpy()
            packed_keys, frequencies = np.unique(packed_keys, return_counts=True)
            rare_counts = pa.StructArray.from_arrays(
                [rare_pretokens.dictionary.take(packed_keys & 0xFFFFFFFF), frequencies],
                ["pretoken", "frequency"],
            )
            columns = {
                "id": batch["id"],
                "n_bytes": np.diff(byte_view(batch["text"])[1]),
                "common_tokens": np.diff(
                    lengths_to_offsets(token_counts[lookup_indices])[offsets]
                ),
                "rare": build_list_array(packed_keys >> 32, len(batch), rare_counts),
            }
            yield pa.record_batch(columns)

    counts_schema = "n_bytes long, common_tokens long, rare array<struct<pretoken: string, frequency: long>>"
    return texts.mapInArrow(
        join_common_pretokens, f"id {column_type_ddl(texts, 'id')}, {counts_schema}"
    )
