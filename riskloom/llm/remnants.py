"""Detect residual benchmark contamination in documents after an earlier step removed part of their text.

A leftover fragment no longer matches the full benchmark item, but still leaks test data. Items are therefore matched
against the original texts, and only the matching documents are checked for remaining n-grams of those items.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.decontamination import MatchParams, find_benchmark_matches
from riskloom.llm.frames import (
    let,
    row_key,
    clean_text_column,
    unique_column_name,
    split_words,
)
from riskloom.sources.scratch import materialize_to_parquet, workspace
from riskloom.sources.small_tables import materialize_lookup_table

NGRAM_WORDS = 5


def _word_ngrams(words: Column, n_words: int) -> Column:
    """Return all space-joined n-grams of ``n_words`` words. Shorter input yields a single n-gram."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - n_words + 1, F.lit(1)))
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, n_words), " ")
    )


def drop_residual_contamination(
    docs: DataFrame,
    original_docs: DataFrame,
    benchmark: DataFrame,
    params: MatchParams = MatchParams(),
    *,
    n_words: int = NGRAM_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows that still contain ``n_words`` consecutive words of a benchmark item they matched in ``original_docs``.

    Documents from which the entire item was removed are kept, as are null or empty texts and rows whose id is null or
    missing from ``original_docs``. Texts are never truncated, and matching ignores case and differences in ASCII
    whitespace. Duplicate rows are kept or dropped together, and all columns are preserved. Nothing is dropped if
    ``original_docs`` or ``benchmark`` is empty.
    """
    matches = find_benchmark_matches(
        original_docs, benchmark, params, id_col=id_col, text_col=text_col
    )
    matches = materialize_lookup_table(
        matches.select(F.col(id_col).alias("id"), F.col("item_id").alias("held"))
    )
    texts = docs.select(
        row_key(id_col, text_col).alias("key"),
        clean_text_column(text_col).alias("text"),
    )
    words = split_words(F.lower(clean_text_column("text")))
    key_col = unique_column_name(docs, "key")
    ngrams = F.array_remove(let(words, lambda arr: _word_ngrams(arr, n_words)), "")
    with workspace(docs.sparkSession) as work:
        items = work.store(benchmark.select("item_id", ngrams.alias("phrases")))
        candidates = texts.join(matches, F.col("key.id") == F.col("id"))
        candidates = work.store(
            candidates.select("key", "held", F.array_join(words, " ").alias("text"))
        )
        pairs = candidates.join(items, F.col("held").eqNullSafe(F.col("item_id")))
        contaminated = pairs.filter(
            F.exists("phrases", lambda ngram: F.contains(F.col("text"), ngram))
        )
        contaminated_keys = materialize_to_parquet(
            contaminated.select(F.col("key").alias(key_col))
        )
    return docs.join(
        materialize_lookup_table(contaminated_keys),
        row_key(id_col, text_col) == F.col(key_col),
        "left_anti",
    )
