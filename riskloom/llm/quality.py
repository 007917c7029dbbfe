"""Text quality filters based on repetition counts and the distance from per-language reference distributions.

Uses only built-in Spark expressions. Document statistics are computed per row, so the text is not shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.frames import (
    WORD_PATTERN,
    broadcast_if_small,
    let,
    spread,
    clean_text_column,
    with_column_no_inline,
    split_words,
)
from riskloom.sources.scratch import Workspace, materialize_to_parquet, workspace

REPEAT_WINDOW = 8
# Common words are a language's most frequent short words, i.e. stop words such as articles and prepositions.
MAX_COMMON_WORD_CHARS = 4
MEDIAN_STEPS = 2_000

# Character classes other than space and the catch-all. Order matters: a character counts toward its first match.
CHARACTER_CLASSES = {
    "letters": r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "capitals": r"\p{L}",
    "breaks": r"\x09-\x0D",
    "stops": r".,;:",
    "symbols": r"#*$%&|<>",
    "exclamations": r"!?",
    "digits": r"\p{N}",
}
# Listed explicitly so the regex engine matches them with a bit set, which is much faster than a Unicode category.
_LATIN_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.islower())


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for repetition and for the character and word Jensen-Shannon distances (range 0 to 1).

    Histograms of short texts are mostly noise, so the distance checks require at least ``min_histogram_chars``
    characters and ``min_histogram_words`` words respectively. Their thresholds are also widened by the sampling error
    for the text's length.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.17
    max_word_distance: float = 0.2
    min_histogram_chars: int = 100
    min_histogram_words: int = 40
    n_common_words: int = 16


def _char_counts(text: Column) -> Column:
    """Return an array of character counts: spaces, each of the ``CHARACTER_CLASSES``, then all other characters."""

    def strip_classes(
        remaining: Column, lengths: list[Column], classes: list[str]
    ) -> Column:
        if not classes:
            return F.array(*lengths, F.lit(0))
        stripped = F.regexp_replace(remaining, f"[{classes[0]}]+", "")
        return let(
            stripped,
            lambda rest: strip_classes(rest, [*lengths, F.length(rest)], classes[1:]),
        )

    n_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
    other_chars = F.regexp_replace(text, f"[ {_LATIN_LETTERS}]+", "")
    remaining_lengths = strip_classes(
        other_chars,
        [F.length(text), F.length(text) - n_spaces],
        list(CHARACTER_CLASSES.values()),
    )
    return let(
        remaining_lengths,
        lambda n: F.array(
            *[n[i] - n[i + 1] for i in range(len(CHARACTER_CLASSES) + 2)]
        ),
    )


def _word_counts(words: Column, common_words: Column) -> Column:
    """Return an array with the count of each common word, followed by the total count of all other words."""

    def count_occurrences(joined: Column, word: Column) -> Column:
        token = F.concat(F.lit("\n"), word, F.lit(" "))
        return (
            (F.octet_length(joined) - F.octet_length(F.replace(joined, token)))
            / F.octet_length(token)
        ).cast("int")

    short_words = F.concat(
        F.lit("\n"), F.array_join(F.filter(words, _is_short), " \n"), F.lit(" ")
    )
    counts = let(
        short_words,
        lambda joined: F.transform(
            common_words, lambda word: count_occurrences(joined, word)
        ),
    )
    return let(
        counts,
        lambda arr: F.array_append(arr, F.size(words) - _array_sum(arr).cast("int")),
    )


def _is_short(word: Column) -> Column:
    return F.length(word) <= MAX_COMMON_WORD_CHARS


def _array_sum(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda acc, x: acc + x)


def js_distance(counts: Column, other_counts: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between two count arrays, or null if either is all zeros."""

    def normalize(values: Column) -> Column:
        return let(
            values,
            lambda arr: let(
                _array_sum(arr),
                lambda total: F.transform(arr, lambda n: F.try_divide(n, total)),
            ),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    terms = F.zip_with(
        normalize(counts),
        normalize(other_counts),
        lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2,
    )
    return F.sqrt(F.abs(_array_sum(terms)))


def count_duplicate_lines(text: Column) -> Column:
    """Count the lines that duplicate an earlier line, ignoring lines with no words."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram of ``REPEAT_WINDOW`` words that occurs more than once.

    ``words`` must be a plain column reference. N-grams are prefiltered by a hash of a few of their words, and only
    those with matching hashes are compared in full.
    """

    def filter_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
        def filter_sorted(ordered: Column) -> Column:
            def is_duplicate(entry: Column, i: Column) -> Column:
                return (key(entry) == key(F.get(ordered, i - 1))) | (
                    key(entry) == key(F.get(ordered, i + 1))
                )

            return F.filter(ordered, is_duplicate)

        return let(F.sort_array(entries), filter_sorted)

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ").alias("text"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(
                    start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
                ),
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        packed = F.transform(
            hashes, lambda value, start: F.shiftleft(value, 32) + start
        )
        candidates = filter_duplicates(packed, lambda entry: F.shiftright(entry, 32))
        ngrams = F.transform(
            candidates,
            lambda entry: build_ngram(entry.bitwiseAND(0x7FFFFFFF).cast("int")),
        )
        repeated = filter_duplicates(ngrams, lambda ngram: ngram["text"])
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            let(F.sort_array(repeated["start"]), count_covered_words),
        )

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    sample_offsets = (0, 2, 5, REPEAT_WINDOW - 1)
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            *[F.get(words, start + offset) for offset in sample_offsets]
        ),
    )
    return F.coalesce(
        F.when(F.size(words) > REPEAT_WINDOW, let(hashes, count_from_hashes)), F.lit(0)
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    reference_docs: DataFrame | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return the id, text statistics, distances from the language reference and quality flags for each input row.

    The statistics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.
    ``base_failed`` flags texts that are too short or too repetitive. All other texts are ``kept`` unless
    ``char_distance`` or ``word_distance`` exceeds its threshold.

    Reference histograms are built from ``reference_docs``, which defaults to ``docs``. Each sums the half of a
    language's histograms that are closest to its per-bin median proportions. It is therefore never empty, and is robust
    to low-quality texts as long as they are a minority.

    Null text is treated as empty and fails. A null language forms its own group. A distance is null, and its check is
    skipped, if the text is empty or its language has no reference. Frequency ties between common words are broken
    alphabetically. Rows are evaluated individually, regardless of length or duplicates. Other columns are ignored, and
    empty input produces empty output.
    """

    def select_texts(df: DataFrame, row_id: Column) -> DataFrame:
        language = F.struct(F.col(lang_col).alias("lang")).alias("language")
        return spread(
            df.select(
                row_id.alias("id"), language, clean_text_column(text_col).alias("text")
            )
        )

    texts = select_texts(docs, F.col(id_col))
    reference_df = (
        texts if reference_docs is None else select_texts(reference_docs, F.lit(0))
    )
    with workspace(docs.sparkSession) as work:
        common_words = broadcast_if_small(
            work.store(_find_common_words(reference_df, rules))
        )
        stats = work.store(_compute_text_stats(texts, common_words, rules))
        reference_df = (
            stats
            if reference_docs is None
            else work.store(_compute_text_stats(reference_df, common_words, rules))
        ).filter("not base_failed")
        evaluated = _apply_quality_rules(
            stats,
            _build_reference_histograms(
                _filter_near_median(reference_df, rules, work), work
            ),
            rules,
        )
        count_cols = [
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ]
        result_cols = ["base_failed", "kept", "char_distance", "word_distance"]
        return materialize_to_parquet(
            evaluated.select(F.col("id").alias(id_col), *count_cols, *result_cols)
        )


def _find_common_words(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the ``common_words`` per language. Spark applies the top-k limit in each task before the window shuffle."""
    words = texts.select(
        "language.lang", F.explode_outer(split_words(F.col("text"))).alias("word")
    )
    counts = words.filter(_is_short(F.col("word"))).groupBy("lang", "word").count()
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = counts.withColumn("rank", rank).filter(
        F.col("rank") <= rules.n_common_words
    )
    words_by_lang = top_words.groupBy("lang").agg(
        F.sort_array(F.collect_list("word")).alias("common_words")
    )
    return words_by_lang.select(F.struct("lang").alias("language"), "common_words")


def _compute_text_stats(
    texts: DataFrame, common_words: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute each text's counts, ``char_counts`` and ``word_counts`` histograms, and ``base_failed`` flag."""
    text = F.col("text")
    words = F.col("words")
    char_counts = F.col("char_counts")
    texts = with_column_no_inline(
        texts.join(common_words, "language", "left"), "char_counts", _char_counts(text)
    )
    class_index = {name: i for i, name in enumerate(["blanks", *CHARACTER_CLASSES])}
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(text)
        - char_counts[class_index["blanks"]]
        - char_counts[class_index["breaks"]],
        "n_symbols": char_counts[class_index["symbols"]],
        "n_dup_lines": count_duplicate_lines(text),
        "n_repeat_words": count_repeated_words(words),
    }
    stats = with_column_no_inline(texts, "words", split_words(text)).select(
        "id",
        "language",
        *[count.cast("long").alias(name) for name, count in counts.items()],
        "char_counts",
        _word_counts(words, F.col("common_words")).alias("word_counts"),
    )
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    return stats.withColumn("base_failed", (n_words < rules.min_words) | too_repetitive)


def _filter_near_median(
    stats: DataFrame, rules: QualityRules, work: Workspace
) -> DataFrame:
    """Keep the histograms whose distance from their language's median histogram is at most the median distance.

    Proportions and distances are quantized first to bound the number of distinct values an exact median must hold.
    """

    def quantize_proportions(counts_col: str) -> Column:
        return let(
            _array_sum(F.col(counts_col)),
            lambda total: F.transform(
                counts_col, lambda n: _quantize(F.try_divide(n, total))
            ),
        )

    histogram_cols = ["char_counts", "word_counts"]
    medians = _build_reference_histograms(
        stats.withColumns(
            {name: quantize_proportions(name) for name in histogram_cols}
        ),
        work,
        F.median,
    )
    distance = _quantize(
        F.zeroifnull("char_distance") + F.zeroifnull("word_distance")
    ).alias("distance")
    distances = work.store(
        _apply_quality_rules(stats, medians, rules).select(
            "language", *histogram_cols, distance
        )
    )
    median_distances = work.store(
        distances.groupBy("language").agg(F.median("distance").alias("middle"))
    )
    return distances.join(broadcast_if_small(median_distances), "language").filter(
        "distance <= middle"
    )


def _quantize(value: Column) -> Column:
    return F.rint(MEDIAN_STEPS * value)


def _build_reference_histograms(
    stats: DataFrame, work: Workspace, agg_func: Callable[[str], Column] = F.sum
) -> DataFrame:
    """Aggregate the histograms bin by bin into a ``char_reference`` and ``word_reference`` per language."""
    n_classes = len(CHARACTER_CLASSES) + 2
    all_counts = F.concat("char_counts", F.coalesce("word_counts", F.array()))
    bins = (
        stats.select("language", F.posexplode(all_counts))
        .groupBy("language", "pos")
        .agg(agg_func("col").alias("n"))
    )
    bins = bins.groupBy("language").agg(
        F.sort_array(F.collect_list(F.struct("pos", "n")))["n"].alias("sums")
    )
    char_bins = F.slice("sums", 1, n_classes)
    word_bins = F.slice("sums", n_classes + 1, F.size("sums"))
    references = bins.select(
        "language", char_bins.alias("char_reference"), word_bins.alias("word_reference")
    )
    return broadcast_if_small(work.store(references))


def _apply_quality_rules(
    stats: DataFrame, references: DataFrame, rules: QualityRules
) -> DataFrame:
    """Add the ``char_distance``, ``word_distance`` and ``kept`` columns."""

    def is_outlier(kind: str, min_count: int, max_distance: float) -> Column:
        n = _array_sum(F.col(f"{kind}_counts"))
        # Allow for sampling noise: twice the expected divergence of n samples drawn from the reference itself.
        noise = F.try_divide(F.size(f"{kind}_counts") - 1, 4 * math.log(2) * n)
        return (n >= min_count) & (
            F.col(f"{kind}_distance") > F.sqrt(max_distance**2 + noise)
        )

    distances = {
        f"{kind}_distance": js_distance(
            F.col(f"{kind}_counts"), F.col(f"{kind}_reference")
        )
        for kind in ("char", "word")
    }
    is_char_outlier = is_outlier(
        "char", rules.min_histogram_chars, rules.max_char_distance
    )
    is_word_outlier = is_outlier(
        "word", rules.min_histogram_words, rules.max_word_distance
    )
    is_kept = ~F.col("base_failed") & ~F.coalesce(
        is_char_outlier | is_word_outlier, F.lit(False)
    )
    return (
        stats.join(references, "language", "left")
        .withColumns(distances)
        .withColumn("kept", is_kept)
    )
