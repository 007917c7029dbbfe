"""The texts in these tests are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import substrings
from riskloom.llm.recompression import LANES, Recompression
from riskloom.llm.substrings import dedup_substrings
from riskloom.llm.words import Words
from tests.llm.brute_force import remove_duplicate_windows, words
from tests.llm.corpus import generate_text, table, replace_random_words

SEQUENCES = st.lists(
    st.sampled_from(["a", "b", "c", "a b", "a a a", "a b c d e f g"]),
    min_size=1,
    max_size=25,
)


def build_recompression(own: list[str]) -> Recompression:
    return Recompression(Words.of(pa.array([" ".join(own)])).digests(LANES))


def assert_matches_brute_force(spark, rows, window):
    actual = [
        (
            row.doc_id,
            row.n_words,
            list(map(tuple, row.removed_spans)),
            words(row.text),
            row.n_removed,
        )
        for row in dedup_substrings(table(spark, rows), window).collect()
    ]
    expected = [
        (*row, row[1] - len(row[3])) for row in remove_duplicate_windows(rows, window)
    ]
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


@settings(deadline=None)
@given(st.lists(st.text("ab\0é \n", max_size=40), min_size=1, max_size=5))
def test_word_splitting_matches_brute_force_and_digests_identify_words(texts):
    tokenized = Words.of(pa.array(texts))
    tokens = tokenized.spellings().to_pylist()
    assert [
        tokens[start:end]
        for start, end in zip(tokenized.offsets, tokenized.offsets[1:], strict=False)
    ] == list(map(words, texts))
    for lane in tokenized.digests(2).tolist():
        assert (
            len(set(zip(tokens, lane, strict=True)))
            == len(set(tokens))
            == len(set(lane))
        )


@settings(deadline=None)
@given(SEQUENCES)
def test_substring_fingerprints_match_iff_substrings_are_equal(fragments):
    tokens = " ".join(fragments).split()
    starts, ends = np.triu_indices(len(tokens) + 1)
    fingerprints = list(
        map(tuple, build_recompression(tokens).substring_names(starts, ends).T.tolist())
    )
    contents = [
        tuple(tokens[start:end]) for start, end in zip(starts, ends, strict=True)
    ]
    assert (
        len(set(zip(fingerprints, contents, strict=True)))
        == len(set(fingerprints))
        == len(set(contents))
    )


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES, SEQUENCES)
def test_window_anchor_is_independent_of_context(prefix, window, suffix):
    prefix, window, suffix = (
        " ".join(fragments).split() for fragments in (prefix, window, suffix)
    )
    (start,), (end,) = build_recompression(window).anchors(len(window))
    starts, ends = build_recompression(prefix + window + suffix).anchors(len(window))
    assert range(
        starts[len(prefix)] - len(prefix), ends[len(prefix)] - len(prefix)
    ) == range(start, end)


def test_anchors_in_prose_are_sparse_and_long():
    tokens = generate_text(random.Random(1), 20_000).split()
    starts, ends = build_recompression(tokens).anchors(50)
    assert np.count_nonzero(np.diff(starts)) < len(tokens) / 10
    assert np.quantile(ends - starts, 0.01) >= 15


@pytest.mark.parametrize("window", [1, 4, 50])
def test_repetitive_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    fragments = [
        "a",
        "b",
        "a b",
        "a " * 30,
        "a b c " * 20,
        "\n",
        *[generate_text(rng, n) for n in (10, 25, 49, 50, 51, 120)],
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(300)]
    assert_matches_brute_force(
        spark, [(rng.randint(-100, 100), text) for text in texts], window
    )


def test_duplicates_near_duplicates_and_chunked_long_texts_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(substrings, "WINDOWS_AT_ONCE", 1_000)
    rng = random.Random(2)
    base_text = generate_text(rng, 300)
    shared_line = generate_text(rng, 45)
    long_text = generate_text(rng, 60_000)
    texts = [base_text] * 300 + [
        replace_random_words(rng, base_text, ["x", "y"]) for _ in range(300)
    ]
    texts += [
        f"{generate_text(rng, 40)} {shared_line} {rng.choice('abc')} a b c d {generate_text(rng, 9)}"
        for _ in range(300)
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, ["z"] * 900),
        long_text[-1_000:],
    ]
    assert_matches_brute_force(
        spark, list(zip(rng.sample(range(5_000), len(texts)), texts, strict=True)), 50
    )


def test_edge_case_rows(spark):
    cases = [
        (1, "a b c d", "a b c d"),
        (1, "a b c d", "a b c d"),
        (1, "x a b c", "x a b c"),
        (2, " é\n\na\tb  c d\r\ny b c d ", " é\n\ny "),
        (3, "p q r p q r", "p q r p q r"),
        (4, "A b c. a b", "A b c. a b"),
        (5, "b c d", ""),
        (5, "b c d", ""),
        (None, "a b c u v w", "a b c u v w"),
        (6, "u v w", "u v w"),
        (7, None, None),
        (8, "", ""),
        (9, "w" * 200_000, "w" * 200_000),
    ]
    docs_df = table(spark, cases, "doc_id long, text string, expected string")
    deduped_df = dedup_substrings(docs_df, 3)
    assert deduped_df.columns == [*docs_df.columns, "removed_spans"]
    assert [
        row.text
        for row in deduped_df.collect()
        if (row.text, row.key) != (row.expected, "extra")
    ] == []
    assert deduped_df.count() == len(cases)


def test_empty_input_returns_no_rows_and_invalid_window_raises(spark):
    assert dedup_substrings(table(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="window"):
        dedup_substrings(table(spark, []), 0)
