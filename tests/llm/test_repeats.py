import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.batches import byte_view
from riskloom.llm.repeats import RepeatParams, remove_repeats, find_repeated_spans
from riskloom.llm.run_index import RunLengthIndex
from riskloom.sources.tables import read_table
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_rows_equal,
    generate_text,
    table,
    replace_random_words,
)
from tests.support import data_dir, collect_sorted_tuples

BYTE_FRAGMENTS = st.sampled_from(
    [b"a", b"b", b"\x00", b"\xff", b"abababab", b"aaaaaaaaa"]
)
PASSAGES = st.lists(
    st.lists(BYTE_FRAGMENTS, max_size=12).map(b"".join), min_size=1, max_size=6
)


def build_index(passages: list[bytes]) -> RunLengthIndex:
    return RunLengthIndex.build(*byte_view(pa.array(passages, pa.binary())))


@settings(deadline=None)
@given(PASSAGES)
def test_index_stores_run_length_encoded_bwt(passages):
    text = [
        symbol
        for passage in passages
        for symbol in [*(byte + 1 for byte in passage), 0]
    ]
    bwt = [
        text[start - 1]
        for start in sorted(range(len(text)), key=lambda start: text[start:])
    ]
    index = build_index(passages)
    assert list(
        zip(index.heads, index.lengths, strict=True)
    ) == brute_force.run_length_encode(bwt)


@settings(deadline=None, max_examples=300)
@given(PASSAGES, st.integers(1, 20))
def test_matching_statistics_match_brute_force(passages, limit):
    def count_occurrences(pattern: bytes) -> int:
        return sum(
            passage.startswith(pattern, pos)
            for passage in passages
            for pos in range(len(passage))
        )

    expected = [
        sum(
            count_occurrences(passage[pos : pos + length]) > 1
            for length in range(1, min(limit, len(passage) - pos) + 1)
        )
        for passage in passages
        for pos in range(len(passage))
    ]
    assert build_index(passages).matching_statistics(limit).tolist() == expected


def test_near_duplicates_add_few_bwt_runs():
    rng = random.Random(1)
    base_text = generate_text(rng, 500)
    index = build_index(
        [replace_random_words(rng, base_text, ["edit"]).encode() for _ in range(50)]
    )
    assert len(index.heads) < len(index.text) / 40


def assert_matches_brute_force(spark, rows, params: RepeatParams) -> None:
    actual = find_repeated_spans(table(spark, rows), params).collect()
    expected = brute_force.remove_repeated_spans(
        [text for _, text in rows], params.min_bytes
    )
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    ]
    assert sorted(map(repr, actual)) == sorted(
        repr((doc_id, len((text or "").encode()), *doc_result))
        for (doc_id, text), doc_result in zip(rows, expected, strict=True)
    )


def test_corpus_repeat_removal_matches_brute_force(spark):
    rows = collect_sorted_tuples(
        read_table(spark, data_dir("sf0.01"), "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (doc_id, text), (spans, remaining) in zip(
            rows,
            brute_force.remove_repeated_spans([text for _, text in rows], 200),
            strict=True,
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, data_dir("sf0.01")), expected)


def test_edge_case_rows(spark):
    rng = random.Random(2)
    digits = [
        "".join(rng.choices("0123456789", k=size)) for size in (199, 200, 300, 250, 250)
    ]
    texts = [
        None,
        "",
        "a" * 200,
        "b" * 201,
        "xyz" * 20_000,
        generate_text(rng, 40_000) + digits[1],
        f"<{digits[1]}>",
    ]
    texts += [
        f"({digits[0]})",
        f"[{digits[0]}]",
        digits[2][:150],
        digits[2][150:],
        digits[2],
        f"{digits[3]}-{digits[3]}",
    ]
    rows = [
        *enumerate(texts),
        (30, digits[4]),
        (30, digits[4]),
        (30, "other"),
        (None, digits[1]),
        (None, None),
    ]
    assert_matches_brute_force(spark, rows, RepeatParams())


@pytest.mark.parametrize("params", [RepeatParams(12, 16, 2), RepeatParams(25, 64, 8)])
def test_finds_all_repeats_with_skewed_anchors_and_at_passage_boundaries(
    spark, many_ranges, params
):
    rng = random.Random(3)

    def generate_noise(max_length: int) -> str:
        return "".join(rng.choices("abé", k=rng.randint(0, max_length)))

    boilerplate = "a banner that a third of all the texts carry"
    texts = [
        generate_noise(90)
        + boilerplate[rng.randint(0, 25) :] * (i % 3 == 0)
        + generate_noise(40)
        for i in range(300)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts + texts[:1] * 100)), params)


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_spans(table(spark, [])).isEmpty()


def test_remove_repeats_preserves_character_boundaries_and_all_columns(spark):
    docs_df = table(
        spark, enumerate(["1é-shared-è1", "2©-shared-ê2", "untouched", None])
    )
    deduped_df = remove_repeats(docs_df, RepeatParams(min_bytes=8))
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "spans") == [
        (i, text, "extra") for i, text in enumerate(["11", "22", "untouched", None])
    ]
