"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.decontamination import (
    ItemMatcher,
    MatchParams,
    find_benchmark_matches,
    drop_contaminated,
    flag_contamination,
    normalize,
)
from riskloom.sources.tables import read_table
from tests.llm.brute_force import min_substring_edit_distance
from tests.llm.corpus import assert_rows_equal, generate_text, table
from tests.support import data_dir, collect_sorted_tuples

ITEM_SCHEMA = "item_id long, text string"
QUESTION = "Which river runs through the old harbour town of Quellmark?"


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, alphabet: str
) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 10**6),
    st.sampled_from([0.0, 0.01, 0.1, 0.3]),
    st.sampled_from(["ab", "abcá😀 "]),
)
def test_matcher_finds_exactly_the_items_within_max_edit_distance(
    seed, error_rate, alphabet
):
    rng = random.Random(seed)

    def random_string(max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    items = [random_string(150), random_string(20)]
    texts = [
        random_string(9)[1:]
        + apply_random_edits(rng, item, rng.randint(0, len(item) // 3), alphabet)
        + random_string(9)[1:]
        for item in items * 2
    ]
    distances = {
        (t, i): min_substring_edit_distance(item, text)
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    expected = {
        (t, i): edits
        for (t, i), edits in distances.items()
        if edits <= error_rate * len(items[i]) + 1e-9
    }
    assert ItemMatcher(items, error_rate).search(texts) == expected


def test_flags_documents_containing_benchmark_items(spark):
    folder = data_dir("sf0.01")
    items = [
        normalize(text)
        for (text,) in collect_sorted_tuples(
            read_table(spark, folder, "benchmark"), "text"
        )
    ]
    docs = [
        (doc_id, normalize(text))
        for doc_id, text in collect_sorted_tuples(
            read_table(spark, folder, "documents"), "doc_id", "text"
        )
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in docs]
    assert (
        collect_sorted_tuples(
            queries.benchmark_contamination(spark, folder), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(flag for _, flag in expected)


def test_handles_edge_case_rows_across_multiple_blocks(spark):
    long_text = generate_text(random.Random(1), 400_000)
    rows = [
        (0, None),
        (1, ""),
        (2, f"{long_text} {QUESTION}"),
        (3, QUESTION.upper().replace(" ", " \n ")),
        (4, QUESTION.replace("harbour", "h#####r")),
        (5, QUESTION.replace("harbour", "######r")),
        (6, QUESTION[:30]),
        (7, QUESTION[30:] + " yes"),
        (8, "z" * 20_000),
        *[(None, QUESTION)] * 2,
    ]
    docs_df = table(spark, rows)
    items_df = table(
        spark,
        [
            (1, QUESTION),
            (1, QUESTION),
            (2, None),
            (3, ""),
            (4, "yes"),
            (None, "z" * 40),
        ],
        ITEM_SCHEMA,
    )
    matches_df = find_benchmark_matches(docs_df, items_df, MatchParams(block_chars=40))
    question_matches = [
        (doc_id, 1, edits, len(QUESTION))
        for doc_id, edits in [(2, 0), (3, 0), (4, 5), (None, 0)]
    ]
    assert_rows_equal(matches_df, [*question_matches, (7, 4, 0, 3), (8, None, 0, 40)])
    flags_df = flag_contamination(docs_df, items_df).select("doc_id", "contaminated")
    assert_rows_equal(
        flags_df, [(doc_id, doc_id in (2, 3, 4, 7, 8, None)) for doc_id, _ in rows]
    )

    clean_df = drop_contaminated(docs_df, items_df)
    assert (clean_df.columns, collect_sorted_tuples(clean_df, "doc_id")) == (
        docs_df.columns,
        [(0,), (1,), (5,), (6,)],
    )


def test_handles_empty_inputs(spark):
    assert flag_contamination(
        table(spark, []), table(spark, [(1, QUESTION)], ITEM_SCHEMA)
    ).isEmpty()
    flags_df = flag_contamination(
        table(spark, [(1, QUESTION)]), table(spark, [], ITEM_SCHEMA)
    )
    assert collect_sorted_tuples(flags_df) == [(1, False, 0, None, None)]


def test_counts_and_distances_match_brute_force_across_item_lengths(spark):
    rng = random.Random(5)
    items = [
        normalize(generate_text(rng, 30)[:length])
        for length in (1, 5, 10, 19, 20, 21, 40, 70)
    ]

    def perturb(item: str) -> str:
        return "".join(
            rng.choice(["", "#", char + "#"]) if rng.random() < 0.08 else char
            for char in item
        )

    texts = [
        normalize(" ".join(map(perturb, rng.sample(items, i % 3)))) for i in range(90)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        matches = {
            item: edits
            for item in items
            if (edits := min_substring_edit_distance(item, text)) <= len(item) // 10
        }
        min_distance = min(matches.values(), default=None)
        max_length = max(map(len, matches), default=None)
        expected.append((doc_id, bool(matches), len(matches), min_distance, max_length))
    assert_rows_equal(
        flag_contamination(
            table(spark, enumerate(texts)), table(spark, enumerate(items), ITEM_SCHEMA)
        ),
        expected,
    )
