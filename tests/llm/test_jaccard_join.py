import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import jaccard_join, queries
from riskloom.llm.chosen_path import JoinParams, RunBatch
from riskloom.llm.components import connected_components
from riskloom.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    assign_similarity_classes,
)
from riskloom.llm.shingles import build_shingle_sets
from riskloom.sources.scratch import Workspace, workspace
from riskloom.sources.small_tables import create_local_df
from riskloom.sources.tables import read_table
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_rows_equal,
    generate_text,
    table,
    replace_random_words,
)
from tests.support import data_dir, collect_sorted_tuples


def make_threshold_pairs(n_pairs: int) -> list[str]:
    """Return consecutive pairs of texts that share 80 of their 100 distinct shingles (Jaccard similarity 0.8)."""
    return [
        " ".join(f"w{pair}x{i}" for i in range(start, start + 94))
        for pair in range(n_pairs)
        for start in (0, 10)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "é", "\x00", "abcdefgh", " ", "\n", "\xa0"])
        ).map("".join),
        min_size=1,
    )
)
def test_hashed_shingles_preserve_intersection_sizes(texts):
    tokens, offsets = build_shingle_sets(pa.array(texts), 3)
    hashed = [set(hashes) for hashes in np.split(tokens, offsets[1:-1])]
    exact = [brute_force.shingles(t, 3) for t in texts]
    assert [[len(a & b) for a in hashed] for b in hashed] == [
        [len(a & b) for a in exact] for b in exact
    ]
    assert np.diff(offsets).tolist() == list(map(len, exact))


def test_corpus_similarity_classes_match_brute_force(spark):
    rows = collect_sorted_tuples(
        read_table(spark, data_dir("sf0.01"), "documents"), "doc_id", "text"
    )
    assert_rows_equal(
        queries.near_duplicate_classes(spark, data_dir("sf0.01")),
        brute_force.similarity_classes(rows),
    )


def test_edge_case_rows(spark):
    rng = random.Random(1)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 200)
    long_text = generate_text(rng, 150_000)
    texts = [
        None,
        "",
        " \n",
        "one",
        "one ",
        "one two",
        "One",
        long_text,
        long_text + " more",
        *make_threshold_pairs(1),
    ]
    rows = [
        *enumerate(texts),
        (20, text),
        (20, text),
        (20, other_text),
        (None, other_text),
        (None, "alone"),
        (21, texts[-1] + " x"),
    ]
    docs_df = table(spark, rows)
    assert_rows_equal(
        assign_similarity_classes(docs_df), brute_force.similarity_classes(rows)
    )

    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "key") == [
        (doc_id, "extra") for doc_id in (0, 3, 5, 6, 7, 9, 20, 20, None)
    ]


def test_empty_input_returns_no_rows(spark):
    assert assign_similarity_classes(table(spark, [])).isEmpty()


def test_splitting_and_tiling_large_groups_preserves_all_links(spark, many_ranges):
    rng = random.Random(2)
    base_text = generate_text(rng, 150)
    boilerplate = generate_text(rng, 30)
    near_duplicates = [
        replace_random_words(rng, base_text, ["edit"] * rng.randint(1, 3))
        for _ in range(120)
    ]
    rows = list(
        enumerate(
            near_duplicates
            + [base_text] * 200
            + [f"{boilerplate} {generate_text(rng, 40)}" for _ in range(200)]
        )
    )
    params = JoinParams(bucket_size=32, tile_shingles=4_000)
    assert_rows_equal(
        assign_similarity_classes(table(spark, rows), params),
        brute_force.similarity_classes(rows),
    )


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_large_clusters_with_certain_borderline_and_absent_links_match_brute_force(
    spark, threshold
):
    rng = random.Random(5)
    short_text = generate_text(rng, 52)
    long_text = generate_text(rng, 400)
    edit_chain = [generate_text(rng, 120)]
    for i in range(60):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], [f"step{i}"]))
    texts = [
        *[replace_random_words(rng, short_text, [f"own{i}"]) for i in range(150)],
        *[
            replace_random_words(rng, long_text, [f"own{i}"] * rng.randint(1, 12))
            for i in range(150)
        ],
        *[" ".join(long_text.split()[:length]) for length in range(300, 401, 4)],
        *edit_chain,
    ]
    rows = list(enumerate(texts + rng.choices(texts, k=80)))
    classes_df = assign_similarity_classes(
        table(spark, rows), JoinParams(threshold=threshold, bucket_size=64)
    )
    assert_rows_equal(classes_df, brute_force.similarity_classes(rows, threshold))


@pytest.mark.parametrize(
    ("n_words", "n_edits", "most_compared"), [(600, 3, 0), (60, 1, 600)]
)
def test_compared_row_count_is_bounded_for_large_cluster(
    spark, monkeypatch, n_words, n_edits, most_compared
):
    rng = random.Random(6)
    compared_counts = []
    original_summarise = jaccard_join._summarise

    def count_and_summarise(tiles, *args):
        compared_counts.append(tiles.count())
        return original_summarise(tiles, *args)

    monkeypatch.setattr(jaccard_join, "_summarise", count_and_summarise)
    base_text = generate_text(rng, n_words)
    texts = [
        base_text,
        *(
            replace_random_words(rng, base_text, [f"own{i}"] * n_edits)
            for i in range(6_000)
        ),
    ]
    classes = collect_sorted_tuples(
        assign_similarity_classes(table(spark, enumerate(texts)))
    )
    assert classes[0] == (0, 0, 6_000) and {class_id for _, class_id, _ in classes} == {
        0
    }
    assert sum(compared_counts) <= most_compared


def test_meets_recall_target_when_buckets_split_repeatedly(spark, monkeypatch):
    depths, original_search = [], RunBatch.search

    def search_and_record_depths(batch, shingle_sets, ws):
        groups, run_depths = original_search(batch, shingle_sets, ws)
        depths.extend(run_depths)
        return groups, run_depths

    monkeypatch.setattr(RunBatch, "search", search_and_record_depths)
    # Each pair of texts shares 80 of its 100 distinct shingles, and 50 of those are common to all texts.
    boilerplate = [f"banner{i}" for i in range(54)]
    texts = [
        " ".join(
            [
                *boilerplate,
                *(f"p{pair}x{i}" for i in range(30)),
                *(f"p{pair}{side}{i}" for i in range(10)),
            ]
        )
        for pair in range(400)
        for side in "ab"
    ]
    classes_df = assign_similarity_classes(
        table(spark, enumerate(texts)), JoinParams(recall=0.9, bucket_size=64)
    )
    assert max(depths) >= 4
    assert classes_df.filter("n_links = 1").count() / len(texts) >= 0.9


def test_similar_pairs_have_exact_similarities_and_list_duplicates_as_members(spark):
    rng = random.Random(3)
    base_text = generate_text(rng, 100)
    texts = [
        replace_random_words(rng, base_text, [f"edit{i}"] * i) for i in range(1, 12)
    ]
    result = find_similar_pairs(
        table(spark, enumerate([*texts, texts[4]])),
        JoinParams(threshold=0.6, n_words=3),
    )
    assert_rows_equal(
        result.pairs,
        [
            (*pair, similarity)
            for pair, similarity in brute_force.similar_rows(texts, 0.6, 3).items()
        ],
    )
    assert collect_sorted_tuples(result.members) == [(i, i) for i in range(11)] + [
        (11, 4)
    ]


def test_low_recall_target_is_met_and_default_finds_all_pairs(spark):
    docs_df = table(spark, enumerate(make_threshold_pairs(1_000)))
    assert (
        0.5
        < assign_similarity_classes(docs_df, JoinParams(recall=0.5))
        .filter("n_links = 1")
        .count()
        / 2_000
        < 1
    )
    assert assign_similarity_classes(docs_df).filter("n_links = 1").count() == 2_000


def test_adds_runs_when_recursion_exceeds_planned_depth(spark, monkeypatch):
    runs_per_batch = []
    original_search = RunBatch.search

    def search_with_inflated_depths(batch, shingle_sets, ws):
        runs_per_batch.append(batch.runs)
        return (
            original_search(batch, shingle_sets, ws)[0],
            [3 * jaccard_join.PLANNED_DEPTH] * batch.runs,
        )

    monkeypatch.setattr(RunBatch, "search", search_with_inflated_depths)
    assert collect_sorted_tuples(
        assign_similarity_classes(table(spark, enumerate(make_threshold_pairs(1))))
    ) == [(0, 0, 1), (1, 0, 1)]
    assert len(runs_per_batch) == 2
    assert (1 - JoinParams().survival(3 * jaccard_join.PLANNED_DEPTH)) ** sum(
        runs_per_batch
    ) < 0.001


def test_pair_survival_probability_matches_known_values():
    assert JoinParams().survival(1) == pytest.approx(0.75 * 0.8 + 0.25 * 0.96)
    assert JoinParams(threshold=1).runs_needed(1.0, 9) == 1
    with pytest.raises(ValueError):
        replace(JoinParams(), recall=1)


def test_connected_components_of_long_chain_and_large_star(spark, many_ranges):
    chain = random.Random(4).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((9_000, leaf) for leaf in range(1_000, 3_000)),
        (7_777, 7_777),
    ]
    with workspace(spark) as ws:
        actual = collect_sorted_tuples(
            connected_components(
                create_local_df(spark, edges, "node long, root long"), ws
            )
        )
    assert actual == [(node, 0) for node in range(1, 200)] + [
        (node, 1_000) for node in [*range(1_001, 3_000), 9_000]
    ]


def test_intermediate_file_count_depends_on_corpus_size_not_shuffle_partitions(
    spark, many_ranges, monkeypatch
):
    rng = random.Random(7)
    file_counts = []
    original_store = Workspace.store

    def store_and_count_files(ws, df):
        stored_df = original_store(ws, df)
        file_counts.append(len(stored_df.inputFiles()))
        return stored_df

    monkeypatch.setattr(Workspace, "store", store_and_count_files)
    texts = [generate_text(rng, 100) for _ in range(100)]
    n_cores = spark.sparkContext.defaultParallelism
    rows = list(
        enumerate(texts + [replace_random_words(rng, text, ["edit"]) for text in texts])
    )
    monkeypatch.setattr("riskloom.llm.frames.task_count", lambda _: 4 * n_cores)
    assert_rows_equal(
        assign_similarity_classes(table(spark, rows)),
        brute_force.similarity_classes(rows),
    )
    assert max(file_counts[1:]) <= n_cores
