import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import frames, queries
from riskloom.llm.mixing import MixParams, mix_documents, plan_mix
from riskloom.sources.small_tables import create_local_df
from riskloom.sources.tables import read_table
from tests.llm import brute_force
from tests.llm.corpus import table
from tests.support import data_dir, collect_sorted_tuples

DOC_SIZE_SCHEMA = "doc_id long, source string, tokens long"
WEIGHTS = {
    "huge": 1.0,
    "middle": 3.0,
    "tight": 1.1,
    "tiny": 2.0,
    None: 1.0,
    "unwanted": 0.0,
    "absent": 5.0,
}


def make_weights_df(spark, weights):
    return create_local_df(spark, weights.items(), "source string, weight double")


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(1)
    source_counts = Counter(
        {
            "huge": 3_000,
            "middle": 900,
            "tight": 300,
            "tiny": 10,
            None: 400,
            "unwanted": 50,
            "unlisted": 50,
        }
    )
    rows = [
        (i, source, int(rng.lognormvariate(5, 1)))
        for i, source in enumerate(source_counts.elements())
    ]
    return table(
        spark,
        [*rows, (-1, "tiny", None), (-2, "tiny", 0), (-3, "tiny", -5)],
        DOC_SIZE_SCHEMA,
    )


@pytest.fixture(scope="module")
def plan(spark, sized):
    return plan_mix(sized, make_weights_df(spark, WEIGHTS), size=F.col("tokens"))


def assert_plan_meets_targets(plan_df, weights, **limits) -> None:
    rows_by_source = {}
    for row in plan_df.collect():
        rows_by_source.setdefault(row.source, []).append(row)
    source_sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in brute_force.mix_targets(
        source_sizes, weights, **limits
    ).items():
        rows = rows_by_source[source]
        assert [*{(row.source_size, row.target) for row in rows}] == [
            (source_sizes[source], pytest.approx(target))
        ]
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, rel=2e-4
        )
        assert (
            abs(sum(row.copies * row.size for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert all(
            np.floor(row.rate)
            <= row.copies
            <= np.ceil(row.rate)
            <= limits.get("max_copies", 3)
            for row in rows
        )


def test_sources_reach_their_capped_targets(plan):
    assert_plan_meets_targets(plan, WEIGHTS)
    assert set(
        collect_sorted_tuples(
            plan.filter("source = 'tiny'").selectExpr("size > 0", "copies")
        )
    ) == {(True, 3), (False, 0)}


def test_rates_are_exponential_in_size_up_to_max_copies(plan):
    """Given that the target is met, capped exponential rates are the optimality condition of the entropy problem."""
    for source in ("huge", "middle", "tight"):
        sizes, rates = np.array(
            collect_sorted_tuples(
                plan.filter(F.col("source") == source), "size", "rate"
            )
        ).T
        assert rates == pytest.approx(
            np.minimum(np.exp(np.log(rates[0]) / sizes[0] * sizes), 3), rel=1e-6
        )
        assert rates[0] != rates[-1]


def test_mix_is_independent_of_partitioning_and_broadcast_joins(
    spark, sized, plan, many_ranges, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    mixed_df = mix_documents(
        sized.repartition(5, "tokens"),
        make_weights_df(spark, WEIGHTS),
        size=F.col("tokens"),
    )
    assert mixed_df.columns == list(dict.fromkeys([*sized.columns, "copy_no"]))
    expected = [
        (doc_id, i + 1)
        for doc_id, copies in collect_sorted_tuples(plan, "doc_id", "copies")
        for i in range(copies)
    ]
    assert collect_sorted_tuples(mixed_df, "doc_id", "copy_no") == expected


def test_zero_length_tilt_gives_uniform_rate_per_source(spark, sized):
    params = MixParams(budget=0.5, max_copies=2, length_tilt=0)
    uniform_plan_df = plan_mix(
        sized, make_weights_df(spark, WEIGHTS), params, size=F.col("tokens")
    )
    assert_plan_meets_targets(uniform_plan_df, WEIGHTS, budget=0.5, max_copies=2)
    assert (
        uniform_plan_df.filter("source = 'huge'").select("rate").distinct().count() == 1
    )


def test_corpus_mix_meets_targets_with_cyclic_weights(spark):
    docs = collect_sorted_tuples(
        read_table(spark, data_dir("sf0.01"), "documents"), "doc_id", "text", "source"
    )
    mixed_df = queries.source_mix(spark, data_dir("sf0.01"))
    assert collect_sorted_tuples(mixed_df, "doc_id", "size") == [
        (doc_id, len(brute_force.words(text))) for doc_id, text, _ in docs
    ]
    assert_plan_meets_targets(
        mixed_df,
        {
            source: i % 3 + 1
            for i, source in enumerate(sorted({row[2] for row in docs}))
        },
    )
    assert mixed_df.filter("taken != size * copies").isEmpty()


def test_edge_case_rows(spark):
    rows = [
        (1, None, "B"),
        (2, "", "B"),
        (3, "word " * 200_000, "a"),
        (4, "one two", "a"),
        (None, "x y z", "é"),
        (5, "x", None),
    ]
    docs_df = table(
        spark,
        rows + [(6, "the same row", "é")] * 3,
        "doc_id long, text string, source string",
    )
    weights_df = queries.assign_cyclic_weights(docs_df)
    assert collect_sorted_tuples(weights_df) == [
        ("B", 1),
        ("a", 2),
        ("é", 3),
        (None, 1),
    ]
    assert_plan_meets_targets(
        plan_mix(docs_df, weights_df), dict(collect_sorted_tuples(weights_df))
    )


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(
        table(spark, [], DOC_SIZE_SCHEMA),
        make_weights_df(spark, {}),
        size=F.col("tokens"),
    ).isEmpty()
