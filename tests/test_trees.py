"""Tests for tree ensemble scoring and explanations against a row-by-row reference implementation."""

import math
import random
from itertools import combinations, count

import pytest
from pyspark.sql import functions as F

from riskloom.functions.risk import PointScale
from riskloom.models import CategoryRate, Feature, IsotonicMap, Node, TreeEnsemble
from riskloom.operators.explain import (
    count_adverse_reasons,
    explain_extremes,
    rank_features,
    with_top_contributions,
)
from riskloom.operators.scoring import CALIBRATED_POLICY, ScoringPolicy, score_rows
from riskloom.sources.small_tables import create_local_df
from tests.support import collect_sorted_tuples

CATEGORICAL_VALUES = ["a", "b", "c", "A", None]
NUMERIC_VALUES = [0.0, 1.0, 2.0, 3.0, None]


def random_ensemble(rng, feature_names, depth, num_trees):
    nodes = []

    def build_subtree(tree_no, node_counter, remaining_depth, cover):
        node_no = next(node_counter)
        if not remaining_depth or cover < 2:
            nodes.append(
                Node(tree_no, node_no, leaf_value=rng.gauss(0, 1), cover=cover)
            )
            return node_no
        feature = rng.choice(feature_names)
        left_cover = max(1, int(cover * rng.uniform(0.1, 0.9)))
        split_kwargs = (
            {"categories": rng.sample("abc", 2)}
            if feature == "kind"
            else {"threshold": rng.choice(NUMERIC_VALUES[:3])}
        )
        left_no = build_subtree(tree_no, node_counter, remaining_depth - 1, left_cover)
        right_no = build_subtree(
            tree_no,
            node_counter,
            rng.randrange(min(remaining_depth, 3)),
            cover - left_cover,
        )
        nodes.append(
            Node(
                tree_no,
                node_no,
                feature,
                **split_kwargs,
                null_left=rng.random() < 0.5,
                left_no=left_no,
                right_no=right_no,
                cover=cover,
            )
        )
        return node_no

    for tree_no in range(num_trees):
        build_subtree(tree_no, count(), depth if tree_no else 0, 10**15)
    return TreeEnsemble(
        features=[Feature(name) for name in [*feature_names, "unused"]],
        intercept=-2.0,
        nodes=nodes,
    )


def expected_tree_value(tree, row, known_features, node_no=0):
    node = tree[node_no]
    if node.feature is None:
        return node.leaf_value
    if node.feature not in known_features:
        return sum(
            tree[child_no].cover
            / node.cover
            * expected_tree_value(tree, row, known_features, child_no)
            for child_no in (node.left_no, node.right_no)
        )
    value = row[node.feature]
    go_left = (
        node.null_left
        if value is None
        else value in node.categories if node.categories else value <= node.threshold
    )
    return expected_tree_value(
        tree, row, known_features, node.left_no if go_left else node.right_no
    )


def brute_force_shapley(model, row, feature_names):
    subsets = [
        frozenset(subset)
        for size in range(len(feature_names) + 1)
        for subset in combinations(feature_names, size)
    ]
    trees = model.trees
    subset_values = {
        subset: sum(expected_tree_value(tree, row, subset) for tree in trees)
        for subset in subsets
    }
    return [
        sum(
            (subset_values[s | {name}] - subset_values[s])
            / (len(feature_names) * math.comb(len(feature_names) - 1, len(s)))
            for s in subsets
            if name not in s
        )
        for name in feature_names
    ]


@pytest.mark.parametrize(
    ("features", "depth", "trees", "rows"),
    [(2, 5, 4, 40), (5, 4, 8, 60), (10, 30, 2, 6)],
)
def test_log_odds_and_shapley_values_match_reference(
    spark, features, depth, trees, rows
):
    rng = random.Random(depth)
    feature_names = ["kind"] + [f"x{i}" for i in range(1, features)]
    model = random_ensemble(rng, feature_names, depth, trees)
    records = [
        [rng.choice(CATEGORICAL_VALUES), *rng.choices(NUMERIC_VALUES, k=features - 1)]
        for _ in range(rows)
    ]
    df = create_local_df(
        spark,
        records,
        ", ".join(["kind string"] + [f"{name} double" for name in feature_names[1:]]),
    )

    for row in df.withColumns(
        {"z": model.log_odds(df), "parts": model.contributions(df)}
    ).collect():
        assert row.z == pytest.approx(
            -2.0
            + sum(
                expected_tree_value(tree, row, feature_names) for tree in model.trees
            ),
            abs=1e-12,
        )
        assert row.parts == pytest.approx(
            [*brute_force_shapley(model, row, feature_names), 0.0], abs=1e-9
        )
        assert model.base_value + sum(row.parts) == pytest.approx(row.z, abs=1e-8)


@pytest.mark.parametrize(
    ("contributions", "expected"),
    [
        ([0.5, 0.3, -0.4, -0.1], [0, 1, 2, 3]),
        ([0.1, 0.2, 0.3, 0.0], [2, 1]),
        ([0.2, 0.2, 0.2, -1e-12], [0, 1]),
        ([-0.2, -0.2, -0.2, -0.3], [3, 0]),
        ([0.0, 0.0, 0.0, 0.0], []),
    ],
)
def test_top_contributions_are_limited_per_sign_and_break_ties_by_position(
    spark, contributions, expected
):
    result = with_top_contributions(
        create_local_df(spark, [(contributions,)], "parts array<double>"), "parts", 4, 2
    ).first()
    assert [
        (contribution, abs(position)) for contribution, position in result.strongest
    ] == [(contributions[i], i) for i in expected]


def make_stump(tree_no, feature, threshold, left_value, right_value):
    return [
        Node(
            tree_no,
            0,
            feature,
            threshold,
            null_left=True,
            left_no=1,
            right_no=2,
            cover=2,
        ),
        Node(tree_no, 1, leaf_value=left_value),
        Node(tree_no, 2, leaf_value=right_value),
    ]


STUMP_ENSEMBLE = TreeEnsemble(
    features=[
        Feature("ext_source_3", "agency"),
        Feature("amt_credit", "loan amount"),
        Feature("kind"),
    ],
    intercept=-2.0,
    nodes=make_stump(0, "ext_source_3", 0.5, 1.0, -1.0)
    + make_stump(1, "amt_credit", 1e3, -0.5, 0.5)
    + make_stump(2, "kind", 0.1, -0.1, 0.1),
    category_rates=[
        CategoryRate("kind", "risky", 0.3),
        CategoryRate("kind", "__NA__", 0.2),
        CategoryRate("kind", None, 0.08),
    ],
    calibrator=IsotonicMap([(0.1, 0.01), (0.3, 0.1)]),
    version="9",
)
INPUT_SCHEMA = "sk_id_curr int, ext_source_3 double, amt_credit bigint, kind string"


def test_scored_row_includes_readable_reasons(spark):
    result = score_rows(
        create_local_df(spark, [(1, 0.15, None, "risky")], INPUT_SCHEMA),
        STUMP_ENSEMBLE,
        CALIBRATED_POLICY,
    ).first()
    assert result.raw_pd == pytest.approx(1 / (1 + math.exp(1.4)))
    assert (result.segment, result.model_version) == ("medium", "9")
    assert (result.risk_up, result.risk_down) == ("ext_source_3,kind", "amt_credit")
    assert [reason.description for reason in result.reasons] == [
        "external score (source 3) = 0.15 - increases risk",
        "kind = risky - increases risk",
        "loan amount - decreases risk",
    ]


def test_policy_controls_scale_segments_and_reason_count(spark):
    policy = ScoringPolicy(
        scale=PointScale(100, 1, 10), medium_from=0.2, high_from=0.4, reasons_per_side=1
    )
    result = score_rows(
        create_local_df(spark, [(1, 0.15, None, "risky")], INPUT_SCHEMA),
        STUMP_ENSEMBLE,
        policy,
    ).first()
    assert (result.score, result.segment, result.risk_up) == (
        120,
        "low",
        "ext_source_3",
    )


def test_inputs_are_aligned_to_model_schema(spark):
    df = create_local_df(
        spark,
        [(1, "x", "5000"), (2, "x", "lots"), (3, "x", "NaN")],
        "no int, extra string, amt_credit string",
    )
    assert [
        z
        for _, z in collect_sorted_tuples(df.select("no", STUMP_ENSEMBLE.log_odds(df)))
    ] == pytest.approx([-0.4, -1.4, -1.4])


def test_portfolio_explanations(spark):
    df = create_local_df(
        spark,
        [
            (4, 0.1, 5000, None),
            (3, 0.2, 6000, None),
            (2, 0.9, 10, "other"),
            (1, 0.9, 10, "risky"),
        ],
        INPUT_SCHEMA,
    )
    scored_df = score_rows(df, STUMP_ENSEMBLE, CALIBRATED_POLICY)
    assert set(
        collect_sorted_tuples(
            explain_extremes(scored_df, STUMP_ENSEMBLE, "pd"), "case_name", "sk_id_curr"
        )
    ) == {("highest", 3), ("lowest", 1)}
    assert collect_sorted_tuples(
        count_adverse_reasons(scored_df).filter("segment = 'low'")
    ) == [("low", "kind", 1, 1, 0.5, 0.1)]
    assert collect_sorted_tuples(rank_features(df, STUMP_ENSEMBLE, report_size=1)) == [
        ("amt_credit", 0.5, 2, False),
        ("ext_source_3", 1.0, 1, True),
        ("kind", 0.1, 3, False),
    ]
    assert explain_extremes(
        scored_df.filter(F.lit(False)), STUMP_ENSEMBLE, "pd"
    ).isEmpty()
