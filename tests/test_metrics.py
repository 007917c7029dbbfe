import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import metrics
from riskloom.plans import validation
from riskloom.sources.small_tables import create_local_df
from tests.support import data_dir, pairwise_auc, collect_sorted_tuples

SCORED_SCHEMA = "target int, pd double"
FOUR_ROWS = [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)]


def test_metrics_match_hand_computed_values(spark):
    scored_df = create_local_df(spark, FOUR_ROWS, SCORED_SCHEMA)
    assert collect_sorted_tuples(
        metrics.compute_discrimination_metrics(scored_df), *metrics.RANKING_METRICS
    ) == [pytest.approx((0.75, 0.5, 0.5, 5 / 6))]
    assert collect_sorted_tuples(metrics.find_youden_threshold(scored_df)) == [
        (0.8, 0.5, 0.0, 0.5)
    ]
    assert collect_sorted_tuples(metrics.calibration_errors(scored_df)) == [
        pytest.approx((4, 0.158125, 0.3375))
    ]


def test_inverted_model_has_infinite_youden_threshold(spark):
    scored_df = create_local_df(spark, [(1, 0.1), (0, 0.9)], SCORED_SCHEMA)
    assert collect_sorted_tuples(
        metrics.compute_discrimination_metrics(scored_df), "roc_auc", "ks"
    ) == [(0.0, 0.0)]
    assert collect_sorted_tuples(metrics.find_youden_threshold(scored_df)) == [
        (math.inf, 0.0, 0.0, 0.0)
    ]


@pytest.mark.parametrize("rows", [[], [(0, 0.2), (0, 0.3)], [(1, 0.2), (1, 0.3)]])
def test_ranking_metrics_are_null_without_both_classes(spark, rows):
    scored_df = create_local_df(spark, rows, SCORED_SCHEMA)
    assert collect_sorted_tuples(
        metrics.compute_discrimination_metrics(scored_df), "n", *metrics.RANKING_METRICS
    ) == [(len(rows), None, None, None, None)]
    assert collect_sorted_tuples(
        metrics.approx_discrimination_metrics(scored_df), "n", "roc_auc", "ks"
    ) == [(len(rows), None, None)]


def test_roc_auc_matches_pairwise_definition_with_many_ties(spark, many_ranges):
    rng = np.random.default_rng(1)
    scores = np.where(rng.random(3_000) < 0.4, 0.25, rng.random(3_000).round(3))
    labels = (rng.random(3_000) < scores).astype(int)
    scored_df = create_local_df(spark, zip(labels, scores, strict=True), SCORED_SCHEMA)
    for df in (scored_df, scored_df.withColumn("pd", F.col("pd") ** 3)):
        assert metrics.compute_discrimination_metrics(
            df
        ).first().roc_auc == pytest.approx(pairwise_auc(labels, scores), abs=1e-14)


def test_approximate_metrics_are_within_error_tolerance(spark):
    random_draw = F.rand(1)
    signal = F.rand(2) + 0.4 * F.col("target")
    distributions = {
        "even": signal / 1.4,
        "crowded": (signal / 1.4) ** 40,
        "tied": F.when(random_draw < 0.5, 0.3).otherwise(F.round(signal / 1.4, 1)),
    }
    df = (
        spark.range(200_000)
        .withColumn("target", (F.col("id") % 97 == 0).cast("int"))
        .withColumns(distributions)
    )
    scored_df = df.unpivot("target", list(distributions), "shape", "pd")
    reports = [
        (
            metrics.compute_discrimination_metrics(scored_df, ["shape"]),
            metrics.approx_discrimination_metrics(scored_df, ["shape"]),
        ),
        (
            validation.discrimination_report(spark, data_dir("sf0.1")),
            validation.discrimination_approx(spark, data_dir("sf0.1")),
        ),
    ]
    for exact_df, approx_df in reports:
        columns = approx_df.drop("gini").columns
        assert collect_sorted_tuples(approx_df, *columns) == [
            pytest.approx(row, abs=0.005)
            for row in collect_sorted_tuples(exact_df, *columns)
        ]


def test_reliability_bins_include_their_upper_edge(spark):
    pds = [0.0, 0.1, 0.3, 0.5, 0.6, 0.7, 1.0]
    curve_df = metrics.compute_reliability_curve(
        create_local_df(spark, [(0, pd) for pd in pds], SCORED_SCHEMA)
    )
    assert collect_sorted_tuples(curve_df, "bin_no", "n") == [
        (0, 2),
        (2, 1),
        (4, 1),
        (5, 1),
        (6, 1),
        (9, 1),
    ]


@pytest.mark.parametrize(
    ("ginis", "winner"),
    [
        ({"scorecard": 0.5, "trees": 0.52}, "scorecard"),
        ({"scorecard": 0.0, "trees": 0.03}, "scorecard"),
        ({"scorecard": 0.5, "b": 0.54, "a": 0.54}, "a"),
        ({"b": 0.4, "a": 0.3}, "b"),
        ({"scorecard": None, "a": None}, "scorecard"),
    ],
)
def test_scorecard_stays_champion_unless_gini_gain_exceeds_margin(spark, ginis, winner):
    ranked_df = metrics.choose_champion(
        create_local_df(spark, ginis.items(), "model_name string, gini double")
    )
    assert collect_sorted_tuples(ranked_df.filter("is_champion"), "model_name") == [
        (winner,)
    ]


def make_applicants(spark, groups):
    """Build scored applicants from a mapping of group name to (approved good loans, rejected defaults) counts."""
    rows = [
        (name, label, 0.1 + 0.8 * label)
        for name, class_counts in groups.items()
        for label in (0, 1)
        for _ in range(class_counts[label])
    ]
    return create_local_df(spark, rows, f"team string, {SCORED_SCHEMA}")
