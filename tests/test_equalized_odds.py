"""Tests for equalized odds rules and the paired Gini significance test. Rows built here are synthetic."""

import math
import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from riskloom.operators.equalized_odds import equalized_odds_rules, with_rejections
from riskloom.operators.significance import compare_model_ginis, get_latest_scores
from riskloom.plans import inputs
from riskloom.sources.small_tables import create_local_df
from tests.support import collect_sorted_tuples


def assert_rule_rates_match(rule, rows: list[tuple]) -> None:
    mixture = [(rule[f"threshold_{i}"], rule[f"weight_{i}"]) for i in (1, 2, 3)]
    assert {threshold for threshold, _ in mixture} <= {
        math.inf,
        *(pd for pd, _ in rows),
    }
    assert min(weight for _, weight in mixture) >= 0 and sum(
        weight for _, weight in mixture
    ) == pytest.approx(1)

    def rejection_rate(*labels: int) -> float:
        pds = [pd for pd, label in rows if label in labels]
        return sum(
            weight for threshold, weight in mixture for pd in pds if pd >= threshold
        ) / len(pds)

    expected = len(rows), rejection_rate(1), rejection_rate(0), 1 - rejection_rate(0, 1)
    assert (rule.n, rule.tpr, rule.fpr, rule.approval_rate) == pytest.approx(expected)


def find_optimum_by_brute_force(groups: list[list[tuple]]) -> tuple[Fraction, Fraction]:
    """Return the (FPR, TPR) achievable by all groups that maximises TPR - FPR.

    Checks every endpoint and intersection of the segments joining two ROC points of a group.
    """

    def build_roc_segments(rows: list[tuple]) -> list[tuple]:
        pds_by_class = [
            [pd for pd, target in rows if target == label] for label in (0, 1)
        ]
        thresholds = {math.inf, *(pd for pd, _ in rows)}
        points = sorted(
            tuple(
                Fraction(sum(pd >= threshold for pd in pds), len(pds))
                for pds in pds_by_class
            )
            for threshold in thresholds
        )
        slopes = [
            (a, b, (b[1] - a[1]) / (b[0] - a[0]))
            for a, b in combinations(points, 2)
            if a[0] < b[0]
        ]
        return [(a[0], b[0], slope, a[1] - slope * a[0]) for a, b, slope in slopes]

    segments_by_group = list(map(build_roc_segments, groups))
    all_segments = [segment for segments in segments_by_group for segment in segments]
    candidate_fprs = {
        (b[3] - a[3]) / (a[2] - b[2])
        for a, b in combinations(all_segments, 2)
        if a[2] != b[2]
    }
    candidate_fprs = sorted(
        x
        for x in candidate_fprs
        | {end for segment in all_segments for end in segment[:2]}
        if 0 <= x <= 1
    )
    frontier = [
        (
            x,
            min(
                max(m * x + c for low, high, m, c in segments if low <= x <= high)
                for segments in segments_by_group
            ),
        )
        for x in candidate_fprs
    ]
    return max(frontier, key=lambda point: point[1] - point[0])


def test_rules_match_brute_force_optimum(spark, many_ranges):
    rng, cases = random.Random(1), {}
    for model in range(60):
        for group in "abc"[: 1 + model % 3]:
            labels = [0, 1, *rng.choices([0, 1], k=rng.randint(1, 12))]
            cases[model, group] = [
                ((rng.randint(1, 4) + label * (model % 5 - 1)) / 8, label)
                for label in labels
            ]
    excluded_cases = {
        (0, "XNA"): [(0.5, 0), (0.5, 1)] * 3,
        (1, "no defaults"): [(0.5, 0)] * 5,
    }
    excluded_cases[2, "few"] = [(1.0, 0), (0.0, 1)]
    rows = [
        (*key, *row)
        for key, group_rows in (cases | excluded_cases).items()
        for row in group_rows
    ]
    scored_df = create_local_df(
        spark, rows, "model int, kind string, pd double, target int"
    )
    rules = equalized_odds_rules(
        scored_df, ["model"], {"kind": F.col("kind")}, min_rows=3
    ).collect()
    assert sorted((rule.model, rule.group_name) for rule in rules) == sorted(cases)
    for rule in rules:
        assert_rule_rates_match(rule, cases[rule.model, rule.group_name])
        optimum = find_optimum_by_brute_force(
            [
                group_rows
                for (model, _), group_rows in cases.items()
                if model == rule.model
            ]
        )
        assert (rule.fpr, rule.tpr) == tuple(map(float, optimum))


def test_randomised_decisions_approximate_expected_rates(spark):
    pd_expr = "(pmod(hash(id), 4) + id % 2 * if(id < 30000, 1, 3)) / 10 as pd"
    kind_expr = "case when id < 30000 then 'a' when id < 60000 then 'b' end as kind"
    scored_df = spark.range(60_010).selectExpr(
        "id as sk_id_curr", "id % 2 as target", kind_expr, pd_expr
    )
    rules_df = equalized_odds_rules(scored_df, attributes={"kind": F.col("kind")})
    decisions_df = with_rejections(scored_df, rules_df, F.col("kind"))
    rule = rules_df.first()
    rejection_rates = [
        row[2]
        for row in collect_sorted_tuples(
            decisions_df.groupBy("kind", "target").agg(
                F.avg(F.col("rejected").cast("int"))
            )
        )
    ]
    assert rejection_rates == pytest.approx(
        [rule.fpr, rule.tpr] * 2 + [None] * 2, abs=0.02
    )


def test_gini_differences_match_hand_computed_values(spark):
    labels = [1, 1, 0, 0]
    strong_pds = [0.9, 0.8, 0.2, 0.1]
    weak_pds = [0.9, 0.2, 0.2, 0.3]
    pds_by_model = {
        "B": strong_pds,
        "a": weak_pds,
        "same": strong_pds,
        "one default": [0.5, None, 0.5, 0.5],
    }
    rows = [
        (name, i, labels[i], 1, pd)
        for name, pds in pds_by_model.items()
        for i, pd in enumerate(pds)
        if pd
    ]
    rows += [("B", 2, 0, 0, 1.0), ("B", 0, 1, 1, 0.0), ("elsewhere", 9, 0, 1, 0.5)]
    scores_df = create_local_df(
        spark,
        rows,
        "model_name string, sk_id_curr int, target int, scored_at int, pd double",
    )
    comparisons = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            compare_model_ginis(get_latest_scores(scores_df))
        )
    }
    std_error = 2 * math.sqrt(0.75**2 / 2 / 2 + 0.25**2 / 2 / 2)
    confidence_interval = 0.75 - 1.96 * std_error, 0.75 + 1.96 * std_error
    assert comparisons["B", "a"] == pytest.approx(
        (4, 2, 1, 0.25, 0.75, std_error, *confidence_interval, False)
    )
    assert comparisons["B", "same"] == (4, 2, 1, 1, 0, 0, 0, 0, False)
    assert (
        comparisons["a", "one default"] == (3, 1, *[None] * 6, False)
        and len(comparisons) == 6
    )
