import math
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskloom.operators.binning import (
    FineBins,
    bin_categorical_features,
    bin_numeric_features,
    rank_by_information_value,
)
from riskloom.plans import inputs, scorecards
from riskloom.sources.small_tables import create_local_df
from tests.support import data_dir, collect_sorted_tuples


def information_value(row_counts, bad_counts, total_goods, total_bads) -> float:
    iv = 0.0
    for n, n_bad in zip(row_counts, bad_counts, strict=True):
        smoothing = 0.5 if n_bad in (0, n) else 0.0
        good_share = (n - n_bad + smoothing) / total_goods
        bad_share = (n_bad + smoothing) / total_bads
        iv += (good_share - bad_share) * math.log(good_share / bad_share)
    return iv


def test_numeric_bins_have_correct_counts_min_size_monotonic_rates_and_retain_iv(spark):
    labelled_df = inputs.load_labelled_mart(spark, data_dir("sf0.1"))
    mart = labelled_df.toArrow().to_pandas()
    bins = bin_numeric_features(labelled_df).toArrow().to_pandas().sort_values("bin_no")
    fine_iv = dict(
        collect_sorted_tuples(
            rank_by_information_value(
                FineBins.learn(labelled_df).evidence, labelled_df
            ),
            "feature",
            "iv",
        )
    )
    assert bins.feature.nunique() == 110
    for feature, feature_bins in bins.groupby("feature"):
        values = mart[feature]
        intervals = feature_bins[feature_bins.bin_no > 0]
        assert list(intervals.bin_no) == list(range(1, len(intervals) + 1))
        assert np.isnan([intervals.low.iloc[0], intervals.high.iloc[-1]]).all()
        assert list(intervals.low[1:]) == list(intervals.high[:-1])

        assigned_bins = np.where(
            values.isna(), 0, np.searchsorted(intervals.low[1:], values, "right") + 1
        )
        expected_counts = (
            mart.target.astype(int).groupby(assigned_bins).agg(["size", "sum"])
        )
        assert (
            expected_counts.to_numpy().tolist()
            == feature_bins[["n", "bads"]].to_numpy().tolist()
        )

        rate_diffs = np.diff(intervals.bads / intervals.n)
        assert all(rate_diffs > 0) or all(rate_diffs < 0)
        assert intervals.n.min() * 20 >= values.count()
        if feature.startswith("ext_source"):
            coarse_iv = information_value(
                feature_bins.n,
                feature_bins.bads,
                feature_bins.n.sum() - feature_bins.bads.sum(),
                feature_bins.bads.sum(),
            )
            assert coarse_iv >= 0.95 * fine_iv[feature]


def test_degenerate_features_get_single_bin_and_zero_iv(spark):
    rows = [(i % 2, None, 7.0, 0.3 if i % 2 else 0.1 + 0.2) for i in range(100)]
    df = create_local_df(
        spark, rows, "target int, empty double, flat double, noisy double"
    )
    assert collect_sorted_tuples(bin_numeric_features(df)) == [
        ("empty", 0, None, None, 100, 50),
        ("flat", 1, None, None, 100, 50),
        ("noisy", 1, None, None, 100, 50),
    ]
    ranking_df = rank_by_information_value(FineBins.learn(df).evidence, df)
    assert collect_sorted_tuples(ranking_df, "iv_rank", "feature", "iv") == [
        (1, "empty", 0.0),
        (2, "flat", 0.0),
        (3, "noisy", 0.0),
    ]


def test_woe_and_iv_are_null_for_single_class(spark):
    df = create_local_df(
        spark, [(0, 1.0, "a"), (0, 2.0, None)], "target int, x double, kind string"
    )
    assert set(collect_sorted_tuples(FineBins.learn(df).evidence, "woe", "iv")) == {
        (None, None)
    }
    assert set(
        collect_sorted_tuples(
            rank_by_information_value(FineBins.learn(df).evidence, df), "iv", "selected"
        )
    ) == {(None, False)}


def assert_valid_category_bins(bins_df):
    for _, feature_bins in bins_df.toArrow().to_pandas().groupby("feature"):
        assert ((feature_bins.category == "__NA__") == (feature_bins.bin_no == 0)).all()
        non_null = (
            feature_bins[feature_bins.bin_no > 0]
            .assign(rate=lambda t: t.bads / t.n)
            .sort_values(["rate", "category"])
        )
        assert all(
            current - previous in (0, 1)
            for previous, current in pairwise([0, *non_null.bin_no])
        )
        for _, categories in non_null.groupby("bin_no"):
            left_sizes = categories.n.cumsum()
            bin_size = categories.n.sum()
            assert bin_size * 20 >= non_null.n.sum()
            assert (
                np.minimum(left_sizes, bin_size - left_sizes) * 20 < non_null.n.sum()
            ).all()


def test_application_category_bins_are_valid(spark):
    bins_df = scorecards.categorical_binning(spark, data_dir("sf0.1"))
    assert [
        n for _, n in collect_sorted_tuples(bins_df.groupBy("feature").sum("n"))
    ] == [30_000] * 10
    assert_valid_category_bins(bins_df)


@pytest.mark.parametrize("rows", [3, 41, 20_011])
def test_category_bins_handle_skew_and_high_cardinality(spark, many_ranges, rows):
    distributions = {
        f"skew_{power}": F.floor(F.rand(power) ** power * 7**power)
        for power in range(1, 7)
    }
    distributions |= {
        "unique": F.col("id"),
        "hot": F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0),
        "empty": F.lit(None),
    }
    columns = [expr.cast("string").alias(name) for name, expr in distributions.items()]
    assert_valid_category_bins(
        bin_categorical_features(
            spark.range(rows).select(
                (F.rand(0) < 0.2).cast("int").alias("target"), *columns
            )
        )
    )
