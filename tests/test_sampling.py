import json
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.operators.sampling import (
    allocate_proportionally,
    in_uniform_sample,
    with_folds,
    with_split,
)
from riskloom.plans import splits
from riskloom.sources.tables import read_table
from tests.support import data_dir, collect_sorted_tuples


def make_population(spark, n_rows, default_every=7):
    return spark.range(n_rows).select(
        F.col("id").alias("sk_id_curr"),
        (F.col("id") % default_every == 0).cast("int").alias("target"),
    )


def assert_proportional(sample: Counter, population: Counter, size: int):
    assert sample.total() == size
    assert all(
        abs(sample[label] - size * population[label] / population.total()) < 1
        for label in population
    )


def classes(df) -> Counter:
    return Counter(dict(collect_sorted_tuples(df.groupBy("target").count())))


@given(
    st.integers(0, 10**12),
    st.dictionaries(st.integers(0, 4), st.integers(1, 10**12), min_size=1),
)
def test_allocation_is_exact_and_proportional(total, sizes):
    quotas = allocate_proportionally(total, sizes)
    population = sum(sizes.values())
    assert sum(quotas.values()) == min(total, population)
    assert all(
        abs(quotas[label] * population - min(total, population) * size) < population
        for label, size in sizes.items()
    )


@pytest.mark.parametrize("rows", [0, 1, 2, 5, 15, 101, 50_001])
def test_holdout_is_a_stratified_20_percent_sample(spark, rows):
    split_df = with_split(make_population(spark, rows))
    assert_proportional(
        classes(split_df.filter("split = 'test'")),
        classes(split_df),
        math.ceil(rows / 5),
    )


def test_split_depends_on_seed_but_not_partitioning_or_unlabelled_rows(spark):
    df = make_population(spark, 5_000)
    unlabelled_df = spark.range(5_000, 5_100).selectExpr("id", "null")
    split_rows = collect_sorted_tuples(with_split(df))
    assert (
        collect_sorted_tuples(
            with_split(
                df.union(unlabelled_df)
                .repartition(13)
                .sortWithinPartitions(F.desc("sk_id_curr"))
            )
        )
        == split_rows
    )

    holdout_mask = np.array([split == "test" for _, _, split in split_rows])
    other_seed_mask = np.array(
        [
            split == "test"
            for _, _, split in collect_sorted_tuples(with_split(df, seed=1))
        ]
    )
    for uncorrelated in (other_seed_mask, np.arange(5_000), np.roll(holdout_mask, 1)):
        assert abs(np.corrcoef(holdout_mask, uncorrelated)[0, 1]) < 0.05


def test_stratified_split_writes_metadata(spark, tmp_path):
    split_df = splits.stratified_split(spark, data_dir("sf0.01"), str(tmp_path))
    assert json.loads((tmp_path / "split.json").read_text()) == {
        "seed": 42,
        "test_size": 0.2,
        "n_train": 2400,
        "n_test": 600,
    }
    assert collect_sorted_tuples(
        splits.modeling_dataset(spark, data_dir("sf0.01")), *split_df.columns
    ) == collect_sorted_tuples(split_df)


def test_nested_split_has_exact_sizes_and_preserves_holdout(spark):
    roles_df = splits.nested_split(spark, data_dir("sf0.01"))
    fit, early_stop, calib = (
        classes(roles_df.filter(F.col("split_role") == role))
        for role in ("fit", "early_stop", "calib")
    )
    assert_proportional(calib, fit + early_stop + calib, 480)
    assert_proportional(early_stop, fit + early_stop, 288)
    holdout_df = splits.stratified_split(spark, data_dir("sf0.01")).filter(
        "split = 'test'"
    )
    assert collect_sorted_tuples(
        roles_df.filter("split_role = 'test'"), "sk_id_curr"
    ) == collect_sorted_tuples(holdout_df, "sk_id_curr")


@pytest.mark.parametrize(("rows", "folds"), [(9, 5), (1_004, 5), (1_004, 3)])
def test_folds_are_balanced_and_exclude_holdout(spark, rows, folds):
    assignments = collect_sorted_tuples(
        with_folds(with_split(make_population(spark, rows)), folds),
        "split",
        "target",
        "fold",
    )
    assert all((fold is None) == (split == "test") for split, _, fold in assignments)
    for labels in ([0], [1], [0, 1]):
        sizes = [
            sum(label in labels and fold == i for _, label, fold in assignments)
            for i in range(folds)
        ]
        assert max(sizes) - min(sizes) <= 1


def test_5_fold_and_3_fold_assignments_are_independent(spark):
    pair_counts = Counter(
        collect_sorted_tuples(
            splits.stratified_folds(spark, data_dir("sf0.01")).dropna(),
            "fold_of_5",
            "fold_of_3",
        )
    )
    assert len(pair_counts) == 15
    assert min(pair_counts.values()) > 120


def test_subsamples_have_exact_sizes_and_are_written_with_features(spark, tmp_path):
    flagged_df = splits.stratified_subsample(spark, data_dir("sf0.01"), str(tmp_path))
    for split, size in (("train", 1_000), ("test", 500)):
        split_df = flagged_df.filter(F.col("split") == split)
        assert_proportional(
            classes(split_df.filter("sampled")), classes(split_df), size
        )
    written_df = read_table(spark, str(tmp_path), "subsample")
    assert "amt_credit" in written_df.columns
    assert collect_sorted_tuples(written_df, "sk_id_curr") == collect_sorted_tuples(
        flagged_df.filter("sampled"), "sk_id_curr"
    )


def test_sampling_keeps_all_rows_of_small_tables(spark):
    for query in (splits.stratified_subsample, splits.baseline_sample):
        assert set(
            collect_sorted_tuples(query(spark, data_dir("sf0.001")), "sampled")
        ) == {(True,)}


def test_uniform_sample_is_independent_of_label(spark):
    dfs = [make_population(spark, 20_000, default_every) for default_every in (2, 9)]
    first, second = (
        collect_sorted_tuples(df.filter(in_uniform_sample(df, 777)), "sk_id_curr")
        for df in dfs
    )
    assert len(first) == 777
    assert first == second
