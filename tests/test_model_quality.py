"""Tests that the training queries produce models with good discrimination on 30,000 labelled applications."""

import pytest
from pyspark.sql import functions as F
from riskloom.plans import inputs, scorecards, training
from riskloom.sources.tables import read_table
from tests.support import data_dir, collect_sorted_tuples


def test_cross_validated_trees_exceed_auc_threshold(spark):
    mean_metrics = (
        training.boosted_trees_cv(spark, data_dir("sf0.1"))
        .filter("fold = 'mean'")
        .first()
    )
    assert mean_metrics.n == 24_000 and mean_metrics.roc_auc > 0.7


def test_retraining_exceeds_auc_threshold_and_scores_with_champion(spark, tmp_path):
    scores_df = training.retrain_and_rescore(spark, data_dir("sf0.1"), str(tmp_path))
    (comparison_path,) = tmp_path.rglob("model_comparison.parquet")
    comparison_df = read_table(spark, str(comparison_path.parent), "model_comparison")
    assert [
        auc > 0.7 for (auc,) in collect_sorted_tuples(comparison_df, "roc_auc")
    ] == [True] * 3
    assert collect_sorted_tuples(scores_df.groupBy("model_name").count()) == [
        (comparison_df.filter("is_champion").first().model_name, 5_000)
    ]


def test_training_and_evaluation_run_from_source_tables(spark):
    comparison_df = training.train_and_select_models(spark, data_dir("sf0.001"))
    assert collect_sorted_tuples(
        comparison_df, "is_champion", "n_train", "n_holdout"
    ) == [(False, 240, 60)] * 2 + [(True, 240, 60)]
    summary_df = training.evaluate_model(spark, data_dir("sf0.001"))
    assert summary_df.filter("section = 'importance' and value >= 0").count() == 120
    assert summary_df.filter("metric = 'chosen'").agg(F.sum("value")).first()[0] == 1


def test_numeric_bin_counts_sum_to_row_count(spark):
    totals_df = (
        scorecards.numeric_binning(spark, data_dir("sf0.001"))
        .groupBy("feature")
        .agg(F.sum("n"))
    )
    assert [row_count for _, row_count in collect_sorted_tuples(totals_df)] == [
        300
    ] * 110
