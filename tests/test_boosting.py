import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskloom.operators.explain import rank_features
from riskloom.plans import inputs, splits, training
from riskloom.sources.registry import ModelRegistry
from tests.support import data_dir, pairwise_auc, collect_sorted_tuples


@pytest.mark.parametrize(
    "query", [training.boosted_trees_fit, training.categorical_trees_fit]
)
def test_tree_models_meet_auc_match_default_rate_and_reload(spark, tmp_path, query):
    predictions_df = query(spark, data_dir("sf0.1"), str(tmp_path))
    predictions = predictions_df.toArrow().to_pandas()
    holdout = predictions[predictions.split == "test"]
    assert pairwise_auc(holdout.target, holdout.pd) > 0.7
    assert holdout.pd.mean() == pytest.approx(holdout.target.mean(), abs=0.005)

    model = ModelRegistry(spark, str(tmp_path)).load(version="1")
    mart_df = inputs.load_labelled_mart(spark, data_dir("sf0.1"))
    assert collect_sorted_tuples(
        mart_df.select("sk_id_curr", model.pd(mart_df))
    ) == collect_sorted_tuples(predictions_df, "sk_id_curr", "pd")
    assert model.metrics["holdout_roc_auc"] == pytest.approx(
        pairwise_auc(holdout.target, holdout.pd)
    )
    assert set(predictions.n_trees) == {model.params["n_trees"]}
    assert len(model.features) == 120


def test_cross_validation_uses_stratified_folds(spark):
    report_df = training.boosted_trees_cv(spark, data_dir("sf0.001"))
    folds_df = splits.stratified_folds(spark, data_dir("sf0.001")).dropna()
    fold_sizes_df = folds_df.groupBy(F.col("fold_of_3").cast("string")).agg(
        F.count("*"), F.sum("target")
    )
    assert collect_sorted_tuples(report_df, "fold", "n", "defaults")[
        :3
    ] == collect_sorted_tuples(fold_sizes_df)
