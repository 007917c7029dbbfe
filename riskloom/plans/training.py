"""Queries that fit, tune, select and validate models."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import IS_TRAIN, KEY, LABEL, PD, SPLIT, text_features
from riskloom.jobs import pipelines
from riskloom.jobs.evaluation import validate_trees
from riskloom.jobs.mart import publish_mart
from riskloom.jobs.retraining import retrain
from riskloom.jobs.search import GUIDED_WAVES, search_adaptively
from riskloom.jobs.training import store_search, train_models, with_holdout_metrics
from riskloom.ml.calibration import RAW_PD, fit_calibrated
from riskloom.operators.boosting import (
    BOOSTED_TREES,
    CATEGORICAL_TREES,
    TreeParams,
    fit_trees,
)
from riskloom.operators.encoding import CategoryStatistics
from riskloom.operators.ordered_statistics import with_ordered_rates
from riskloom.operators.sampling import in_train, with_split
from riskloom.operators.tuning import (
    PATIENCE,
    TRIALS,
    cross_validate_trees,
    learning_curves,
    tune_trees,
)
from riskloom.plans import inputs
from riskloom.session import limit_codegen_method_size
from riskloom.sources.registry import ModelRegistry
from riskloom.sources.scratch import resolve_output_folder, materialize_to_parquet
from riskloom.sources.storage import join_path

_BOOSTING_PARAM_NAMES = (
    "learning_rate",
    "leaves",
    "min_leaf_rows",
    "row_share",
    "feature_share",
    "l2",
)


def _fit_and_predict(
    spark: SparkSession, data_dir: str, out_dir: str | None, params: TreeParams
) -> DataFrame:
    split_df = inputs.load_split_mart(spark, data_dir)
    model = fit_trees(split_df.filter(in_train()), params)
    ModelRegistry(spark, resolve_output_folder(spark, out_dir)).store(
        with_holdout_metrics(split_df, [model])
    )
    return model.apply(split_df, pd=model.pd).select(
        KEY, LABEL, SPLIT, PD, F.lit(len(model.trees)).alias("n_trees")
    )


def boosted_trees_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and store boosted trees with early stopping, and predict PDs for the training and holdout sets."""
    return _fit_and_predict(spark, data_dir, out_dir, BOOSTED_TREES)


def categorical_trees_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and store boosted trees with leakage-free target encoding of the categorical features."""
    return _fit_and_predict(spark, data_dir, out_dir, CATEGORICAL_TREES)


def category_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode categorical features as smoothed default rates, out of fold so that no row uses its own label."""
    applications = inputs.load_applications(spark, data_dir)
    features = text_features(applications)
    statistics = CategoryStatistics.learn(applications.filter(IS_TRAIN), features)
    return statistics.encode(
        applications.select(KEY, IS_TRAIN, *features), out_of_fold=F.col(IS_TRAIN)
    )


def ordered_category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode categorical features using only the preceding labelled rows in a seeded permutation."""
    applications = inputs.load_applications(spark, data_dir)
    features = text_features(applications)
    return with_ordered_rates(applications, features, F.col(IS_TRAIN)).select(
        KEY, IS_TRAIN, *features
    )


def boosted_trees_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 3-fold cross-validated ROC AUC of boosted trees with default parameters on the training set."""
    return cross_validate_trees(inputs.load_split_mart(spark, data_dir), BOOSTED_TREES)


def boosted_trees_learning_curve(
    spark: SparkSession, data_dir: str, patience: int = PATIENCE
) -> DataFrame:
    """Return the learning curve by boosting iteration and the early-stopping point for each of three folds."""
    return learning_curves(
        inputs.load_split_mart(spark, data_dir),
        replace(BOOSTED_TREES, patience=patience),
    )


def _with_equivalent_params(trials: DataFrame) -> DataFrame:
    """Add other tree libraries' hyperparameters. MLlib has no L2 leaf penalty or split noise, so those are null."""
    null_double = F.lit(None).cast("double")
    return trials.withColumns(
        {
            "leaves": F.pow(2, "depth").cast("int"),
            "l2": null_double,
            "split_noise": null_double,
        }
    )


def _run_tuning_trials(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    base: TreeParams,
    trials: int,
) -> DataFrame:
    search_result = tune_trees(
        inputs.load_split_mart(spark, data_dir), base, trials=trials
    )
    return _with_equivalent_params(
        store_search(spark, search_result, resolve_output_folder(spark, out_dir))
    )


def boosted_trees_tuning(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, trials: int = TRIALS
) -> DataFrame:
    """Tune tree hyperparameters for cross-validated AUC, and write the best configuration as JSON."""
    trials_df = _run_tuning_trials(spark, data_dir, out_dir, BOOSTED_TREES, trials)
    return trials_df.select("trial", *_BOOSTING_PARAM_NAMES, "cv_auc", "is_best")


def categorical_trees_tuning(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, trials: int = TRIALS
) -> DataFrame:
    """Tune the hyperparameters of trees on target-encoded features, refitting the encoding in every fold."""
    param_names = ["learning_rate", "depth", "l2", "split_noise"]
    return _run_tuning_trials(
        spark, data_dir, out_dir, CATEGORICAL_TREES, trials
    ).select("trial", *param_names, "cv_auc", "is_best")


def _rounds(
    spark: SparkSession, data_dir: str, out_dir: str | None, waves: Sequence[int]
) -> DataFrame:
    out_dir = resolve_output_folder(spark, out_dir)
    rounds_df = search_adaptively(
        inputs.load_split_mart(spark, data_dir), out_dir, waves=waves
    ).store(spark, out_dir)
    return _with_equivalent_params(rounds_df).select(
        "round_no", "trial", "tree_budget", *_BOOSTING_PARAM_NAMES, "cv_auc", "is_best"
    )


def adaptive_trees_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune tree hyperparameters in resumable rounds, raising the tree budget only for promising configurations."""
    return _rounds(spark, data_dir, out_dir, ())


def guided_trees_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the adaptive search, proposing the last 20 of the 30 configurations from earlier trial results."""
    return _rounds(spark, data_dir, out_dir, GUIDED_WAVES)


def pipeline_model_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a Spark ML pipeline of binning and sparse regression, then reload it and score the mart."""
    model_path = join_path(resolve_output_folder(spark, out_dir), "pipeline")
    mart = materialize_to_parquet(inputs.mart(spark, data_dir))
    split_df = with_split(mart)
    with limit_codegen_method_size(spark):
        pipelines.publish_pipeline(
            spark,
            pipelines.build_sparse_scorecard().fit(split_df.filter(in_train())),
            model_path,
        )
    return pipelines.score_populations(
        pipelines.load_pipeline(spark, model_path), mart, split_df
    )


def pipeline_model_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the scorecard pipeline and report discrimination and PD drift on training, holdout and unlabelled data."""
    with limit_codegen_method_size(spark):
        return pipelines.validate_populations(
            materialize_to_parquet(pipeline_model_scoring(spark, data_dir, out_dir))
        )


def pipeline_model_calibration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit, calibrate and save a random forest, then reload it and compare raw and calibrated PD on the holdout."""
    model_path = join_path(resolve_output_folder(spark, out_dir), "forest")
    split_df = inputs.load_split_mart(spark, data_dir)
    with limit_codegen_method_size(spark):
        pipelines.publish_pipeline(
            spark,
            fit_calibrated(
                pipelines.build_binned_forest(), split_df.filter(in_train())
            ),
            model_path,
        )
        scored_df = pipelines.load_pipeline(spark, model_path).transform(
            split_df.filter(~in_train())
        )
        return pipelines.compare_calibration_metrics(
            materialize_to_parquet(scored_df.select(LABEL, RAW_PD, PD))
        )


def train_and_select_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and store a scorecard and two tree models, compare them on the holdout and select the champion."""
    out_dir = resolve_output_folder(spark, out_dir)
    publish_mart(spark, data_dir, out_dir)
    return train_models(spark, out_dir, out_dir).drop("model_version", "gini_gap")


def evaluate_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit, calibrate, explain and audit a tree model, and summarise the results on the holdout."""
    out_dir = resolve_output_folder(spark, out_dir)
    publish_mart(spark, data_dir, out_dir)
    return validate_trees(spark, out_dir, out_dir)


def retrain_and_rescore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain from the source tables and score the unlabelled applications with the selected model."""
    return retrain(spark, data_dir, resolve_output_folder(spark, out_dir)).select(
        KEY, PD, "score", "segment", "model_name"
    )
