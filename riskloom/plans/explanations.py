"""Explainability queries for the production tree model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import IS_TRAIN, KEY, PD
from riskloom.operators import explain
from riskloom.operators.applications import filter_labelled
from riskloom.operators.long_form import FEATURE_NO
from riskloom.operators.requests import REQUEST_ID
from riskloom.operators.scoring import CALIBRATED_POLICY, score_rows
from riskloom.plans import inputs


def tree_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each application's log-odds into a base value and an exact Shapley value per feature."""
    model = inputs.load_champion(spark, data_dir)
    contributions_df = explain.explode_contributions(
        inputs.mart(spark, data_dir), model, [KEY, IS_TRAIN]
    )
    return contributions_df.drop(FEATURE_NO).withColumn(
        "base_value", F.lit(model.base_value)
    )


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model's features by mean absolute contribution over all applications."""
    return explain.rank_features(
        inputs.mart(spark, data_dir), inputs.load_champion(spark, data_dir)
    )


def reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three favourable and three adverse human-readable reasons for each valid request."""
    explained_df = explain.with_reasons(
        inputs.load_accepted_requests(spark, data_dir),
        inputs.load_champion(spark, data_dir),
    )
    return explain.explode_reasons(explained_df, [REQUEST_ID])


def extreme_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled applications with the highest and lowest calibrated PD, and their top reasons."""
    model = inputs.load_champion(spark, data_dir)
    scored_df = score_rows(
        filter_labelled(inputs.mart(spark, data_dir)), model, CALIBRATED_POLICY
    )
    return explain.explain_extremes(scored_df, model, PD).select(
        "case_name",
        "reason_no",
        KEY,
        F.col(PD).alias("calibrated_pd"),
        "feature",
        "contribution",
        "direction",
    )


def adverse_reason_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each feature appears as an adverse reason, per risk segment."""
    return explain.count_adverse_reasons(
        score_rows(inputs.mart(spark, data_dir), inputs.load_champion(spark, data_dir))
    )
