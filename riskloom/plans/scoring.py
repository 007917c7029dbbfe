"""Queries that apply the stored models to requests and to the portfolio."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import KEY, LABEL, PD
from riskloom.jobs.mart import store_mart
from riskloom.jobs.scoring import answer_requests, score_applications, screen_requests
from riskloom.operators.applications import filter_labelled
from riskloom.operators.metrics import (
    calibration_errors,
    compute_discrimination_metrics,
)
from riskloom.operators.requests import REQUEST_FEATURES, REQUEST_ID
from riskloom.operators.scoring import (
    CALIBRATED_POLICY,
    predict_with_models,
    score_rows,
    segment_matrix,
    with_score_and_segment,
)
from riskloom.plans import inputs
from riskloom.sources.registry import CHALLENGER, CHAMPION, ModelRegistry
from riskloom.sources.scratch import materialize, resolve_output_folder
from riskloom.sources.small_tables import create_local_df
from riskloom.sources.tables import read_table


def validate_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each request against the request schema and report the invalid fields."""
    return screen_requests(
        read_table(spark, data_dir, "score_requests"),
        resolve_output_folder(spark, out_dir),
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 29 model features of each valid request."""
    return inputs.load_accepted_requests(spark, data_dir)


def score_request_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return PD, score, segment and reason codes for each valid request, and quarantine the invalid ones."""
    requests = read_table(spark, data_dir, "score_requests")
    model = inputs.load_champion(spark, data_dir)
    return answer_requests(requests, model, resolve_output_folder(spark, out_dir)).drop(
        "reasons"
    )


def calibrated_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and calibrated PD of each valid request, with score and segment based on the calibrated PD."""
    scored_df = score_rows(
        inputs.load_accepted_requests(spark, data_dir),
        inputs.load_champion(spark, data_dir),
        CALIBRATED_POLICY,
    )
    return scored_df.select(REQUEST_ID, "raw_pd", PD, "score", "segment")


def score_portfolio(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return PD, score, segment and reason codes for every application, using its full credit history."""
    out_dir = resolve_output_folder(spark, out_dir)
    model = inputs.load_champion(spark, data_dir)
    return score_applications(
        store_mart(spark, data_dir, out_dir), model, out_dir
    ).drop("reasons")


def score_and_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every logged PD to a score and risk segment."""
    return with_score_and_segment(
        read_table(spark, data_dir, "candidate_scores").select(KEY, "model_name", PD)
    )


def registry_revalidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the discrimination and calibration of every stored model on the current labelled applications."""
    labelled_df, prediction_dfs, model_rows = (
        filter_labelled(inputs.mart(spark, data_dir)),
        [],
        [],
    )
    for models in ModelRegistry(spark, data_dir).load_in_groups():
        prediction_dfs.append(
            materialize(
                predict_with_models(labelled_df, models).withColumn(
                    "model_no", F.col("model_no") + len(model_rows)
                )
            )
        )
        model_rows += [
            (model_no, model.version, model.alias)
            for model_no, model in enumerate(models, start=len(model_rows))
        ]
    scored_df = reduce(
        DataFrame.union,
        prediction_dfs,
        create_local_df(spark, [], f"{LABEL} tinyint, model_no int, {PD} double"),
    )
    return (
        create_local_df(
            spark, model_rows, "model_no int, model_version string, model_alias string"
        )
        .join(
            compute_discrimination_metrics(scored_df, ["model_no"]), "model_no", "left"
        )
        .join(calibration_errors(scored_df, ["model_no"]).drop("n"), "model_no", "left")
        .fillna(0, ["n", "defaults"])
        .drop("model_no")
    )


def champion_challenger_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return application count, exposure and default rate for each pair of champion and challenger risk segments."""
    mart = inputs.mart(spark, data_dir)
    registry = ModelRegistry(spark, data_dir)
    for alias in (CHAMPION, CHALLENGER):
        model = registry.load(alias)
        mart = model.apply(mart, **{f"{alias}_pd": model.pd})
    agg_exprs = [
        F.coalesce(F.sum("amt_credit"), F.lit(0.0)).alias("amt_credit_sum"),
        F.count(LABEL).alias("n_labelled"),
        F.avg(LABEL).alias("default_rate"),
    ]
    return segment_matrix(mart, (CHAMPION, CHALLENGER), agg_exprs)


def history_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the PD from request features alone with the PD from the full credit history."""
    mart = inputs.mart(spark, data_dir)
    model = inputs.load_champion(spark, data_dir)
    request_features_df = model.apply(mart, full_pd=model.pd).select(
        *REQUEST_FEATURES, "full_pd"
    )
    agg_exprs = [
        F.avg("form_pd").alias("mean_form_pd"),
        F.avg("full_pd").alias("mean_full_pd"),
        F.avg(F.abs(F.col("form_pd") - F.col("full_pd"))).alias("mean_abs_gap"),
    ]
    return segment_matrix(
        model.apply(request_features_df, form_pd=model.pd), ("form", "full"), agg_exprs
    )
