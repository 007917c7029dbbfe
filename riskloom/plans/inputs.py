"""Load the shared inputs of the built-in queries from a directory of source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import KEY, LABEL
from riskloom.models import Model
from riskloom.operators.applications import filter_labelled, prepare_applications
from riskloom.operators.mart import assemble_mart
from riskloom.operators.metrics import with_outcomes
from riskloom.operators.requests import (
    REQUEST_ID,
    build_accepted_features,
    deduplicate_requests,
)
from riskloom.operators.sampling import with_split
from riskloom.sources.registry import CHALLENGER, CHAMPION, ModelRegistry
from riskloom.sources.scratch import eager_shuffle_cleanup, materialize_to_parquet
from riskloom.sources.tables import read_raw_tables, read_table

PER_MODEL = ("model_name",)
PER_MODEL_AND_COHORT = ("model_name", "cohort")


def load_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the form features of all applications, labelled and unlabelled."""
    return prepare_applications(
        *(
            read_table(spark, data_dir, f"application_{suffix}")
            for suffix in ("train", "test")
        )
    )


def load_labelled_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the form features of the labelled applications."""
    return prepare_applications(read_table(spark, data_dir, "application_train"))


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the key and label of the labelled applications."""
    return read_table(spark, data_dir, "application_train").select(
        KEY, F.col(LABEL).cast("tinyint")
    )


def mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart as a lazy plan for single-pass queries. Only the features they use are computed."""
    return assemble_mart(read_raw_tables(spark, data_dir))


def load_labelled_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart's labelled rows, materialized once for multi-pass queries."""
    with eager_shuffle_cleanup(spark):
        return materialize_to_parquet(filter_labelled(mart(spark, data_dir)))


def load_split_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart's labelled rows, materialized once for multi-pass training, with their ``split``."""
    return with_split(load_labelled_mart(spark, data_dir))


def load_outcomes(
    spark: SparkSession,
    data_dir: str,
    cohort: str | None = None,
    also: Sequence[str] = (),
) -> DataFrame:
    """Load the candidate models' logged scores for labelled applications, optionally filtered to one cohort."""
    scores_df = read_table(spark, data_dir, "candidate_scores")
    if cohort:
        scores_df = scores_df.filter(F.col("cohort") == cohort)
    return with_outcomes(
        scores_df, read_table(spark, data_dir, "application_train"), also
    )


def load_accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ID and model inputs of each valid request, deduplicated."""
    requests_df = read_table(spark, data_dir, "score_requests").select(
        REQUEST_ID, "body"
    )
    return build_accepted_features(deduplicate_requests(requests_df)).drop("body")


def load_champion(spark: SparkSession, data_dir: str) -> Model:
    """Load the champion (production) model from the registry."""
    return ModelRegistry(spark, data_dir).load(CHAMPION)


def load_challenger(spark: SparkSession, data_dir: str) -> Model:
    """Load the challenger scorecard from the registry."""
    return ModelRegistry(spark, data_dir).load(CHALLENGER)
