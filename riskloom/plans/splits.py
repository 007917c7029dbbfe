"""Queries that split and sample the labelled applications."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import KEY, LABEL, SPLIT
from riskloom.jobs.mart import store_split
from riskloom.operators.sampling import (
    SEED,
    attach_split,
    in_subsample,
    in_uniform_sample,
    with_folds,
    with_roles,
    with_split,
)
from riskloom.plans import inputs
from riskloom.sources.scratch import resolve_output_folder
from riskloom.sources.tables import read_table, write_table


def stratified_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Create a label-stratified split with an exact 20% holdout, and store it with its seed and sizes."""
    return store_split(
        inputs.load_labels(spark, data_dir),
        resolve_output_folder(spark, out_dir),
        seed=seed,
    )


def modeling_dataset(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return the labelled mart rows with their split assignment, used to train and evaluate every model."""
    return attach_split(
        inputs.mart(spark, data_dir),
        with_split(inputs.load_labels(spark, data_dir), seed=seed),
    )


def nested_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return the split with the training set subdivided into fitting, early-stopping and calibration sets."""
    return with_roles(
        with_split(inputs.load_labels(spark, data_dir), seed=seed), seed=seed
    ).drop(SPLIT)


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return the split with stratified 5-fold and 3-fold cross-validation assignments for the training rows."""
    split_df = with_split(inputs.load_labels(spark, data_dir), seed=seed)
    return with_folds(with_folds(split_df, 5, "fold_of_5", seed), 3, "fold_of_3", seed)


def _write_sample(
    rows: DataFrame, is_sampled: Column, out_dir: str, name: str, *also: str
) -> DataFrame:
    """Write the sampled rows with all their columns, and return a ``sampled`` flag for every input row."""
    write_table(rows.filter(is_sampled), out_dir, name)
    return rows.select(
        KEY, F.col(LABEL).cast("tinyint"), *also, is_sampled.alias("sampled")
    )


def stratified_subsample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = 1_000,
    seed: int = SEED,
) -> DataFrame:
    """Draw exact-size, label-stratified samples from the training and holdout sets, for trial runs."""
    split_df = with_split(read_table(spark, data_dir, "application_train"), seed=seed)
    return _write_sample(
        split_df,
        in_subsample(split_df, size, seed),
        resolve_output_folder(spark, out_dir),
        "subsample",
        SPLIT,
    )


def baseline_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = 10_000,
    seed: int = SEED,
) -> DataFrame:
    """Draw an exact-size uniform sample of the labelled applications as a compact drift baseline."""
    rows = read_table(spark, data_dir, "application_train")
    return _write_sample(
        rows,
        in_uniform_sample(rows, size, seed),
        resolve_output_folder(spark, out_dir),
        "baseline_sample",
    )
