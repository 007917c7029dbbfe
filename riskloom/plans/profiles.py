"""Data profiling queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import LABEL, numeric_features
from riskloom.functions.risk import age_band
from riskloom.jobs.exploration import explore_mart, build_key_histograms
from riskloom.jobs.mart import store_mart
from riskloom.operators.profiling import (
    class_balance,
    describe,
    label_correlations,
    profile_missing_values,
    compute_sentinel_rate,
)
from riskloom.operators.quantiles import RANK_ERROR
from riskloom.plans import inputs
from riskloom.sources.scratch import materialize, resolve_output_folder
from riskloom.sources.tables import read_table

PAYMENT_COLUMNS = (
    "days_instalment",
    "days_entry_payment",
    "amt_instalment",
    "amt_payment",
)


def explore_feature_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarise the mart's size, class balance, sentinel rate, highest null rates and strongest correlations."""
    out_dir = resolve_output_folder(spark, out_dir)
    store_mart(spark, data_dir, out_dir)
    return explore_mart(spark, out_dir, data_dir, out_dir)


def target_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, default count and default rate of the labelled applications."""
    return class_balance(inputs.load_labels(spark, data_dir))


def sentinel_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of labelled applications with the sentinel value for unemployment."""
    return compute_sentinel_rate(read_table(spark, data_dir, "application_train"))


def age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled application counts and default rates for the age bands used in the fairness audit."""
    applications = read_table(spark, data_dir, "application_train")
    return applications.groupBy(age_band(F.col("days_birth")).alias("age_band")).agg(
        F.count("*").alias("n"),
        F.sum(LABEL).alias("defaults"),
        F.avg(LABEL).alias("default_rate"),
    )


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 numeric mart features most strongly correlated with the default label."""
    return label_correlations(inputs.mart(spark, data_dir))


def mart_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls in every mart column, ranked by descending null rate."""
    return profile_missing_values(inputs.mart(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for every numeric mart feature."""
    mart = inputs.mart(spark, data_dir)
    return describe(materialize(mart.select(numeric_features(mart))))


def numeric_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the raw payment history, with approximate quartiles of bounded rank error."""
    payments = read_table(spark, data_dir, "installments_payments")
    return describe(payments, PAYMENT_COLUMNS, rank_error=RANK_ERROR).withColumnRenamed(
        "feature", "column_name"
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 50-bin histograms of an external credit score, age and the credit-to-income ratio."""
    return build_key_histograms(inputs.load_applications(spark, data_dir))
