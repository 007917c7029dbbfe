"""Exploratory data analysis of a stored mart, run before model training."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import IS_TRAIN, feature_columns
from riskloom.functions.risk import age_in_years
from riskloom.jobs.mart import read_mart
from riskloom.operators.profiling import (
    class_balance,
    histograms,
    label_correlations,
    profile_missing_values,
    compute_sentinel_rate,
)
from riskloom.session import run_concurrently
from riskloom.sources.reports import write_report
from riskloom.sources.storage import join_path
from riskloom.sources.tables import read_table, write_table

TOP_MISSING_COLUMNS = 20

# The credit-to-income ratio has a long tail, so its histogram uses a fixed range.
HISTOGRAM_RANGES = {
    "ext_source_2": None,
    "age_years": None,
    "credit_income_ratio": (0, 20),
}

HEADINGS = {
    "size": "Size",
    "target": "Class balance",
    "sentinel": "Employment placeholder",
    "missing": "Emptiest columns",
    "correlation": "Strongest correlations with default",
}


def build_key_histograms(applications: DataFrame) -> DataFrame:
    """Build histograms of the main external score, labelled applicants' age and the credit-to-income ratio."""
    age = F.when(F.col(IS_TRAIN), age_in_years(F.col("days_birth")))
    return histograms(applications.withColumn("age_years", age), HISTOGRAM_RANGES)


def compute_findings(mart: DataFrame, raw_applications: DataFrame) -> DataFrame:
    """Compute the metrics for each section in ``HEADINGS`` as ``section``, ``name`` and ``value`` rows."""

    def unpivot_metrics(df: DataFrame) -> DataFrame:
        return df.unpivot([], df.columns, "name", "value")

    def literal_column(name: str, value: int) -> Column:
        return F.lit(value).alias(name)

    size_metrics = mart.agg(
        F.count("*").alias("rows"),
        literal_column("columns", len(mart.columns)),
        literal_column("features", len(feature_columns(mart))),
    )
    top_missing = profile_missing_values(mart).filter(
        F.col("missing_rank") <= TOP_MISSING_COLUMNS
    )
    sections = {
        "size": unpivot_metrics(size_metrics),
        "target": unpivot_metrics(class_balance(mart)),
        "sentinel": unpivot_metrics(compute_sentinel_rate(raw_applications)),
        "missing": top_missing.select("column_name", "null_frac"),
        "correlation": label_correlations(mart).select("feature", "correlation"),
    }
    section_dfs = [
        metrics.toDF("name", "value").select(
            F.lit(section).alias("section"), "name", F.col("value").cast("double")
        )
        for section, metrics in sections.items()
    ]
    return reduce(DataFrame.union, section_dfs)


def explore_mart(
    spark: SparkSession, mart_dir: str, data_dir: str, out_dir: str
) -> DataFrame:
    """Store ``findings`` and ``histograms`` for the mart in ``mart_dir``, and write ``exploration.md``."""
    mart = read_mart(spark, mart_dir)
    findings = compute_findings(mart, read_table(spark, data_dir, "application_train"))
    saved_findings, _ = run_concurrently(
        spark,
        [
            partial(write_table, findings, out_dir, "findings"),
            lambda: write_table(build_key_histograms(mart), out_dir, "histograms"),
        ],
    )
    sections = {
        heading: saved_findings.filter(F.col("section") == section)
        .drop("section")
        .orderBy(F.abs("value").desc(), "name")
        for section, heading in HEADINGS.items()
    }
    write_report(
        spark,
        join_path(out_dir, "exploration.md"),
        "The feature mart at a glance",
        sections,
    )
    return saved_findings
