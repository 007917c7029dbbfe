"""Drift monitoring and stress testing for the population that a model scores."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import KEY, PD, numeric_features
from riskloom.functions.risk import risk_segment
from riskloom.jobs.mart import read_mart
from riskloom.models import Model
from riskloom.operators.applications import filter_labelled, filter_unlabelled
from riskloom.operators.drift import (
    ALERT_ABOVE,
    DOWNTURN,
    PSI_COLUMNS,
    FrozenBaseline,
    Shift,
    apply_shifts,
    both_sides,
    feature_stability,
    named_stability,
    shared_features,
    with_drift_rank,
)
from riskloom.operators.long_form import unpivot_numeric_non_null
from riskloom.sources.registry import CHAMPION, ModelRegistry
from riskloom.sources.reports import write_report
from riskloom.sources.scratch import materialize
from riskloom.sources.storage import join_path
from riskloom.sources.tables import read_table, write_table

BASELINE_TABLE = "drift_baseline"
TOP_DRIFTED_FEATURES = 20


def compute_feature_and_score_drift(
    baseline: DataFrame,
    current: DataFrame,
    model: Model,
    threshold: float = ALERT_ABOVE,
) -> DataFrame:
    """Compute PSI, alert flag and drift rank for each numeric feature in both tables, plus the PSI of the model's PD.

    Both inputs are scanned several times, so they should be materialized.
    """
    features = shared_features(baseline, current)

    # The baseline is scanned three times. Materialize just the PDs so that the model runs only once.
    pds = materialize(
        both_sides(
            *(model.apply(df, value=model.pd) for df in (baseline, current)), ["value"]
        )
    )

    def unpivot_with_pd(df: DataFrame, is_baseline: bool) -> DataFrame:
        pd_rows = pds.filter(F.col("is_baseline") == is_baseline).select(
            F.lit(len(features)), "value"
        )
        return unpivot_numeric_non_null(df, features).union(pd_rows)

    psi_df = named_stability(
        unpivot_with_pd(baseline, True),
        unpivot_with_pd(current, False),
        [*features, PD],
        threshold=threshold,
    )
    return with_drift_rank(psi_df).select("feature", *PSI_COLUMNS, "drift_rank")


def check_drift(
    spark: SparkSession,
    mart_dir: str,
    registry_dir: str,
    out_dir: str,
    *,
    batch_path: str | None = None,
    threshold: float = ALERT_ABOVE,
    alias: str = CHAMPION,
) -> DataFrame:
    """Compare a batch with the mart's labelled rows, and write ``drift`` and ``drift_report.md``.

    ``batch_path`` is a Parquet table of mart features; by default the batch is the mart's unlabelled rows.
    """
    mart = read_mart(spark, mart_dir)
    current = spark.read.parquet(batch_path) if batch_path else filter_unlabelled(mart)
    model = ModelRegistry(spark, registry_dir).load(alias)
    drift = write_table(
        compute_feature_and_score_drift(
            filter_labelled(mart), current, model, threshold
        ),
        out_dir,
        "drift",
    )
    sections = {
        f"Alerts: PSI above {threshold}": drift.filter("alert").orderBy(F.desc("psi")),
        f"PD of model version {model.version}": drift.filter(
            F.col("feature") == PD
        ).drop("drift_rank"),
        "Most drifted features": drift.filter(
            F.col("drift_rank") <= TOP_DRIFTED_FEATURES
        ).orderBy("drift_rank"),
    }
    write_report(spark, join_path(out_dir, "drift_report.md"), "Drift report", sections)
    return drift


def store_baseline(population: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite the stored baseline with the bin edges and proportions of ``population``."""
    return write_table(
        FrozenBaseline.of(population).to_table(), out_dir, BASELINE_TABLE
    )


def check_against_baseline(
    batch: DataFrame, baseline_dir: str, threshold: float = ALERT_ABOVE
) -> DataFrame:
    """Compute the PSI of a batch against the stored baseline, for the features that have baseline bins."""
    baseline_df = read_table(batch.sparkSession, baseline_dir, BASELINE_TABLE)
    psi_df = FrozenBaseline.from_table(baseline_df, numeric_features(batch)).check(
        batch, threshold
    )
    return psi_df.join(baseline_df, "feature", "left_semi").select(
        "feature", "n_current", "n_bins", "psi", "alert"
    )


class StressResult(NamedTuple):
    """PD and segment per application before and after stress, and the PSI of the shifted features and the PD."""

    scores: DataFrame
    drift: DataFrame


def stress_portfolio(
    portfolio: DataFrame,
    model: Model,
    out_dir: str,
    shifts: Mapping[str, Shift] = DOWNTURN,
    threshold: float = ALERT_ABOVE,
) -> StressResult:
    """Score a portfolio before and after ``shifts``, and write ``stressed_scores`` and ``stress_drift``."""
    shifted_columns = [name for name in shifts if name in portfolio.columns]

    def score_scenario(df: DataFrame, name: str) -> DataFrame:
        return model.apply(df, pd=model.pd).withColumn(
            name, F.struct(*shifted_columns, PD)
        )

    stressed = score_scenario(
        apply_shifts(score_scenario(portfolio, "before"), shifts), "after"
    )
    pairs = materialize(stressed.select(KEY, "before", "after"))
    scenarios = ("before", "after")
    scores = pairs.select(
        KEY,
        *[F.col(scenario)[PD].alias(f"pd_{scenario}") for scenario in scenarios],
        *[
            risk_segment(F.col(scenario)[PD]).alias(f"segment_{scenario}")
            for scenario in scenarios
        ],
    )
    drift = feature_stability(
        pairs.select("before.*"), pairs.select("after.*"), threshold=threshold
    )
    return StressResult(
        write_table(scores, out_dir, "stressed_scores"),
        write_table(drift.select("feature", *PSI_COLUMNS), out_dir, "stress_drift"),
    )
