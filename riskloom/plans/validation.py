"""Queries that evaluate the logged scores of candidate models for discrimination, calibration and fairness."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import PD
from riskloom.functions.dates import utc_month
from riskloom.functions.numeric import safe_divide
from riskloom.jobs.evaluation import store_calibration
from riskloom.operators import fairness, metrics
from riskloom.operators.calibration import (
    apply_isotonic,
    compare_calibrators,
    fit_isotonic,
    fit_sigmoid,
)
from riskloom.operators.equalized_odds import equalized_odds_rules
from riskloom.operators.significance import compare_model_ginis, get_latest_scores
from riskloom.plans.inputs import PER_MODEL, PER_MODEL_AND_COHORT, load_outcomes
from riskloom.sources.scratch import resolve_output_folder
from riskloom.sources.tables import read_table

HOLDOUT_COHORT = "holdout"
CALIBRATION_COHORT = "calibration"


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve on its holdout."""
    roc_df = metrics.roc_points(
        load_outcomes(spark, data_dir, HOLDOUT_COHORT), PER_MODEL
    )
    return roc_df.select(
        *PER_MODEL, "threshold", "positives", "negatives", "tp", "fp", "tpr", "fpr"
    )


def discrimination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC, Gini, KS and average precision per model and cohort."""
    return metrics.compute_discrimination_metrics(
        load_outcomes(spark, data_dir), PER_MODEL_AND_COHORT
    ).drop("mean_pd")


def discrimination_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC and KS to within 0.005 per model and cohort, for logs too large to sort."""
    return metrics.approx_discrimination_metrics(
        load_outcomes(spark, data_dir), PER_MODEL_AND_COHORT
    )


def youden_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rejection threshold that maximises Youden's J on each model's holdout."""
    return metrics.find_youden_threshold(
        load_outcomes(spark, data_dir, HOLDOUT_COHORT), PER_MODEL
    )


def champion_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by holdout Gini and select the scorecard unless another model clearly outperforms it."""
    report = metrics.compute_discrimination_metrics(
        load_outcomes(spark, data_dir, HOLDOUT_COHORT), PER_MODEL
    ).dropna(subset="gini")
    return metrics.choose_champion(report.drop("defaults", "mean_pd"))


def gini_gap_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each model pair's holdout Gini difference for statistical significance, on clients scored by both."""
    return compare_model_ginis(
        get_latest_scores(load_outcomes(spark, data_dir, HOLDOUT_COHORT))
    )


def monthly_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rate, mean PD, Gini and KS per model and UTC month, to detect model degradation."""
    group_cols = [*PER_MODEL, "month_start"]
    report = metrics.compute_discrimination_metrics(
        load_outcomes(spark, data_dir).withColumn(
            "month_start", utc_month("scored_at")
        ),
        group_cols,
    )
    return report.select(
        *group_cols,
        "n",
        safe_divide("defaults", "n").alias("default_rate"),
        "mean_pd",
        "gini",
        "ks"
    )


def segment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed defaults in each model's risk segments."""
    return metrics.backtest_segments(
        load_outcomes(spark, data_dir, HOLDOUT_COHORT), PER_MODEL
    )


def calibration_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Brier score and expected calibration error per model and cohort."""
    return metrics.calibration_errors(
        load_outcomes(spark, data_dir), PER_MODEL_AND_COHORT
    )


def reliability_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean PD with the observed default rate in ten bins of each model's holdout."""
    return metrics.compute_reliability_curve(
        load_outcomes(spark, data_dir, HOLDOUT_COHORT), PER_MODEL
    )


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibrator per model and apply it to each of that model's distinct logged PDs."""
    isotonic_blocks = fit_isotonic(
        load_outcomes(spark, data_dir, CALIBRATION_COHORT), PER_MODEL
    )
    distinct_pds_df = (
        metrics.filter_valid_scores(read_table(spark, data_dir, "candidate_scores"))
        .select(*PER_MODEL, PD)
        .distinct()
    )
    return apply_isotonic(distinct_pds_df, isotonic_blocks, PER_MODEL, "calibrated_pd")


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid calibrator per model and return its slope and intercept."""
    return fit_sigmoid(load_outcomes(spark, data_dir, CALIBRATION_COHORT), PER_MODEL)


def calibration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare raw, isotonic and sigmoid PDs on each model's holdout, and store the selected calibrators."""
    calibration_df, holdout_df = (
        load_outcomes(spark, data_dir, cohort)
        for cohort in (CALIBRATION_COHORT, HOLDOUT_COHORT)
    )
    return store_calibration(
        compare_calibrators(calibration_df, holdout_df, PER_MODEL),
        resolve_output_folder(spark, out_dir),
    ).report


def _load_fairness_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_outcomes(
        spark, data_dir, HOLDOUT_COHORT, also=fairness.PROTECTED_COLUMNS
    )


def fairness_group_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rejection, approval and error rates by gender and age band, at each model's Youden threshold."""
    return fairness.group_rates(
        _load_fairness_outcomes(spark, data_dir), PER_MODEL
    ).drop("approved")


def fairness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate demographic parity, equalized odds and the four-fifths rule per model and protected attribute."""
    return fairness.gaps_between_groups(
        fairness.group_rates(_load_fairness_outcomes(spark, data_dir), PER_MODEL),
        PER_MODEL,
    )


def fairness_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approval rate and fairness gaps at every cut-off from 1% to 50%."""
    return fairness.gaps_by_cutoff(_load_fairness_outcomes(spark, data_dir), PER_MODEL)


def equalized_odds_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rejection rules per gender and age band that maximise class separation subject to equalized odds."""
    return equalized_odds_rules(_load_fairness_outcomes(spark, data_dir), PER_MODEL)
