"""Queries for feature binning and for fitting, applying and explaining scorecards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import IS_TRAIN, KEY, LABEL, PD, SPLIT
from riskloom.jobs.training import (
    scorecard_folds,
    store_points,
    store_scorecard_tables,
    with_holdout_metrics,
)
from riskloom.operators import scorecard
from riskloom.operators.applications import filter_labelled, filter_unlabelled
from riskloom.operators.binning import (
    FineBins,
    bin_categorical_features,
    bin_numeric_features,
    bin_unimodal_features,
    compute_class_totals,
    rank_by_information_value,
)
from riskloom.operators.collinearity import screen_collinear
from riskloom.operators.explain import explode_reasons, with_reasons
from riskloom.operators.held_out_information import held_out_information
from riskloom.operators.sampling import in_train
from riskloom.plans import inputs
from riskloom.sources.registry import ModelRegistry
from riskloom.sources.scratch import materialize, resolve_output_folder
from riskloom.sources.small_tables import create_local_df


def numeric_binning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin every numeric mart feature into a few intervals with a monotonic default rate."""
    return bin_numeric_features(inputs.load_labelled_mart(spark, data_dir))


def peak_valley_binning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each numeric mart feature's most informative bins, allowing one peak or valley in the default rate."""
    return bin_unimodal_features(inputs.load_labelled_mart(spark, data_dir))


def categorical_binning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each categorical feature's values into bins by similar default rate, subject to a minimum bin size."""
    return bin_categorical_features(inputs.load_labelled_applications(spark, data_dir))


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute good/bad counts, weight of evidence (WoE) and information value per fine bin of every mart feature."""
    return FineBins.learn(inputs.load_labelled_mart(spark, data_dir)).evidence


def iv_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all mart features by information value (IV) and mark those with IV >= 0.02 as selected."""
    labelled_df = inputs.load_labelled_mart(spark, data_dir)
    return rank_by_information_value(FineBins.learn(labelled_df).evidence, labelled_df)


def held_out_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each categorical feature's in-sample IV with its held-out IV, where no row's WoE uses its own label."""
    return held_out_information(inputs.load_labelled_applications(spark, data_dir))


def feature_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag selected features that are collinear with stronger ones, by the variance inflation factor of their WoE."""
    return screen_collinear(inputs.load_labelled_mart(spark, data_dir))


def woe_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored scorecard's bin and WoE for each application and feature."""
    return scorecard.evidence_rows(
        inputs.mart(spark, data_dir),
        inputs.load_challenger(spark, data_dir),
        [KEY, IS_TRAIN],
    )


def scorecard_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored scorecard's coefficients with a refit on the current labels using the same bins."""
    stored_model = inputs.load_challenger(spark, data_dir)
    class_totals = compute_class_totals(inputs.load_labels(spark, data_dir))
    refit_coefs = {}
    if all(class_totals):
        refit_coefs = scorecard.fit_coefficients(
            filter_labelled(inputs.mart(spark, data_dir)), stored_model, class_totals
        ).terms
    rows = [
        (term, refit_coefs.get(term), coef) for term, coef in stored_model.terms.items()
    ]
    return create_local_df(spark, rows, "term string, coef double, stored_coef double")


def scorecard_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the stored scorecard's points table with application counts per bin, and export it as CSV."""
    model = inputs.load_challenger(spark, data_dir)
    points_df = materialize(
        scorecard.populated_points_table(inputs.mart(spark, data_dir), model)
    )
    store_points(points_df, resolve_output_folder(spark, out_dir))
    return points_df.drop("takes")


def scorecard_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PD and total points of every application with the stored scorecard."""
    model = inputs.load_challenger(spark, data_dir)
    scored_df = scorecard.with_points(inputs.mart(spark, data_dir), model)
    return scored_df.select(
        KEY, IS_TRAIN, PD, "points", F.lit(model.version).alias("model_version")
    )


def scorecard_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's reason codes: the largest feature contributions relative to the average applicant."""
    stored_model = inputs.load_challenger(spark, data_dir)
    mart = materialize(
        inputs.mart(spark, data_dir).select(
            KEY, IS_TRAIN, LABEL, *stored_model.feature_names
        )
    )
    model = scorecard.centred_on(filter_labelled(mart), stored_model)
    return explode_reasons(with_reasons(mart, model), [KEY, IS_TRAIN]).drop(
        "description"
    )


def scorecard_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the shift in mean points from labelled to unlabelled applications to features and bins."""
    model = inputs.load_challenger(spark, data_dir)
    mart = materialize(inputs.mart(spark, data_dir).select(LABEL, *model.feature_names))
    return scorecard.characteristic_stability(
        filter_labelled(mart), filter_unlabelled(mart), model
    )


def scorecard_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a scorecard on the training set, store it, and return PD and points for the training and holdout sets."""
    out_dir = resolve_output_folder(spark, out_dir)
    split_df = inputs.load_split_mart(spark, data_dir)
    fit_result = scorecard.fit_scorecard(split_df.filter(in_train()))
    store_scorecard_tables(fit_result, out_dir)
    ModelRegistry(spark, out_dir).store(
        with_holdout_metrics(split_df, [fit_result.model])
    )
    return scorecard.with_points(split_df, fit_result.model).select(
        KEY, LABEL, SPLIT, PD, "points"
    )


def scorecard_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the scorecard on five folds, refitting binning, feature selection and regression in each."""
    return scorecard_folds(inputs.load_split_mart(spark, data_dir))
