"""Fit, save and validate any Spark ML pipeline on the mart, using the same metrics as the built-in models."""

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import KEY, LABEL, PD, SPLIT
from riskloom.ml import DefaultProbability, ScoreAndSegment, WoeEncoder, predict_pd
from riskloom.ml.calibration import RAW_PD
from riskloom.operators.drift import ALERT_ABOVE, FrozenBaseline
from riskloom.operators.long_form import unpivot_numeric_non_null
from riskloom.operators.metrics import (
    RANKING_METRICS,
    calibration_errors,
    compute_discrimination_metrics,
)
from riskloom.operators.sampling import SEED
from riskloom.operators.scoring import with_score_and_segment
from riskloom.sources.snapshots import Snapshot, SnapshotLog

POPULATION = "population"
TRAIN, UNLABELLED = "train", "unlabelled"


def build_sparse_scorecard(reg_param: float = 0.001) -> Pipeline:
    """Build a logistic regression on WoE-encoded features, with an elastic net penalty to drop redundant ones."""
    regression = LogisticRegression(
        labelCol=LABEL, regParam=reg_param, elasticNetParam=0.5
    )
    return Pipeline(
        stages=[WoeEncoder(), regression, DefaultProbability(), ScoreAndSegment()]
    )


def build_binned_forest(n_trees: int = 60, seed: int = SEED) -> Pipeline:
    """Build a random forest on WoE-encoded features. Predictions cluster near the mean PD, so it needs calibration."""
    forest = RandomForestClassifier(
        labelCol=LABEL, numTrees=n_trees, maxDepth=7, minInstancesPerNode=20, seed=seed
    )
    return Pipeline(stages=[WoeEncoder(), forest])


def publish_pipeline(
    spark: SparkSession, model: PipelineModel, folder: str
) -> Snapshot:
    """Atomically publish a fitted pipeline as the next version in ``folder``."""
    log = SnapshotLog(spark, folder)
    draft = log.draft(
        log.latest(), {"stages": [type(stage).__name__ for stage in model.stages]}
    )
    model.save(draft.folder)
    return log.commit(draft)


def load_pipeline(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest version published in ``folder``, falling back to a pipeline saved there directly by Spark."""
    latest = SnapshotLog(spark, folder).latest()
    return PipelineModel.load(latest.folder if latest else folder)


def score_populations(
    transformer: Transformer, mart: DataFrame, split: DataFrame
) -> DataFrame:
    """Score the mart and return the key, ``population``, label, ``pd``, ``score`` and ``segment`` of each row.

    ``population`` is ``train``, ``test`` or ``unlabelled``. If the transformer does not output both score and segment,
    they are derived from the default policy.
    """
    scored = predict_pd(transformer, mart)
    scored = (
        scored
        if {"score", "segment"} <= set(scored.columns)
        else with_score_and_segment(scored)
    )
    columns = [LABEL, PD, "score", "segment"]
    population = F.coalesce(SPLIT, F.lit(UNLABELLED)).alias(POPULATION)
    return (
        scored.select(KEY, *columns)
        .join(split.select(KEY, SPLIT), KEY, "left")
        .select(KEY, population, *columns)
    )


def validate_populations(
    scored: DataFrame, threshold: float = ALERT_ABOVE
) -> DataFrame:
    """Summarize stored scores per population: row count, mean PD, ranking metrics if labelled, and PSI vs ``train``."""
    baseline = FrozenBaseline.of(scored.filter(F.col(POPULATION) == TRAIN), [PD])
    drift = baseline.assess(
        baseline.count(
            unpivot_numeric_non_null(scored, [PD], [POPULATION]), [POPULATION]
        ),
        threshold,
    )
    ranking = compute_discrimination_metrics(
        scored.filter(F.col(LABEL).isNotNull()), [POPULATION]
    )
    return (
        scored.groupBy(POPULATION)
        .agg(F.count("*").alias("n"), F.avg(PD).alias("mean_pd"))
        .join(
            ranking.select(POPULATION, "defaults", *RANKING_METRICS), POPULATION, "left"
        )
        .join(drift.select(POPULATION, "psi", "alert"), POPULATION, "left")
    )


def compare_calibration_metrics(scored: DataFrame) -> DataFrame:
    """Compute Brier score, calibration error and ranking metrics of labelled rows per ``variant`` (raw, calibrated)."""
    wide_df = scored.select(
        LABEL, F.col(RAW_PD).alias("raw"), F.col(PD).alias("calibrated")
    )
    variants = wide_df.unpivot(LABEL, ["raw", "calibrated"], "variant", PD)
    ranking = compute_discrimination_metrics(variants, ["variant"]).select(
        "variant", "defaults", *RANKING_METRICS
    )
    return calibration_errors(variants, ["variant"]).join(ranking, "variant")
