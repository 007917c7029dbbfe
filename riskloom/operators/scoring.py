"""Score applications. Scoring is row-wise, so it needs no shuffle and works in both batch and streaming."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.columns import LABEL, PD
from riskloom.functions.risk import (
    HIGH_RISK_THRESHOLD,
    MEDIUM_RISK_THRESHOLD,
    SCORE_SCALE,
    PointScale,
    credit_score,
    risk_segment,
)
from riskloom.models import Model
from riskloom.operators.explain import REASONS_PER_SIDE, contributions_to_reasons

DECISION_COLUMNS = (PD, "score", "segment", "risk_up", "risk_down", "model_version")


@dataclass(frozen=True)
class ScoringPolicy:
    """The lender's settings for converting model output into a decision.

    With ``calibrated``, the PD, score and segment use the model's calibrator. Reason codes always explain
    the uncalibrated model.
    """

    calibrated: bool = False
    scale: PointScale = SCORE_SCALE
    medium_from: float = MEDIUM_RISK_THRESHOLD
    high_from: float = HIGH_RISK_THRESHOLD
    reasons_per_side: int = REASONS_PER_SIDE


DEFAULT_POLICY = ScoringPolicy()
CALIBRATED_POLICY = ScoringPolicy(calibrated=True)


def with_score_and_segment(
    df: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add the integer ``score`` and the risk ``segment`` derived from ``pd``."""
    segment = risk_segment(F.col(PD), policy.medium_from, policy.high_from)
    return df.withColumns(
        {"score": credit_score(F.col(PD), policy.scale), "segment": segment}
    )


def score_rows(
    df: DataFrame, model: Model, policy: ScoringPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``raw_pd``, ``pd``, ``score``, ``segment``, ``model_version`` and the ``contributions_to_reasons`` columns.

    Features missing from ``df`` are treated as null. Columns that the caller does not select are never computed.
    """
    if policy.calibrated and model.calibrator is None:
        raise ValueError(
            f"Calibration was asked for, but model version {model.version} has no calibrator."
        )
    predictions_df = model.apply(df, raw_pd=model.pd, _parts=model.contributions)
    pd = (
        model.calibrator.apply(F.col("raw_pd"))
        if policy.calibrated
        else F.col("raw_pd")
    )
    versioned_df = predictions_df.withColumns(
        {PD: pd, "model_version": F.lit(model.version).cast("string")}
    )
    return contributions_to_reasons(
        with_score_and_segment(versioned_df, policy),
        "_parts",
        model,
        policy.reasons_per_side,
    )


def predict_with_models(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return ``target``, ``model_no`` and uncalibrated ``pd`` per row and model, in a single pass over ``df``."""
    pd_names = [f"_pd_{index}" for index in range(len(models))]
    for name, model in zip(pd_names, models, strict=True):
        df = model.apply(df, **{name: model.pd}) if model.category_table else df
    pd_cols = [
        F.col(name) if model.category_table else model.pd(df)
        for name, model in zip(pd_names, models, strict=True)
    ]
    predictions_df = df.select(LABEL, F.array(*pd_cols).alias("_pds"))
    return predictions_df.select(
        LABEL, F.posexplode_outer("_pds").alias("model_no", PD)
    )


def segment_matrix(
    df: DataFrame, prefixes: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Count applications grouped by every ``<prefix>_segment``, the risk segment of column ``<prefix>_pd``."""
    segments = [
        risk_segment(F.col(f"{prefix}_pd")).alias(f"{prefix}_segment")
        for prefix in prefixes
    ]
    return df.groupBy(*segments).agg(F.count("*").alias("n"), *aggregates)
