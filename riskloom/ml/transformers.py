"""Row-wise transformers that add columns to batch or streaming DataFrames."""

from dataclasses import astuple

from pyspark import ml
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import TypeConverters
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.columns import PD
from riskloom.functions.risk import (
    HIGH_RISK_THRESHOLD,
    MEDIUM_RISK_THRESHOLD,
    SCORE_SCALE,
    PointScale,
)
from riskloom.ml.params import FittedStage, NamedParam, Stage
from riskloom.operators.scoring import ScoringPolicy, score_rows, with_score_and_segment


class PdModel(FittedStage, ml.Model):
    """Adds ``pd`` using a scorecard or tree ensemble, either fitted by an estimator or loaded from a registry."""

    calibrated = NamedParam(
        "whether the PD passes through the model's calibrator",
        False,
        TypeConverters.toBoolean,
    )
    withReasons = NamedParam(
        "whether to add the column reasons too", False, TypeConverters.toBoolean
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        calibrated, with_reasons = self.values("calibrated", "withReasons")
        output_cols = [PD, "reasons"] if with_reasons else [PD]
        input_df = dataset.drop(*output_cols).withColumn("_given", F.struct("*"))
        return score_rows(input_df, self.model, ScoringPolicy(calibrated)).select(
            "_given.*", *output_cols
        )


class WoeEncoderModel(FittedStage, ml.Model):
    """Adds a weight-of-evidence (WoE) vector of the selected features. Missing inputs never produce missing values."""

    outputCol = NamedParam(
        "the column for the vector", "features", TypeConverters.toString
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def build_woe_vector(df: DataFrame) -> Column:
            return array_to_vector(
                F.array(*self.model.weights(df)).cast("array<double>")
            )

        return self.model.apply(
            dataset, **{self.getOrDefault("outputCol"): build_woe_vector}
        )


class DefaultProbability(Stage, ml.Transformer):
    """Adds ``pd``, an MLlib classifier's predicted probability of the positive class (label 1)."""

    probabilityCol = NamedParam(
        "the classifier's vector of probabilities",
        "probability",
        TypeConverters.toString,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            PD, vector_to_array(F.col(self.getOrDefault("probabilityCol")))[1]
        )


class ScoreAndSegment(Stage, ml.Transformer):
    """Adds the integer ``score`` and risk ``segment`` derived from ``pd``."""

    scale = NamedParam(
        "a score, the good-to-bad odds at that score, and the points that double the odds",
        list(map(float, astuple(SCORE_SCALE))),
        TypeConverters.toListFloat,
    )
    mediumFrom = NamedParam(
        "the PD at which the medium segment starts",
        MEDIUM_RISK_THRESHOLD,
        TypeConverters.toFloat,
    )
    highFrom = NamedParam(
        "the PD at which the high segment starts",
        HIGH_RISK_THRESHOLD,
        TypeConverters.toFloat,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scale, medium_from, high_from = self.values("scale", "mediumFrom", "highFrom")
        policy = ScoringPolicy(
            scale=PointScale(*scale), medium_from=medium_from, high_from=high_from
        )
        return with_score_and_segment(dataset, policy)


def predict_pd(transformer: ml.Transformer, df: DataFrame) -> DataFrame:
    """Apply a fitted stage or pipeline, deriving ``pd`` from MLlib's ``probability`` if it is not output directly."""
    predictions = transformer.transform(df.drop(PD))
    if PD in predictions.columns:
        return predictions
    if "probability" not in predictions.columns:
        raise ValueError(f"{transformer} adds neither {PD} nor probability.")
    return DefaultProbability().transform(predictions)
