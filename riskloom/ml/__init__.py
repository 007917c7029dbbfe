"""Credit models as Spark ML stages that can be combined with MLlib stages in a ``Pipeline``, tuned and saved."""

from riskloom.ml.calibration import PdCalibrator, PdCalibratorModel, fit_calibrated
from riskloom.ml.estimators import (
    BoostedTreesClassifier,
    ScorecardClassifier,
    WoeEncoder,
)
from riskloom.ml.transformers import (
    DefaultProbability,
    PdModel,
    ScoreAndSegment,
    WoeEncoderModel,
    predict_pd,
)

__all__ = [
    "BoostedTreesClassifier",
    "DefaultProbability",
    "PdCalibrator",
    "PdCalibratorModel",
    "PdModel",
    "ScoreAndSegment",
    "ScorecardClassifier",
    "WoeEncoder",
    "WoeEncoderModel",
    "fit_calibrated",
    "predict_pd",
]
