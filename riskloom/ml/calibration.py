"""Stages that turn the probabilities of any classifier into default rates that can be priced and provisioned."""

from pyspark import ml
from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import LABEL, PD
from riskloom.functions.text import quoted
from riskloom.ml.params import NamedParam, Stage
from riskloom.ml.transformers import DefaultProbability, ScoreAndSegment
from riskloom.models import Calibrator, IsotonicMap, SigmoidMap
from riskloom.operators.calibration import fit_isotonic, fit_sigmoid
from riskloom.operators.sampling import CALIBRATION_SHARE, SEED, in_stratified_share
from riskloom.sources.scratch import workspace
from riskloom.sources.small_tables import collect_small

RAW_PD = "raw_pd"

_GROUP_COLUMN = "model"


class PdCalibratorModel(Stage, ml.Model):
    """Replaces ``pd`` by its calibrated value and keeps the former one as ``raw_pd``. Null stays null."""

    knots = NamedParam(
        "an isotonic map's pairs of raw and calibrated PD",
        [],
        TypeConverters.toListListFloat,
    )
    line = NamedParam(
        "a sigmoid's slope and intercept, if there are no knots",
        [],
        TypeConverters.toListFloat,
    )

    def calibrator(self) -> Calibrator:
        """The map, in the form in which the registry stores it with a model."""
        knots, line = self.values("knots", "line")
        return IsotonicMap(list(map(tuple, knots))) if knots else SigmoidMap(*line)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(RAW_PD, F.col(PD)).withColumn(
            PD, self.calibrator().apply(F.col(RAW_PD))
        )


def _fit_isotonic_calibrator(scored: DataFrame) -> PdCalibratorModel:
    blocks = collect_small(fit_isotonic(scored, [_GROUP_COLUMN]), "isotonic blocks")
    knots = {(block[end], block["rate"]) for block in blocks for end in ("low", "high")}
    return PdCalibratorModel(knots=sorted(knots))


def _fit_sigmoid_calibrator(scored: DataFrame) -> PdCalibratorModel:
    return PdCalibratorModel(
        line=list(
            fit_sigmoid(scored, [_GROUP_COLUMN]).select("slope", "intercept").first()
        )
    )


_CALIBRATION_METHODS = {
    "isotonic": _fit_isotonic_calibrator,
    "sigmoid": _fit_sigmoid_calibrator,
}


class PdCalibrator(Stage, ml.Estimator):
    """Learns the map from ``pd`` to the default rate. Rows without a PD or an outcome are ignored.

    Fit it on rows that the classifier has not seen, as ``fit_calibrated`` does. They must hold both outcomes.
    """

    method = NamedParam(
        "isotonic, or sigmoid, which needs fewer rows",
        "isotonic",
        TypeConverters.toString,
    )
    labelCol = NamedParam(
        "the outcome, 1 for a default", LABEL, TypeConverters.toString
    )

    def _fit(self, dataset: DataFrame) -> PdCalibratorModel:
        method, label = self.values("method", "labelCol")
        if method not in _CALIBRATION_METHODS:
            raise ValueError(
                f"The method must be {' or '.join(_CALIBRATION_METHODS)}, not {method!r}."
            )
        rows = dataset.select(
            F.lit(0).alias(_GROUP_COLUMN),
            PD,
            F.col(quoted(label)).cast("int").alias(LABEL),
        )
        with workspace(dataset.sparkSession) as work:
            # Filtering before the rows are stored would run the classifier twice on each.
            scored = work.store(rows).dropna()
            if scored.agg(F.min(LABEL), F.max(LABEL)).first() != (0, 1):
                raise ValueError(
                    "Calibration needs rows with both outcomes, 0 and 1, and no others."
                )
            return _CALIBRATION_METHODS[method](scored)


def fit_calibrated(
    estimator: ml.Estimator,
    train: DataFrame,
    method: str = "isotonic",
    share: float = CALIBRATION_SHARE,
    seed: int = SEED,
) -> ml.PipelineModel:
    """Fit a classifier or pipeline on labelled applications, and calibrate it on a stratified ``share`` kept from it.

    The result is a plain ``PipelineModel``. Scores and segments that the pipeline gives follow the calibrated PD.
    """
    calibrates = in_stratified_share(train, share, seed, "calibration")
    fitted = estimator.fit(train.filter(~calibrates))
    stages = fitted.stages if isinstance(fitted, ml.PipelineModel) else [fitted]
    deciding = [stage for stage in stages if isinstance(stage, ScoreAndSegment)]
    predicting = [stage for stage in stages if stage not in deciding]
    unseen = train.filter(calibrates).drop(PD)
    if PD not in ml.PipelineModel(predicting).transform(unseen).columns:
        predicting.append(DefaultProbability())
    calibrator = PdCalibrator(method=method).fit(
        ml.PipelineModel(predicting).transform(unseen)
    )
    return ml.PipelineModel([*predicting, calibrator, *deciding])
