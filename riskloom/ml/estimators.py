"""Stages that learn from applications. Nulls and text need no preparation, and unlabelled rows are ignored."""

from abc import abstractmethod

from pyspark import ml
from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from riskloom.columns import KEY, LABEL, PD, feature_columns
from riskloom.functions.text import quoted
from riskloom.ml.params import NamedParam, Stage
from riskloom.ml.transformers import PdModel, WoeEncoderModel
from riskloom.operators.applications import filter_labelled
from riskloom.operators.binning import MIN_INFORMATION_VALUE
from riskloom.operators.boosting import BOOSTED_TREES, TreeParams, fit_trees
from riskloom.operators.sampling import SEED
from riskloom.operators.scorecard import fit_scorecard, select_bins
from riskloom.sources.scratch import workspace


class _CreditEstimator(Stage, ml.Estimator):
    inputCols = NamedParam(
        "the features; if empty, all plain columns without a role",
        [],
        TypeConverters.toListString,
    )
    labelCol = NamedParam(
        "the outcome, 1 for a default", LABEL, TypeConverters.toString
    )
    keyCol = NamedParam("a unique key of the rows", KEY, TypeConverters.toString)

    def _fit(self, dataset: DataFrame) -> ml.Model:
        """Store the columns that the fit needs, since it reads them many times and earlier stages may be costly."""
        inputs, label, key = self.values("inputCols", "labelCol", "keyCol")
        others = feature_columns(dataset.drop(label, key, PD))
        inputs = inputs or [
            name
            for name in others
            if isinstance(dataset.schema[name].dataType, AtomicType)
        ]
        roles = F.col(quoted(key)).alias(KEY), F.col(quoted(label)).cast(
            "tinyint"
        ).alias(LABEL)
        with workspace(dataset.sparkSession) as work:
            return self._learn(
                work.store(
                    filter_labelled(dataset.select(*roles, *map(quoted, inputs)))
                )
            )

    @abstractmethod
    def _learn(self, train: DataFrame) -> ml.Model:
        """The fitted stage for a stored table of key, label and features."""


class _BinningEstimator(_CreditEstimator):
    minIv = NamedParam(
        "the information value that a feature needs",
        MIN_INFORMATION_VALUE,
        TypeConverters.toFloat,
    )
    allowTurn = NamedParam(
        "whether a feature's default rate may have a peak or valley",
        False,
        TypeConverters.toBoolean,
    )


class ScorecardClassifier(_BinningEstimator):
    """Bins and selects the features, and fits a logistic regression to their weights of evidence."""

    def _learn(self, train: DataFrame) -> PdModel:
        return PdModel(fit_scorecard(train, *self.values("minIv", "allowTurn")).model)


class WoeEncoder(_BinningEstimator):
    """Bins and selects the features, so that any MLlib classifier can follow."""

    outputCol = NamedParam(
        "the column for the vector", "features", TypeConverters.toString
    )

    def _learn(self, train: DataFrame) -> WoeEncoderModel:
        binned = select_bins(train, *self.values("minIv", "allowTurn")).model
        return WoeEncoderModel(binned, outputCol=self.getOrDefault("outputCol"))


class BoostedTreesClassifier(_CreditEstimator):
    """Fits gradient-boosted trees with early stopping, which see text through ordered default rates."""

    learningRate = NamedParam(
        "the share of a Newton step per tree",
        BOOSTED_TREES.learning_rate,
        TypeConverters.toFloat,
    )
    depth = NamedParam("the depth of a tree", BOOSTED_TREES.depth, TypeConverters.toInt)
    minLeafRows = NamedParam(
        "the fewest rows in a leaf", BOOSTED_TREES.min_leaf_rows, TypeConverters.toInt
    )
    rowShare = NamedParam(
        "the share of the rows per tree",
        BOOSTED_TREES.row_share,
        TypeConverters.toFloat,
    )
    featureShare = NamedParam(
        "the share of the features per split",
        BOOSTED_TREES.feature_share,
        TypeConverters.toFloat,
    )
    maxTrees = NamedParam(
        "the most trees", BOOSTED_TREES.max_trees, TypeConverters.toInt
    )
    patience = NamedParam(
        "trees to wait for a better ranking; 0 stops when the loss rises",
        0,
        TypeConverters.toInt,
    )
    seed = NamedParam("the seed of all draws", SEED, TypeConverters.toInt)

    def _learn(self, train: DataFrame) -> PdModel:
        shape = self.values(
            "learningRate",
            "depth",
            "minLeafRows",
            "rowShare",
            "featureShare",
            "maxTrees",
        )
        patience, seed = self.values("patience", "seed")
        return PdModel(
            fit_trees(train, TreeParams(*shape, patience=patience or None), seed=seed)
        )
