"""Fitted models, represented as small immutable objects that build Column expressions."""

from riskloom.models.base import Feature, Model
from riskloom.models.calibrators import Calibrator, IsotonicMap, SigmoidMap
from riskloom.models.scorecard import Bin, Scorecard
from riskloom.models.trees import CategoryRate, Node, TreeEnsemble

__all__ = [
    "Bin",
    "Calibrator",
    "CategoryRate",
    "Feature",
    "IsotonicMap",
    "Model",
    "Node",
    "Scorecard",
    "SigmoidMap",
    "TreeEnsemble",
]
