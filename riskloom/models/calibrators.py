"""Probability calibrators that map a model's raw PD to an observed default rate."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column

from riskloom.functions.numeric import interpolate, sigmoid


@dataclass(frozen=True)
class IsotonicMap:
    """Isotonic calibration defined by ``(raw_pd, calibrated_pd)`` knots in ascending order of raw PD.

    Values are linearly interpolated between knots and clamped outside their range.
    """

    knots: Sequence[tuple[float, float]]

    def apply(self, pd: Column) -> Column:
        """Return the calibrated PD."""
        return interpolate(pd, *zip(*self.knots, strict=True))


@dataclass(frozen=True)
class SigmoidMap:
    """Sigmoid (Platt) calibration, applied to the raw probability rather than its log-odds."""

    slope: float
    intercept: float

    def apply(self, pd: Column) -> Column:
        """Return the calibrated PD."""
        return sigmoid(self.intercept + self.slope * pd)


Calibrator = IsotonicMap | SigmoidMap
