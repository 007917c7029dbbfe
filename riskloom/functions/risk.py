"""Credit scores, risk segments and age bands."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.numeric import clip

# A PD of exactly 0 or 1 has infinite log-odds, so PDs are clipped by this margin before scoring.
PD_MARGIN = 1e-6

# Inclusive lower PD bounds of the medium- and high-risk segments.
MEDIUM_RISK_THRESHOLD = 0.05
HIGH_RISK_THRESHOLD = 0.15

DAYS_PER_YEAR = 365

# (inclusive upper age bound, label) for each band.
AGE_BANDS = ((30, "<30"), (40, "30-40"), (50, "40-50"), (60, "50-60"), (200, "60+"))


@dataclass(frozen=True)
class PointScale:
    """Score scaling: ``base_points`` at good-to-bad odds of ``base_odds``; odds double every ``points_to_double``."""

    base_points: float = 600
    base_odds: float = 50
    points_to_double: float = 50

    @property
    def factor(self) -> float:
        """Points per unit of log-odds."""
        return self.points_to_double / math.log(2)

    @property
    def offset(self) -> float:
        """Points at even odds."""
        return self.base_points - self.factor * math.log(self.base_odds)

    def points(self, log_odds: Column) -> Column:
        """Convert the log-odds of default to unrounded points."""
        return self.offset - self.factor * log_odds


SCORE_SCALE = PointScale(base_odds=50)
SCORECARD_SCALE = PointScale(base_odds=20)


def credit_score(pd: Column, scale: PointScale = SCORE_SCALE) -> Column:
    """Convert a probability of default to an integer score, rounding half to even. Higher means lower risk."""
    clipped_pd = clip(pd, PD_MARGIN, 1 - PD_MARGIN)
    return F.rint(scale.points(F.log(clipped_pd / (1 - clipped_pd)))).cast("int")


def risk_segment(
    pd: Column,
    medium_from: float = MEDIUM_RISK_THRESHOLD,
    high_from: float = HIGH_RISK_THRESHOLD,
) -> Column:
    """Classify a PD as ``low``, ``medium`` or ``high`` risk, preserving nulls."""
    return (
        F.when(pd < medium_from, "low")
        .when(pd < high_from, "medium")
        .when(pd >= high_from, "high")
    )


def age_in_years(days_birth: Column) -> Column:
    """Convert the (negative) day offset of birth to an unrounded age in years."""
    return -days_birth.cast("double") / DAYS_PER_YEAR


def age_band(days_birth: Column) -> Column:
    """Bin the rounded age into ``AGE_BANDS``. Upper bounds are inclusive; out-of-range ages return null."""
    years = F.rint(age_in_years(days_birth))
    band = F.when(years <= 0, F.lit(None).cast("string"))
    for max_age, label in AGE_BANDS:
        band = band.when(years <= max_age, label)
    return band
