"""A weight-of-evidence scorecard. Applying it is one generated expression, without any Python."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import sql_double
from riskloom.functions.risk import SCORECARD_SCALE, PointScale
from riskloom.functions.text import sql_string
from riskloom.models.base import Model

NULL_BIN = 0


class Bin(NamedTuple):
    """Bin 0 takes nulls. Others take ``low <= number < high`` (None is open) or text in ``categories``.

    The list is empty if the scorecard's category table names the feature's bins.
    """

    feature: str
    bin_no: int
    low: float | None = None
    high: float | None = None
    categories: Sequence[str] | None = None
    woe: float = 0.0

    def condition(self, value: str, taken_below: float | None = None) -> str:
        """SQL that is true where ``value`` falls in this bin, given that it is not below ``taken_below``."""
        if self.categories is not None:
            return (
                f"{value} in ({', '.join(map(sql_string, self.categories)) or 'null'})"
            )
        bounds = (
            (">=", None if self.low == taken_below else self.low),
            ("<", self.high),
        )
        tests = [
            f"{value} {sign} {sql_double(bound)}"
            for sign, bound in bounds
            if bound is not None
        ]
        return " and ".join(tests) or "true"


@dataclass(frozen=True, kw_only=True)
class Scorecard(Model):
    """Log-odds are the intercept plus each feature's coefficient times the weight of evidence of its bin."""

    flavor = "scorecard"

    bins: Sequence[Bin]

    @property
    def text_inputs(self) -> frozenset[str]:
        return frozenset(
            entry.feature for entry in self.bins if entry.categories is not None
        )

    @property
    def terms(self) -> dict[str, float]:
        """The coefficient of each feature, and the ``intercept``."""
        return {feature.name: feature.coef for feature in self.features} | {
            "intercept": self.intercept
        }

    def _look_up(
        self, df: DataFrame, result: Callable[[Bin], str], otherwise: str
    ) -> list[Column]:
        text = self.text_inputs
        joined_bins = self.looked_up(df)

        def cases(feature: str, value: str) -> Column:
            bins = sorted(entry for entry in self.bins if entry.feature == feature)
            is_missing = (
                f"{value} is null"
                if feature in text
                else f"{value} is null or isnan({value})"
            )
            if_missing = (
                result(bins.pop(0))
                if bins and bins[0].bin_no == NULL_BIN
                else otherwise
            )
            branches = [f"when {is_missing} then {if_missing}"]
            taken_below = None
            for entry in bins:
                joined = (
                    feature in joined_bins
                    and f"{joined_bins[feature]} = {entry.bin_no}"
                )
                branches.append(
                    f"when {joined or entry.condition(value, taken_below)} then {result(entry)}"
                )
                taken_below = entry.high if entry.low == taken_below else taken_below
            return F.expr(f"case {' '.join(branches)} else {otherwise} end")

        return [cases(feature, value) for feature, value in self.inputs(df).items()]

    def bin_numbers(self, df: DataFrame) -> list[Column]:
        """Per feature, the bin that takes the row's value; null if none does."""
        return self._look_up(df, lambda entry: str(entry.bin_no), "cast(null as int)")

    def weights(self, df: DataFrame) -> list[Column]:
        """Per feature, the weight of evidence of the row's bin; 0 for a value in no bin."""
        return self._look_up(df, lambda entry: sql_double(entry.woe), "0D")

    def log_odds(self, df: DataFrame) -> Column:
        terms = [
            feature.coef * woe
            for feature, woe in zip(self.features, self.weights(df), strict=True)
        ]
        return sum(terms, F.lit(float(self.intercept)))

    def contributions(self, df: DataFrame) -> Column:
        pairs = zip(self.features, self.weights(df), strict=True)
        parts = [
            feature.coef * (woe - (feature.mean_woe or 0.0)) for feature, woe in pairs
        ]
        return F.array(*parts).cast("array<double>")

    def points(self, entry: Bin, scale: PointScale = SCORECARD_SCALE) -> float:
        """The points of one bin. Offset and intercept are shared evenly among the features."""
        coef = next(
            feature.coef for feature in self.features if feature.name == entry.feature
        )
        return (scale.offset - scale.factor * self.intercept) / len(
            self.features
        ) - scale.factor * coef * entry.woe
