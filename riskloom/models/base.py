"""Base types shared by scorecards and tree ensembles."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame

from riskloom.functions.numeric import sigmoid
from riskloom.functions.text import quoted
from riskloom.models.calibrators import Calibrator
from riskloom.sources.dictionaries import CategoryTable


class Feature(NamedTuple):
    """A model input. ``label`` is its display name in reason codes; ``coef`` and ``mean_woe`` apply to scorecards."""

    name: str
    label: str | None = None
    coef: float | None = None
    mean_woe: float | None = None


@dataclass(frozen=True, kw_only=True)
class Model(ABC):
    """Base class for models of the log-odds of default. Subclass it to score and monitor a new model type.

    Outputs are Column expressions. High-cardinality categorical features are stored in a ``category_table``, which
    must be joined to the input first; ``apply`` performs the join and adds the outputs.
    """

    flavor: ClassVar[str]

    features: Sequence[Feature]
    intercept: float
    calibrator: Calibrator | None = None
    category_table: CategoryTable | None = None
    name: str | None = None
    version: str | None = None
    alias: str | None = None
    params: Mapping[str, Any] = field(default_factory=dict)
    metrics: Mapping[str, float | None] = field(default_factory=dict)

    @property
    def feature_names(self) -> list[str]:
        """The input feature names, in the same order as ``contributions``."""
        return [feature.name for feature in self.features]

    @property
    @abstractmethod
    def text_inputs(self) -> frozenset[str]:
        """The names of the categorical features."""

    @abstractmethod
    def log_odds(self, df: DataFrame) -> Column:
        """Return the uncalibrated log-odds of default for each row of ``df``."""

    @abstractmethod
    def contributions(self, df: DataFrame) -> Column:
        """Return an array of per-feature contributions to the log-odds, relative to the average applicant."""

    def pd(self, df: DataFrame) -> Column:
        """Return the uncalibrated probability of default for each row of ``df``."""
        return sigmoid(self.log_odds(df))

    def apply(
        self, df: DataFrame, **outputs: Callable[[DataFrame], Column]
    ) -> DataFrame:
        """Add model outputs to a batch or streaming DataFrame, e.g. ``model.apply(df, pd=model.pd)``."""
        input_df = self.category_table.attach(df) if self.category_table else df
        output_df = input_df.withColumns(
            {name: build_column(input_df) for name, build_column in outputs.items()}
        )
        return output_df.drop(*self.looked_up(input_df).values())

    def looked_up(self, df: DataFrame) -> dict[str, str]:
        """Map each ``category_table`` feature to the column of ``df`` that holds its joined lookup value."""
        lookup_cols = self.category_table.columns if self.category_table else {}
        if lookup_cols and not set(lookup_cols.values()) <= set(df.columns):
            raise ValueError(
                f"The categories of {', '.join(lookup_cols)} lie in a table. Use model.apply(df, pd=model.pd)."
            )
        return lookup_cols

    def inputs(self, df: DataFrame) -> dict[str, str]:
        """Map each feature to a SQL expression that reads it from ``df`` as the type the model expects.

        Missing columns and strings that cannot be cast to a number become null. Models treat NaN as null.
        """
        dtypes = dict(df.dtypes)
        categorical_features = self.text_inputs

        def build_input_sql(name: str) -> str:
            expected_type = "string" if name in categorical_features else "double"
            source = quoted(name) if name in dtypes else "null"
            return (
                source
                if dtypes.get(name) == expected_type
                else f"try_cast({source} as {expected_type})"
            )

        return {name: build_input_sql(name) for name in self.feature_names}
