"""Aggregate a history table to one row per key, driven by a declarative specification.

A rollup is a single hash aggregation whose statistics all support map-side partial aggregation. A skewed
key therefore shuffles only one partial row per task, like any other key.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.columns import KEY
from riskloom.operators.catalog import with_feature_metadata


class Statistic(NamedTuple):
    """An aggregate function and its label in feature descriptions."""

    aggregate: Callable[[str], Column]
    wording: str


STATISTICS = {
    "mean": Statistic(F.avg, "average"),
    "sum": Statistic(lambda column: F.coalesce(F.sum(column), F.lit(0)), "total"),
    "min": Statistic(F.min, "lowest"),
    "max": Statistic(F.max, "highest"),
    "std": Statistic(F.stddev_samp, "spread of the"),
}


@dataclass(frozen=True)
class Measure:
    """Statistics to compute for one column. Each produces the feature ``<prefix>_<column>_<statistic>``."""

    column: str
    statistics: Sequence[str]
    meaning: str = ""


@dataclass(frozen=True)
class ConditionalCount:
    """The feature ``<prefix>_<name>_count``: the number of rows whose ``column`` exactly matches one of ``values``."""

    name: str
    column: str
    values: Sequence[Any]
    meaning: str = ""


@dataclass(frozen=True)
class RollupSpec:
    """Aggregations to compute per ``key`` of table ``source``. ``rows`` names its rows in feature descriptions."""

    source: str
    prefix: str
    measures: Sequence[Measure] = ()
    tallies: Sequence[ConditionalCount] = ()
    key: str = KEY
    rows: str = "rows"

    @classmethod
    def from_dict(cls, spec: Mapping[str, Any]) -> "RollupSpec":
        """Build a specification from its JSON form, which has the same field names."""
        measures = tuple(Measure(**measure) for measure in spec.get("measures", ()))
        conditional_counts = tuple(
            ConditionalCount(**count_spec) for count_spec in spec.get("tallies", ())
        )
        return cls(**{**spec, "measures": measures, "tallies": conditional_counts})


def roll_up(
    history_df: DataFrame,
    spec: RollupSpec,
    statistics: Mapping[str, Statistic] = STATISTICS,
) -> DataFrame:
    """Return one row per key with ``<prefix>_count`` and the features in ``spec``. Also supports streaming.

    Nulls are ignored; with no non-null values, a sum is 0 and other statistics are null. Entries for columns
    missing from ``history_df`` are skipped, so one specification supports several schema versions of a feed.
    Extend ``statistics`` to use custom aggregates.
    """
    unknown_stats = {
        name for measure in spec.measures for name in measure.statistics
    } - set(statistics)
    if unknown_stats:
        raise ValueError(
            f"Unknown statistics {sorted(unknown_stats)}; choose from {sorted(statistics)}."
        )

    def build_feature(aggregate: Column, suffix: str, description: str) -> Column:
        return with_feature_metadata(
            aggregate, f"{spec.prefix}_{suffix}", spec.source, description
        )

    available_cols = set(history_df.columns)
    features = [build_feature(F.count("*"), "count", f"number of {spec.rows}")]
    features += [
        build_feature(
            statistics[name].aggregate(measure.column),
            f"{measure.column}_{name}",
            f"{statistics[name].wording} {measure.meaning or measure.column} over {spec.rows}",
        )
        for measure in spec.measures
        if measure.column in available_cols
        for name in measure.statistics
    ]
    features += [
        build_feature(
            F.count_if(F.col(count_spec.column).isin(*count_spec.values)),
            f"{count_spec.name}_count",
            f"number of {count_spec.meaning or count_spec.name} {spec.rows}",
        )
        for count_spec in spec.tallies
        if count_spec.column in available_cols
    ]
    return history_df.groupBy(spec.key).agg(*features)
