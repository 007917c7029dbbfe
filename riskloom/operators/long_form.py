"""Unpivot wide tables into ``(feature_no, value)`` rows so that a single aggregation covers all features.

The long-format rows are never materialized: they are produced and consumed within one stage. Features are
identified by their index in a list of names, because small integers hash and compare faster than strings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.text import NULL_CATEGORY, quoted
from riskloom.sources.small_tables import create_local_df

FEATURE_NO = "feature_no"
PER_FEATURE = (FEATURE_NO,)


def _unpivot(
    df: DataFrame, cells: Sequence[str], kind: str, name: str, keep: Sequence[str]
) -> DataFrame:
    packed_df = df.selectExpr(
        *keep, f"cast(array({', '.join(cells)}) as array<{kind}>) as _cells"
    )
    long_df = packed_df.select(
        *keep, F.posexplode_outer("_cells").alias(FEATURE_NO, name)
    )
    # A plain posexplode would make Catalyst build the array a second time, just to check that it is not empty.
    return (long_df if cells else long_df.limit(0)).fillna({FEATURE_NO: 0})


def unpivot_numeric(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric features to the ``keep`` columns, ``feature_no`` and ``value``, converting NaN to null."""
    cells = [f"nanvl(cast({quoted(name)} as double), null)" for name in features]
    return _unpivot(df, cells, "double", "value", keep)


def unpivot_numeric_non_null(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of ``unpivot_numeric`` whose ``value`` is not null."""
    return unpivot_numeric(df, features, keep).filter(F.col("value").isNotNull())


def unpivot_categorical(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical features to the ``keep`` columns, ``feature_no`` and ``category``; null is its own category."""
    cells = [
        f"coalesce(cast({quoted(name)} as string), '{NULL_CATEGORY}')"
        for name in features
    ]
    return _unpivot(df, cells, "string", "category", keep)


def build_feature_lookup(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    """Build a lookup table that maps ``feature_no`` to the ``feature`` name."""
    return create_local_df(
        spark, enumerate(features), f"{FEATURE_NO} int, feature string"
    )


def with_feature_name(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``feature`` name for each ``feature_no``. The broadcast lookup table has one row per feature."""
    return df.join(
        F.broadcast(build_feature_lookup(df.sparkSession, features)), FEATURE_NO
    )


def fill_missing_features(summary_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add feature names to a per-feature summary, with a row of nulls for each feature missing from it."""
    return build_feature_lookup(summary_df.sparkSession, features).join(
        summary_df, FEATURE_NO, "left"
    )
