"""Descriptive statistics for data profiling. Each operator processes all of its columns in the same scans."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.columns import LABEL, numeric_features
from riskloom.functions.numeric import ratio_or_zero
from riskloom.functions.text import quoted
from riskloom.operators.applications import DAYS_EMPLOYED_SENTINEL, filter_labelled
from riskloom.operators.long_form import (
    FEATURE_NO,
    PER_FEATURE,
    fill_missing_features,
    unpivot_numeric,
    unpivot_numeric_non_null,
    with_feature_name,
)
from riskloom.operators.ordering import with_bin, with_rank
from riskloom.operators.quantiles import nearest, compute_quantiles
from riskloom.sources.small_tables import collect_small, create_local_df


def class_balance(df: DataFrame) -> DataFrame:
    """Return one row with the labelled application count ``n``, the ``positives`` count and the positive ``rate``."""
    n = F.count(LABEL)
    positives = F.count_if(F.col(LABEL) == 1)
    return df.agg(
        n.alias("n"),
        positives.alias("positives"),
        ratio_or_zero(positives, n).alias("rate"),
    )


def compute_sentinel_rate(
    df: DataFrame, column: str = "days_employed", sentinel: int = DAYS_EMPLOYED_SENTINEL
) -> DataFrame:
    """Return one row with the ``count`` and ``share`` of sentinel values, or zeros if the column is missing."""
    count = F.count_if(
        F.col(column) == sentinel if column in df.columns else F.lit(False)
    )
    return df.agg(
        count.alias("count"), ratio_or_zero(count, F.count("*")).alias("share")
    )


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Count nulls per column and rank columns by descending null count. Ties keep the table's column order."""
    count_exprs = ", ".join(f"count({quoted(name)})" for name in df.columns)
    counts_df = df.agg(
        F.count("*").alias("rows"), F.expr(f"array({count_exprs})").alias("filled")
    )
    per_column_df = counts_df.select(
        "rows", F.posexplode("filled").alias(FEATURE_NO, "filled")
    )
    null_count = F.col("rows") - F.col("filled")
    return with_feature_name(per_column_df, df.columns).select(
        F.col("feature").alias("column_name"),
        null_count.alias("null_count"),
        ratio_or_zero(null_count, "rows").alias("null_frac"),
        F.row_number().over(Window.orderBy("filled", FEATURE_NO)).alias("missing_rank"),
    )


def describe(
    df: DataFrame, features: Sequence[str] | None = None, *, rank_error: float = 0.0
) -> DataFrame:
    """Compute the count, null count, mean, sample standard deviation, min, max and quartiles of numeric columns.

    Quartiles are observed values, not interpolated. With a non-zero ``rank_error`` they are approximate, and all
    statistics are computed in a single pass.
    """
    features = numeric_features(df) if features is None else features
    n = F.count("value")
    min_value = F.min("value")
    max_value = F.max("value")
    base_aggs = [
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.avg("value").alias("mean"),
        F.when(min_value < max_value, F.stddev_samp("value"))
        .when(n > 1, 0.0)
        .alias("std"),
    ]
    grouped = unpivot_numeric(df, features).groupBy(FEATURE_NO)
    if rank_error:
        quartiles = F.percentile_approx(
            "value", [0.25, 0.5, 0.75], math.ceil(10 / rank_error)
        )
        summary_df = grouped.agg(
            *base_aggs,
            n.alias("n"),
            F.concat(F.array(min_value), quartiles, F.array(max_value)).alias(
                "quantiles"
            ),
        )
    else:
        summary_df = grouped.agg(*base_aggs).join(
            compute_quantiles(
                unpivot_numeric_non_null(df, features), PER_FEATURE, 4, nearest
            ),
            FEATURE_NO,
            "left",
        )

    quantile_cols = ("min_value", "p25", "p50", "p75", "max_value")
    return fill_missing_features(summary_df, features).select(
        "feature",
        *[
            F.coalesce(count_col, F.lit(0)).alias(count_col)
            for count_col in ("n", "null_count")
        ],
        "mean",
        "std",
        *[F.get("quantiles", k).alias(name) for k, name in enumerate(quantile_cols)],
    )


def label_correlations(df: DataFrame, top_k: int = 15) -> DataFrame:
    """Return the ``top_k`` numeric features by absolute Pearson correlation with the label, keeping the sign.

    Each feature uses the labelled rows where it is not null. Features with an undefined correlation are excluded.
    """
    features = numeric_features(df)
    x, y = F.col("value"), F.col(LABEL).cast("double")
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    correlations_df = (
        unpivot_numeric_non_null(filter_labelled(df), features, [LABEL])
        .groupBy(FEATURE_NO)
        .agg(F.when(both_vary, pearson).alias("correlation"))
        .dropna()
    )
    ranked_df = with_rank(
        correlations_df, "correlation_rank", F.abs("correlation"), FEATURE_NO
    )
    top_df = ranked_df.filter(F.col("correlation_rank") <= top_k)
    return with_feature_name(top_df, features).select(
        "feature", "correlation", "correlation_rank"
    )


def histograms(
    df: DataFrame, ranges: Mapping[str, tuple[float, float] | None], bins: int = 50
) -> DataFrame:
    """Count values in equal-width bins, including empty bins. The last bin includes its upper edge.

    ``ranges`` maps each column to its range, or to None for the observed range. Out-of-range values are not counted.
    """
    features = list(ranges)
    values_df = unpivot_numeric_non_null(df, features)
    min_max_df = values_df.groupBy(FEATURE_NO).agg(F.min("value"), F.max("value"))
    edge_rows = []
    for feature_no, min_value, max_value in collect_small(min_max_df, "column ranges"):
        observed_range = (
            (min_value, max_value)
            if min_value < max_value
            else (min_value - 0.5, max_value + 0.5)
        )
        start, end = map(float, ranges[features[feature_no]] or observed_range)
        edge_rows.append(
            (
                feature_no,
                [start + i * ((end - start) / bins) for i in range(bins)] + [end],
            )
        )
    edges_df = create_local_df(
        df.sparkSession, edge_rows, f"{FEATURE_NO} int, edges array<double>"
    )

    edges = F.col("edges")
    in_range_df = values_df.join(F.broadcast(edges_df), FEATURE_NO).filter(
        F.col("value").between(edges[0], edges[bins])
    )
    counts_df = (
        with_bin(in_range_df, "value", edges, bins + 1)
        .groupBy(FEATURE_NO, (F.least("bin_no", F.lit(bins)) - 1).alias("bin_no"))
        .count()
    )
    all_bins_df = edges_df.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    return with_feature_name(
        all_bins_df.join(counts_df, [FEATURE_NO, "bin_no"], "left"), features
    ).select(
        "feature",
        "bin_no",
        F.get(edges, "bin_no").alias("low"),
        F.get(edges, F.col("bin_no") + 1).alias("high"),
        F.coalesce("count", F.lit(0)).alias("n"),
    )
