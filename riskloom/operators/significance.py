"""Paired significance test for the Gini difference between two models (DeLong et al., 1988).

Errors of two models on the same clients are correlated, so their difference has far lower variance than either Gini.
The test uses each client's *placement value*: the fraction of the other class that a model ranks correctly against
that client. Placements come from running totals over the distinct PDs, which avoids comparing clients pairwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.columns import KEY, LABEL, PD
from riskloom.functions.numeric import to_exact_decimal
from riskloom.operators.metrics import roc_points
from riskloom.sources.scratch import materialize_to_parquet, workspace

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96

_PAIR, _SIDES = ["model_a", "model_b"], ("a", "b")


def get_latest_scores(scores_df: DataFrame) -> DataFrame:
    """Return the latest PD by ``scored_at`` per ``model_name`` and client, breaking ties by the highest PD."""
    return scores_df.groupBy("model_name", KEY, LABEL).agg(
        F.max(F.struct("scored_at", PD))[PD].alias(PD)
    )


def _compute_delong_placements(paired_df: DataFrame) -> DataFrame:
    """Return doubled placement counts per pair, ``side`` and ``pd``: ``over`` for defaults, ``under`` for goods."""
    long_df = paired_df.select(
        *_PAIR, LABEL, F.posexplode(F.array("pd_a", "pd_b")).alias("side", PD)
    )
    return roc_points(long_df, [*_PAIR, "side"]).selectExpr(
        *_PAIR,
        "side",
        "threshold as pd",
        "2 * (negatives_total - fp) + negatives as over",
        "2 * tp - positives as under",
    )


def compare_model_ginis(scores_df: DataFrame, z: float = Z_95) -> DataFrame:
    """Compare each pair of models on their common clients, given one PD per ``model_name`` and client.

    For each ``model_a < model_b``, return ``n``, ``defaults``, both Ginis, ``gini_gap``, its ``std_error``, the
    interval ``ci_low`` to ``ci_high`` (``z`` standard errors each way), and ``significant`` if that excludes 0. Ties
    count as half. With fewer than two clients in either class, the estimates are null and ``significant`` is false.
    """
    is_default = F.col(LABEL) == 1
    n_defaults = F.count_if(is_default)
    n_goods = F.count_if(~is_default)

    def gini(side: str) -> Column:
        return (
            F.sum(F.when(is_default, to_exact_decimal(f"wins_{side}"))).cast("double")
            / (1.0 * n_defaults * n_goods)
            - 1
        )

    def variance_of_mean(in_class: Column, n_class: Column, n_other: Column) -> Column:
        return (
            F.var_samp(F.when(in_class, F.col("wins_a") - F.col("wins_b")))
            / F.pow(2 * n_other, 2)
            / n_class
        )

    with workspace(scores_df.sparkSession) as scratch:
        scores_df = scratch.store(scores_df)
        left_df, right_df = (
            scores_df.selectExpr(
                KEY, LABEL, f"model_name as model_{s}", f"pd as pd_{s}"
            )
            for s in _SIDES
        )
        paired_df = scratch.store(
            left_df.join(right_df, [KEY, LABEL]).filter("model_a < model_b").drop(KEY)
        )
        placements_df = scratch.store(_compute_delong_placements(paired_df))
        for index, side in enumerate(_SIDES):
            side_df = placements_df.filter(F.col("side") == index).withColumnRenamed(
                PD, f"pd_{side}"
            )
            placement = (
                F.when(is_default, F.col("over"))
                .otherwise(F.col("under"))
                .alias(f"wins_{side}")
            )
            paired_df = paired_df.join(side_df, [*_PAIR, f"pd_{side}"]).select(
                *paired_df.columns, placement
            )

        std_error = 2 * F.sqrt(
            variance_of_mean(is_default, n_defaults, n_goods)
            + variance_of_mean(~is_default, n_goods, n_defaults)
        )
        estimates = {
            "gini_a": gini("a"),
            "gini_b": gini("b"),
            "gini_gap": gini("a") - gini("b"),
            "std_error": std_error,
        }
        is_estimable = F.least(n_defaults, n_goods) > 1
        estimate_cols = [
            F.when(is_estimable, estimate).alias(name)
            for name, estimate in estimates.items()
        ]
        gaps_df = materialize_to_parquet(
            paired_df.groupBy(_PAIR).agg(
                F.count("*").alias("n"), n_defaults.alias("defaults"), *estimate_cols
            )
        )

    low, high = (F.col("gini_gap") + sign * z * F.col("std_error") for sign in (-1, 1))
    return gaps_df.withColumns(
        {
            "ci_low": low,
            "ci_high": high,
            "significant": ((low > 0) | (high < 0)).eqNullSafe(True),
        }
    )
