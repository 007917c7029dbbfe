"""Supervised feature binning, weight of evidence (WoE) and information value (IV).

Input rows are only aggregated, never collected. All features share the same passes over the data, and each
cut point search runs on a bounded number of counts per feature.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.columns import (
    FOLD,
    LABEL,
    feature_columns,
    numeric_features,
    text_features,
)
from riskloom.functions.numeric import distinct_ascending, just_above, sql_double
from riskloom.functions.text import NULL_CATEGORY, quoted
from riskloom.kernels.fitting import best_monotone_cuts
from riskloom.kernels.turning_bins import best_cuts_with_one_turn
from riskloom.models.scorecard import NULL_BIN
from riskloom.operators.long_form import (
    FEATURE_NO,
    PER_FEATURE,
    unpivot_categorical,
    build_feature_lookup,
    unpivot_numeric,
    unpivot_numeric_non_null,
    with_feature_name,
)
from riskloom.operators.ordering import with_running_totals, with_bin, with_rank
from riskloom.operators.quantiles import (
    count_grid_cells,
    covering,
    feature_quantiles,
    pooled,
)
from riskloom.session import run_concurrently
from riskloom.sources.dictionaries import estimate_dictionary_sizes, add_lookup_column
from riskloom.sources.scratch import materialize_to_parquet
from riskloom.sources.small_tables import collect_small, materialize_lookup_table

FINE_BINS = 20
# Supervised binning considers more cut points than the fine bins have. They need not be evenly spaced.
CANDIDATE_BINS = 40
CANDIDATE_RANK_ERROR = 0.005
MIN_BIN_SHARE = 0.05
MIN_INFORMATION_VALUE = 0.02


class ClassTotals(NamedTuple):
    """Counts of non-defaulted (``goods``) and defaulted (``bads``) rows."""

    goods: int
    bads: int

    def checked(self) -> "ClassTotals":
        """Return these totals, raising ``ValueError`` if either class is empty."""
        if not all(self):
            raise ValueError(
                f"Fitting needs both classes, but got {self.goods} good loans and {self.bads} defaults."
            )
        return self


def compute_class_totals(labelled: DataFrame) -> ClassTotals:
    """Count the rows in each class."""
    return ClassTotals(
        *labelled.agg(
            F.count_if(F.col(LABEL) == 0), F.count_if(F.col(LABEL) == 1)
        ).first()
    )


def _bin_count_aggregates() -> list[Column]:
    return [F.count("*").alias("n"), F.count_if(F.col(LABEL) == 1).alias("bads")]


def with_woe_and_iv(bins_df: DataFrame, totals: ClassTotals) -> DataFrame:
    """Add ``woe = ln(good share / bad share)`` and ``iv`` to bins with ``n`` and ``bads`` columns.

    A bin with an empty class is smoothed by adding 0.5 to both counts. Both columns are null if a class is
    absent from the whole dataset.
    """
    goods = F.col("n") - F.col("bads")
    bads = F.col("bads")
    smoothing = F.when((goods == 0) | (bads == 0), 0.5).otherwise(0.0)
    good_share = F.try_divide(goods + smoothing, F.lit(totals.goods))
    bad_share = F.try_divide(bads + smoothing, F.lit(totals.bads))
    woe = F.log(good_share / bad_share)
    return bins_df.withColumns({"woe": woe, "iv": (good_share - bad_share) * woe})


def _compute_quantile_edges(
    labelled: DataFrame,
    features: Sequence[str],
    n_bins: int,
    rank_error: float = 0.0,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Compute the inner ``edges`` of right-closed bins for each ``feature_no`` from its distinct quantiles."""
    quantiles_df = feature_quantiles(
        labelled, features, n_bins, covering, rank_error=rank_error, counts=counts
    )
    edges = F.transform(
        distinct_ascending(F.slice("quantiles", 2, n_bins - 1)), just_above
    )
    return materialize_lookup_table(
        quantiles_df.select(FEATURE_NO, edges.alias("edges"))
    )


def _with_quantile_bin(
    df: DataFrame, value_col: str, edges_df: DataFrame, n_bins: int
) -> DataFrame:
    binned = with_bin(
        df.join(edges_df, FEATURE_NO, "left"),
        value_col,
        F.col("edges"),
        n_bins - 1,
        right_closed=True,
    )
    return binned.withColumn(
        "bin_no", F.when(F.col(value_col).isNotNull(), F.col("bin_no"))
    )


def _aggregate_quantile_bins(
    labelled: DataFrame,
    features: Sequence[str],
    edges_df: DataFrame,
    n_bins: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate counts, min and max per bin from ``_compute_quantile_edges``. Null values get a null ``bin_no``."""
    return (
        _with_quantile_bin(
            unpivot_numeric(labelled, features, [LABEL, *group_cols]),
            "value",
            edges_df,
            n_bins,
        )
        .groupBy(*group_cols, FEATURE_NO, "bin_no")
        .agg(
            *_bin_count_aggregates(),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )


def compute_candidate_bins_by_fold(
    labelled: DataFrame, n_folds: int
) -> list[DataFrame]:
    """For each ``fold``, return the candidate bins that ``bin_numeric_features`` would compute from the other folds.

    All folds and features share the same two passes. Counts are grouped by fold and by the union of all folds' edges,
    so each fold's bins can be re-aggregated exactly, with no leakage from its held-out rows.
    """
    features = numeric_features(labelled)
    train_filters = [F.col(FOLD) != fold for fold in range(n_folds)]
    cell_counts = materialize_to_parquet(
        count_grid_cells(
            unpivot_numeric_non_null(labelled, features, [FOLD]), [FOLD, FEATURE_NO]
        )
    )

    def compute_fold_edges(train_filter: Column) -> DataFrame:
        counts = pooled(
            cell_counts.where(train_filter), [FEATURE_NO, "cell"], ["cell_size"]
        )
        return _compute_quantile_edges(
            labelled.where(train_filter),
            features,
            CANDIDATE_BINS,
            CANDIDATE_RANK_ERROR,
            counts,
        )

    fold_edges = run_concurrently(
        labelled.sparkSession,
        [partial(compute_fold_edges, train_filter) for train_filter in train_filters],
    )
    all_edges = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("edges")))
    ).alias("edges")
    all_edges_df = materialize_lookup_table(
        reduce(DataFrame.union, fold_edges).groupBy(FEATURE_NO).agg(all_edges)
    )
    partial_counts = materialize_to_parquet(
        _aggregate_quantile_bins(
            labelled, features, all_edges_df, n_folds * CANDIDATE_BINS, [FOLD]
        )
    )

    def aggregate_fold_bins(train_filter: Column, edges_df: DataFrame) -> DataFrame:
        rebinned = _with_quantile_bin(
            partial_counts.where(train_filter), "lowest", edges_df, CANDIDATE_BINS
        )
        return pooled(rebinned, [FEATURE_NO, "bin_no"], ["n", "bads"])

    return list(map(aggregate_fold_bins, train_filters, fold_edges))


def count_categories(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count rows (``n``) and defaults (``bads``) per ``feature_no`` and ``category`` in a single pass."""
    return (
        unpivot_categorical(labelled, features, [LABEL])
        .groupBy(FEATURE_NO, "category")
        .agg(*_bin_count_aggregates())
    )


@dataclass(frozen=True)
class FineBins:
    """Fine classing: quantile bins defined by ``edges`` for numeric features, and one bin per category otherwise.

    ``evidence`` holds the counts, ``woe`` and ``iv`` per ``feature`` and ``bin``.
    """

    edges: DataFrame
    evidence: DataFrame

    @classmethod
    def learn(cls, labelled: DataFrame, n_bins: int = FINE_BINS) -> "FineBins":
        """Fit fine bins to ``labelled``, which is scanned several times and should be materialized."""
        numeric_cols = numeric_features(labelled)
        categorical_cols = text_features(labelled)
        edges_df, totals = run_concurrently(
            labelled.sparkSession,
            [
                lambda: _compute_quantile_edges(labelled, numeric_cols, n_bins),
                lambda: compute_class_totals(labelled),
            ],
        )
        numeric_bins = with_feature_name(
            _aggregate_quantile_bins(labelled, numeric_cols, edges_df, n_bins),
            numeric_cols,
        ).select(
            "feature",
            F.coalesce(F.col("bin_no").cast("string"), F.lit(NULL_CATEGORY)).alias(
                "bin"
            ),
            "n",
            "bads",
        )
        category_bins = with_feature_name(
            count_categories(labelled, categorical_cols), categorical_cols
        )
        goods = F.col("n") - F.col("bads")
        default_rate = F.col("bads") / F.col("n")
        woe_df = with_woe_and_iv(
            numeric_bins.union(
                category_bins.select("feature", "category", "n", "bads")
            ),
            totals,
        )
        evidence = woe_df.select(
            "feature",
            "bin",
            goods.alias("goods"),
            "bads",
            default_rate.alias("default_rate"),
            "woe",
            "iv",
        )
        return cls(
            with_feature_name(edges_df, numeric_cols).select("feature", "edges"),
            evidence,
        )

    def stored(self) -> "FineBins":
        """Return a copy with ``evidence`` materialized, so that repeated reads do not recompute it."""
        return replace(self, evidence=materialize_to_parquet(self.evidence))

    def weigh(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Select ``features`` from ``df`` and replace each value with the WoE of its bin."""
        woe_df = self.evidence.select("feature", F.col("bin").alias("category"), "woe")
        df = df.select(*map(quoted, features))
        lookup_sizes = estimate_dictionary_sizes(woe_df)
        numeric_cols = numeric_features(df)
        edges_by_feature = dict(collect_small(self.edges, "bin edges"))
        woe_by_bin = {
            row[:2]: row["woe"]
            for row in collect_small(
                woe_df.where(F.col("feature").isin(numeric_cols)), "bins"
            )
        }

        def encode_numeric(name: str) -> Column:
            value = f"nanvl(double({quoted(name)}), null)"
            edges = edges_by_feature.get(name, [])
            predicates = {NULL_CATEGORY: f"{value} is null"}
            predicates |= {
                str(bin_no): f"{value} <= {sql_double(edge)}"
                for bin_no, edge in enumerate(edges)
            }
            predicates[str(len(edges))] = "true"
            branches = [
                f"when {predicate} then {sql_double(woe_by_bin.get((name, key), 0.0))}"
                for key, predicate in predicates.items()
            ]
            return F.expr(f"case {' '.join(branches)} end")

        for name in text_features(df):
            lookup_df = woe_df.where(F.col("feature") == name).drop("feature")
            df = (
                add_lookup_column(
                    df, name, lookup_df, lookup_sizes.get(name, 0), "_woe"
                )
                .withColumn(name, F.zeroifnull("_woe"))
                .drop("_woe")
            )
        return df.withColumns({name: encode_numeric(name) for name in numeric_cols})


def rank_by_information_value(
    evidence: DataFrame, df: DataFrame, min_iv: float = MIN_INFORMATION_VALUE
) -> DataFrame:
    """Rank the features of ``df`` by total ``iv`` and flag those with at least ``min_iv`` as selected."""
    iv_totals = evidence.groupBy("feature").agg(
        F.count("*").cast("int").alias("n_bins"), F.sum("iv").alias("iv")
    )
    features_df = build_feature_lookup(df.sparkSession, feature_columns(df)).join(
        iv_totals, "feature", "left"
    )
    return with_rank(features_df, "iv_rank", F.col("iv"), FEATURE_NO).select(
        "feature",
        F.when(F.col("feature").isin(text_features(df)), "categorical")
        .otherwise("numerical")
        .alias("kind"),
        F.coalesce("n_bins", F.lit(0)).alias("n_bins"),
        "iv",
        F.coalesce(F.col("iv") >= min_iv, F.lit(False)).alias("selected"),
        "iv_rank",
    )


def bin_numeric_features(
    labelled: DataFrame,
    totals: ClassTotals | None = None,
    *,
    min_share: float = MIN_BIN_SHARE,
    allow_turn: bool = False,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Bin each numeric feature to maximize IV, subject to a monotonic default rate.

    Bin 0 holds nulls. Every other bin covers ``low <= value < high`` and at least ``min_share`` of the non-null
    values. Cut points are midpoints between adjacent values, so floating-point summation error cannot change a
    row's bin. With ``allow_turn``, the default rate may also have one peak or one valley. Pass ``candidates`` from
    ``compute_candidate_bins_by_fold`` to avoid recomputing them from ``labelled``.
    """
    features = numeric_features(labelled)
    total_goods, total_bads = totals or compute_class_totals(labelled)
    min_fraction = Fraction(str(min_share))

    def merge_bins(bins_pdf: pd.DataFrame) -> pd.DataFrame:
        feature_no = bins_pdf[FEATURE_NO].iloc[0]
        is_null = bins_pdf["bin_no"].isna()
        rows = [
            (feature_no, NULL_BIN, None, None, n, bads)
            for n, bads in bins_pdf.loc[is_null, ["n", "bads"]].to_numpy()
        ]
        if not is_null.all():
            sorted_pdf = bins_pdf[~is_null].sort_values("bin_no")
            n, bads, lowest, highest = (
                sorted_pdf[name].to_numpy()
                for name in ("n", "bads", "lowest", "highest")
            )
            solver_args = (
                n,
                bads,
                total_goods,
                total_bads,
                max(math.ceil(min_fraction * int(n.sum())), 1),
            )
            starts = (
                best_cuts_with_one_turn(*solver_args)[0]
                if allow_turn
                else best_monotone_cuts(*solver_args)
            )
            cuts = [
                None,
                *(highest[start - 1] / 2 + lowest[start] / 2 for start in starts[1:]),
                None,
            ]
            merged = zip(
                cuts,
                cuts[1:],
                np.add.reduceat(n, starts),
                np.add.reduceat(bads, starts),
                strict=False,
            )
            rows += [
                (feature_no, bin_no, *bin_stats)
                for bin_no, bin_stats in enumerate(merged, start=1)
            ]
        return pd.DataFrame(rows)

    if candidates is None:
        edges_df = _compute_quantile_edges(
            labelled, features, CANDIDATE_BINS, CANDIDATE_RANK_ERROR
        )
        candidates = _aggregate_quantile_bins(
            labelled, features, edges_df, CANDIDATE_BINS
        )
    schema = (
        f"{FEATURE_NO} int, bin_no int, low double, high double, n bigint, bads bigint"
    )
    bins_df = candidates.groupBy(FEATURE_NO).applyInPandas(merge_bins, schema)
    return with_feature_name(bins_df, features).select(
        "feature", "bin_no", "low", "high", "n", "bads"
    )


def bin_unimodal_features(
    labelled: DataFrame, *, fine_bins: int = FINE_BINS, min_share: float = MIN_BIN_SHARE
) -> DataFrame:
    """Merge each numeric feature's exact fine bins to maximize IV, allowing one peak or valley in the default rate.

    This preserves U-shaped and inverted-U risk patterns that monotonic binning flattens; ``trend`` reports the shape.
    Bin 0 holds nulls. Every other bin covers ``low < value <= high``, where each cut point is the largest value in the
    lower bin, and contains both classes and at least ``min_share`` of the non-null values. ``labelled`` should be
    materialized.
    """
    features = numeric_features(labelled)
    min_fraction = Fraction(str(min_share))
    edges_df, totals = run_concurrently(
        labelled.sparkSession,
        [
            lambda: _compute_quantile_edges(labelled, features, fine_bins),
            lambda: compute_class_totals(labelled),
        ],
    )
    total_goods, total_bads = totals

    def merge_bins(bins_pdf: pd.DataFrame) -> pd.DataFrame:
        is_null = bins_pdf["bin_no"].isna()
        rows = [
            (NULL_BIN, None, None, *counts)
            for counts in bins_pdf.loc[is_null, ["n", "bads"]].to_numpy()
        ]
        n, bads, highest = (
            bins_pdf[~is_null].sort_values("bin_no")[name].to_numpy()
            for name in ("n", "bads", "highest")
        )
        starts, trend = best_cuts_with_one_turn(
            n, bads, total_goods, total_bads, math.ceil(min_fraction * int(n.sum()))
        )
        if len(n):
            cuts = [None, *(highest[start - 1] for start in starts[1:]), None]
            merged = zip(
                cuts,
                cuts[1:],
                np.add.reduceat(n, starts),
                np.add.reduceat(bads, starts),
                strict=False,
            )
            rows += [
                (bin_no, *bin_stats) for bin_no, bin_stats in enumerate(merged, start=1)
            ]
        return pd.DataFrame(
            [(bins_pdf[FEATURE_NO].iloc[0], *row, trend) for row in rows]
        )

    schema = f"{FEATURE_NO} int, bin_no int, low double, high double, n bigint, bads bigint, trend string"
    bins_df = (
        _aggregate_quantile_bins(labelled, features, edges_df, fine_bins)
        .groupBy(FEATURE_NO)
        .applyInPandas(merge_bins, schema)
    )
    woe_df = with_woe_and_iv(with_feature_name(bins_df, features), totals)
    return woe_df.select(
        "feature", "bin_no", "low", "high", "n", "bads", "woe", "iv", "trend"
    )


def bin_categorical_features(
    labelled: DataFrame, *, min_share: float = MIN_BIN_SHARE
) -> DataFrame:
    """Return the counts and assigned bin for each category of each categorical feature. Bin 0 holds only nulls.

    Categories are sorted by default rate, and a cut is added once both the current bin and the remainder hold
    ``min_share`` of the non-null rows. To scale to any cardinality, only a few candidate cuts are considered: those
    around each multiple of a quarter of the minimum bin size, and the last one that leaves enough rows. This still
    guarantees that no resulting bin could be split into two bins of the minimum size.
    """
    features = text_features(labelled)
    min_fraction = Fraction(str(min_share))
    is_non_null = F.col("category") != NULL_CATEGORY
    counts = count_categories(labelled, features).withColumn(
        "known", F.when(is_non_null, F.col("n")).otherwise(0)
    )
    cumulative_df = with_running_totals(
        counts, PER_FEATURE, [F.col("bads") / F.col("n"), F.col("category")], ["known"]
    )

    total = F.col("known_total")
    end_offset = F.col("known_so_far")
    start_offset = end_offset - F.col("known")
    min_size = F.greatest(
        F.ceil(total * min_fraction.numerator / min_fraction.denominator), F.lit(1)
    )
    crosses_quarter_step = F.floor(4 * start_offset / min_size) < F.floor(
        4 * end_offset / min_size
    )
    is_last_valid_cut = (start_offset <= total - min_size) & (
        total - min_size < end_offset
    )

    def append_cut_if_valid(cuts: Column, candidate: Column) -> Column:
        both_large_enough = (candidate - F.element_at(cuts, -1) >= min_size) & (
            total - candidate >= min_size
        )
        return F.when(both_large_enough, F.array_append(cuts, candidate)).otherwise(
            cuts
        )

    candidates = F.sort_array(
        F.flatten(F.collect_list(F.array(start_offset, end_offset)))
    )
    cuts_df = (
        cumulative_df.where(crosses_quarter_step | is_last_valid_cut)
        .groupBy(FEATURE_NO, total)
        .agg(
            F.aggregate(
                candidates, F.array(F.lit(0)).cast("array<bigint>"), append_cut_if_valid
            ).alias("cuts")
        )
        .drop("known_total")
    )
    bin_no = F.when(
        is_non_null, F.size(F.filter("cuts", lambda cut: cut < end_offset))
    ).otherwise(NULL_BIN)
    # Safe to broadcast: cuts_df has one row per feature.
    binned = cumulative_df.join(F.broadcast(cuts_df), FEATURE_NO, "left")
    return with_feature_name(binned, features).select(
        "feature", "category", "n", "bads", bin_no.alias("bin_no")
    )
