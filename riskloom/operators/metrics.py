"""Discrimination and calibration metrics for probability of default (PD) models.

Every operator takes rows with ``pd`` and ``target`` and a list of grouping columns, so one job can evaluate
any number of models, folds or months.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.columns import KEY, LABEL, PD
from riskloom.functions.numeric import double_array, to_exact_decimal
from riskloom.functions.risk import credit_score, risk_segment
from riskloom.operators.ordering import with_running_totals, with_bin
from riskloom.sources.scratch import materialize

RANKING_METRICS = ("roc_auc", "gini", "ks", "pr_auc")

# A more complex model replaces the scorecard only if its Gini is higher by more than this margin.
CHAMPION_MARGIN = 0.03


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    """Return the rows of a score log whose PD is in [0, 1]."""
    return scores_df.filter(F.col(PD).between(0, 1))


def with_outcomes(
    scores_df: DataFrame, applications_df: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Join valid scores to labelled applications, adding the label and the application columns in ``extra_cols``.

    Applications are unique on the join key, so the join cannot duplicate scores. If one client dominates
    the log, adaptive query execution splits the skewed partition.
    """
    return filter_valid_scores(scores_df).join(
        applications_df.select(KEY, LABEL, *extra_cols), KEY
    )


def count_outcomes() -> list[Column]:
    """Return aggregate expressions that count defaults (``positives``) and non-defaults (``negatives``)."""
    return [
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count_if(F.col(LABEL) == 0).alias("negatives"),
    ]


def _accumulate_roc_points(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Convert outcome counts per distinct PD into ROC curve points."""
    points_df = with_running_totals(
        counts_df, by, [F.col(PD).desc()], ["positives", "negatives"]
    )
    return points_df.withColumnsRenamed(
        {PD: "threshold", "positives_so_far": "tp", "negatives_so_far": "fp"}
    ).withColumns(
        {
            "tpr": F.try_divide("tp", "positives_total"),
            "fpr": F.try_divide("fp", "negatives_total"),
        }
    )


def roc_points(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one ROC point per distinct PD, used as the ``threshold`` at or above which applications are flagged.

    ``positives`` and ``negatives`` count the rows with exactly that PD; ``tp`` and ``fp`` count the flagged rows.
    Ties are combined by map-side aggregation, so a very common PD does not become a hot key.
    """
    return _accumulate_roc_points(scored_df.groupBy(*by, PD).agg(*count_outcomes()), by)


def _summarise(points_df: DataFrame, by: Sequence[str]) -> DataFrame:
    positives, negatives, tp, fp = map(F.col, ("positives", "negatives", "tp", "fp"))
    defaults = F.sum(positives)
    goods = F.sum(negatives)
    # Count pairs with exact integer arithmetic so that models that rank equally well get an identical AUC.
    doubled_u_statistic = F.sum(
        to_exact_decimal(negatives) * to_exact_decimal(2 * tp - positives)
    ).cast("double")
    auc = F.try_divide(doubled_u_statistic, 2.0 * defaults * goods)
    metrics = {
        "roc_auc": auc,
        "gini": 2 * auc - 1,
        "ks": F.max(F.col("tpr") - F.col("fpr")),
        "pr_auc": F.when(
            goods > 0, F.try_divide(F.sum(positives * (tp / (tp + fp))), defaults)
        ),
    }
    return points_df.groupBy(*by).agg(
        F.coalesce(defaults + goods, F.lit(0)).alias("n"),
        F.coalesce(defaults, F.lit(0)).alias("defaults"),
        (
            F.sum(F.col("threshold") * (positives + negatives)) / (defaults + goods)
        ).alias("mean_pd"),
        *[metric.alias(name) for name, metric in metrics.items()],
    )


def compute_discrimination_metrics(
    scored_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``defaults``, ``mean_pd`` and four exact ranking metrics (null if a class is absent) per group.

    ``roc_auc`` counts ties as half, ``ks`` is one-sided, and ``pr_auc`` is step-wise average precision.
    """
    return _summarise(roc_points(scored_df, by), by)


def approx_discrimination_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), max_error: float = 0.005
) -> DataFrame:
    """Compute exact counts and approximate ROC AUC, Gini and KS from one quantile sketch per class.

    Each class is approximated by equally weighted quantiles. Its CDF error is at most a quarter of
    ``max_error``, regardless of ties or skew, and the AUC and KS errors are at most the sum of both
    classes' errors. Only bounded-size sketches are shuffled, rather than all distinct scores.
    """
    n_quantiles = int(4 / max_error)
    probabilities = double_array(
        (step + 0.5) / n_quantiles for step in range(n_quantiles)
    )
    sketch = F.percentile_approx(PD, probabilities, 2 * n_quantiles).alias("quantiles")
    # Sketches depend on merge order, so materialize them to avoid recomputation after an executor is lost.
    sketches_df = materialize(
        scored_df.groupBy(*by, LABEL).agg(F.count("*").alias("size"), sketch)
    )
    step, size = F.col("step"), F.col("size")
    weight = F.round((step + 1) * size / n_quantiles).cast("bigint") - F.round(
        step * size / n_quantiles
    ).cast("bigint")
    counts_df = (
        sketches_df.select(
            *by, LABEL, size, F.posexplode("quantiles").alias("step", PD)
        )
        .filter(weight > 0)
        .groupBy(*by, PD)
        .agg(
            F.sum(weight * F.col(LABEL)).alias("positives"),
            F.sum(weight * (1 - F.col(LABEL))).alias("negatives"),
        )
    )
    return _summarise(_accumulate_roc_points(counts_df, by), by).select(
        *by, "n", "defaults", "roc_auc", "gini", "ks"
    )


def find_youden_threshold(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find the rejection threshold that maximizes Youden's J (``tpr - fpr``), breaking ties by highest PD.

    If no threshold has a positive J, the threshold is infinite (rejecting nobody) and the rates are 0.
    """
    scaled_j = to_exact_decimal("tp") * to_exact_decimal(
        "negatives_total"
    ) - to_exact_decimal("fp") * to_exact_decimal("positives_total")
    candidates = F.struct(scaled_j.alias("advantage"), "threshold", "tpr", "fpr")
    best_df = (
        roc_points(scored_df, by)
        .groupBy(*by)
        .agg(F.max(F.when(scaled_j > 0, candidates)).alias("best"))
    )
    tpr, fpr = (F.coalesce(f"best.{rate}", F.lit(0.0)) for rate in ("tpr", "fpr"))
    return best_df.select(
        *by,
        F.coalesce("best.threshold", F.lit(float("inf"))).alias("threshold"),
        tpr.alias("tpr"),
        fpr.alias("fpr"),
        (tpr - fpr).alias("youden_j"),
    )


def _aggregate_probability_bins(
    scored_df: DataFrame, by: Sequence[str], bins: int, right_closed: bool
) -> DataFrame:
    edges = double_array(i * (1 / bins) for i in range(1, bins))
    error = F.col(PD) - F.col(LABEL)
    return (
        with_bin(scored_df, PD, edges, bins - 1, right_closed=right_closed)
        .groupBy(*by, "bin_no")
        .agg(
            F.count("*").alias("n"),
            F.avg(PD).alias("mean_pd"),
            F.avg(LABEL).alias("default_rate"),
            F.sum(error * error).alias("squared_error"),
        )
    )


def calibration_errors(
    scored_df: DataFrame, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute ``n``, the Brier score and the expected calibration error (ECE) over left-closed bins, per group."""
    abs_error = F.abs(F.col("default_rate") - F.col("mean_pd"))
    return (
        _aggregate_probability_bins(scored_df, by, bins, right_closed=False)
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n"),
            (F.sum("squared_error") / F.sum("n")).alias("brier"),
            (F.sum(F.col("n") * abs_error) / F.sum("n")).alias("ece"),
        )
    )


def compute_reliability_curve(
    scored_df: DataFrame, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute the mean PD and observed default rate in each non-empty, right-closed, equal-width bin."""
    return _aggregate_probability_bins(scored_df, by, bins, right_closed=True).drop(
        "squared_error"
    )


def backtest_segments(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the size, observed defaults, mean PD and mean score of each risk segment."""
    segments_df = scored_df.groupBy(*by, risk_segment(F.col(PD)).alias("segment")).agg(
        F.count("*").alias("n"),
        F.count_if(F.col(LABEL) == 1).alias("defaults"),
        F.avg(LABEL).alias("default_rate"),
        F.avg(PD).alias("mean_pd"),
        F.avg(credit_score(F.col(PD))).alias("mean_score"),
    )
    share = (F.col("n") / F.sum("n").over(Window.partitionBy(*by))).alias("share")
    return segments_df.select(
        *by, "segment", "n", share, "defaults", "default_rate", "mean_pd", "mean_score"
    )


def choose_champion(
    report_df: DataFrame,
    incumbent: str = "scorecard",
    margin: float = CHAMPION_MARGIN,
    tie_break: str = "model_name",
) -> DataFrame:
    """Rank a report with one row per ``model_name`` by ``gini``, and flag the champion model for production.

    The interpretable ``incumbent`` remains champion unless the best challenger beats it by more than ``margin``.
    """
    rank_window = Window.orderBy(F.col("gini").desc_nulls_last(), tie_break)
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_incumbent = F.col("model_name") == incumbent
    ranked_df = report_df.withColumns(
        {
            "gini_rank": F.row_number().over(rank_window),
            "gini_gap": F.col("gini")
            - F.max(F.when(is_incumbent, F.col("gini"))).over(full_window),
        }
    )
    promote_challenger = (F.max("gini_gap").over(full_window) > margin) | ~F.bool_or(
        is_incumbent
    ).over(full_window)
    return ranked_df.withColumn(
        "is_champion",
        F.when(promote_challenger, F.col("gini_rank") == 1).otherwise(is_incumbent),
    )


def with_mean_row(
    per_fold_df: DataFrame, fold_col: str, metrics: Sequence[str]
) -> DataFrame:
    """Add a ``mean`` row to a per-fold report, summing the counts and averaging the metrics."""
    totals = [F.sum(name).alias(name) for name in ("n", "defaults")]
    return (
        per_fold_df.rollup(fold_col)
        .agg(*totals, *[F.avg(name).alias(name) for name in metrics])
        .withColumn(fold_col, F.coalesce(F.col(fold_col).cast("string"), F.lit("mean")))
    )
