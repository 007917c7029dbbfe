"""Compute exact or approximate (bounded rank error) quantiles without a full sort.

Spark's ``percentile`` gathers every distinct value of a group in one task. Here a first pass builds a
histogram over a fixed logarithmic grid, which identifies the cell that contains each target rank. A
second pass shuffles only the distinct values inside those few cells. It is skipped for a cell that holds
a single distinct value, or so few values that its min and max are within the allowed rank error.

Unlike a sketch, the result does not depend on the order or the partitioning of the rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.long_form import (
    FEATURE_NO,
    PER_FEATURE,
    unpivot_numeric_non_null,
)
from riskloom.operators.ordering import with_running_totals
from riskloom.sources.small_tables import (
    collect_small,
    null_safe_join,
    materialize_lookup_table,
)

CELLS_PER_E_FOLD = 512
# The natural logarithm of every finite, positive double lies between -750 and 750.
MAX_LOGARITHM = 750
# A cell with more values than this is sorted across multiple tasks instead of one.
MAX_VALUES_PER_TASK = 5_000_000

# Rank error used by the approximate reports, as a fraction of the value count.
RANK_ERROR = 0.001

# Maps (n values, k, parts) to the zero-based position of quantile k / parts, scaled by `parts`.
Position = Callable[[Column, Column, int], Column]


def interpolated(n: Column, k: Column, parts: int) -> Column:
    """Return the scaled position ``q * (n - 1)``, for linear interpolation between adjacent values."""
    return k * (n - 1)


def nearest(n: Column, k: Column, parts: int) -> Column:
    """Return the scaled position of the value nearest to position ``q * (n - 1)``, rounding half up."""
    return _floor_divide(2 * k * (n - 1) + parts, 2 * parts) * parts


def covering(n: Column, k: Column, parts: int) -> Column:
    """Return the scaled position of the smallest value whose empirical CDF is at least ``q``."""
    return _floor_divide(F.greatest(k * n - 1, F.lit(0)), parts) * parts


def _floor_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _grid_cell(value: Column) -> Column:
    """Map a value to a monotonically non-decreasing cell index. There are at most about 1.5 million cells."""
    logarithm = F.least(F.log(F.abs(value)), F.lit(MAX_LOGARITHM)) + MAX_LOGARITHM
    return F.coalesce(
        (F.signum(value) * logarithm * CELLS_PER_E_FOLD).cast("int"), F.lit(0)
    )


def count_grid_cells(values_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``cell_size``, ``lowest`` and ``highest`` per group and grid ``cell`` (the first pass)."""
    grouped = values_df.groupBy(*group_cols, _grid_cell(F.col("value")).alias("cell"))
    return grouped.agg(
        F.count("*").alias("cell_size"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )


def pooled(
    counts: DataFrame, group_cols: Sequence[Column | str], size_cols: Sequence[str]
) -> DataFrame:
    """Merge the counts of disjoint value sets: sum ``size_cols`` and keep the overall ``lowest`` and ``highest``."""
    min_max_aggs = F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
    return counts.groupBy(*group_cols).agg(
        *[F.sum(name).alias(name) for name in size_cols], *min_max_aggs
    )


def _find_target_cells(
    counts: DataFrame, group_cols: Sequence[str], parts: int, position_fn: Position
) -> DataFrame:
    """Return the cells that contain a target rank, each with the offsets of its targets within the cell."""
    window = Window.partitionBy(*group_cols)
    n = F.col("n")
    start = F.col("cell_start")
    size = F.col("cell_size")

    def build_target(k: Column) -> Column:
        scaled_position = position_fn(n, k, parts)
        return F.struct(
            k.alias("k"),
            (_floor_divide(scaled_position, parts) - start).alias("first"),
            (_floor_divide(scaled_position + (parts - 1), parts) - start).alias("last"),
            (scaled_position % parts / parts).alias("weight"),
        )

    # Every quantile method stays within two positions of k * n / parts.
    first_k = F.greatest(F.ceil((start - 2) * parts / n), F.lit(0))
    last_k = F.least(F.floor((start + size + 2) * parts / n), F.lit(parts))
    candidate_ks = F.when(first_k <= last_k, F.sequence(first_k, last_k))
    targets = F.filter(
        F.transform(candidate_ks, build_target),
        lambda t: (t["last"] >= 0) & (t["first"] < size),
    )
    return (
        counts.withColumns(
            {
                "n": F.sum(size).over(window),
                "cell_start": F.sum(size).over(window.orderBy("cell")) - size,
            }
        )
        .select(
            *group_cols, "cell", "n", size, "lowest", "highest", targets.alias("wanted")
        )
        .filter(F.size("wanted") > 0)
    )


def _is_cell_resolved(rank_error: float) -> Column:
    return (F.col("lowest") == F.col("highest")) | (
        F.col("cell_size") <= 2 * rank_error * F.col("n")
    )


def compute_quantiles(
    values_df: DataFrame,
    group_cols: Sequence[str],
    parts: int,
    position_fn: Position = interpolated,
    *,
    rank_error: float = 0.0,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Return ``n`` and ``quantiles`` per group: the ``parts + 1`` quantiles of ``value`` from minimum to maximum.

    ``value`` must be a double that is neither null nor NaN. With ``rank_error``, each result may be up to
    ``rank_error * n`` positions away from the exact quantile; the minimum and maximum stay exact.
    """
    target_cells = materialize_lookup_table(
        _find_target_cells(
            count_grid_cells(values_df, group_cols), group_cols, parts, position_fn
        )
    )
    return _resolve_quantiles(
        target_cells, values_df, group_cols, rank_error, max_values_per_task
    )


def feature_quantiles(
    df: DataFrame,
    features: Sequence[str],
    parts: int,
    position_fn: Position = interpolated,
    *,
    rank_error: float = 0.0,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Compute ``quantiles`` per ``feature_no`` of a wide table. The second pass reads only unresolved features.

    Pass ``counts`` to reuse a precomputed ``count_grid_cells`` result per ``feature_no`` for the same rows.
    """
    if counts is None:
        counts = count_grid_cells(unpivot_numeric_non_null(df, features), PER_FEATURE)
    target_cells = materialize_lookup_table(
        _find_target_cells(counts, PER_FEATURE, parts, position_fn)
    )
    unresolved_df = (
        target_cells.filter(~_is_cell_resolved(rank_error))
        .select(FEATURE_NO)
        .distinct()
    )
    feature_indices = sorted(
        index for (index,) in collect_small(unresolved_df, "features")
    )
    values_df = unpivot_numeric_non_null(
        df, [features[index] for index in feature_indices]
    )
    values_df = values_df.withColumn(
        FEATURE_NO,
        F.zeroifnull(F.get(F.lit(feature_indices).cast("array<int>"), FEATURE_NO)),
    )
    return _resolve_quantiles(
        target_cells, values_df, PER_FEATURE, rank_error, MAX_VALUES_PER_TASK
    )


def _resolve_quantiles(
    target_cells: DataFrame,
    values_df: DataFrame,
    group_cols: Sequence[str],
    rank_error: float,
    max_values_per_task: int,
) -> DataFrame:
    """Compute quantiles from the target cells (the second pass). ``values_df`` may omit fully resolved groups."""
    cell_keys = [*group_cols, "cell"]
    size = F.col("cell_size")
    is_resolved = _is_cell_resolved(rank_error)
    binned_df = values_df.select(
        *group_cols, "value", _grid_cell(F.col("value")).alias("cell")
    )
    half_size = _floor_divide(size, 2)
    min_max_rows = F.stack(
        F.lit(2), F.col("lowest"), size - half_size, F.col("highest"), half_size
    ).alias("value", "copies")
    unresolved_cells = target_cells.filter(~is_resolved)
    unresolved_values = null_safe_join(
        binned_df, unresolved_cells.select(*cell_keys), cell_keys, "left_semi"
    ).select(*cell_keys, "value", F.lit(1))
    value_counts = (
        target_cells.filter(is_resolved)
        .select(*cell_keys, min_max_rows)
        .union(unresolved_values)
        .groupBy(*cell_keys, "value")
        .agg(F.sum("copies").alias("copies"))
    )
    if unresolved_cells.filter(size > max_values_per_task).isEmpty():
        ranked_df = value_counts.withColumn(
            "copies_so_far",
            F.sum("copies").over(Window.partitionBy(*cell_keys).orderBy("value")),
        )
    else:
        ranked_df = with_running_totals(
            value_counts, cell_keys, [F.col("value")], ["copies"]
        )

    cumulative_count = F.col("copies_so_far")
    lower, upper = F.min("value"), F.max("value")
    quantile = F.when(lower == upper, lower).otherwise(
        lower + F.col("weight") * (upper - lower)
    )
    return (
        null_safe_join(ranked_df, target_cells, cell_keys)
        .select(
            *group_cols, "n", "value", "copies", cumulative_count, F.inline("wanted")
        )
        .filter(
            (F.col("first") < cumulative_count)
            & (F.col("last") >= cumulative_count - F.col("copies"))
        )
        .repartition(*group_cols)
        .groupBy(*group_cols, "n", "k", "weight")
        .agg(quantile.alias("quantile"))
        .groupBy(*group_cols, "n")
        .agg(F.sort_array(F.collect_list("quantile")).alias("quantiles"))
    )
