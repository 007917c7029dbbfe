"""Running totals, ranking and binning that avoid processing a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import tolerance_lower_bound
from riskloom.sources.scratch import Materializer, materialize
from riskloom.sources.small_tables import null_safe_join, materialize_lookup_table


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    count_cols: Sequence[str],
    n_partitions: int | None = None,
    materializer: Materializer | None = None,
) -> DataFrame:
    """For each of ``count_cols``, add its running sum ``<name>_so_far`` and its group total ``<name>_total``.

    A window partitioned by ``by`` would sort each group in a single task. Instead, rows are range-partitioned into
    roughly equal sizes, regardless of skew. Each partition is summed independently and offset by the totals of
    the preceding partitions. ``order_by`` defines the summation order and must have no ties within a group.

    ``n_partitions`` sets the number of range partitions, with one task each; otherwise the session config applies.
    ``materializer`` persists the partitions, by default as a checkpoint.
    """
    partitioned_df = (
        df.repartitionByRange(n_partitions, *by, *order_by)
        if n_partitions
        else df.repartitionByRange(*by, *order_by)
    )
    # Range boundaries are sampled, so materialize the result to give every consumer the same partitioning.
    materialized_df = (materializer or materialize)(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    )
    range_keys = [*by, "_range"]

    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        materialized_df.groupBy(*range_keys)
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .select(
            *range_keys,
            *[
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                    f"{name}_so_far"
                )
                for name in count_cols
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in count_cols
            ],
        )
    )
    if n_partitions:
        joined_df = null_safe_join(
            materialized_df.hint("merge"),
            materialize_lookup_table(offsets_df),
            range_keys,
        ).repartitionById(n_partitions, "_range")
    else:
        joined_df = null_safe_join(materialized_df, offsets_df, range_keys)
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return joined_df.withColumns(
        {
            f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(running_window)
            for name in count_cols
        }
    )


def with_bin(
    df: DataFrame,
    value_col: str,
    edges: Column,
    max_edges: int,
    *,
    right_closed: bool = False,
) -> DataFrame:
    """Add ``bin_no``: the number of ascending ``edges`` that are less than or equal to ``value_col``.

    With ``right_closed``, a value on an edge belongs to the lower bin. ``edges`` may differ from row to
    row. The binary search is unrolled into a few projections, which stay within whole-stage codegen.
    """
    bin_no = F.col("bin_no")
    df = df.withColumn("bin_no", F.lit(0))
    for power in reversed(range(max_edges.bit_length())):
        stride = 1 << power
        edge = F.get(edges, bin_no + (stride - 1))
        is_past_edge = (
            F.col(value_col) > edge if right_closed else F.col(value_col) >= edge
        )
        df = df.withColumn("bin_no", bin_no + F.when(is_past_edge, stride).otherwise(0))
    return df


def with_rank(
    summary_df: DataFrame, rank_col: str, value: Column, tie_break: str
) -> DataFrame:
    """Rank the rows of a per-feature summary by descending ``value``, with nulls last.

    Values that differ only by floating-point summation error are ties, ordered by ``tie_break``. The summary is
    sorted in a single task, so it must have one row per feature rather than per application.
    """
    desc_window = Window.orderBy(value.desc_nulls_last(), tie_break)
    previous_value = F.lag(value).over(desc_window)
    is_new_tier = F.coalesce(
        value < tolerance_lower_bound(previous_value), previous_value.isNotNull()
    )
    return (
        summary_df.withColumn("_step", is_new_tier.cast("int"))
        .withColumn("_tier", F.sum("_step").over(desc_window))
        .withColumn(rank_col, F.row_number().over(Window.orderBy("_tier", tie_break)))
        .drop("_step", "_tier")
    )
