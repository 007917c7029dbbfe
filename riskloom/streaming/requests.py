"""Streaming queries over scoring requests. Each counts a request exactly once and resumes after a restart.

The queries keep no executor state: a persistent id ledger deduplicates requests, however late a duplicate arrives.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.columns import PD
from riskloom.functions.dates import utc_date
from riskloom.functions.numeric import double_array
from riskloom.jobs.scoring import (
    QUARANTINE,
    RESPONSES,
    responses_to,
    without_accepted_bodies,
)
from riskloom.models import Model
from riskloom.operators.drift import ALERT_ABOVE, FrozenBaseline
from riskloom.operators.long_form import FEATURE_NO, unpivot_numeric, with_feature_name
from riskloom.operators.requests import (
    REQUEST_ID,
    build_accepted_features,
    check_requests,
    filter_invalid_requests,
)
from riskloom.operators.scoring import DEFAULT_POLICY, ScoringPolicy, score_rows
from riskloom.sources.small_tables import create_local_df
from riskloom.sources.storage import exists, join_path
from riskloom.streaming.feeds import start
from riskloom.streaming.ledger import BatchHandler, IdLedger
from riskloom.streaming.sinks import append_once, replace_partitions, replace_summary
from riskloom.streaming.totals import RunningTotals

ANSWERED_IDS = "answered_ids"
OUTCOME_COUNTS = "outcome_counts"
PD_HISTOGRAM = "pd_histogram"
DAILY_DRIFT = "daily_drift"
DAILY_SEGMENTS = "daily_segments"

REQUEST_DATE = "request_date"

# Upper bounds of the cumulative PD histogram.
PD_BOUNDS = (0.01, 0.05, 0.1, 0.2, 0.3, 0.5, 1.0)


def _get_accepted_requests(requests: DataFrame) -> DataFrame:
    return build_accepted_features(requests).withColumn(
        REQUEST_DATE, utc_date("submitted_at")
    )


def start_scoring(
    requests: DataFrame,
    model: Model,
    out_dir: str,
    policy: ScoringPolicy = DEFAULT_POLICY,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that scores valid requests into ``responses`` and appends invalid ones to ``quarantine``.

    The stream is stateless. The persistent ``answered_ids`` ledger drops duplicate requests, however late they arrive.
    """

    def score_batch(new_df: DataFrame, batch_id: int) -> None:
        checked_df = without_accepted_bodies(check_requests(new_df)).persist()
        try:
            append_once(
                responses_to(checked_df, model, policy), batch_id, out_dir, RESPONSES
            )
            append_once(
                filter_invalid_requests(checked_df), batch_id, out_dir, QUARANTINE
            )
        finally:
            checked_df.unpersist()

    ledger = IdLedger(join_path(out_dir, ANSWERED_IDS), REQUEST_ID)
    return start(
        requests, "append", ledger.once_each(score_batch), out_dir, RESPONSES, interval
    )


def _start_running_totals(
    requests: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    publish: BatchHandler,
    out_dir: str,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Aggregate each batch's new requests by ``keys`` and ``publish`` the running totals.

    If ``keys`` includes the request date, only the totals for the dates in the batch are published.
    """
    state_dir = join_path(out_dir, "books", name)
    totals = RunningTotals(
        join_path(state_dir, "totals"),
        keys,
        REQUEST_DATE if REQUEST_DATE in keys else None,
    )

    def update_totals(new_df: DataFrame, batch_id: int) -> None:
        publish(totals.add(aggregate(new_df), batch_id), batch_id)

    ledger = IdLedger(join_path(state_dir, "counted_ids"), REQUEST_ID)
    return start(
        requests, "append", ledger.once_each(update_totals), out_dir, name, interval
    )


def start_outcome_counts(
    requests: DataFrame, out_dir: str, *, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains ``outcome_counts``: the number of requests per status, ``ok`` or ``error``."""

    def count_by_status(new_df: DataFrame) -> DataFrame:
        status = F.when(F.col("accepted"), "ok").otherwise("error").alias("status")
        return check_requests(new_df).groupBy(status).agg(F.count("*").alias("n"))

    publish = partial(_publish_summary, out_dir, OUTCOME_COUNTS)
    return _start_running_totals(
        requests,
        count_by_status,
        ["status"],
        publish,
        out_dir,
        OUTCOME_COUNTS,
        interval,
    )


def _publish_summary(out_dir: str, name: str, totals: DataFrame, batch_id: int) -> None:
    replace_summary(totals, batch_id, out_dir, name)


def cumulative_histogram(scored_df: DataFrame) -> DataFrame:
    """Count the rows with a PD at or below each bound, along with the total row count and the sum of all PDs."""
    totals = scored_df.agg(
        F.array(*[F.count_if(F.col(PD) <= bound) for bound in PD_BOUNDS]).alias("n"),
        F.count("*").alias("n_total"),
        F.coalesce(F.sum(PD), F.lit(0.0)).alias("pd_sum"),
    )
    return totals.select(
        F.inline(F.arrays_zip(double_array(PD_BOUNDS).alias("upper_bound"), "n")),
        "n_total",
        "pd_sum",
    )


def start_pd_histogram(
    requests: DataFrame, model: Model, out_dir: str, *, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains ``pd_histogram``, the cumulative histogram of all PDs, initialized to zero."""
    spark = requests.sparkSession
    if not exists(spark, join_path(out_dir, PD_HISTOGRAM)):
        replace_summary(
            cumulative_histogram(create_local_df(spark, [], f"{PD} double")),
            -1,
            out_dir,
            PD_HISTOGRAM,
        )

    def build_histogram(new_df: DataFrame) -> DataFrame:
        return cumulative_histogram(score_rows(_get_accepted_requests(new_df), model))

    publish = partial(_publish_summary, out_dir, PD_HISTOGRAM)
    return _start_running_totals(
        requests,
        build_histogram,
        ["upper_bound"],
        publish,
        out_dir,
        PD_HISTOGRAM,
        interval,
    )


def _overwrite_daily_partitions(daily_df: DataFrame, out_dir: str, name: str) -> None:
    replace_partitions(daily_df.repartition(REQUEST_DATE), out_dir, name, REQUEST_DATE)


def start_daily_drift(
    requests: DataFrame,
    baseline: FrozenBaseline,
    out_dir: str,
    *,
    threshold: float = ALERT_ABOVE,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains ``daily_drift``: the PSI per UTC day and feature.

    A late request updates only its own day. The running totals are bin counts per day and feature. A feature with no
    values on a given day still gets a row.
    """

    def count_bins(new_df: DataFrame) -> DataFrame:
        return baseline.count(
            unpivot_numeric(
                _get_accepted_requests(new_df), baseline.features, [REQUEST_DATE]
            ),
            [REQUEST_DATE],
        )

    def publish(bin_counts: DataFrame, _: int) -> None:
        daily_df = with_feature_name(
            baseline.assess(bin_counts, threshold), baseline.features
        )
        _overwrite_daily_partitions(
            daily_df.select(REQUEST_DATE, "feature", "n_current", "psi", "alert"),
            out_dir,
            DAILY_DRIFT,
        )

    return _start_running_totals(
        requests,
        count_bins,
        [REQUEST_DATE, FEATURE_NO],
        publish,
        out_dir,
        DAILY_DRIFT,
        interval,
    )


def start_daily_segments(
    requests: DataFrame, model: Model, out_dir: str, *, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains ``daily_segments``, with one row per UTC day and risk segment.

    Each row holds the volume, share, mean PD and requested credit. A late request rewrites all rows for its day,
    because it changes the share of every segment on that day.
    """

    def aggregate(new_df: DataFrame) -> DataFrame:
        agg_exprs = (
            F.count("*").alias("n"),
            F.sum(PD).alias("pd_sum"),
            F.sum("amt_credit").alias("amt_credit_sum"),
        )
        return (
            score_rows(_get_accepted_requests(new_df), model)
            .groupBy(REQUEST_DATE, "segment")
            .agg(*agg_exprs)
        )

    def publish(totals: DataFrame, _: int) -> None:
        share = (F.col("n") / F.sum("n").over(Window.partitionBy(REQUEST_DATE))).alias(
            "share"
        )
        mean_pd = (F.col("pd_sum") / F.col("n")).alias("mean_pd")
        daily_df = totals.select(
            REQUEST_DATE, "segment", "n", share, mean_pd, "amt_credit_sum"
        )
        _overwrite_daily_partitions(daily_df, out_dir, DAILY_SEGMENTS)

    return _start_running_totals(
        requests,
        aggregate,
        [REQUEST_DATE, "segment"],
        publish,
        out_dir,
        DAILY_SEGMENTS,
        interval,
    )
