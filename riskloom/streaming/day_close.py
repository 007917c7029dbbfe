"""Close each day of scoring requests exactly once, with a drift result that is never revised.

A request belongs to the UTC day on which it was submitted. That day's *deadline* is its end plus a grace period.
Requests received before the deadline are on time and count toward the drift result; late requests are only stored
separately. The day and lateness depend only on the request itself, so batch boundaries and restarts have no effect.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.columns import numeric_features
from riskloom.functions.dates import SECONDS_PER_DAY, utc_date
from riskloom.jobs.monitoring import BASELINE_TABLE, store_baseline
from riskloom.models import Model
from riskloom.operators.drift import ALERT_ABOVE, FrozenBaseline
from riskloom.operators.long_form import unpivot_numeric, with_feature_name
from riskloom.operators.requests import (
    REQUEST_FEATURES,
    REQUEST_ID,
    build_accepted_features,
    check_requests,
)
from riskloom.sources.registry import ModelRegistry
from riskloom.sources.scratch import workspace
from riskloom.sources.storage import exists, join_path, write_json_atomic, read_json
from riskloom.sources.tables import read_table
from riskloom.streaming.feeds import start, deduplicate_within_batches
from riskloom.streaming.ledger import IdLedger
from riskloom.streaming.requests import REQUEST_DATE
from riskloom.streaming.sinks import append_once, read_result

CLOSED_DAYS = "closed_days"
LATE_REQUESTS = "late_requests"
DRIFT_BASELINE = "yardstick"


@dataclass(frozen=True)
class DayCloseConfig:
    """The grace period from a day's end to its deadline, and the PSI threshold above which a feature raises an alert.

    Requests must arrive in ``received_at`` order, or out of order by at most ``disorder``, the watermark delay, which
    postpones each close by the same amount. An on-time request that arrives after its day has closed is dropped and
    appears only in the stream's ``numRowsDroppedByWatermark`` metric.
    """

    grace_hours: int = 24
    threshold: float = ALERT_ABOVE
    disorder: str = "0 seconds"

    @property
    def grace_seconds(self) -> int:
        """The grace period as a fixed duration in seconds, unaffected by daylight saving time."""
        return 3_600 * self.grace_hours

    def is_timely(self) -> Column:
        """Return a condition that is true for requests received before their day's deadline."""
        day_end_seconds = (
            F.unix_date(utc_date("submitted_at")).cast("bigint") + 1
        ) * SECONDS_PER_DAY
        return F.unix_seconds("received_at") < day_end_seconds + self.grace_seconds


class Yardstick(NamedTuple):
    """The drift reference: the scoring model, and the feature and PD baseline that each day is compared against."""

    model: Model
    baseline: FrozenBaseline

    @classmethod
    def fixed_in(cls, out_dir: str, population: DataFrame, model: Model) -> "Yardstick":
        """Persist the model and baseline on the first run. Later runs load them, ignoring any model promoted since.

        The ``population`` is scored using only its request fields, to match how requests are scored.
        """
        spark = population.sparkSession
        folder = join_path(out_dir, DRIFT_BASELINE)
        registry = ModelRegistry(spark, folder)
        manifest_path = join_path(folder, f"{DRIFT_BASELINE}.json")
        if not exists(spark, manifest_path):
            with workspace(spark) as scratch:
                scored = scratch.store(
                    model.apply(population.select(REQUEST_FEATURES), pd=model.pd)
                )
                store_baseline(scored, folder)
            manifest = {
                "model_version": registry.store([model])[0].version,
                "features": numeric_features(scored),
            }
            write_json_atomic(spark, manifest_path, manifest)
        manifest = read_json(spark, manifest_path)
        baseline = FrozenBaseline.from_table(
            read_table(spark, folder, BASELINE_TABLE), manifest["features"]
        )
        return cls(registry.load(version=manifest["model_version"]), baseline)


def _window_on_time_requests(requests: DataFrame, rules: DayCloseConfig) -> DataFrame:
    """Deduplicate on-time requests and assign each a ``day`` event-time window that ends at the day's deadline.

    The watermark tracks ``received_at`` across all rows. Its metadata is copied to the ``due`` column, so Spark emits
    a day and evicts its count and deduplication state as soon as any row arrives at or after the deadline.
    """
    watermarked = deduplicate_within_batches(requests).withWatermark(
        "received_at", rules.disorder
    )
    due_at = F.timestamp_seconds(F.unix_seconds("submitted_at") + rules.grace_seconds)
    day_window = F.window(
        "due", "1 day", startTime=f"{rules.grace_seconds % SECONDS_PER_DAY} seconds"
    )
    return (
        watermarked.filter(rules.is_timely())
        .select(
            REQUEST_ID,
            "body",
            due_at.alias("due", metadata=watermarked.schema["received_at"].metadata),
        )
        .select(REQUEST_ID, "body", day_window.alias("day"))
        .dropDuplicates([REQUEST_ID, "day"])
    )


def start_day_close(
    requests: DataFrame,
    drift_reference: Yardstick,
    out_dir: str,
    rules: DayCloseConfig = DayCloseConfig(),
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the PSI of every feature and the PD to ``closed_days``, once per day that has a valid on-time request."""
    model, baseline = drift_reference

    def append_drift_results(counts: DataFrame, batch_id: int) -> None:
        day_start = F.timestamp_seconds(
            F.unix_seconds("day.start") - rules.grace_seconds
        )
        daily_drift = with_feature_name(
            baseline.assess(counts, rules.threshold), baseline.features
        )
        results = daily_drift.select(
            utc_date(day_start).alias(REQUEST_DATE),
            "feature",
            "n_current",
            "psi",
            "alert",
        )
        append_once(results.repartition(1), batch_id, out_dir, CLOSED_DAYS)

    scored = model.apply(
        build_accepted_features(_window_on_time_requests(requests, rules)), pd=model.pd
    )
    counts = baseline.count(
        unpivot_numeric(scored, baseline.features, ["day"]), ["day"]
    )
    return start(counts, "append", append_drift_results, out_dir, CLOSED_DAYS, interval)


def start_late_request_capture(
    requests: DataFrame,
    out_dir: str,
    rules: DayCloseConfig = DayCloseConfig(),
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each valid late request to ``late_requests`` exactly once, in raw form with its ``request_date``."""

    def append_late_requests(late_df: DataFrame, batch_id: int) -> None:
        valid_df = check_requests(late_df).filter("accepted").select(late_df.columns)
        append_once(
            valid_df.withColumn(REQUEST_DATE, utc_date("submitted_at")),
            batch_id,
            out_dir,
            LATE_REQUESTS,
        )

    write_deduplicated = IdLedger(join_path(out_dir, "late_ids"), REQUEST_ID).once_each(
        append_late_requests
    )
    return start(
        requests.filter(~rules.is_timely()),
        "append",
        write_deduplicated,
        out_dir,
        LATE_REQUESTS,
        interval,
    )


def read_closed_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the drift results of closed days, adding ``n_late``, each day's late request count so far."""
    schema = f"{REQUEST_DATE} date, feature string, n_current bigint, psi double, alert boolean"
    late_df = read_result(spark, out_dir, LATE_REQUESTS, f"{REQUEST_DATE} date")
    late_counts = late_df.groupBy(REQUEST_DATE).agg(F.count("*").alias("n_late"))
    return (
        read_result(spark, out_dir, CLOSED_DAYS, schema)
        .join(late_counts, REQUEST_DATE, "left")
        .fillna({"n_late": 0})
    )
