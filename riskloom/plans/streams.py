"""Streaming queries that process all available data in a source table and return their output table.

When rerun with the same ``out_dir``, each query processes only newly arrived files. With ``interval``
it runs continuously instead, and blocks until the stream is stopped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import numeric_features
from riskloom.jobs.monitoring import BASELINE_TABLE, store_baseline
from riskloom.jobs.scoring import QUARANTINE, RESPONSES
from riskloom.operators.drift import FrozenBaseline
from riskloom.operators.requests import REQUEST_FEATURES, REQUEST_ID
from riskloom.operators.scoring import DECISION_COLUMNS
from riskloom.plans import inputs
from riskloom.sources.schemas import SCHEMAS
from riskloom.sources.scratch import resolve_output_folder
from riskloom.sources.storage import has_success_marker
from riskloom.sources.tables import read_table, table_path
from riskloom.streaming import day_close, payments, requests
from riskloom.streaming.feeds import await_all, read_parquet_stream
from riskloom.streaming.sinks import read_result, read_summary


def _read_table_stream(
    spark: SparkSession, data_dir: str, table: str = "score_requests"
) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, table), SCHEMAS[table])


def stream_request_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return exactly one response per request: the champion model's decision or the validation errors."""
    out_dir = resolve_output_folder(spark, out_dir)
    model = inputs.load_champion(spark, data_dir)
    requests.start_scoring(
        _read_table_stream(spark, data_dir), model, out_dir, interval=interval
    ).awaitTermination()

    decision_schema = "pd double, score int, segment string, risk_up string, risk_down string, model_version string"
    responses_df = read_result(
        spark, out_dir, RESPONSES, f"request_id bigint, {decision_schema}"
    )
    quarantined_df = read_result(
        spark, out_dir, QUARANTINE, "request_id bigint, violations string"
    )
    return (
        responses_df.withColumns({"status": F.lit("ok"), "violations": F.lit("")})
        .unionByName(
            quarantined_df.withColumn("status", F.lit("error")),
            allowMissingColumns=True,
        )
        .select(REQUEST_ID, "status", "violations", *DECISION_COLUMNS)
    )


def stream_outcome_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain running counts of valid and invalid requests."""
    out_dir = resolve_output_folder(spark, out_dir)
    requests.start_outcome_counts(
        _read_table_stream(spark, data_dir), out_dir, interval=interval
    ).awaitTermination()
    return read_summary(
        spark, out_dir, requests.OUTCOME_COUNTS, "status string, n bigint"
    )


def stream_pd_histogram(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a running cumulative histogram of the PDs predicted for requests."""
    out_dir = resolve_output_folder(spark, out_dir)
    model = inputs.load_champion(spark, data_dir)
    requests.start_pd_histogram(
        _read_table_stream(spark, data_dir), model, out_dir, interval=interval
    ).awaitTermination()
    schema = "upper_bound double, n bigint, n_total bigint, pd_sum double"
    return read_summary(spark, out_dir, requests.PD_HISTOGRAM, schema)


def stream_daily_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Compute daily PSI per request feature. The baseline is stored on the first run and reused on restarts."""
    out_dir = resolve_output_folder(spark, out_dir)
    reference_df = inputs.load_labelled_applications(spark, data_dir).select(
        REQUEST_FEATURES
    )
    if not has_success_marker(spark, table_path(out_dir, BASELINE_TABLE)):
        store_baseline(reference_df, out_dir)
    baseline = FrozenBaseline.from_table(
        read_table(spark, out_dir, BASELINE_TABLE), numeric_features(reference_df)
    )
    requests.start_daily_drift(
        _read_table_stream(spark, data_dir), baseline, out_dir, interval=interval
    ).awaitTermination()
    schema = (
        "request_date date, feature string, n_current bigint, psi double, alert boolean"
    )
    return read_result(spark, out_dir, requests.DAILY_DRIFT, schema)


def stream_day_close(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Report the final feature and PD drift and the late-arriving requests for each day past its deadline."""
    out_dir = resolve_output_folder(spark, out_dir)
    stream_df = _read_table_stream(spark, data_dir)
    reference_df = inputs.load_labelled_applications(spark, data_dir)
    model = inputs.load_champion(spark, data_dir)
    baseline = day_close.Yardstick.fixed_in(out_dir, reference_df, model)
    day_close_query = day_close.start_day_close(
        stream_df, baseline, out_dir, interval=interval
    )
    await_all(
        [
            day_close_query,
            day_close.start_late_request_capture(stream_df, out_dir, interval=interval),
        ]
    )
    return day_close.read_closed_days(spark, out_dir)


def stream_daily_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate the volume, share, mean PD and requested credit of scored requests by day and risk segment."""
    out_dir = resolve_output_folder(spark, out_dir)
    model = inputs.load_champion(spark, data_dir)
    requests.start_daily_segments(
        _read_table_stream(spark, data_dir), model, out_dir, interval=interval
    ).awaitTermination()
    schema = "request_date date, segment string, n bigint, share double, mean_pd double, amt_credit_sum double"
    return read_result(spark, out_dir, requests.DAILY_SEGMENTS, schema)


def stream_installments_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update a stored table of each client's 14 payment features."""
    out_dir = resolve_output_folder(spark, out_dir)
    stream_df = _read_table_stream(spark, data_dir, "installments_payments")
    payments.start_payment_features(
        stream_df, out_dir, interval=interval
    ).awaitTermination()
    return payments.read_payment_features(spark, out_dir)
