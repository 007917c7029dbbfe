"""Tests that each day closes exactly once, at its deadline. Requests are synthetic and the crash is simulated."""

import json
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskloom.plans import inputs
from riskloom.session import session_setting
from riskloom.sources.schemas import SCHEMAS
from riskloom.sources.tables import read_table
from riskloom.streaming import day_close
from riskloom.streaming.day_close import DayCloseConfig, Yardstick, read_closed_days
from riskloom.streaming.feeds import await_all, read_parquet_stream
from tests.support import data_dir, collect_sorted_tuples

VALID_BODY = json.dumps(
    {
        "AMT_INCOME_TOTAL": 1e5,
        "AMT_CREDIT": 2e5,
        "DAYS_BIRTH": -9_000,
        "CODE_GENDER": "F",
    }
)
ONE_MICROSECOND = timedelta(microseconds=1)


def utc_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 4, day, hour, tzinfo=UTC)


@pytest.fixture(scope="module")
def yardstick(spark, tmp_path_factory):
    """Return the persisted model and baseline, checking that a restart with different inputs keeps the originals."""
    folder = data_dir("sf0.001")
    out_dir = str(tmp_path_factory.mktemp("fixed"))
    population_df = inputs.load_labelled_applications(spark, folder)
    model = inputs.load_champion(spark, folder)
    original = Yardstick.fixed_in(out_dir, population_df, model)
    reloaded = Yardstick.fixed_in(
        out_dir, population_df.limit(5), replace(model, intercept=9.0)
    )
    assert reloaded.model == model and collect_sorted_tuples(
        reloaded.baseline.to_table()
    ) == collect_sorted_tuples(original.baseline.to_table())
    return reloaded


@pytest.fixture
def deliver(spark, yardstick, tmp_path):
    """Return a function that writes requests, runs both streams and returns the day-close query's state row counts."""
    (input_dir := tmp_path / "arrivals").mkdir()

    def process_requests(
        *requests: tuple, config: DayCloseConfig = DayCloseConfig()
    ) -> list[int]:
        columns = "request_id", "submitted_at", "received_at", "body"
        rows = [
            {"channel": "web", "body": VALID_BODY}
            | dict(zip(columns, request, strict=False))
            for request in requests
        ]
        if rows:
            pq.write_table(
                pa.Table.from_pylist(rows),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        stream_df = read_parquet_stream(
            spark, str(input_dir), SCHEMAS["score_requests"]
        )
        with session_setting(
            spark, "spark.sql.streaming.noDataProgressEventInterval", "0"
        ):
            close_query = day_close.start_day_close(
                stream_df, yardstick, str(tmp_path), config
            )
            await_all(
                [
                    close_query,
                    day_close.start_late_request_capture(
                        stream_df, str(tmp_path), config
                    ),
                ]
            )
        return sorted(
            state.numRowsTotal for state in close_query.lastProgress.stateOperators
        )

    return process_requests


def collect_closed_days(spark, tmp_path) -> list[tuple]:
    return collect_sorted_tuples(
        read_closed_days(spark, str(tmp_path)).filter("feature = 'pd'"),
        "request_date",
        "n_current",
        "n_late",
    )


def test_day_closes_exactly_at_deadline_and_is_never_revised(
    spark, deliver, tmp_path, monkeypatch
):
    early = (1, utc_timestamp(2, 1), utc_timestamp(1, 22))
    just_in_time = (3, utc_timestamp(1, 23), utc_timestamp(3) - ONE_MICROSECOND)
    late = (5, utc_timestamp(1, 5), utc_timestamp(3, 4))
    assert deliver(
        early, (2, utc_timestamp(1), utc_timestamp(1, 23)), *[just_in_time] * 300
    ) == [3, 40]
    assert collect_closed_days(spark, tmp_path) == []

    def write_and_crash(rows, batch_id, out_dir, name, write=day_close.append_once):
        write(rows, batch_id, out_dir, name)
        if collect_closed_days(spark, tmp_path):
            raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(day_close, "append_once", write_and_crash)
        deliver(just_in_time, (4, utc_timestamp(1), utc_timestamp(3), "not even JSON"))
    assert deliver(late, late, early) == [1, 20]
    assert collect_closed_days(spark, tmp_path) == [(date(2025, 4, 1), 2, 1)]

    assert deliver(
        late,
        just_in_time,
        (6, utc_timestamp(1), utc_timestamp(9)),
        (7, utc_timestamp(5), utc_timestamp(9)),
    ) == [0, 0]
    assert collect_closed_days(spark, tmp_path) == [
        (date(2025, 4, 1), 2, 2),
        (date(2025, 4, 2), 1, 0),
    ]
    assert read_closed_days(spark, str(tmp_path)).count() == 40
    assert collect_sorted_tuples(
        read_table(spark, str(tmp_path), "late_requests"), "request_id"
    ) == [(5,), (6,), (7,)]


def test_respects_custom_grace_period(spark, deliver, tmp_path):
    requests = (
        (1, utc_timestamp(1, 23), utc_timestamp(2, 5)),
        (2, utc_timestamp(2, 1), utc_timestamp(2, 5)),
        (3, utc_timestamp(1), utc_timestamp(2, 6)),
    )
    assert deliver(*requests, config=DayCloseConfig(grace_hours=6)) == [1, 20]
    assert collect_closed_days(spark, tmp_path) == [(date(2025, 4, 1), 1, 1)]
