"""Tests for Parquet-backed running totals and the stateless streams built on them."""

from riskloom.sources.schemas import SCHEMAS
from riskloom.sources.small_tables import create_local_df
from riskloom.streaming.feeds import read_parquet_stream
from riskloom.streaming.requests import start_outcome_counts
from riskloom.streaming.totals import RunningTotals
from tests.support import data_dir, collect_sorted_tuples


def test_add_is_idempotent_and_returns_all_totals_for_affected_days_only(
    spark, tmp_path
):
    def add_batch(batch_id, *rows):
        batch_df = create_local_df(
            spark, rows, "day int, kind string, amount double, bins array<bigint>"
        )
        return collect_sorted_tuples(
            RunningTotals(str(tmp_path), ["day", "kind"], "day").add(batch_df, batch_id)
        )

    add_batch(0, (1, "a", None, [1, 0]), (1, None, 2.0, [0, 1]), (2, "a", None, [5, 5]))
    for _ in ("first attempt", "replay"):
        assert add_batch(1, (1, None, 0.5, [3, 3])) == [
            (1, "a", None, [1, 0]),
            (1, None, 2.5, [3, 4]),
        ]
    assert add_batch(2) == []
    assert add_batch(3, (2, "a", 7.0, [1, 0])) == [(2, "a", 7.0, [6, 5])]


def test_outcome_counts_stream_is_stateless(spark, tmp_path):
    stream_df = read_parquet_stream(
        spark,
        f"{data_dir('sf0.001')}/score_requests.parquet",
        SCHEMAS["score_requests"],
    )
    query = start_outcome_counts(stream_df, str(tmp_path))
    query.awaitTermination()
    assert query.lastProgress.stateOperators == []
