"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskloom.operators.history import roll_up_installments
from riskloom.plans import streams
from riskloom.sources.schemas import SCHEMAS
from riskloom.sources.small_tables import create_local_df
from riskloom.sources.storage import FolderTracker
from riskloom.sources.tables import read_table
from riskloom.streaming import requests, sinks
from riskloom.streaming.feeds import read_parquet_stream
from riskloom.streaming.payments import read_payment_features
from tests.support import assert_tables_equal, data_dir, collect_sorted_tuples

# Stream name -> (source table, module to patch, name of the sink writer function).
STREAMS = {
    "stream_request_scoring": ("score_requests", requests, "append_once"),
    "stream_outcome_counts": ("score_requests", requests, "replace_summary"),
    "stream_pd_histogram": ("score_requests", requests, "replace_summary"),
    "stream_daily_drift": ("score_requests", requests, "replace_partitions"),
    "stream_daily_segments": ("score_requests", requests, "replace_partitions"),
    "stream_installments_rollup": ("installments_payments", sinks, "write_table"),
}


class FileStreamSource:
    """Test file source that delivers a table's rows in random order across three Parquet files."""

    def __init__(self, folder: Path, table_name: str):
        self.folder = folder
        self.arrivals = folder / f"{table_name}.parquet"
        self.arrivals.mkdir(parents=True)
        source_dir = Path(data_dir("sf0.001"))
        for filename in ("model_registry.parquet", "application_train.parquet"):
            shutil.copyfile(source_dir / filename, folder / filename)
        source_table = pq.read_table(source_dir / f"{table_name}.parquet")
        chunk_indices = np.array_split(
            np.random.default_rng(0).permutation(source_table.num_rows), 3
        )
        if table_name == "score_requests":
            chunk_indices[2] = np.concatenate(
                [
                    chunk_indices[2],
                    chunk_indices[0],
                    np.repeat(chunk_indices[1][0], 500),
                ]
            )
        self.pieces = [source_table.take(indices) for indices in chunk_indices]

    def deliver(self, file_index: int) -> None:
        pq.write_table(self.pieces[file_index], self.arrivals / f"{file_index}.parquet")


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_unaffected_by_late_rows_duplicates_and_crash_after_write(
    spark, tmp_path, monkeypatch, name
):
    (table_name, module, writer_name), query = STREAMS[name], getattr(streams, name)
    source = FileStreamSource(tmp_path / "in", table_name)
    original_write = getattr(module, writer_name)

    def run_stream():
        return query(spark, str(source.folder), str(tmp_path / "out"))

    def write_and_crash(*args):
        original_write(*args)
        raise OSError("made-up crash")

    source.deliver(0)
    run_stream()
    source.deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(module, writer_name, write_and_crash)
        run_stream()
    source.deliver(2)
    assert_tables_equal(
        run_stream().toArrow(), query(spark, data_dir("sf0.001")).toArrow()
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_without_input_returns_empty_result(spark, tmp_path, name):
    result = collect_sorted_tuples(
        getattr(streams, name)(
            spark, str(FileStreamSource(tmp_path, STREAMS[name][0]).folder)
        )
    )
    assert result == (
        [(bound, 0, 0, 0.0) for bound in requests.PD_BOUNDS]
        if name == "stream_pd_histogram"
        else []
    )


def test_partial_upsert_is_ignored_by_readers_and_retried_on_restart(
    spark, tmp_path, monkeypatch
):
    source = FileStreamSource(tmp_path / "in", "installments_payments")
    out_dir = str(tmp_path / "out")

    def write_partial_and_crash(_, folder, name):
        (Path(folder) / f"{name}.parquet").mkdir()
        (Path(folder) / f"{name}.parquet" / "part-0.parquet").write_text("cut off")
        raise OSError("made-up crash")

    source.deliver(0)
    rows_before_crash = collect_sorted_tuples(
        streams.stream_installments_rollup(spark, str(source.folder), out_dir)
    )
    source.deliver(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sinks, "write_table", write_partial_and_crash)
        streams.stream_installments_rollup(spark, str(source.folder), out_dir)
    assert (
        collect_sorted_tuples(read_payment_features(spark, out_dir))
        == rows_before_crash
    )

    expected_df = roll_up_installments(
        read_table(spark, str(source.folder), "installments_payments")
    )
    resumed_df = streams.stream_installments_rollup(spark, str(source.folder), out_dir)
    assert_tables_equal(resumed_df.toArrow(), expected_df.toArrow())


def test_upsert_writes_deltas_until_snapshot_is_due(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "MAX_UPSERT_PARTS", 4)
    batches = [range(10), [7], range(5, 15), [0], [], [1], [1, 20], [2]]
    expected = {}
    for batch_id, keys in enumerate(batches):
        updates_df = create_local_df(
            spark, [(key, batch_id) for key in keys], "k int, v int"
        )
        for _ in ("first attempt", "replay"):
            sinks.upsert(updates_df, batch_id, str(tmp_path), "k")
        expected |= dict.fromkeys(keys, batch_id)
        assert collect_sorted_tuples(
            sinks.read_upserted(spark, str(tmp_path), "k", updates_df.schema)
        ) == sorted(expected.items())
    assert [pq.read_table(part).num_rows for part in sorted(tmp_path.iterdir())] == [
        10,
        1,
        10,
        15,
        0,
        1,
        2,
        16,
    ]


def test_upsert_deletes_only_stale_parts_written_by_current_run(spark, tmp_path):
    def make_batch(batch_id):
        return create_local_df(spark, [(0, batch_id), (1, batch_id)], "k int, v int")

    sinks.upsert(make_batch(0), 0, str(tmp_path), "k", FolderTracker())
    restarted_tracker = FolderTracker()
    for batch_id in [0, 1, 2, 3, 4, 5, 6, 6]:
        sinks.upsert(
            make_batch(batch_id), batch_id, str(tmp_path), "k", restarted_tracker
        )
    assert [
        int(part.name.partition("-")[0]) for part in sorted(tmp_path.iterdir())
    ] == [0, 4, 5, 6]
    assert collect_sorted_tuples(
        sinks.read_upserted(spark, str(tmp_path), "k", make_batch(0).schema)
    ) == [(0, 6), (1, 6)]


def test_running_stream_updates_output_as_files_arrive(spark, tmp_path):
    source = FileStreamSource(tmp_path / "in", "score_requests")
    stream_df = read_parquet_stream(
        spark, str(source.arrivals), SCHEMAS["score_requests"], files_per_batch=1
    )
    query = requests.start_outcome_counts(
        stream_df, str(tmp_path), interval="100 milliseconds"
    )
    seen_request_ids = set()
    try:
        for file_index in range(3):
            source.deliver(file_index)
            query.processAllAvailable()
            seen_request_ids |= set(source.pieces[file_index]["request_id"].to_pylist())
            counts_df = sinks.read_summary(
                spark, str(tmp_path), "outcome_counts", "status string, n bigint"
            )
            assert sum(n for _, n in collect_sorted_tuples(counts_df)) == len(
                seen_request_ids
            )
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_summary_is_readable_while_next_version_is_uncommitted(spark, tmp_path):
    for batch_id in (0, 1):
        sinks.replace_summary(
            create_local_df(spark, [(batch_id,)], "n bigint"),
            batch_id,
            str(tmp_path),
            "counts",
        )
    (tmp_path / "counts" / "even.parquet" / "_SUCCESS").unlink()
    assert collect_sorted_tuples(
        sinks.read_summary(spark, str(tmp_path), "counts", "n bigint")
    ) == [(1,)]
