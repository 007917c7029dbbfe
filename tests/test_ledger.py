"""Tests for the persistent ledger of processed IDs used for deduplication. All IDs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from riskloom.plans import inputs
from riskloom.sources.schemas import SCHEMAS
from riskloom.sources.small_tables import create_local_df
from riskloom.streaming import ledger as ledgers
from riskloom.streaming.feeds import read_parquet_stream
from riskloom.streaming.ledger import IdLedger
from riskloom.streaming.requests import start_scoring
from tests.support import data_dir, collect_sorted_tuples


def test_deduplicates_ids_despite_restarts_replays_and_false_positives(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledgers, "IDS_PER_WORD", 30)
    monkeypatch.setattr(ledgers, "MAX_POINT_LOOKUPS", 40)
    rng = random.Random(1)
    processed = {}
    seen_ids = set()

    def make_handler():
        return IdLedger(str(tmp_path), "id").once_each(
            lambda df, epoch_id: processed.update({epoch_id: collect_sorted_tuples(df)})
        )

    handler = make_handler()
    for batch_id, size in enumerate([300, 30, 0, 30, 200]):
        ids = rng.choices(range(-300, 300), k=size)
        batch_df = create_local_df(spark, zip(ids), "id long")
        expected = sorted(zip(set(ids) - seen_ids))
        handler(batch_df, batch_id)
        if batch_id == 3:
            assert processed.pop(batch_id) == expected
            (handler := make_handler())(batch_df, batch_id)
        assert processed[batch_id] == expected
        seen_ids.update(ids)
    assert sum(
        part.n_ids for part in IdLedger(str(tmp_path), "id").parts(spark)
    ) == len(seen_ids)


def test_compaction_merges_parts_and_deletes_obsolete_ones(spark, tmp_path):
    ledger = IdLedger(str(tmp_path), "id")
    for batch_id in range(12):
        ledger.record(
            create_local_df(spark, [(f"r{batch_id}",)], "id string"), batch_id
        )
    assert [part.n_ids for part in ledger.parts(spark)] == [1, 3, 8]
    assert len(list(tmp_path.iterdir())) == 3
    assert collect_sorted_tuples(
        ledger.unseen(
            create_local_df(spark, [("r0",), ("r11",), ("r12",)], "id string"), 12
        )
    ) == [("r12",)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, tmp_path):
    ledger = IdLedger(str(tmp_path), "id")
    ids_df = spark.range(100_000)
    ledger.record(ids_df.filter("id % 2 = 0"), 0)
    (part,) = ledger.parts(spark)
    hits_by_parity = dict(
        collect_sorted_tuples(
            ledger.suspects(ids_df, part).groupBy(F.col("id") % 2).count()
        )
    )
    assert hits_by_parity[0] == 50_000 and hits_by_parity[1] == pytest.approx(
        50_000 / 250, rel=0.5
    )


def test_scoring_stream_has_no_stateful_operators(spark, tmp_path):
    source_dir = data_dir("sf0.001")
    stream_df = read_parquet_stream(
        spark, f"{source_dir}/score_requests.parquet", SCHEMAS["score_requests"]
    )
    query = start_scoring(
        stream_df, inputs.load_challenger(spark, source_dir), str(tmp_path)
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators == []
    (part,) = IdLedger(str(tmp_path / "answered_ids"), "request_id").parts(spark)
    assert (
        part.n_ids
        == spark.read.parquet(f"{source_dir}/score_requests.parquet").distinct().count()
    )
