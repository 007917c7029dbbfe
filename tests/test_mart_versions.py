"""Tests that mart versions are atomic, immutable and never duplicated. Input data and crashes are simulated."""

import hashlib
import json
from pathlib import Path

import pytest
from riskloom.jobs import mart_versions
from riskloom.jobs.mart_versions import content_digest
from riskloom.sources.schemas import RAW_SCHEMAS
from riskloom.sources.small_tables import create_local_df
from riskloom.sources.tables import write_table
from tests.support import physical_plan, collect_sorted_tuples

SELECTED_COLUMNS = ("sk_id_curr", "target", "amt_credit", "pos_count")


def delivery(spark, **tables: list[dict]):
    return {
        name: create_local_df(
            spark,
            [list(map(row.get, RAW_SCHEMAS[name].names)) for row in rows],
            RAW_SCHEMAS[name],
        )
        for name, rows in tables.items()
    }


def read_folder_contents(folder: str) -> dict:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def simulate_crash(*_):
    raise OSError("made-up crash")


def test_digest_is_sensitive_to_duplicates_and_nulls_but_not_order(spark):
    def compute_digest(rows, columns=("a", "b")):
        return content_digest(
            {"bureau": create_local_df(spark, rows, "a int, b int").select(*columns)}
        )

    rows = [(1, None), (2, 3)]
    assert compute_digest(rows) == compute_digest(rows[::-1], ("b", "a"))
    assert (
        len(
            {
                compute_digest(rows),
                compute_digest(rows * 3),
                compute_digest([(None, 1), (2, 3)]),
            }
        )
        == 3
    )


def test_digest_sums_row_hashes_exactly_without_decimal_arithmetic(spark, monkeypatch):
    plans = []
    original_collect = mart_versions.collect_small

    def capture_plan_and_collect(df, description):
        plans.append(physical_plan(df))
        return original_collect(df, description)

    monkeypatch.setattr(mart_versions, "collect_small", capture_plan_and_collect)
    df = spark.range(5_000)
    hash_sum = sum(
        value
        for (value,) in collect_sorted_tuples(df.selectExpr("xxhash64(id is null, id)"))
    )
    expected = hashlib.sha256(
        json.dumps([["bureau", 5_000, str(hash_sum)]]).encode()
    ).hexdigest()[:24]
    assert content_digest({"bureau": df}) == expected
    assert "decimal" not in plans[0]
