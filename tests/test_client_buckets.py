"""Tests for building the mart from bucketed tables. A synthetic hot key holds half of the history rows."""

import re

import pytest
from pyspark.sql import functions as F

from riskloom.jobs.client_buckets import ClientBuckets
from riskloom.operators.catalog import feature_descriptions
from riskloom.operators.mart import assemble_mart
from riskloom.sources.tables import read_raw_tables
from tests.support import (
    assert_tables_equal,
    data_dir,
    physical_plan,
    collect_sorted_tuples,
)


def test_bucketed_mart_matches_unbucketed_avoids_shuffle_and_isolates_hot_key(
    spark, tmp_path
):
    tables = read_raw_tables(spark, data_dir("sf0.001"))
    staging_dir = str(tmp_path / "it's staged")
    hot_key = tables["application_train"].first().sk_id_curr
    for name in "bureau", "installments_payments":
        tables[name] = tables[name].union(
            tables[name].withColumn("sk_id_curr", F.lit(hot_key))
        )
    with pytest.raises(FileNotFoundError):
        ClientBuckets.open(spark, staging_dir)
    ClientBuckets.stage(tables, staging_dir, n_buckets=5)

    buckets = ClientBuckets.open(spark, staging_dir)
    mart_df = buckets.mart()
    expected_df = assemble_mart(tables)
    assert physical_plan(mart_df).count("Bucketed: true") == 6
    assert_tables_equal(mart_df.toArrow(), expected_df.toArrow())
    assert feature_descriptions(mart_df) == feature_descriptions(expected_df)
    assert set(re.findall(r"\w*Exchange", physical_plan(mart_df))) == {
        "BroadcastExchange"
    }
    assert spark.sql("SHOW TABLES LIKE 'riskloom*'").isEmpty()

    assert hot_key in buckets.snapshot.details["crowded"]["bureau"]
    rows_per_file = [
        n
        for _, n in collect_sorted_tuples(
            buckets.table("installments_payments").groupBy(F.input_file_name()).count()
        )
    ]
    assert len(rows_per_file) == 5 and max(rows_per_file) < 2 * min(rows_per_file)
