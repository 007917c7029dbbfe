"""Scalability tests: efficient query plans, skew handling, and size limits on broadcasts and collects."""

import os
import re
import subprocess
import sys
import textwrap
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

import riskloom
from riskloom.operators.metrics import calibration_errors, with_outcomes
from riskloom.operators.ordering import with_running_totals
from riskloom.operators.requests import build_accepted_features
from riskloom.operators.sampling import with_split
from riskloom.operators.scoring import score_rows
from riskloom.plans import features, inputs, scorecards, validation
from riskloom.session import run_concurrently, session_setting
from riskloom.sources import small_tables
from riskloom.sources.scratch import (
    SHUFFLE_CLEANUP_CONF,
    materialize_to_parquet,
    get_scratch_folder,
    workspace,
)
from riskloom.sources.small_tables import (
    collect_small,
    null_safe_join,
    materialize_lookup_table,
)
from riskloom.sources.storage import exists
from riskloom.sources.tables import read_table
from tests.support import (
    assert_tables_equal,
    data_dir,
    physical_plan,
    collect_sorted_tuples,
)

DISABLE_AUTO_BROADCAST = ("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_mart_shuffles_each_input_once_after_partial_aggregation(spark):
    with session_setting(spark, *DISABLE_AUTO_BROADCAST):
        plan = physical_plan(inputs.mart(spark, data_dir("sf0.001")))
    assert len(re.findall(r"Exchange hashpartitioning\(sk_id_curr", plan)) == 6
    assert len(re.findall(r"Exchange hashpartitioning\(sk_id_bureau", plan)) == 2
    assert plan.count("Exchange") == 8
    assert plan.count("functions=[partial_") == 6


def test_scans_prune_columns_and_push_down_filters(spark):
    assert "num_instalment_number" not in physical_plan(
        features.installments_rollup(spark, data_dir("sf0.001"))
    )
    assert "amt_drawings_current" not in physical_plan(
        scorecards.scorecard_scoring(spark, data_dir("sf0.001"))
    )
    assert "EqualTo(cohort,holdout)" in physical_plan(
        validation.reliability_curve(spark, data_dir("sf0.001"))
    )


def test_splitting_and_scoring_need_no_shuffle(spark):
    df = inputs.load_labelled_applications(spark, data_dir("sf0.001"))
    ensemble = inputs.load_champion(spark, data_dir("sf0.001"))
    scorecard = inputs.load_challenger(spark, data_dir("sf0.001"))
    plan = physical_plan(score_rows(with_split(df), ensemble))
    assert "Exchange" not in plan
    assert plan.count("EvalPython") == plan.count("ArrowEvalPython") == 1
    assert "attribute(" not in physical_plan(
        score_rows(df, ensemble).select("pd", "score")
    )
    assert "Python" not in physical_plan(score_rows(df, scorecard))


def test_request_body_is_parsed_once(spark):
    plan = physical_plan(
        build_accepted_features(
            read_table(spark, data_dir("sf0.001"), "score_requests")
        )
    )
    # One regexp_replace tags the strings and the other quotes the decimals.
    assert (plan.count("regexp_replace"), plan.count("jsonObjectKeys")) == (2, 1)


def test_running_totals_split_skewed_group_of_near_equal_values_across_ranges(
    spark, many_ranges
):
    df = spark.range(80_000).selectExpr(
        "id % 10 = 0 as rare", "0.5 + id * 1e-15 as x", "1 as n"
    )
    range_counts_df = (
        with_running_totals(df, ["rare"], [F.col("x")], ["n"])
        .groupBy("rare", "_range")
        .count()
    )
    assert range_counts_df.agg(F.max("count")).first()[0] < 16_000


def test_hot_client_key_in_score_log_triggers_skew_join(spark):
    scores_df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) as sk_id_curr", "rand(1) as pd"
    )
    labels_df = spark.range(300_000).selectExpr(
        "id + 0 as sk_id_curr", "id % 2 as target"
    )
    skew_join_settings = [
        DISABLE_AUTO_BROADCAST,
        ("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "64"),
        ("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "256k"),
        ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k"),
    ]
    with ExitStack() as stack:
        for setting in skew_join_settings:
            stack.enter_context(session_setting(spark, *setting))
        report_df = calibration_errors(with_outcomes(scores_df, labels_df))
        assert report_df.collect()[0].n == 300_000
    assert "skew=true" in physical_plan(report_df)


def test_lookup_table_is_broadcast_only_within_row_limit(spark):
    df = spark.range(1_000)
    lookup_df = spark.range(50).withColumn("twice", F.col("id") * 2)
    with session_setting(spark, *DISABLE_AUTO_BROADCAST):
        broadcast_join_df, shuffle_join_df = (
            null_safe_join(df, materialize_lookup_table(lookup_df, max_rows), ["id"])
            for max_rows in (50, 49)
        )
        assert "Broadcast" in physical_plan(broadcast_join_df)
        assert "Broadcast" not in physical_plan(shuffle_join_df)
        assert (
            collect_sorted_tuples(broadcast_join_df)
            == collect_sorted_tuples(shuffle_join_df)
            == collect_sorted_tuples(lookup_df)
        )
    with pytest.raises(ValueError, match="at most 49 rows"):
        collect_small(lookup_df, "parameters", 49)


@pytest.mark.parametrize(
    "query", [validation.calibration_report, validation.fairness_gaps]
)
def test_results_match_without_broadcast_joins(spark, monkeypatch, query):
    expected = query(spark, data_dir("sf0.01")).toArrow()
    monkeypatch.setattr(small_tables, "MAX_BROADCAST_BYTES", -1)
    with session_setting(spark, *DISABLE_AUTO_BROADCAST):
        assert_tables_equal(query(spark, data_dir("sf0.01")).toArrow(), expected)


def test_checkpoint_dir_is_used_for_scratch_and_required_on_cluster(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_scratch_folder(spark)
    fake_cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_folder(fake_cluster_session)


def test_concurrent_actions_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("riskloom.test", "inherited")
    assert run_concurrently(
        spark, [spark.range(9).count, lambda: sc.getLocalProperty("riskloom.test")]
    ) == [9, "inherited"]


def test_executors_do_not_need_the_package_installed(tmp_path):
    script = f"""
        import sys
        sys.path.insert(0, {str(Path(riskloom.__file__).parents[1])!r})
        from riskloom.plans import explanations, validation
        from riskloom.session import build_session
        spark = build_session(master="local[2]", settings={{"spark.sql.shuffle.partitions": "2"}})
        for query in (explanations.reason_codes, validation.isotonic_calibration, validation.sigmoid_calibration):
            assert query(spark, {data_dir("sf0.001")!r}).collect()
    """
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", textwrap.dedent(script)],
        cwd=tmp_path,
        env=env,
        check=True,
        timeout=300,
    )


def test_workspace_cleans_up_only_its_own_tables(spark):
    with pytest.raises(InterruptedError), workspace(spark) as ws:
        result_df = materialize_to_parquet(ws.store(spark.range(3)))
        raise InterruptedError
    assert not exists(spark, ws.folder)
    assert result_df.count() == 3
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is None
