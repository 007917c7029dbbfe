import json

import pytest
from pyspark.sql import functions as F
from riskloom.operators import history
from riskloom.operators.applications import prepare_applications
from riskloom.operators.catalog import build_feature_catalog
from riskloom.operators.rollups import (
    STATISTICS,
    Measure,
    RollupSpec,
    Statistic,
    roll_up,
)
from riskloom.plans import features, inputs
from riskloom.sources.small_tables import create_local_df
from riskloom.sources.tables import write_jdbc
from tests.support import data_dir, collect_sorted_tuples

APPLICATION_SCHEMA = (
    "sk_id_curr bigint, amt_credit double, amt_income_total double, amt_annuity double, amt_goods_price double, "
    "days_employed bigint, days_birth bigint, cnt_fam_members double, code_gender string"
)


def test_sentinel_values_are_nulled_before_computing_ratios(spark):
    labelled_df = create_local_df(
        spark,
        [
            (1, 900.0, 300.0, 90.0, 450.0, -2_000, -10_000, 2.0, "M", 0.4, 0),
            (2, 900.0, 0.0, 0.0, None, 365243, -10_000, 0.0, "XNA", 0.6, 1),
        ],
        f"{APPLICATION_SCHEMA}, ext_source_2 double, target bigint",
    )
    unlabelled_df = create_local_df(
        spark, [(3, 900.0, 300.0, 90.0, 450.0, None, 0, 1.0, " f")], APPLICATION_SCHEMA
    )
    prepared_df = prepare_applications(labelled_df, unlabelled_df)

    assert collect_sorted_tuples(
        prepared_df, "sk_id_curr", "is_train", "target", "code_gender", "ext_source_2"
    ) == [
        (1, True, 0, "M", 0.4),
        (2, True, 1, None, 0.6),
        (3, False, None, " f", None),
    ]
    derived_columns = [
        "days_employed",
        "days_employed_anom",
        "employed_birth_ratio",
        "credit_income_ratio",
    ]
    assert collect_sorted_tuples(prepared_df, "sk_id_curr", *derived_columns) == [
        (1, -2_000, 0, 0.2, 3.0),
        (2, None, 1, None, None),
        (3, None, None, None, 3.0),
    ]


def test_all_null_group_has_zero_sum_and_null_mean_and_std(spark):
    df = create_local_df(
        spark,
        [(1, None, None), (2, 1.0, "a"), (2, 3.0, "A"), (3, 5.0, "a")],
        "id int, x double, kind string",
    )
    spec = RollupSpec.from_dict(
        {
            "source": "loans",
            "prefix": "p",
            "key": "id",
            "measures": [
                {"column": "x", "statistics": ["sum", "mean", "std"]},
                {"column": "y", "statistics": ["max"]},
            ],
            "tallies": [{"name": "a", "column": "kind", "values": ["a"]}],
        }
    )
    rollup_df = roll_up(df, spec)
    assert rollup_df.columns == [
        "id",
        "p_count",
        "p_x_sum",
        "p_x_mean",
        "p_x_std",
        "p_a_count",
    ]
    assert collect_sorted_tuples(rollup_df) == [
        (1, 1, 0.0, None, None, 0),
        (2, 2, 4.0, 2.0, 2**0.5, 1),
        (3, 1, 5.0, 5.0, None, 1),
    ]
    assert {
        source
        for (source,) in collect_sorted_tuples(
            build_feature_catalog(rollup_df.drop("id")), "source"
        )
    } == {"loans"}


def test_roll_up_accepts_custom_statistics_and_rejects_unknown_ones(spark):
    df = create_local_df(spark, [(1, 2.0), (1, 9.0)], "sk_id_curr int, x double")
    spec = RollupSpec("loans", "p", [Measure("x", ["range"])])
    with pytest.raises(ValueError, match="range"):
        roll_up(df, spec)
    range_statistic = Statistic(
        lambda column: F.max(column) - F.min(column), "range of"
    )
    assert collect_sorted_tuples(
        roll_up(df, spec, {**STATISTICS, "range": range_statistic}), "p_x_range"
    ) == [(7.0,)]


def test_bureau_rollup_counts_each_credit_once(spark):
    credits_df = create_local_df(
        spark,
        [(1, 10, "Active", 100.0), (1, 11, "Closed", 300.0), (2, 12, "active", None)],
        "sk_id_curr bigint, sk_id_bureau bigint, credit_active string, amt_credit_sum double",
    )
    balances_df = create_local_df(
        spark,
        [(10, -1, "1"), (10, -1, "1"), (10, -2, " 2"), (10, -3, None), (99, -1, "5")],
        "sk_id_bureau bigint, months_balance bigint, status string",
    )
    columns = [
        "count",
        "active_count",
        "amt_credit_sum_mean",
        "bb_dpd_count_sum",
        "bb_months_count_mean",
    ]
    rollup_df = history.roll_up_bureau(credits_df, balances_df).select(
        "sk_id_curr", *[f"bureau_{name}" for name in columns]
    )
    assert collect_sorted_tuples(rollup_df) == [
        (1, 2, 1, 200.0, 2, 4.0),
        (2, 1, 0, None, 0, None),
    ]
    assert not any("bb_" in name for name in history.roll_up_bureau(credits_df).columns)


def test_unpaid_instalment_is_not_counted_as_on_time(spark):
    payments_df = create_local_df(
        spark,
        [
            (1, 50.0, 40.0, -30, -26),
            (1, 0.0, 10.0, -60, -63),
            (1, 50.0, None, -90, None),
        ],
        "sk_id_curr bigint, amt_instalment double, amt_payment double, days_instalment int, days_entry_payment int",
    )
    columns = [
        "inst_count",
        "inst_dpd_mean",
        "inst_dbd_mean",
        "inst_payment_diff_sum",
        "inst_payment_ratio_mean",
    ]
    assert collect_sorted_tuples(
        history.roll_up_installments(payments_df), *columns
    ) == [(3, 2.0, 1.5, 0.0, 0.8)]


def test_write_jdbc_overwrites_existing_table(spark):
    """Use the in-memory Derby database embedded in Spark's JVM, so no server is needed."""
    url = "jdbc:derby:memory:mart;create=true"
    mart_df = inputs.mart(spark, data_dir("sf0.001"))
    write_jdbc(mart_df.select("sk_id_curr"), url, "feature_mart")
    write_jdbc(mart_df, url, "feature_mart", connections=2)
    assert collect_sorted_tuples(
        spark.read.jdbc(url, "feature_mart")
    ) == collect_sorted_tuples(mart_df)
