"""Tests for unimodal binning, where the default rate changes direction at most once."""

import math
from itertools import groupby

import pytest
from riskloom.operators.binning import bin_unimodal_features
from riskloom.plans import sql
from tests.support import collect_sorted_tuples


def test_recovers_known_trends_from_synthetic_data(spark):
    df = spark.range(4_000).selectExpr(
        "id as sk_id_curr",
        "int(id % 10 < if(id between 1000 and 2999, 1, 4)) as target",
        "id div 10 as age",
        "(id + 2000) % 4000 as hump",
        "if(id < 3000, id, null) as falling",
        "7 as constant",
        "double(null) as absent",
    )
    assert collect_sorted_tuples(bin_unimodal_features(df).drop("woe", "iv")) == [
        ("absent", 0, None, None, 4_000, 1_000, "flat"),
        ("age", 1, None, 99, 1_000, 400, "valley"),
        ("age", 2, 99, 299, 2_000, 200, "valley"),
        ("age", 3, 299, None, 1_000, 400, "valley"),
        ("constant", 1, None, None, 4_000, 1_000, "flat"),
        ("falling", 0, None, None, 1_000, 400, "descending"),
        ("falling", 1, None, 899, 900, 360, "descending"),
        ("falling", 2, 899, 1_049, 150, 45, "descending"),
        ("falling", 3, 1_049, None, 1_950, 195, "descending"),
        ("hump", 1, None, 999, 1_000, 100, "peak"),
        ("hump", 2, 999, 2_999, 2_000, 800, "peak"),
        ("hump", 3, 2_999, None, 1_000, 100, "peak"),
    ]
