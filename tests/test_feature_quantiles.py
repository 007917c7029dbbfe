"""Tests for per-feature quantiles of a wide table."""

from riskloom.operators import long_form
from riskloom.operators.long_form import PER_FEATURE, unpivot_numeric_non_null
from riskloom.operators.quantiles import feature_quantiles, compute_quantiles
from tests.support import collect_sorted_tuples


def test_second_pass_scans_only_features_with_dense_buckets(spark, monkeypatch):
    df = spark.range(200).selectExpr(
        "id % 3 as few", "double(null) as empty", "1000 + id * 1e-6 as crowded"
    )
    expected = collect_sorted_tuples(
        compute_quantiles(unpivot_numeric_non_null(df, df.columns), PER_FEATURE, 4)
    )
    features_per_pass = []
    original_unpivot = long_form._unpivot
    monkeypatch.setattr(
        long_form,
        "_unpivot",
        lambda *args: features_per_pass.append(len(args[1])) or original_unpivot(*args),
    )
    assert collect_sorted_tuples(feature_quantiles(df, df.columns, 4)) == expected
    assert features_per_pass == [3, 1]
