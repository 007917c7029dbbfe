import pytest
from riskloom.plans.training import category_default_rates
from riskloom.sources import dictionaries
from tests.support import data_dir, collect_sorted_tuples


def test_target_encoding_covers_all_applications_and_categorical_features(spark):
    rows = collect_sorted_tuples(category_default_rates(spark, data_dir("sf0.01")))
    assert (len(rows), len(rows[0])) == (3_500, 12)
    assert all(0 < rate < 1 for row in rows for rate in row[2:])
