import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators.binning import FineBins
from riskloom.operators.collinearity import screen_collinear
from riskloom.plans import inputs, scorecards
from tests.support import data_dir, make_synthetic_applications


def test_drops_perfectly_collinear_features(spark):
    df = make_synthetic_applications(spark).withColumns(
        {"scaled": 3 * F.col("signal"), "shouted": F.upper("kind")}
    )
    screened = {row.feature: row for row in screen_collinear(df).collect()}
    assert (
        screened["signal"].r_squared,
        screened["signal"].vif,
        screened["kind"].kept,
    ) == (0, 1, True)
    assert [
        (screened[name].vif, screened[name].kept) for name in ("scaled", "shouted")
    ] == [(None, False)] * 2
    assert screen_collinear(df.where("target = 0")).isEmpty()


def test_mart_screening_matches_least_squares_reference(spark):
    screened = (
        scorecards.feature_collinearity(spark, data_dir("sf0.01"))
        .orderBy("iv_rank")
        .collect()
    )
    labelled_df = inputs.load_labelled_mart(spark, data_dir("sf0.01"))
    bins = FineBins.learn(labelled_df).stored()
    encoded = (
        bins.weigh(labelled_df, [row.feature for row in screened])
        .toArrow()
        .to_pandas()
        .assign(intercept=1.0)
    )
    woe_table = bins.evidence.toArrow().to_pandas()

    selected = ["intercept"]
    for row in screened:
        feature_bins = woe_table[woe_table.feature == row.feature]
        values = encoded[row.feature]
        assert sorted(values) == sorted(
            np.repeat(feature_bins.woe, feature_bins.goods + feature_bins.bads)
        )
        residuals = (
            values - encoded[selected] @ np.linalg.lstsq(encoded[selected], values)[0]
        )
        r_squared = 1 - residuals.var() / values.var()
        assert (row.r_squared, row.kept) == (
            pytest.approx(r_squared, abs=1e-9),
            r_squared <= 0.8,
        )
        selected += [row.feature] * row.kept
    assert 10 < len(selected) < len(screened)
