import math

import numpy as np
import pytest
from riskloom.plans import inputs, scorecards
from tests.support import data_dir, fit_ridge_logistic, collect_sorted_tuples


def test_coefficients_match_reference_newton_solver(spark):
    input_dir = data_dir("sf0.01")
    woe_df = scorecards.woe_transform(spark, input_dir).join(
        inputs.load_labels(spark, input_dir), "sk_id_curr"
    )
    wide_pdf = (
        woe_df.toArrow()
        .to_pandas()
        .pivot(index=["sk_id_curr", "target"], columns="feature", values="woe")
    )
    expected = fit_ridge_logistic(
        wide_pdf.to_numpy(), wide_pdf.index.get_level_values("target").to_numpy()
    )
    actual = dict(
        collect_sorted_tuples(
            scorecards.scorecard_coefficients(spark, input_dir), "term", "coef"
        )
    )
    assert actual == pytest.approx(
        dict(zip(["intercept", *wide_pdf.columns], expected, strict=True)), abs=2e-5
    )


def test_mart_scorecard_five_fold_cv_metrics(spark):
    *folds, mean = collect_sorted_tuples(
        scorecards.scorecard_cv(spark, data_dir("sf0.1")), "fold", "n", "roc_auc"
    )
    assert [fold[:2] for fold in folds] == [(str(i), 4_800) for i in range(5)]
    assert mean == (
        "mean",
        24_000,
        pytest.approx(math.fsum(auc for _, _, auc in folds) / 5),
    )
    assert mean[2] > 0.7
