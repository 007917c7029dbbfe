import numpy as np
import pytest
from riskloom.plans import inputs, validation
from riskloom.sources.tables import read_table
from tests.support import data_dir

SCORED_SCHEMA = "model string, target int, pd double"


def fit_reference_isotonic(scores, labels):
    """Fit isotonic regression with stack-based pool adjacent violators (PAVA) and return a prediction function."""
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    stack = []
    for block in zip(
        np.bincount(inverse, labels),
        np.bincount(inverse),
        np.ones(len(unique_scores)),
        strict=True,
    ):
        block = np.array(block)
        while stack and stack[-1][0] / stack[-1][1] > block[0] / block[1]:
            block += stack.pop()
        stack.append(block)
    fitted = [
        n_bad / n_rows
        for n_bad, n_rows, n_points in stack
        for _ in range(int(n_points))
    ]
    return lambda new_scores: np.interp(new_scores, unique_scores, fitted)


def load_outcomes_by_model(spark, cohort):
    return dict(
        list(
            inputs.load_outcomes(spark, data_dir("sf0.01"), cohort)
            .toArrow()
            .to_pandas()
            .groupby("model_name")
        )
    )


def test_isotonic_calibration_matches_reference(spark):
    calibrated = (
        validation.isotonic_calibration(spark, data_dir("sf0.01")).toArrow().to_pandas()
    )
    distinct_scores_df = (
        read_table(spark, data_dir("sf0.01"), "candidate_scores")
        .select("model_name", "pd")
        .dropna()
        .distinct()
    )
    assert len(calibrated) == distinct_scores_df.count()
    for model_name, outcomes in load_outcomes_by_model(spark, "calibration").items():
        model_scores = calibrated[calibrated.model_name == model_name]
        assert list(model_scores.calibrated_pd) == pytest.approx(
            fit_reference_isotonic(outcomes.pd, outcomes.target)(model_scores.pd),
            abs=1e-12,
        )
