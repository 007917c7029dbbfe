"""Tests for the Spark ML calibration stage, using synthetic applications."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from riskloom.jobs.pipelines import compare_calibration_metrics
from riskloom.ml import (
    DefaultProbability,
    PdCalibrator,
    ScoreAndSegment,
    fit_calibrated,
)
from riskloom.sources.scratch import Workspace
from riskloom.sources.small_tables import create_local_df
from tests.support import physical_plan, collect_sorted_tuples

SCORED_SCHEMA = "pd double, bad int"


def test_isotonic_calibration_matches_hand_computed_values(spark):
    rows = [(0.1, 0), (0.2, 1), (0.3, 0), (0.5, 1), (0.5, 1), (None, 1), (0.9, None)]
    model = PdCalibrator(labelCol="bad").fit(
        create_local_df(spark, rows, SCORED_SCHEMA)
    )
    assert model.calibrator().knots == [(0.1, 0.0), (0.2, 0.5), (0.3, 0.5), (0.5, 1.0)]
    test_df = create_local_df(
        spark, [(0.0,), (0.25,), (0.4,), (1.0,), (None,)], "pd double"
    )
    calibrated = dict(
        collect_sorted_tuples(model.transform(test_df), "raw_pd", F.round("pd", 9))
    )
    assert calibrated == {0.0: 0.0, 0.25: 0.5, 0.4: 0.75, 1.0: 1.0, None: None}


def test_calibration_rejects_single_class_and_unknown_methods(spark):
    single_class_df = create_local_df(spark, [(0.1, 0), (None, 1)], SCORED_SCHEMA)
    with pytest.raises(ValueError, match="both outcomes"):
        PdCalibrator(labelCol="bad").fit(single_class_df)
    with pytest.raises(ValueError, match="isotonic or sigmoid"):
        PdCalibrator(method="beta").fit(single_class_df)


@pytest.mark.parametrize("method", ["isotonic", "sigmoid"])
def test_saved_pipeline_corrects_class_weight_bias(spark, tmp_path, method):
    target_expr = "int(pmod(hash(id), 1000) < 20 + 300 * (id % 100) / 100) as target"
    df = spark.range(0, 24_000, 1, 2).selectExpr(
        "id as sk_id_curr", "id % 100 / 100 as burden", target_expr
    )
    df = df.withColumn("weight", 1 + 5 * F.col("target"))
    weighted_lr = LogisticRegression(labelCol="target", weightCol="weight")
    assembler = VectorAssembler(inputCols=["burden"], outputCol="features")
    stages = [assembler, weighted_lr, DefaultProbability(), ScoreAndSegment()]
    model = fit_calibrated(
        Pipeline(stages=stages), df.filter("sk_id_curr < 20000"), method
    )
    assert model.stages[1].summary.predictions.count() == 16_000
    model.save(str(tmp_path / "fitted"))

    scored_df = PipelineModel.load(str(tmp_path / "fitted")).transform(
        df.filter("sk_id_curr >= 20000")
    )
    report = {
        row.variant: row for row in compare_calibration_metrics(scored_df).collect()
    }
    assert report["raw"].ece > 0.2 > 0.04 > report["calibrated"].ece
    assert report["calibrated"].brier == pytest.approx(
        scored_df.agg(F.expr("avg(pow(pd - target, 2))")).first()[0]
    )
    assert report["calibrated"].roc_auc > report["raw"].roc_auc - 0.01
    assert scored_df.filter("(segment = 'high') != (pd >= 0.15)").isEmpty()


def test_calibration_rows_are_scored_once(spark, monkeypatch):
    plans, original_store = [], Workspace.store
    monkeypatch.setattr(
        Workspace,
        "store",
        lambda workspace, df: plans.append(physical_plan(df))
        or original_store(workspace, df),
    )
    PdCalibrator().fit(
        spark.range(50).selectExpr("abs(sin(id)) as pd", "id % 2 as target")
    )
    assert plans[0].count("SIN(") == 1
