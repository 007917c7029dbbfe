from dataclasses import replace

import pytest

from riskloom.models import CategoryRate, SigmoidMap
from riskloom.operators.scoring import CALIBRATED_POLICY, score_rows
from riskloom.sources.registry import ModelNotFoundError, ModelRegistry
from tests.support import data_dir


@pytest.fixture(scope="module")
def models(spark):
    """Return the test dataset's models with version and alias cleared, as if newly fitted."""
    return [
        replace(model, version=None, alias=None)
        for model in ModelRegistry(spark, data_dir("sf0.001")).load_all()
    ]


def test_models_round_trip_through_registry(spark, tmp_path, models):
    tree_model = next(model for model in models if model.flavor == "trees")
    rates = [
        CategoryRate("code_gender", "F", 0.07),
        CategoryRate("code_gender", None, 0.08),
    ]
    extended_model = replace(
        tree_model,
        calibrator=SigmoidMap(5.0, -3.0),
        category_rates=rates,
        params={"depth": 4},
        metrics={"ks": None},
    )
    registry = ModelRegistry(spark, str(tmp_path))
    stored_models = registry.store(models) + registry.store([extended_model])
    assert [model.version for model in stored_models] == ["1", "2", "3", "4"]
    assert registry.load_all() == stored_models
    assert list(registry.load_in_groups(max_parts=1)) == [
        [model] for model in stored_models
    ]


def test_alias_can_be_reassigned_rolled_back_and_exported(spark, tmp_path, models):
    registry = ModelRegistry(spark, str(tmp_path))
    export_dir = str(tmp_path / "copy")
    registry.store(models)
    for version in ("1", "3", "1"):
        registry.set_alias(version)
        registry.export(export_dir)
        assert registry.load().version == version
        assert ModelRegistry(spark, export_dir).load() == registry.load()
    assert [(model.version, model.alias) for model in registry.load_all()] == [
        ("1", "champion"),
        ("2", None),
        ("3", None),
    ]


def test_missing_model_raises_model_not_found_error(spark, tmp_path):
    with pytest.raises(ModelNotFoundError, match="'champion'"):
        ModelRegistry(spark, str(tmp_path)).load()
    with pytest.raises(ModelNotFoundError, match="'shadow'"):
        ModelRegistry(spark, data_dir("sf0.001")).load("shadow")


def test_calibrated_scoring_raises_without_calibrator(spark):
    with pytest.raises(ValueError, match="no calibrator"):
        score_rows(
            spark.range(1),
            ModelRegistry(spark, data_dir("sf0.001")).load("challenger"),
            CALIBRATED_POLICY,
        )
