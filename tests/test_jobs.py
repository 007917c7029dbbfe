"""End-to-end job tests, mostly run through the CLI."""

import json

import numpy as np
import pytest

from riskloom.cli import build_parser, main
from riskloom.plans.training import retrain_and_rescore
from riskloom.sources.registry import ModelRegistry
from riskloom.sources.tables import read_table
from tests.support import data_dir, collect_sorted_tuples


def run(*args, **options):
    flags = [
        [f"--{name.replace('_', '-')}"] + ([] if value is True else [str(value)])
        for name, value in options.items()
    ]
    main([*args, *[token for flag in flags for token in flag]])


@pytest.fixture(scope="module")
def mart_dir(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("mart"))
    run("mart", data=data_dir("sf0.01"), out=output_dir)
    return output_dir


def test_every_command_has_help(capsys):
    for argv in (
        ["--help"],
        ["query", "--help"],
        ["train", "--help"],
        ["query", "stratified_split", "--help"],
    ):
        with pytest.raises(SystemExit, match="0"):
            build_parser().parse_args(argv)
    assert "fairness_cutoff_sweep" in capsys.readouterr().out


def test_explore_writes_report_and_histograms(spark, mart_dir, tmp_path):
    run("explore", mart=mart_dir, data=data_dir("sf0.01"), out=tmp_path)
    assert "| rows | 3500 |" in (tmp_path / "exploration.md").read_text()
    assert read_table(spark, str(tmp_path), "histograms").count() == 150


def test_training_can_tune_on_a_subsample(spark, mart_dir, tmp_path):
    run(
        "train",
        mart=mart_dir,
        out=tmp_path,
        tune=True,
        trials=1,
        tuning_rows=300,
        sample=400,
    )
    assert set(
        collect_sorted_tuples(
            read_table(spark, str(tmp_path), "model_comparison"), "n_train", "n_holdout"
        )
    ) == {(400, 500)}
    tuned_params = json.loads((tmp_path / "boosted_trees_params.json").read_text())
    assert (
        tuned_params.items()
        <= ModelRegistry(spark, str(tmp_path)).load(version="2").params.items()
    )


def test_remaining_commands_write_output_tables(spark, mart_dir, tmp_path):
    source_dir = data_dir("sf0.01")
    (tmp_path / "shifts.json").write_text('{"ext_source_2": {"plus": -0.3}}')
    (tmp_path / "spec.json").write_text('{"source": "bureau", "prefix": "b"}')
    run(
        "score-portfolio",
        mart=mart_dir,
        model=source_dir,
        out=tmp_path,
        calibrated=True,
    )
    run(
        "stress",
        mart=mart_dir,
        model=source_dir,
        out=tmp_path,
        shifts=tmp_path / "shifts.json",
    )
    run(
        "stream-requests",
        input=f"{source_dir}/score_requests.parquet",
        model=source_dir,
        alias="challenger",
        out=tmp_path,
    )
    run("rollup", data=source_dir, spec=tmp_path / "spec.json", out=tmp_path)
    run("query", "target_rate", data=source_dir, out=tmp_path)
    for table in ("scores", "stressed_scores", "responses", "rollup", "result"):
        assert not read_table(spark, str(tmp_path), table).isEmpty()
    with pytest.raises(SystemExit, match="Neither staged"):
        run("ingest", raw=tmp_path, staging=tmp_path)
