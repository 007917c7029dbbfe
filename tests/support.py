"""Shared test helpers."""

import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from riskloom.session import build_session
from riskloom.sources.schemas import SCHEMAS


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_local_session(checkpoint_dir):
    """Create a local SparkSession in a time zone far from UTC to expose time zone dependencies."""
    settings = {
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("riskloom-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table in ``folder``."""
    connection = duckdb.connect()
    for name in [*SCHEMAS, "model_registry"]:
        path = Path(folder) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, optionally selecting ``columns`` first."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row):
        floats_last = sorted(
            zip(table.schema.types, row, strict=True),
            key=lambda cell: pa.types.is_floating(cell[0]),
        )
        return [
            (value is None, 0 if value is None else value) for _, value in floats_last
        ]

    return sorted(
        zip(*[column.to_pylist() for column in table.columns], strict=True),
        key=sort_key,
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point summation error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1, None] - scores[labels == 0]
    return float(np.mean((differences > 0) + 0.5 * (differences == 0)))


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def fit_ridge_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularised (lambda = 1) logistic regression by damped Newton; return intercept and coefficients."""
    design = np.column_stack([np.ones(len(labels)), features])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(150):
        p = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + penalty
        weights -= 0.5 * np.linalg.solve(
            hessian, design.T @ (p - labels) + penalty @ weights
        )
    return weights


def make_synthetic_applications(spark, n_rows: int = 3_000):
    """Generate labelled applications whose target depends only on ``signal``, its missingness and ``kind``."""
    rng = np.random.default_rng(7)
    signal, noise = rng.normal(size=(2, n_rows))
    is_missing = rng.random(n_rows) < 0.1
    kind = rng.choice(np.array(["a", "b", "it's", None]), n_rows)
    log_odds = np.where(is_missing, 1.5, 2 * signal) + 1.5 * (kind == "a") - 2
    columns = {
        "sk_id_curr": np.arange(n_rows),
        "signal": pa.array(signal, mask=is_missing),
        "noise": noise,
        "kind": kind,
        "employer": [f"e{employer_id}" for employer_id in rng.zipf(1.5, n_rows)],
        "target": (rng.random(n_rows) < 1 / (1 + np.exp(-log_odds))).astype(np.int8),
    }
    return spark.createDataFrame(pa.table(columns))
