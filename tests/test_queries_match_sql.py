"""Tests that every query with a SQL equivalent returns the same rows as its reference SQL in DuckDB."""

from pathlib import Path

import pytest

from riskloom.plans import sql
from riskloom.plans.directory import named_queries
from tests.support import assert_tables_equal, data_dir, connect_duckdb

QUERIES_WITH_SQL = [name for name in named_queries() if name in sql.available()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    source_dir = data_dir(request.param)
    if not Path(source_dir).is_dir():
        pytest.skip(f"There are no {request.param} tables.")
    with connect_duckdb(source_dir) as connection:
        yield source_dir, connection


def run_reference_sql(connection, name):
    """Return the result of a SQL file. Each step is materialized because many queries share the expensive ones."""
    for step in sql.steps(name):
        connection.execute(
            f"CREATE TABLE IF NOT EXISTS {step} AS {sql.available()[step]}"
        )
    return connection.table(name).to_arrow_table()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(spark, tables, name):
    source_dir, connection = tables
    expected = run_reference_sql(connection, name)
    assert expected.num_rows > 0
    assert_tables_equal(named_queries()[name](spark, source_dir).toArrow(), expected)
