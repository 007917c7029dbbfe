from pathlib import Path

import duckdb
import pytest

from riskloom.llm import queries, sql
from tests.support import assert_tables_equal, data_dir

SQL_BY_QUERY = {
    queries.near_duplicate_classes: sql.NEAR_DUPLICATE_CLASSES_SQL,
    queries.url_verdicts: sql.URL_VERDICTS_SQL,
    queries.substring_dedup: sql.SUBSTRING_DEDUP_SQL,
    queries.phrase_collocations: sql.PHRASE_COLLOCATIONS_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, scale, query):
    input_dir = data_dir(scale)
    if not Path(input_dir).is_dir():
        pytest.skip(f"There are no {scale} tables.")
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{input_dir}/{table_name}.parquet')"
            )
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert_tables_equal(query(spark, input_dir).toArrow(), expected)
