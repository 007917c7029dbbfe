"""Parquet tables that are bucketed and sorted by a key, so that aggregations and joins on it avoid a shuffle.

Spark keeps bucketing metadata only in its catalog. A table is registered there temporarily to write or to plan a read,
so no metastore is needed and any later session can use the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.text import quoted
from riskloom.sources.storage import qualify_path
from riskloom.sources.tables import table_path


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit. Its data files are not deleted."""
    name = f"riskloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass(frozen=True)
class Bucketing:
    """Spec for hash-partitioning rows by ``key`` into ``n_buckets``. Reads must use the same spec as the write."""

    key: str
    n_buckets: int

    def write(self, df: DataFrame, folder: str, name: str) -> None:
        """Overwrite table ``name`` in ``folder``, writing one sorted file per bucket."""
        path = qualify_path(df.sparkSession, table_path(folder, name))
        writer = (
            df.repartition(self.n_buckets, self.key)
            .write.bucketBy(self.n_buckets, self.key)
            .sortBy(self.key)
        )
        with _temporary_table_name(df.sparkSession) as temp_table:
            writer.saveAsTable(
                temp_table, format="parquet", mode="overwrite", path=path
            )

    def read(self, spark: SparkSession, folder: str, name: str) -> DataFrame:
        """Read table ``name``, with one partition per bucket whenever that avoids a shuffle."""
        path = qualify_path(spark, table_path(folder, name))
        schema = spark.read.parquet(path).schema
        key = quoted(self.key)
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(spark) as temp_table:
            spark.sql(
                f"CREATE TABLE {temp_table} ({schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.n_buckets} BUCKETS LOCATION '{escaped_path}'"
            )
            cols_with_metadata = [
                F.col(quoted(field.name)).alias(field.name, metadata=field.metadata)
                for field in schema
            ]
            return spark.table(temp_table).select(cols_with_metadata)
