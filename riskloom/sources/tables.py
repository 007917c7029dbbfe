"""Read and write Parquet tables in a folder, where table ``name`` is the file or directory ``name.parquet``."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.session import run_concurrently
from riskloom.sources.schemas import RAW_SCHEMAS, SCHEMAS
from riskloom.sources.storage import join_path


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``."""
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its stored columns, applying the declared type to any column listed in its source schema."""
    df = spark.read.parquet(table_path(folder, name))
    declared_fields = {field.name: field for field in SCHEMAS.get(name, ())}
    schema = StructType(
        [declared_fields.get(field.name.lower(), field) for field in df.schema]
    )
    return (
        df
        if schema == df.schema
        else spark.read.schema(schema).parquet(table_path(folder, name))
    )


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the eight source tables of the feature mart, keyed by name."""
    tables = run_concurrently(
        spark, [partial(read_table, spark, folder, name) for name in RAW_SCHEMAS]
    )
    return dict(zip(RAW_SCHEMAS, tables, strict=True))


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite table ``name`` in ``folder`` and return the stored copy to avoid recomputation."""
    path = table_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    *,
    connections: int = 16,
    options: Mapping[str, str] | None = None,
) -> None:
    """Overwrite a database table with ``df``, using batched inserts over at most ``connections`` connections."""
    base_options = {
        "url": url,
        "dbtable": table,
        "numPartitions": connections,
        "batchsize": 10_000,
    }
    df.write.format("jdbc").options(**{**base_options, **(options or {})}).mode(
        "overwrite"
    ).save()
