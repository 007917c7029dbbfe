"""Idempotent Parquet sinks for micro-batches."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.sources.small_tables import collect_small, create_local_df
from riskloom.sources.storage import (
    FolderTracker,
    exists,
    has_success_marker,
    join_path,
    list_folder,
)
from riskloom.sources.tables import table_path, write_table

BATCH_ID = "batch_id"

# Caps the number of parts opened when reading an upserted table, and therefore the number of versions per key.
MAX_UPSERT_PARTS = 200
_SNAPSHOT = "snapshot"
_ALTERNATING_SLOTS = ("even", "odd")


def read_result(
    spark: SparkSession, out_dir: str, name: str, schema: str | StructType
) -> DataFrame:
    """Read a stream's output table with the given ``schema``. The result is empty before the first batch."""
    empty_df = create_local_df(spark, [], schema)
    path = table_path(out_dir, name)
    return (
        spark.read.schema(schema).parquet(path).select(empty_df.columns)
        if exists(spark, path)
        else empty_df
    )


def replace_partitions(rows: DataFrame, out_dir: str, name: str, column: str) -> None:
    """Overwrite only the partitions present in ``rows``, leaving the others unchanged."""
    writer = (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
    )
    writer.parquet(table_path(out_dir, name))


def append_once(rows: DataFrame, batch_id: int, out_dir: str, name: str) -> None:
    """Append a batch idempotently by writing it to its own partition, which a replay overwrites."""
    replace_partitions(
        rows.withColumn(BATCH_ID, F.lit(batch_id)), out_dir, name, BATCH_ID
    )


def replace_summary(rows: DataFrame, batch_id: int, out_dir: str, name: str) -> None:
    """Write a small table, alternating between two slots so that readers always find a complete version."""
    write_table(
        rows.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint")).repartition(1),
        join_path(out_dir, name),
        _ALTERNATING_SLOTS[batch_id % 2],
    )


def read_summary(
    spark: SparkSession, out_dir: str, name: str, schema: str
) -> DataFrame:
    """Eagerly read the latest rows written by ``replace_summary``. The result is empty before the first batch."""
    paths = [table_path(join_path(out_dir, name), slot) for slot in _ALTERNATING_SLOTS]
    committed_paths = [path for path in paths if has_success_marker(spark, path)]
    reader = spark.read.schema(f"{schema}, {BATCH_ID} bigint")
    rows = (
        collect_small(reader.parquet(*committed_paths), "summary rows")
        if committed_paths
        else []
    )
    latest_batch_id = max((row[BATCH_ID] for row in rows), default=None)
    return create_local_df(
        spark, [row[:-1] for row in rows if row[BATCH_ID] == latest_batch_id], schema
    )


def _list_active_parts(
    spark: SparkSession, folder: str, before_batch: float = math.inf
) -> list[str]:
    """List the committed parts of an upserted table, newest first, up to and including the latest snapshot."""
    parts = []
    for name in sorted(list_folder(spark, folder), reverse=True):
        if int(name.partition("-")[0]) < before_batch and has_success_marker(
            spark, join_path(folder, name)
        ):
            parts.append(join_path(folder, name))
            if _SNAPSHOT in name:
                break
    return parts


def _get_latest_per_key(versions_df: DataFrame, key: str) -> DataFrame:
    row_num = F.row_number().over(Window.partitionBy(key).orderBy(F.desc(BATCH_ID)))
    return (
        versions_df.withColumn("_age", row_num).filter(F.col("_age") == 1).drop("_age")
    )


def upsert(
    changed: DataFrame,
    batch_id: int,
    folder: str,
    key: str,
    own: FolderTracker | None = None,
) -> DataFrame:
    """Upsert ``changed`` by ``key`` into the table read by ``read_upserted``, and return those rows as written.

    Rewriting the whole table on every batch would get more expensive as the stream runs. Instead, each batch
    writes only its changed rows. Once the changes since the last snapshot reach that snapshot's row count or span
    too many parts, the table is compacted into a new snapshot.

    If all batches of a run share the same ``own`` tracker, compaction deletes the obsolete parts created by that run.
    The parts just compacted are retained until the next snapshot, to support batch replay and in-flight readers.
    """
    spark = changed.sparkSession
    rows = changed.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
    read_parts = spark.read.schema(rows.schema).parquet
    parts = _list_active_parts(spark, folder, batch_id)
    too_many_changes = (
        len(parts) > 1
        and read_parts(*parts[:-1]).count() >= read_parts(parts[-1]).count()
    )
    is_snapshot = not parts or too_many_changes or len(parts) >= MAX_UPSERT_PARTS
    if is_snapshot and parts:
        rows = _get_latest_per_key(read_parts(*parts).union(rows), key)
    name = f"{batch_id:012d}-{_SNAPSHOT if is_snapshot else 'changes'}"
    own = own or FolderTracker()
    own.make(spark, table_path(folder, name))
    written_df = write_table(rows, folder, name)
    if is_snapshot:
        own.release(spark, keep=[table_path(folder, name), *parts])
    return written_df.filter(F.col(BATCH_ID) == batch_id).drop(BATCH_ID)


def read_upserted(
    spark: SparkSession,
    folder: str,
    key: str,
    schema: StructType,
    before_batch: float = math.inf,
) -> DataFrame:
    """Read the latest row per key written to ``folder`` by ``upsert``, ignoring batches from ``before_batch`` on."""
    parts = _list_active_parts(spark, folder, before_batch)
    versions_df = (
        spark.read.parquet(*parts) if parts else create_local_df(spark, [], schema)
    )
    return (
        _get_latest_per_key(versions_df, key) if len(parts) > 1 else versions_df
    ).select(schema.names)
