"""Helpers to collect and broadcast small parameter and result tables, guarded by size checks."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.sources.scratch import materialize

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as a model's bins, without starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_small(
    df: DataFrame, what: str, max_rows: int = MAX_BROADCAST_ROWS
) -> list[Row]:
    """Collect a small DataFrame, raising ValueError above `max_rows` to avoid running out of driver memory."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        raise ValueError(
            f"Expected at most {max_rows:,} rows of {what}, but there are more."
        )
    return [Row(**record) for record in arrow_table.to_pylist()]


def materialize_lookup_table(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a lookup table of per-group parameters for joining to each group's rows.

    The table is broadcast if it fits within the row and byte limits. Otherwise it is checkpointed
    for a shuffle join, where adaptive query execution splits skewed partitions.
    """
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows <= max_rows and arrow_table.nbytes <= MAX_BROADCAST_BYTES:
        return F.broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))
    return materialize(df)


def null_safe_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `lookup_df` on `join_keys`, treating null keys as equal."""
    aliases = {key: f"_group_{key}" for key in join_keys}

    def build_condition(key: str) -> Column:
        # Null-safe key lookups are much slower, so use them only for nullable columns.
        left_col = F.col(key)
        right_col = F.col(aliases[key])
        return (
            left_col.eqNullSafe(right_col)
            if rows.schema[key].nullable
            else left_col == right_col
        )

    return rows.join(
        lookup_df.withColumnsRenamed(aliases),
        [build_condition(key) for key in join_keys],
        how,
    ).drop(*aliases.values())
