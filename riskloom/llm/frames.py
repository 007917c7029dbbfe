"""Column and DataFrame helpers shared by the corpus operators. None of them run Python on the executors."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.sources.small_tables import MAX_BROADCAST_BYTES

BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Words are delimited by ASCII whitespace: space (0x20) and tab through carriage return (0x09-0x0D).
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def clean_text_column(name: str) -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit("")))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace into an ordered array of words."""
    # Literal replacements followed by a single-character split are several times faster than a regex.
    for whitespace_char in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace_char), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key from the id and a text hash, so different texts with the same id stay distinct."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a higher-order function."""
    return F.transform(F.array(value), body)[0]


def with_column_no_inline(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column while preventing the optimizer from inlining it into later projections and filters."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Append underscores to ``base_name`` until it no longer collides with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def column_type_ddl(df: DataFrame, name: str) -> str:
    """Return a column's data type as a DDL string."""
    return df.schema[name].dataType.simpleString()


def task_count(df: DataFrame) -> int:
    """Return a partition count for compute-heavy stages, which AQE would otherwise coalesce into too few tasks."""
    spark = df.sparkSession
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return (
        int(shuffle_partitions)
        if shuffle_partitions
        else 2 * spark.sparkContext.defaultParallelism
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a single-file input across all cores, since it may otherwise be read by just one task."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if len(df.inputFiles()) == 1
        else df
    )


def prepare_for_python_tasks(df: DataFrame) -> DataFrame:
    """Apply ``spread`` to text that Python tasks will read, and cap the session's Arrow batch size.

    Several copies of each batch are held off-heap. An explicitly configured batch size is left unchanged.
    """
    if df.sparkSession.conf.get(BATCH_SIZE_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SIZE_SETTING, "16m")
    return spread(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized table if it is small enough. Otherwise, rely on AQE to handle skewed join keys."""
    n_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if n_bytes <= MAX_BROADCAST_BYTES else df


def colocate_groups(df: DataFrame, key: str, *sort_cols: str) -> DataFrame:
    """Repartition and sort by ``key`` so each group is contiguous, as ``batches.rebatch_by_group`` requires."""
    return df.repartition(task_count(df), key).sortWithinPartitions(key, *sort_cols)
