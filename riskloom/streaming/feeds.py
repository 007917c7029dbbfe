"""Streaming readers for source tables, and the settings shared by all streaming queries."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.operators.requests import REQUEST_ID
from riskloom.session import session_setting
from riskloom.sources.storage import is_file, join_path

# A backlog is processed in micro-batches of this size, which bounds the work repeated after a restart.
MAX_BATCH_BYTES = 64 << 30

_STATE_STORE_CONF = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet table as a stream, starting with its existing files and picking up new ones."""
    if is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        path = f"{path[:-1]}[{path[-1]}]"
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    return spark.readStream.schema(schema).options(**rate_limit).parquet(path)


def deduplicate_within_batches(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ID within each Arrow batch.

    Streaming deduplication has no map-side step. Adding one prevents a retry storm for a single request from
    overloading the task that owns its key.
    """

    def drop_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[REQUEST_ID], return_index=True)[1])

    return requests.mapInArrow(drop_duplicates, requests.schema)


def start(
    stream: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``out_dir``, so that a restart resumes where it left off.

    It triggers every ``interval``, such as ``"30 seconds"``. Without one, it processes the available data and stops.
    A micro-batch can be replayed, so ``write_batch`` must be idempotent. Stateful queries keep their state
    off-heap in RocksDB unless the session configures another provider.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", join_path(out_dir, "progress", name))
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    with (
        session_setting(
            stream.sparkSession, f"{_STATE_STORE_CONF}.providerClass", _ROCKSDB_PROVIDER
        ),
        session_setting(
            stream.sparkSession,
            f"{_STATE_STORE_CONF}.rocksdb.changelogCheckpointing.enabled",
            "true",
        ),
    ):
        return writer.start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for a group of streaming queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
