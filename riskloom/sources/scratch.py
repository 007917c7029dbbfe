"""Materialize intermediate results to shared storage so that they survive executor loss."""

import atexit
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import session_setting
from riskloom.sources.storage import join_path, qualify_path, temporary_subfolder
from riskloom.sources.tables import write_table

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# Computes a DataFrame once and returns the materialized copy.
Materializer = Callable[[DataFrame], DataFrame]

_scratch_folder_lock = threading.Lock()


def _get_temp_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="riskloom-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def get_scratch_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out. It gets a temporary folder that lasts as
    long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    with _scratch_folder_lock:
        current_dir = sc.getCheckpointDir() or ""
        if configured_dir and not current_dir.startswith(
            join_path(qualify_path(spark, configured_dir), "")
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir and sc.master.partition("[")[0] == "local":
            sc.setCheckpointDir(_get_temp_folder())
        elif not current_dir:
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share."
            )
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the scratch folder."""
    return join_path(get_scratch_folder(spark), f"output-{uuid.uuid4().hex[:12]}")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new scratch path."""
    return out_dir or new_scratch_path(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint."""
    get_scratch_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet. Useful for wide tables whose repeated scans benefit from column pruning."""
    return write_table(df, new_scratch_path(df.sparkSession), "scratch")


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within a ``with`` block, delete each step's shuffle files when it ends instead of at garbage collection."""
    return session_setting(spark, SHUFFLE_CLEANUP_CONF, "true")


@dataclass(frozen=True)
class Workspace:
    """Storage for one computation's intermediate tables. ``max_tasks``, if set, caps the write tasks per table."""

    folder: str
    max_tasks: int | None = None

    def coalesced(self, df: DataFrame) -> DataFrame:
        """Coalesce ``df`` to at most ``max_tasks`` tasks, each processing whole input partitions sequentially."""
        return df.coalesce(self.max_tasks) if self.max_tasks else df

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet that stays readable until the workspace closes."""
        return write_table(self.coalesced(df), self.folder, uuid.uuid4().hex[:12])


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Create a scratch workspace for a multi-step computation and delete it when the ``with`` block exits.

    Inside the block, each step's shuffle files are deleted as soon as its table is stored. Persist the final result
    with ``materialize_to_parquet``. Adaptive query execution can split a skewed join only if neither side ends in an
    aggregation, which is another reason to materialize a step.
    """
    with temporary_subfolder(spark, get_scratch_folder(spark)) as folder:
        with eager_shuffle_cleanup(spark), session_setting(
            spark, FORCE_SKEW_JOIN_CONF, "true"
        ):
            yield Workspace(folder)
