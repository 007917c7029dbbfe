"""SparkSession configuration and helpers for running Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Static configuration that can only be set at Spark startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Cross-validation folds and micro-batches reuse more generated stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every Column takes longer than building the Column itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

# Defaults that apply only if neither the cluster nor the caller has set a value.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing and model explanation are expensive per byte, so even small shuffles benefit from using all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The JVM does not JIT-compile methods above 8,000 bytes, so stages over many features must be split up.
    HUGE_METHOD_LIMIT_KEY: "8000",
}


def build_session(
    app_name: str = "riskloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. Query results do not depend on these settings."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a SQL config for the duration of a ``with`` block, unless it is already set on the session."""
    already_set = spark.conf.get(name, None) is not None
    if not already_set:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if not already_set:
            spark.conf.unset(name)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit generated methods to a JIT-compilable size inside a ``with`` block, as ``build_session`` does."""
    return session_setting(
        spark, HUGE_METHOD_LIMIT_KEY, SQL_DEFAULTS[HUGE_METHOD_LIMIT_KEY]
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions in a thread pool to improve executor utilisation.

    Results are returned in the order of ``actions``. Worker threads inherit the caller's job groups and tags.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
