"""Path utilities and small text file I/O for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join path parts with slashes. Works for both URIs and local paths."""
    return "/".join([str(folder).rstrip("/"), *parts])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file rather than a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the non-hidden entries in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    names = (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )
    return [name for name in names if not name.startswith((".", "_"))]


@contextmanager
def temporary_subfolder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named folder in ``parent`` and delete it when the ``with`` block exits."""
    path = join_path(parent, f"work-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


class FolderTracker:
    """Tracks the folders created by one run so that cleanup deletes only those."""

    def __init__(self) -> None:
        self._paths: set[str] = set()

    def make(self, spark: SparkSession, path: str) -> None:
        """Create and track a folder. A folder that already exists is not tracked."""
        fs, hadoop_path = _get_fs_and_path(spark, path)
        if not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path):
            self._paths.add(path)

    def release(self, spark: SparkSession, keep: Collection[str]) -> None:
        """Delete the folders created by ``make``, except those in ``keep``."""
        for path in sorted(self._paths.difference(keep)):
            fs, hadoop_path = _get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)
            self._paths.remove(path)


def has_success_marker(spark: SparkSession, table_path: str) -> bool:
    """Return whether a write to ``table_path`` completed. Spark writes the ``_SUCCESS`` marker last."""
    return exists(spark, join_path(table_path, "_SUCCESS"))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document."""
    write_text(spark, path, json.dumps(content, indent=2, ensure_ascii=False) + "\n")


def write_json_atomic(spark: SparkSession, path: str, content: Any) -> None:
    """Create a JSON document atomically by writing a hidden temporary file and renaming it.

    Raise ``FileExistsError`` if ``path`` exists. With concurrent writers, this is guaranteed only on file systems
    where a rename never overwrites, such as HDFS.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = join_path(
        hadoop_path.getParent().toString(), f"_draft-{uuid.uuid4().hex}"
    )
    write_json(spark, temp_path, content)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    return json.loads(read_text(spark, path))
