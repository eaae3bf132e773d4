"""File utilities for any Hadoop-compatible file system, such as HDFS, S3 or local disk."""

import re
import uuid

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
    file_system, glob = _resolve(spark, f"{escaped_folder}/{pattern}")
    return file_system.globStatus(glob) or ()


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, for tools unaware of Spark's defaults."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def has_entry(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any entry in ``folder`` matches the glob ``pattern``."""
    return len(_glob_status(spark, folder, pattern)) > 0


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a committed Spark write."""
    file_system, marker_path = _resolve(spark, f"{folder}/{_SUCCESS_MARKER}")
    return file_system.exists(marker_path)


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Write a ``_SUCCESS`` marker to ``folder``."""
    write_text(spark, f"{folder}/{_SUCCESS_MARKER}", "")


def children(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names of the entries in ``folder`` that match the glob ``pattern``."""
    return [
        status.getPath().getName() for status in _glob_status(spark, folder, pattern)
    ]


def list_subfolders_with_marker(
    spark: SparkSession, folder: str, marker: str
) -> list[str]:
    """List the names of the subfolders of ``folder`` that contain the file ``marker``."""
    return [
        status.getPath().getParent().getName()
        for status in _glob_status(spark, folder, f"*/{marker}")
    ]


def list_committed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the subfolders of ``folder`` that contain a ``_SUCCESS`` marker."""
    return list_subfolders_with_marker(spark, folder, _SUCCESS_MARKER)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return ``None`` if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small binary file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


class TemporaryFolder:
    """A uniquely named folder under ``parent``, deleted on application exit or by ``remove``."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._file_system.delete(self._location, True)
