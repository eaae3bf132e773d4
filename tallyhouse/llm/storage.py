"""Binary file I/O on shared storage for Spark tasks.

Each task attempt writes uniquely named files and returns the names as rows. Spark commits the rows
of only one attempt, so task retries cannot corrupt or duplicate the data that readers see.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tallyhouse.sources.files import full_uri, has_entry


@dataclass(frozen=True)
class SharedFolder:
    """A folder accessible to both Spark and PyArrow, on HDFS, S3, GCS or a mounted file system."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "SharedFolder":
        return cls(re.sub(r"^s3[an]:", "s3:", full_uri(spark, path)))

    @classmethod
    def unused(cls, spark: SparkSession, path: str) -> "SharedFolder":
        """Return an output folder. It must be absent or empty, as data is never overwritten."""
        if has_entry(spark, path, "*"):
            raise FileExistsError(f"{path} is not empty.")
        return cls.at(spark, path)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Open a temporary file for writing and rename it to ``name`` on success."""
        file_system, root = FileSystem.from_uri(self.uri)
        path = f"{root}/{name}"
        file_system.create_dir(path.rpartition("/")[0])
        with file_system.open_output_stream(
            f"{path}.open", buffer_size=1 << 20
        ) as stream:
            yield stream
        file_system.move(f"{path}.open", path)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for range reads."""
        file_system, root = FileSystem.from_uri(self.uri)
        return file_system.open_input_file(f"{root}/{name}")


def part_name(file_index: int = 0) -> str:
    """Return a unique file name for the current task. Names sort by partition, then file index."""
    return f"part-{TaskContext.get().partitionId():07}-{file_index:05}-{uuid.uuid4().hex[:12]}"
