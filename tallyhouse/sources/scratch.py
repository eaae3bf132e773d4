"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import TemporaryFolder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def _new_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    return TemporaryFolder(
        spark, _scope.get() or _shared_root(spark), f"tallyhouse-{label}"
    )


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir``.

    It lasts until the end of the enclosing :func:`scratch_scope`, or else of the application.
    """
    return _new_folder(spark, label).path


def application_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that outlasts any :func:`scratch_scope`."""
    return TemporaryFolder(spark, _shared_root(spark), f"tallyhouse-{label}").path


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield the path of a new scratch folder and delete the folder on exit."""
    folder = _new_folder(spark, label)
    try:
        yield folder.path
    finally:
        folder.remove()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Consume or save results inside the block."""
    with temporary_folder(spark, "scope") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint. It also enables column pruning downstream and
    lets Spark plan joins from the table's actual size.
    """
    return _write_and_reload(df, scratch_folder(df.sparkSession, "step"))


def materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    folder = scratch_folder(spark, "result")
    with scratch_scope(spark):
        return _write_and_reload(compute(), folder)


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
