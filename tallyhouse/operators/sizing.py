"""Partition sizing that keeps task size bounded as tables grow."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import temporary_settings

TASK_BYTES = "spark.tallyhouse.taskBytes"
PARTITIONS = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
)
_SKEW_FACTOR = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
_MAX_SKEW = 1.5


def task_bytes(spark: SparkSession) -> int:
    """How many compressed bytes one task should read: ``spark.tallyhouse.taskBytes``."""
    return _as_bytes(spark, spark.conf.get(TASK_BYTES, "16m"))


def source_bytes(rows: DataFrame) -> int:
    """Return the estimated size of the largest source table of ``rows``, or 0 if unknown."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size()))
    return max((size for size in sizes if size < 2**63 - 1), default=0)


@contextmanager
def bounded_tasks(*inputs: DataFrame, expansion: int = 2) -> Iterator[None]:
    """Temporarily cap partition sizes and scale the partition count with the size of ``inputs``.

    Spark sizes tasks by compressed bytes, but payments take over ten times as much space in a sort
    or hash table. The skew join thresholds are therefore also set well below Spark's defaults.
    Session settings that already produce smaller tasks are preserved.

    ``expansion`` is the ratio of the inputs' shuffle size to their file size.
    """
    spark = inputs[0].sparkSession
    limit = task_bytes(spark)
    settings = {
        key: min(limit, _as_bytes(spark, spark.conf.get(key))) for key in _SIZE_CONFS
    }
    settings[_SKEW_FACTOR] = min(_MAX_SKEW, float(spark.conf.get(_SKEW_FACTOR)))
    partitions = spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get(PARTITIONS)
    if (min_partitions := expansion * sum(map(source_bytes, inputs)) // limit) > int(
        partitions
    ):
        settings[INITIAL_PARTITIONS] = min_partitions
    with temporary_settings(
        spark, {key: str(value) for key, value in settings.items()}
    ):
        yield


def _as_bytes(spark: SparkSession, size: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)
