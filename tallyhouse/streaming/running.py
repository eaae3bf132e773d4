"""Run streaming queries over available data and backfill them by replaying stored tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.batching import range_filters
from tallyhouse.operators.sizing import bounded_tasks, source_bytes, task_bytes
from tallyhouse.session import temporary_settings
from tallyhouse.sources.scratch import scratch_folder, scratch_scope

StreamJob = Callable[..., DataStreamWriter | Sequence[DataStreamWriter]]

_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE_STORE = "spark.sql.streaming.stateStore"
_CHANGELOG = f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Each state partition allocates its own buffers, so use fewer state partitions than tasks.
_TASKS_PER_STATE_PARTITION = 2


def get_stream_settings(
    spark: SparkSession, state_partitions: int | None = None
) -> dict[str, str]:
    """Return Spark settings for the streaming jobs, preferring session values over defaults.

    A query's checkpoint fixes ``state_partitions`` on the first run, so size it for the largest
    cluster the query will run on. It defaults to ``spark.sql.shuffle.partitions``. If that is
    unset and the master is local, which cannot scale out, the number of cores is used instead.
    """
    is_local = spark.sparkContext.master.partition("[")[0] == "local"
    default_partitions = (
        spark.sparkContext.defaultParallelism
        if is_local
        else spark.conf.get(_PARTITIONS)
    )
    num_partitions = state_partitions or spark.conf.get(
        _PARTITIONS, str(default_partitions)
    )
    defaults = {
        # With RocksDB, a day of event state does not have to fit on the JVM heap.
        f"{_STATE_STORE}.providerClass": _ROCKSDB,
        _CHANGELOG: "true",
        f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
        # No job waits for the watermark to emit rows, so no-data micro-batches are unnecessary.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    settings = {key: spark.conf.get(key, value) for key, value in defaults.items()}
    return settings | {_PARTITIONS: str(num_partitions)}


def process_available_data(
    spark: SparkSession, *writers: DataStreamWriter, state_partitions: int | None = None
) -> None:
    """Process all new data since each query's checkpoint, using :func:`get_stream_settings`."""
    queries = []
    try:
        # A streaming query copies the session's settings when it starts.
        with temporary_settings(spark, get_stream_settings(spark, state_partitions)):
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay_tables(
    tables: Sequence[DataFrame], order_by: str, job: StreamJob, batches: int = 3
) -> None:
    """Replay stored ``tables`` through a streaming ``job`` in successive ranges of ``order_by``.

    ``job`` receives one stream per table. Each range is appended as Parquet files to the streams'
    input folders. The job then resumes from its checkpoint and stops once it has caught up, like
    a scheduled run. Larger ranges get more tasks and state partitions.
    """
    spark = tables[0].sparkSession
    num_tasks = sum(map(source_bytes, tables)) // batches // task_bytes(spark)
    num_partitions = max(
        int(get_stream_settings(spark)[_PARTITIONS]),
        num_tasks // _TASKS_PER_STATE_PARTITION,
    )
    # A restart replays the state changelog, so large ranges default to snapshot checkpointing.
    checkpoint_settings = (
        {_CHANGELOG: spark.conf.get(_CHANGELOG, "false")} if num_tasks else {}
    )
    with scratch_scope(spark), bounded_tasks(*tables), temporary_settings(
        spark, checkpoint_settings
    ):
        tables_by_path = {scratch_folder(spark, "inbox"): table for table in tables}
        writers = job(
            *(
                spark.readStream.schema(table.schema).parquet(path)
                for path, table in tables_by_path.items()
            )
        )
        writers = writers if isinstance(writers, Sequence) else [writers]
        for batch_filter in range_filters(tables[0], order_by, batches):
            for path, table in tables_by_path.items():
                table.filter(batch_filter).write.parquet(path, mode="append")
            process_available_data(spark, *writers, state_partitions=num_partitions)
