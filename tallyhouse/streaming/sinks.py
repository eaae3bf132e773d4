"""Micro-batch sinks and ``foreachBatch`` helpers."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.sizing import INITIAL_PARTITIONS, PARTITIONS
from tallyhouse.session import temporary_settings
from tallyhouse.sources.numbered import GrowingTable

_IS_FINALIZED_COLUMN = "_is_settled"


def for_each_batch(
    stream: DataFrame,
    folder: str,
    batch_handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that passes each batch and its ID to ``batch_handler``.

    The checkpoint is stored in the output ``folder``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful queries run without adaptive query execution, so a batch of any size would
        # otherwise be shuffled into only as many partitions as the state store has.
        conf = batch_df.sparkSession.conf
        num_partitions = conf.get(INITIAL_PARTITIONS, None) or conf.get(PARTITIONS)
        with temporary_settings(batch_df.sparkSession, {PARTITIONS: num_partitions}):
            batch_handler(batch_df, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{folder}/checkpoint")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block, so a batch's state is updated only once."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class IncrementalResultTable:
    """A result table whose rows stay open to updates from later events until they are finalized.

    Each batch writes its newly finalized rows and all rows that are still open. The table is the
    union of every batch's finalized rows and the latest batch's open rows, so a batch reads and
    writes only recent rows regardless of history size. Finalized rows are compacted every
    ``fan_in`` batches, so reads do not scan one folder per batch.
    """

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = 16):
        self.folder = folder
        self._batches = GrowingTable(
            spark,
            f"{folder}/batches",
            lambda rows: rows.filter(_IS_FINALIZED_COLUMN).hint("rebalance"),
            fan_in,
        )

    def write(self, batch_id: int, rows: DataFrame, is_settled: Column) -> None:
        """Write a batch's rows, overwriting any earlier attempt at the same batch."""
        self._batches.add(
            batch_id, rows.withColumn(_IS_FINALIZED_COLUMN, is_settled.eqNullSafe(True))
        )

    def with_open_rows(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Union ``batch_df`` with the rows that were open at the start of the batch."""
        previous_df = self._batches.steps.read_before(batch_id)
        if previous_df is None:
            return batch_df
        return (
            previous_df.filter(~col(_IS_FINALIZED_COLUMN))
            .drop(_IS_FINALIZED_COLUMN)
            .unionByName(batch_df)
        )

    def read(self) -> DataFrame:
        """Return all results, both finalized and open."""
        last_batch_id = self._batches.steps.next_number() - 1
        if last_batch_id < 0:
            raise FileNotFoundError(f"No batch has been stored in {self.folder} yet")
        rows = self._batches.steps.read([last_batch_id])
        if last_batch_id > 0:
            rows = rows.unionByName(
                self._batches.read(last_batch_id).filter(_IS_FINALIZED_COLUMN)
            )
        return rows.drop(_IS_FINALIZED_COLUMN)
