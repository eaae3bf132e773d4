"""Utilities for processing Arrow batches as flat NumPy arrays in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.llm.workers import release_freed_memory, working_for
from tallyhouse.shipping import ship_library

Batches = Iterable[pa.RecordBatch]

_WORKING_BYTES = 2 << 20
_ROW_BYTES = 512
# Word offsets and hashes can use up to 50x as much memory as the text itself.
_CHUNK_BYTES = 512 << 10


def map_batches(
    df: DataFrame, task: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply a ``task`` from this library with ``mapInArrow``. Tasks in a module share caches."""
    ship_library(df.sparkSession)
    return df.mapInArrow(partial(_run_task, task), schema)


def _run_task(task: Callable[[Batches], Batches], batches: Batches) -> Batches:
    def iter_with_cleanup() -> Batches:
        for batch in batches:
            yield batch
            release_freed_memory()

    with working_for(getattr(task, "func", task).__module__):
        yield from task(iter_with_cleanup())


def chunk_batches(
    batches: Batches, *columns: str, limit: int = _CHUNK_BYTES
) -> Batches:
    """Split batches into chunks with at most ``limit`` bytes in ``columns``.

    A row that exceeds the limit gets its own chunk.
    """
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in columns
        )
        for row_slice in slice_by_size(sizes, limit):
            yield batch[row_slice]


def to_rows(batches: Batches) -> Iterator[dict]:
    """Yield the rows of all batches as dicts for row-by-row processing."""
    for batch in batches:
        yield from batch.to_pylist()


def from_rows(
    rows: Iterable[dict],
    schema: pa.Schema,
    weigh: Callable[[dict], int] = lambda row: 0,
) -> Batches:
    """Group rows into size-bounded batches.

    ``weigh`` returns the size in bytes of a row's large values, if any.
    """
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += _ROW_BYTES + weigh(row)
        if n_bytes >= _WORKING_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``limit``.

    An item that exceeds the limit gets its own slice.
    """
    end_offsets, start = np.cumsum(sizes), 0
    while start < len(sizes):
        max_offset = end_offsets[start] - sizes[start] + limit
        stop = max(start + 1, int(np.searchsorted(end_offsets, max_offset, "right")))
        yield slice(start, stop)
        start = stop


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and offsets of a string or binary array."""
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from ``data`` split at element ``offsets``, without copying it."""
    if int(offsets[-1]) * data.itemsize >= 1 << 31:
        raise OverflowError(
            "One document's result exceeds the 2 GB that a Spark value can hold."
        )
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert ``lengths`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
