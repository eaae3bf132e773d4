"""Read and write token ids as seekable Zstandard files, with one frame per document.

A frame stores a document's token ids as little-endian unsigned integers: 2 bytes wide if the
vocabulary fits, otherwise 4. The file metadata (``note``) holds that width (1 byte), followed by
each frame's ``doc_id`` (8 bytes each). A Parquet ``manifest`` table in the same folder lists the
files and is written last.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, struct

from tallyhouse.llm.batches import (
    Batches,
    binary_array,
    slice_by_size,
    lengths_to_offsets,
    chunk_batches,
    concat_ranges,
    map_batches,
)
from tallyhouse.llm.seekable import SeekableReader, SeekableWriter
from tallyhouse.llm.storage import SharedFolder, part_name
from tallyhouse.llm.tokenizing import TOKEN_ID_DTYPE, TokenizerFile, worker_encoder
from tallyhouse.llm.words import select_id_and_text
from tallyhouse.operators.ordered import with_previous, with_running_totals
from tallyhouse.sources.scratch import materialize, scratch_scope

_FILE_SCHEMA = (
    "file string, first_doc_id long, n_documents long, n_tokens long, n_bytes long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_DOC_ID_DTYPE = np.dtype("<i8")
_BYTES_PER_BATCH = 4 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    file_bytes: int = 256 << 20,
) -> None:
    """Tokenize ``docs``, append ``end_id`` to each, and write them in ascending ``doc_id`` order.

    ``folder`` must be absent or empty. A task rolls over to a new file after about ``file_bytes``.

    Null or empty text yields only ``end_id``. All rows are written: null ``doc_id`` values sort
    first, and rows with the same ``doc_id`` go to the same file, ordered by text. Other columns
    are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(TokenizerFile.read(tokenizer_file))
    write_fn = partial(
        _write_files, SharedFolder.unused(spark, folder), tokenizer, end_id, file_bytes
    )
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    with scratch_scope(spark):
        files = materialize(map_batches(sorted_docs, write_fn, _FILE_SCHEMA))
        start = (col("running_n_tokens") - col("n_tokens")).alias("start")
        manifest = with_running_totals(files, [], ["file"], ["n_tokens"])
        manifest.select(*files.columns, start).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ``file`` with its first ``doc_id``, sizes and global token offset."""
    return spark.read.schema(f"{_FILE_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read the documents whose ``doc_id`` is in ``doc_ids``, or all documents by default.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and the ``ids`` as
    little-endian 32-bit integers. Only the requested frames are fetched and decompressed. Null,
    unknown and duplicate keys in ``doc_ids`` are ignored. A corrupt frame fails the job.
    """
    shared_folder = SharedFolder.at(spark, folder)
    manifest = read_manifest(spark, folder)
    if doc_ids is None:
        files = manifest.repartitionByRange(max(1, manifest.count()), "file")
        return map_batches(
            files, partial(_read_whole_files, shared_folder), _DOCUMENT_SCHEMA
        )

    location = struct("file", "start").alias("place")
    file_boundaries = manifest.select(col("first_doc_id").alias("doc_id"), location)
    lookup_keys = doc_ids.select(col("doc_id").cast("long")).dropna().distinct()
    combined = file_boundaries.unionByName(lookup_keys, allowMissingColumns=True)
    requests = (
        with_previous(
            combined, [], ["doc_id", asc_nulls_last("place")], col("place"), "home"
        )
        .filter(col("place").isNull() & col("home").isNotNull())
        .select("home.*", "doc_id")
        .sortWithinPartitions("doc_id")
    )
    return map_batches(
        requests, partial(_read_selected_documents, shared_folder), _DOCUMENT_SCHEMA
    )


def _write_files(
    folder: SharedFolder,
    tokenizer: Broadcast,
    end_id: int,
    file_bytes: int,
    batches: Batches,
) -> Batches:
    encoder = worker_encoder(tokenizer.value)
    byte_width = 2 if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else 4

    def iter_encoded_docs() -> Iterator[tuple[int | None, bytes]]:
        for batch in chunk_batches(batches, "text"):
            ids, doc_offsets = encoder.encode_documents(batch["text"], end_id)
            frames = binary_array(ids.astype(f"<u{byte_width}"), doc_offsets)
            yield from zip(batch["doc_id"].to_pylist(), frames.to_pylist())

    doc_groups = groupby(iter_encoded_docs(), key=lambda doc: doc[0])
    for file_index, doc_group in zip(count(), doc_groups):
        name, doc_ids, n_tokens = f"{part_name(file_index)}.ids.zst", [], 0
        with folder.create(name) as stream:
            writer = SeekableWriter(stream)
            while doc_group:
                for doc_id, content in doc_group[1]:
                    writer.write_frame(content)
                    doc_ids.append(doc_id)
                    n_tokens += len(content) // byte_width
                doc_group = (
                    next(doc_groups, None) if writer.n_bytes < file_bytes else None
                )
            non_null_doc_ids = [doc_id for doc_id in doc_ids if doc_id is not None]
            writer.finish(
                bytes([byte_width])
                + np.array(non_null_doc_ids, _DOC_ID_DTYPE).tobytes()
            )
        yield pa.record_batch(
            {
                "file": [name],
                "first_doc_id": pa.array(doc_ids[:1], pa.int64()),
                "n_documents": [len(doc_ids)],
                "n_tokens": [n_tokens],
                "n_bytes": [writer.n_bytes],
            }
        )


class _TokenFile:
    def __init__(self, file: pa.NativeFile, start: int):
        self._reader = SeekableReader(file)
        self._width = self._reader.note[0]
        self._doc_ids = np.frombuffer(self._reader.note[1:], _DOC_ID_DTYPE)
        self._starts = (
            start + lengths_to_offsets(self._reader.content_sizes) // self._width
        )
        self.n_frames = len(self._reader.content_sizes)
        self._n_without_id = self.n_frames - len(self._doc_ids)

    def frames_of(self, doc_ids: list[int]) -> np.ndarray:
        starts, ends = (
            np.searchsorted(self._doc_ids, doc_ids, side) for side in ("left", "right")
        )
        return concat_ranges(starts, ends - starts) + self._n_without_id

    def read(self, frames: np.ndarray) -> Batches:
        doc_lengths = np.diff(self._starts)
        for chunk in slice_by_size(
            doc_lengths[frames] * TOKEN_ID_DTYPE.itemsize, _BYTES_PER_BATCH
        ):
            batch_frames = frames[chunk]
            content = b"".join(map(self._reader.read_frame, batch_frames.tolist()))
            ids = np.frombuffer(content, f"<u{self._width}").astype(TOKEN_ID_DTYPE)
            doc_id_indices = pa.array(
                batch_frames - self._n_without_id,
                mask=batch_frames < self._n_without_id,
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(self._doc_ids).take(doc_id_indices),
                    "start": self._starts[batch_frames],
                    "n_tokens": doc_lengths[batch_frames],
                    "ids": binary_array(
                        ids, lengths_to_offsets(doc_lengths[batch_frames])
                    ),
                }
            )


def _read_whole_files(folder: SharedFolder, batches: Batches) -> Batches:
    for row in (row for batch in batches for row in batch.to_pylist()):
        with folder.open(row["file"]) as file:
            token_file = _TokenFile(file, row["start"])
            yield from token_file.read(np.arange(token_file.n_frames))


def _read_selected_documents(folder: SharedFolder, batches: Batches) -> Batches:
    rows = (row for batch in batches for row in batch.to_pylist())
    for (name, start), requests in groupby(
        rows, key=lambda row: (row["file"], row["start"])
    ):
        with folder.open(name) as file:
            token_file = _TokenFile(file, start)
            yield from token_file.read(
                token_file.frames_of([request["doc_id"] for request in requests])
            )
