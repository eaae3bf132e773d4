"""Pack documents into training sequences using first-fit decreasing bin packing."""

from collections import Counter
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import (
    Batches,
    binary_array,
    chunk_batches,
    concat_ranges,
    map_batches,
)
from tallyhouse.llm.hashing import mix64
from tallyhouse.llm.tokenizing import TOKEN_ID_DTYPE, TokenizerFile, worker_encoder
from tallyhouse.llm.words import select_id_and_text

_SEGMENT_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    capacity: int = 2048,
    group_documents: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Tokenize ``docs`` and pack them into sequences of at most ``capacity`` tokens.

    ``end_id`` is appended to each document. Only documents longer than ``capacity`` are split,
    into full-length segments plus a remainder. Documents are randomly assigned to groups of about
    ``group_documents``, and each group is packed independently, longest segment first. Segments
    are streamed, so the packer only tracks the remaining capacity of one group's sequences.

    Returns one row per segment: ``doc_id``, its ``start`` and ``length`` in the document,
    ``doc_tokens``, the ``ids`` as little-endian 32-bit integers, its ``sequence_id`` and its
    ``offset`` in that sequence.

    Null or empty text yields only ``end_id``. All rows are packed, including duplicates and rows
    with a null ``doc_id``. Segments of equal length are ordered by ``doc_id``. Other columns are
    ignored, and empty input returns no rows.
    """
    n_groups = max(1, round(docs.count() / group_documents))
    n_partitions = min(
        n_groups, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        TokenizerFile.read(tokenizer_file)
    )
    split_fn = partial(_tokenize_and_split, tokenizer, end_id, capacity)
    sorted_segments = (
        map_batches(select_id_and_text(docs), split_fn, f"{_SEGMENT_SCHEMA}, lot long")
        .withColumn(
            "group", pmod(xxhash64("lot", lit(seed)), lit(n_groups)).cast("int")
        )
        .repartitionById(n_partitions, "group")
        .sortWithinPartitions("group", desc("length"), "doc_id", "start", "lot")
    )
    pack_fn = partial(_pack_segments, capacity, n_groups)
    return map_batches(
        sorted_segments, pack_fn, f"{_SEGMENT_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return ``n_tokens``, the segment ``offsets`` and the padded ``ids`` per ``sequence_id``.

    A sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    n_tokens = F.sum("length")
    sorted_segments = sort_array(collect_list(struct("offset", "ids")))
    token_ids = aggregate(
        sorted_segments["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    n_bytes = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)
        * TOKEN_ID_DTYPE.itemsize
    )
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return segments.groupBy("sequence_id").agg(
        n_tokens.alias("n_tokens"),
        sorted_segments["offset"].alias("offsets"),
        rpad(token_ids, n_bytes.cast("int"), padding).alias("ids"),
    )


class FirstFit:
    """First-fit bin packer using a tournament tree of the maximum free space in each subtree."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._n_bins = 1
        self._room = [0, capacity]

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the first bin that fits it and return the bin index and offset."""
        if self._room[1] < length:
            self._double()
        free_space, node = self._room, 1
        while node < self._n_bins:
            node = 2 * node + (free_space[2 * node] < length)
        placement = node - self._n_bins, self._capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement

    def _double(self) -> None:
        bins = self._room[self._n_bins :] + [self._capacity] * self._n_bins
        self._n_bins = len(bins)
        self._room = free_space = [0] * len(bins) + bins
        for node in range(len(bins) - 1, 0, -1):
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])


def _tokenize_and_split(
    tokenizer: Broadcast, end_id: int, capacity: int, batches: Batches
) -> Batches:
    encoder = worker_encoder(tokenizer.value)
    occurrences = Counter()
    for batch in chunk_batches(batches, "text"):
        ids, doc_offsets = encoder.encode_documents(batch["text"], end_id)
        # The shuffle key ("lot") depends only on content, so task retries are deterministic.
        # Salting it with the occurrence count spreads duplicate rows across groups.
        shuffle_keys = np.empty(len(batch), np.uint64)
        for i, doc_id in enumerate(batch["doc_id"].fill_null(0).to_pylist()):
            content_hash = xxhash.xxh3_64_intdigest(
                ids[doc_offsets[i] : doc_offsets[i + 1]], doc_id
            )
            occurrences[content_hash] += 1
            shuffle_keys[i] = content_hash ^ occurrences[content_hash]

        doc_lengths = np.diff(doc_offsets)
        n_segments = -(-doc_lengths // capacity)
        row_indices = np.repeat(np.arange(len(batch)), n_segments)
        starts = capacity * concat_ranges(np.zeros_like(n_segments), n_segments)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": starts,
                "length": np.minimum(doc_lengths[row_indices] - starts, capacity),
                "doc_tokens": doc_lengths[row_indices],
                "ids": binary_array(
                    ids, np.append(doc_offsets[row_indices] + starts, len(ids))
                ),
                "lot": mix64(shuffle_keys).view(np.int64)[row_indices],
            }
        )


def _pack_segments(capacity: int, n_groups: int, batches: Batches) -> Batches:
    current_group = packer = None
    for batch in batches:
        sequence_ids, offsets = [], []
        for group, length in zip(
            batch["group"].to_pylist(), batch["length"].to_pylist()
        ):
            if group != current_group:
                current_group, packer = group, FirstFit(capacity)
            bin_index, offset = packer.place(length)
            sequence_ids.append(bin_index * n_groups + group)
            offsets.append(offset)
        yield (
            batch.drop_columns(["lot", "group"])
            .append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
            .append_column("offset", pa.array(offsets, pa.int64()))
        )
