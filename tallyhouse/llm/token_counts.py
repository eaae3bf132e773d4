"""Exact map-side token counting with a two-tier cache of token counts per pre-token."""

from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import (
    Batches,
    lengths_to_offsets,
    chunk_batches,
    map_batches,
)
from tallyhouse.llm.hashing import FingerprintIndex, compute_fingerprints
from tallyhouse.llm.tokenizing import TokenizerFile, worker_encoder
from tallyhouse.llm.words import select_id_and_text

_MAX_CACHED_PRETOKEN_LENGTH = 64
_COUNTERS_PER_ENTRY = 8


@dataclass(frozen=True)
class _TokenCountLookup:
    index: FingerprintIndex
    n_tokens: np.ndarray


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    lookup_size: int = 1 << 16,
    sample_documents: int = 4000,
) -> DataFrame:
    """Count the tokens in each document's full text, matching the tokenizer library's output.

    The first tier is a broadcast hash table of token counts for the ``lookup_size`` most frequent
    pre-tokens, at 26 bytes per entry. Misses fall back to the worker's cache, which encodes unseen
    pre-tokens. Pre-tokens are never shuffled. Frequencies are estimated from a sample of about
    ``sample_documents`` documents, which affects only the hit rate and never the counts.

    Returns ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, excluding added special tokens.

    Both counts are 0 for null or empty text. All rows are counted, including duplicates and rows
    with a null ``doc_id``. Other columns are ignored, and empty input returns no rows.
    """
    sc = docs.sparkSession.sparkContext
    texts = select_id_and_text(docs)
    tokenizer = sc.broadcast(TokenizerFile.read(tokenizer_file))

    sample = texts.select("text").sample(
        min(1.0, sample_documents / max(1, docs.count())), seed=0
    )
    build_lookup_fn = partial(_count_frequent_pretokens, tokenizer, lookup_size)
    top_pretokens = map_batches(
        sample.repartition(1), build_lookup_fn, "pretoken binary, n int"
    ).toArrow()
    index = FingerprintIndex()
    index.add(compute_fingerprints(top_pretokens["pretoken"].combine_chunks()))
    lookup = sc.broadcast(
        _TokenCountLookup(index, top_pretokens["n"].to_numpy().astype(np.uint16))
    )

    count_fn = partial(_count, tokenizer, lookup)
    return map_batches(texts, count_fn, "doc_id long, n_bytes long, n_tokens long")


def _count_frequent_pretokens(
    tokenizer: Broadcast, entries: int, batches: Batches
) -> Batches:
    encoder = worker_encoder(tokenizer.value)
    frequencies = pa.schema({"pretoken": pa.binary(), "uses": pa.int64()}).empty_table()

    def get_top_k(k: int) -> pa.Table:
        if len(frequencies) <= k:
            return frequencies
        return frequencies.sort_by([("uses", "descending")])[:k]

    for batch in chunk_batches(batches, "text"):
        pretokens, _ = encoder.pretokenize(batch["text"])
        occurrences = np.bincount(pretokens.indices.to_numpy())
        batch_counts = pa.table(
            [pretokens.dictionary, occurrences], schema=frequencies.schema
        )
        cacheable = batch_counts.filter(
            pc.less_equal(
                pc.binary_length(batch_counts["pretoken"]), _MAX_CACHED_PRETOKEN_LENGTH
            )
        )
        combined = pa.concat_tables(
            [get_top_k(_COUNTERS_PER_ENTRY * entries), cacheable]
        )
        totals = combined.group_by("pretoken", use_threads=False).aggregate(
            [("uses", "sum")]
        )
        frequencies = totals.rename_columns({"uses_sum": "uses"})
    top_pretokens = get_top_k(entries)["pretoken"].combine_chunks()
    yield pa.record_batch(
        {"pretoken": top_pretokens, "n": encoder.count(top_pretokens)}
    )


def _count(tokenizer: Broadcast, frequent: Broadcast, batches: Batches) -> Batches:
    encoder = worker_encoder(tokenizer.value)
    lookup = frequent.value
    for batch in chunk_batches(batches, "text"):
        pretokens, doc_offsets = encoder.pretokenize(batch["text"])
        lookup_indices = lookup.index.find(compute_fingerprints(pretokens.dictionary))
        is_hit = lookup_indices >= 0
        counts = np.empty(len(lookup_indices), np.int64)
        counts[is_hit] = lookup.n_tokens[lookup_indices[is_hit]]
        counts[~is_hit] = encoder.count(pretokens.dictionary.filter(~is_hit))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "n_tokens": np.diff(
                    lengths_to_offsets(counts[pretokens.indices.to_numpy()])[
                        doc_offsets
                    ]
                ),
            }
        )
