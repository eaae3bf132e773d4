"""Mix sources by target weight into shards of fixed-length word blocks.

1. Each source's documents are concatenated in pseudorandom order and split into blocks.
2. Each output shard samples multinomial counts of the slots that each source fills.
3. A source's draws are indexed across shards, and a pseudorandom permutation maps each index to a
   block. All of the source's blocks are therefore used once (an *epoch*) before any is reused.
4. Slots and blocks are joined on block index.

Only sizes and positions are shuffled. Each shard derives its slots independently from the seed.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import (
    Batches,
    lengths_to_offsets,
    concat_ranges,
    map_batches,
)
from tallyhouse.llm.documents import deduplicate_by_key, row_key
from tallyhouse.llm.hashing import mix64
from tallyhouse.llm.words import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    evaluate_once,
    split_words,
)
from tallyhouse.operators.ordered import with_running_totals
from tallyhouse.sources.scratch import materialize

MAX_SOURCES = 100_000

_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class SizedCorpus:
    """The ``key``, ``source`` and ``size`` of each document, and the total size of each source.

    Sizes are word counts. Sources are sorted by code point, with nulls last.
    """

    documents: DataFrame
    source_sizes: dict[str | None, int]


@dataclass(frozen=True)
class Mixture:
    """An assignment of document spans to shard slots.

    ``pieces`` has one row per document span in a slot: the ``shard``, ``slot``, ``offset`` within
    the slot, ``epoch``, ``doc_id``, and the span's ``start`` and ``length`` in words. Its
    ``document`` column is the join key to ``documents``.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size``, ``source_size``, ``target`` and total words ``taken``."""
        totals_df = self.pieces.groupBy("document").agg(F.sum("length").alias("taken"))
        return (
            self.documents.join(totals_df, "document", "left")
            .fillna(0, "taken")
            .select("key.doc_id", "size", "source_size", "target", "taken", "source")
        )

    def apply_to(self, docs_df: DataFrame) -> DataFrame:
        """Return each row of ``docs_df`` once per epoch that samples any of its words.

        ``docs_df`` must be the data passed to :func:`measure_corpus`. In a row's last epoch, its
        ``text`` may be trimmed to the sampled spans, with ``n_chars`` updated to match. Rows with
        the same ``doc_id``, source and text are duplicates; one of them supplies the other columns.
        """
        spans = sort_array(collect_list(struct("start", "length")))
        usage_df = (
            self.pieces.groupBy("document", "epoch")
            .agg(F.sum("length").alias("taken"), spans.alias("stretches"))
            .join(self.documents, "document")
            .select(
                "key", when(col("taken") < col("size"), col("stretches")).alias("only")
            )
        )
        text = _extract_word_spans(col("row.text"), col("only"))
        trimmed_row = col("row").withField("text", text)
        if "n_chars" in docs_df.columns:
            trimmed_row = trimmed_row.withField(
                "n_chars", length(text).cast(docs_df.schema["n_chars"].dataType)
            )
        sampled_df = deduplicate_by_key(docs_df, row_key("source")).join(
            usage_df, "key"
        )
        row = when(col("only").isNull(), col("row")).otherwise(trimmed_row)
        return sampled_df.select(inline(array(row)))


def _extract_word_spans(text: Column, spans: Column) -> Column:
    """Concatenate the given word spans, preserving each word's trailing whitespace."""

    def slice_spans(words: Column) -> Column:
        return transform(
            spans, lambda span: F.slice(words, span.start + 1, span.length)
        )

    words_with_whitespace = regexp_extract_all(
        text, lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    return concat_ws("", flatten(evaluate_once(words_with_whitespace, slice_spans)))


def measure_corpus(docs_df: DataFrame) -> SizedCorpus:
    """Count words per document and per source.

    Raises ``ValueError`` if there are more than :data:`MAX_SOURCES` sources.
    """
    size = F.size(split_words("text")).cast("long").alias("size")
    key = row_key("source").alias("key")
    source = col("source").cast("string")
    sizes_df = materialize(docs_df.select(key, source, size))
    totals_df = sizes_df.groupBy("source").sum("size").orderBy(asc_nulls_last("source"))
    source_sizes = dict(totals_df.take(MAX_SOURCES + 1))
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(
            f"Cannot mix more than {MAX_SOURCES} sources. Group them first."
        )
    return SizedCorpus(sizes_df, source_sizes)


def mix_sources(
    corpus: SizedCorpus,
    weights: Mapping[str | None, float],
    total_words: int | None = None,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Allocate ``total_words`` (default: the corpus size) across sources according to ``weights``.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed
    by weight. Each source contributes exactly its rounded target: its last draw is truncated to
    fit, and its last block may already be partial. The result is independent of input row order.

    Null text has no words, and text without words is never sampled. A null source is treated like
    any other, and missing weights default to 0. Duplicate rows and rows with a null ``doc_id``
    count as separate documents. Other columns are ignored, and empty input produces an empty
    mixture.
    """
    spark = corpus.documents.sparkSession
    sizes = np.array(list(corpus.source_sizes.values()), np.int64)
    source_weights = np.array(
        [weights.get(source, 0) for source in corpus.source_sizes], float
    )
    total = sizes.sum() if total_words is None else total_words
    targets = allocate_capped_shares(total, source_weights, max_epochs * sizes)
    plan = _MixturePlan(
        sizes, np.rint(targets).astype(np.int64), block_words, shard_blocks, seed
    )

    source_stats = pa.table(
        {
            "name": pa.array(list(corpus.source_sizes), pa.string()),
            "source_size": sizes,
            "target": targets,
            "words_before": lengths_to_offsets(sizes)[:-1],
            "blocks_before": lengths_to_offsets(plan.n_blocks)[:-1],
        }
    )
    enriched_df = corpus.documents.join(
        broadcast(spark.createDataFrame(source_stats)),
        col("source").eqNullSafe(col("name")),
    )
    sort_keys = ["words_before", xxhash64("key", lit(seed)), "key"]
    size, end = col("size"), col("running_size")
    # The end offset uniquely identifies a document, unless the document has no words.
    document_key = when(size > 0, end).otherwise(-1 - monotonically_increasing_id())
    docs_df = materialize(
        with_running_totals(materialize(enriched_df), [], sort_keys, ["size"])
        .withColumn("first_word", end - size - col("words_before"))
        .withColumn("document", document_key)
        .drop("name", "words_before", "running_size", "total_size")
    )

    schema = "shard long, slot long, epoch long, block long, n_words long"
    slots_df = map_batches(
        spark.range(plan.n_shards), partial(_fill_shards, plan), schema
    )
    return Mixture(docs_df, _join_blocks(docs_df, slots_df, block_words))


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess over ``caps``."""
    if not (np.isfinite(weights) & (weights >= 0)).all():
        raise ValueError("Weights must be finite and not negative.")
    shares = np.zeros(len(caps))
    is_active = weights > 0
    while is_active.any():
        remaining = total - shares[~is_active].sum()
        shares[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        exceeds_cap = shares > caps
        if not exceeds_cap.any():
            break
        shares[exceeds_cap], is_active[exceeds_cap] = caps[exceeds_cap], False
    return shares


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` selected by its key.

    Uses a Feistel network over the next power of four, with cycle walking until the result is in
    range (Black and Rogaway, 2002). No lookup table is needed, regardless of size.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = (
                right,
                left ^ mix64(mix64(keys[pending] + round_index) ^ right) & mask,
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


class _MixturePlan:
    """Per-source slot counts and the assignment of blocks to slots."""

    def __init__(
        self,
        sizes: np.ndarray,
        quotas: np.ndarray,
        block_words: int,
        shard_blocks: int,
        seed: int,
    ):
        self._sizes = sizes
        self._quotas = quotas
        self._seed = seed
        self._block_words = block_words
        self._shard_blocks = shard_blocks
        self.n_blocks = -(-sizes // block_words)
        epochs, remainder = np.divmod(quotas, np.maximum(sizes, 1))
        self._n_slots = epochs * self.n_blocks - (-remainder // block_words)
        self.n_shards = -(-int(self._n_slots.sum()) // shard_blocks)

    def slots(self, shard: int) -> pa.RecordBatch:
        prior_counts, counts = self._draws(shard)
        source = np.repeat(np.arange(len(counts)), counts)
        epoch, index = np.divmod(
            concat_ranges(prior_counts, counts), self.n_blocks[source]
        )
        remaining_quota = (
            self._quotas[source]
            - epoch * self._sizes[source]
            - index * self._block_words
        )

        # Keep a source's partial block last so an incomplete epoch draws only from full blocks.
        n_full = self._sizes[source] // self._block_words
        is_full = index < n_full
        keys = mix64(mix64((source << 32 | epoch).astype(np.uint64) + 1) + self._seed)
        index[is_full] = permute(index[is_full], n_full[is_full], keys[is_full])
        return pa.record_batch(
            {
                "shard": np.full(len(source), shard),
                "slot": np.random.default_rng([self._seed, shard, shard]).permutation(
                    len(source)
                ),
                "epoch": epoch,
                "block": lengths_to_offsets(self.n_blocks)[source] + index,
                "n_words": np.minimum(remaining_quota, self._block_words),
            }
        )

    def _draws(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-source slot counts for all earlier shards combined, and for this shard.

        A shard's counts are multinomial, conditioned on all shards together meeting the quotas.
        They are sampled by bisection: each slot in a shard range is randomly assigned to one half,
        then multinomial draws correct the size of each half. The RNG is seeded by the range, so
        each shard can independently reproduce the few draws along its bisection path.
        """
        start, end = 0, self.n_shards
        prior_counts = np.zeros_like(self._n_slots)
        counts = self._n_slots
        while end - start > 1:
            middle = (start + end) // 2
            rng = np.random.default_rng([self._seed, start, end])
            left_target = (middle - start) * self._shard_blocks
            left_counts = rng.binomial(counts, left_target / counts.sum())
            while delta := left_target - left_counts.sum():
                pool = counts - left_counts if delta > 0 else left_counts
                adjustment = np.minimum(
                    rng.multinomial(abs(delta), pool / pool.sum()), pool
                )
                left_counts = left_counts + np.sign(delta) * adjustment
            if shard < middle:
                end, counts = middle, left_counts
            else:
                start = middle
                prior_counts = prior_counts + left_counts
                counts = counts - left_counts
        return prior_counts, counts


def _fill_shards(plan: _MixturePlan, batches: Batches) -> Batches:
    return (plan.slots(shard) for batch in batches for shard in batch["id"].to_pylist())


def _join_blocks(
    docs_df: DataFrame, slots_df: DataFrame, block_words: int
) -> DataFrame:
    doc_start = col("first_word")
    size = col("size")
    block_range_expr = f"sequence(first_word DIV {block_words}, (first_word + size - 1) DIV {block_words})"
    blocks_df = (
        docs_df.filter(size > 0)
        .withColumn("own_block", explode(expr(block_range_expr)))
        .withColumn("block", col("blocks_before") + col("own_block"))
    )
    block_start = col("own_block") * block_words
    start = greatest(doc_start, block_start)
    end = least(doc_start + size, block_start + col("n_words"))
    # Force a sort-merge join: Spark estimates one slot per shard and would broadcast the slots.
    return (
        slots_df.hint("merge")
        .join(blocks_df, "block")
        .filter(start < end)
        .select(
            "shard",
            "slot",
            (start - block_start).alias("offset"),
            "epoch",
            "key.doc_id",
            (start - doc_start).alias("start"),
            (end - start).alias("length"),
            "document",
        )
    )
