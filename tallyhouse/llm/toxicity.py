"""Document- and sentence-level toxicity scoring, trained on document-level labels.

A document is a bag of sentences and is toxic if any sentence is. A logistic model scores each
sentence from its features (``cues``), the words and stems associated with the toxic label, and a
noisy-OR combines the scores. A single toxic sentence is therefore not diluted by document length,
and the model can locate it.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count_if,
    greatest,
    lit,
    log,
    make_valid_utf8,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm import noisy_or
from tallyhouse.llm.batches import Batches, slice_by_size, chunk_batches, map_batches
from tallyhouse.llm.sentences import Sentences
from tallyhouse.llm.words import select_id_and_text, text_or_empty
from tallyhouse.llm.workers import working_for
from tallyhouse.shipping import ship_library
from tallyhouse.sources.scratch import materialize, scratch_scope

_TOXICITY_SCHEMA = (
    "score double, sentences array<struct<start: long, end: long, score: double>>"
)
_HASH_FILTER_MASK = (1 << 20) - 1
# Minimum G statistic for a candidate feature: significance at the 0.5% level.
_MIN_CHI_SQUARE = 7.88
# Maximum feature occurrences that one process handles at a time, at about 60 bytes each.
_PLACES_AT_ONCE = 2_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their weights, and the baseline hazard of a text with no features."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 15_000,
    penalty: float = 0.1,
) -> ToxicityModel:
    """Train a model on ``docs``, using ``labels`` with columns ``doc_id`` and ``toxic`` (0 or 1).

    Texts are deduplicated and treated as toxic if at least half of their labels are. At most
    ``per_class`` distinct texts per class are sampled by hash and reweighted to the original class
    size. Spark counts their features, and all those strongly associated with the label are fitted:
    on the driver if occurrences are few, otherwise by aggregating each step's gradient on Spark.

    Labels with a null in either column or no matching document are ignored. For a duplicate
    ``doc_id``, the highest label applies to each of its texts. Without toxic examples, the model
    has no features and scores everything near 0.
    """
    with scratch_scope(docs.sparkSession):
        examples, class_weights = _sample_examples(docs, labels, per_class)
        cues, initial_guess = _select_candidate_features(examples, class_weights)
        schema = "digest long, toxic boolean, sentences array<int>, cues array<int>"
        occurrences = materialize(
            map_batches(examples, partial(_extract_feature_occurrences, cues), schema)
        )
        weights, leak = noisy_or.fit(
            _build_gradient_fn(occurrences, class_weights), initial_guess, penalty
        )
    return ToxicityModel(cues[weights > 0], weights[weights > 0], leak)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each document and locate its toxic sentences.

    Returns ``doc_id``, a ``score`` from 0 to 1, and ``sentences``, each with its own ``score`` and
    zero-based ``start`` and ``end`` character offsets. The list contains the sentences that reach
    ``threshold``, or the highest-scoring ones if only the document as a whole does.

    A null or wordless text gets the model's baseline score and no sentences. Every row is scored,
    including duplicates and rows with a null ``doc_id``. Other columns are ignored, and empty
    input returns no rows.
    """
    prediction = _toxicity_column(docs.sparkSession, model, threshold).alias("verdict")
    return (
        select_id_and_text(docs)
        .select("doc_id", prediction)
        .select("doc_id", "verdict.*")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    return docs.filter(
        _toxicity_column(docs.sparkSession, model, threshold)["score"] < threshold
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, per_class: int
) -> tuple[DataFrame, dict[bool, float]]:
    """Return a sample of distinct training texts and class weights that correct for sampling."""
    texts = select_id_and_text(docs).withColumn("digest", xxhash64("text"))
    doc_labels = (
        labels.select(col("doc_id").cast("long"), col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    deduplicated = materialize(
        texts.select("doc_id", "digest")
        .distinct()
        .join(doc_labels, "doc_id")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), (avg("toxic") >= 0.5).alias("toxic"))
    )
    clean, toxic = (
        deduplicated.filter(col("toxic") == label).orderBy("digest").limit(per_class)
        for label in (False, True)
    )
    examples = materialize(
        texts.join(broadcast(clean.union(toxic)), ["doc_id", "digest"])
        .groupBy("digest", "toxic")
        .agg(make_valid_utf8(F.max("text")).alias("text"))
    )
    sizes = _class_sizes(deduplicated)
    return examples, {label: max(1, size / per_class) for label, size in sizes.items()}


def _class_sizes(df: DataFrame) -> dict[bool, int]:
    clean, toxic = df.agg(count_if(~col("toxic")), count_if("toxic")).first()
    return {False: clean, True: toxic}


def _select_candidate_features(
    examples: DataFrame, importance: dict[bool, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features strongly associated with toxicity and initial effect estimates."""
    sizes = _class_sizes(examples)
    if not all(sizes.values()):
        return np.empty(0, np.int64), np.empty(0)
    toxic_rate = sizes[True] / sum(sizes.values())
    toxic, clean = col("toxic"), col("clean")
    g_statistic = 2 * sum(
        count * log(greatest(count, lit(1)) / (toxic + clean) / expected)
        for count, expected in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )
    candidates = (
        map_batches(examples, _count_documents, "cue long, toxic long, clean long")
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((toxic > 1) & (toxic * (1 - toxic_rate) > 2 * clean * toxic_rate))
        .filter((g_statistic >= _MIN_CHI_SQUARE) | (clean == 0))
        .toArrow()
        .sort_by("cue")
    )
    n_toxic, n_clean = (candidates[name].to_numpy() for name in ("toxic", "clean"))
    n_toxic = n_toxic * importance[True]
    n_clean = (n_clean + 2) * importance[False]
    return candidates["cue"].to_numpy(), (n_toxic / (n_toxic + n_clean)) ** 4 / 2


def _count_documents(batches: Batches) -> Batches:
    """Count the toxic and clean documents that contain each feature, per chunk."""
    for batch in chunk_batches(batches, "text"):
        sentences = Sentences.of(batch["text"])
        hashes, sentence_idx = sentences.features()
        encoded = pa.array(hashes).dictionary_encode()
        pairs = np.sort(
            encoded.indices.to_numpy() * np.int64(len(batch))
            + sentences.texts()[sentence_idx]
        )
        feature_idx, text_idx = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], len(batch)
        )
        is_toxic = np.asarray(batch["toxic"])[text_idx]
        toxic, clean = (
            np.bincount(feature_idx[mask], minlength=len(encoded.dictionary))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            {"cue": encoded.dictionary, "toxic": toxic, "clean": clean}
        )


def _match_features(
    sentences: Sentences, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (sentence index, feature index) pairs for matches of ``cues``."""
    hashes, sentence_idx = sentences.features()
    hash_filter = np.zeros(_HASH_FILTER_MASK + 1, bool)
    hash_filter[cues & _HASH_FILTER_MASK] = True
    candidates = np.flatnonzero(hash_filter[hashes & _HASH_FILTER_MASK])
    feature_idx = np.searchsorted(cues[:-1], hashes[candidates])
    pairs = (sentence_idx[candidates] * len(cues) + feature_idx)[
        cues[feature_idx] == hashes[candidates]
    ]
    return np.divmod(np.unique(pairs), max(1, len(cues)))


def _group_by_text(text_idx: np.ndarray, n_texts: int, values) -> pa.ListArray:
    offsets = np.searchsorted(text_idx, np.arange(n_texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def _extract_feature_occurrences(cues: np.ndarray, batches: Batches) -> Batches:
    for batch in chunk_batches(batches, "text"):
        sentences = Sentences.of(batch["text"])
        sentence_idx, feature_idx = _match_features(sentences, cues)
        text_idx = sentences.texts()[sentence_idx]
        yield (
            batch.select(["digest", "toxic"])
            .append_column(
                "sentences",
                _group_by_text(text_idx, len(batch), sentence_idx.astype(np.int32)),
            )
            .append_column(
                "cues",
                _group_by_text(text_idx, len(batch), feature_idx.astype(np.int32)),
            )
        )


def _build_bags(places: pa.Table, importance: dict[bool, float]) -> noisy_or.Bags:
    sentences, cues = (places[name].combine_chunks() for name in ("sentences", "cues"))
    bag_idx = sentences.value_parent_indices().to_numpy()
    instance_keys = bag_idx << 32 | sentences.flatten().to_numpy()
    unique_keys, instance_idx = np.unique(instance_keys, return_inverse=True)
    is_toxic = places["toxic"].to_numpy().astype(bool)
    sample_weight = np.where(is_toxic, importance[True], importance[False])
    return noisy_or.Bags(
        is_toxic,
        sample_weight,
        unique_keys >> 32,
        instance_idx,
        cues.flatten().to_numpy(),
    )


def _build_gradient_fn(
    places: DataFrame, importance: dict[bool, float]
) -> noisy_or.Gradient:
    """Build the gradient function, collecting the occurrences only if they fit on the driver."""
    [n_occurrences] = places.agg(zeroifnull(F.sum(F.size("cues")))).first()
    if n_occurrences > _PLACES_AT_ONCE:
        return partial(_aggregate_gradient, places, importance)
    return partial(
        noisy_or.loss_gradient,
        _build_bags(places.toArrow().sort_by("digest"), importance),
    )


def _aggregate_gradient(
    places: DataFrame, importance: dict[bool, float], values: np.ndarray
) -> np.ndarray:
    broadcast_params: Broadcast = places.sparkSession.sparkContext.broadcast(values)
    partition_fn = partial(_compute_partition_gradient, importance, broadcast_params)
    try:
        partial_gradients = map_batches(
            places, partition_fn, "number long, slope double"
        )
        sums = (
            partial_gradients.groupBy("number")
            .agg(F.sum("slope").alias("slope"))
            .toArrow()
        )
    finally:
        broadcast_params.destroy()
    return np.bincount(sums["number"].to_numpy(), sums["slope"].to_numpy(), len(values))


def _compute_partition_gradient(
    importance: dict[bool, float], shared: Broadcast, batches: Batches
) -> Batches:
    gradient = np.zeros_like(shared.value)
    for batch in batches:
        for rows in slice_by_size(
            batch["cues"].value_lengths().to_numpy(), _PLACES_AT_ONCE
        ):
            gradient += noisy_or.loss_gradient(
                _build_bags(pa.table(batch[rows]), importance), shared.value
            )
    nonzero_idx = np.flatnonzero(gradient)
    yield pa.record_batch({"number": nonzero_idx, "slope": gradient[nonzero_idx]})


def _toxicity_column(
    spark: SparkSession, model: ToxicityModel, threshold: float
) -> Column:
    ship_library(spark)
    broadcast_model: Broadcast = spark.sparkContext.broadcast(model)

    @arrow_udf(_TOXICITY_SCHEMA)
    def toxicity(texts: pa.Array) -> pa.Array:
        chunks = chunk_batches([pa.record_batch({"text": texts})], "text")
        with working_for(__name__):
            predictions = [
                _score_texts(broadcast_model.value, threshold, chunk["text"])
                for chunk in chunks
            ]
        return pa.concat_arrays(predictions)

    return toxicity(make_valid_utf8(text_or_empty("text")))


def _score_texts(
    model: ToxicityModel, threshold: float, texts: pa.Array
) -> pa.StructArray:
    sentences = Sentences.of(texts)
    sentence_idx, feature_idx = _match_features(sentences, model.cues)
    logits = noisy_or.BIAS + np.bincount(
        sentence_idx, model.weights[feature_idx], len(sentences)
    )
    hazards = noisy_or.softplus(logits)
    text_idx = sentences.texts()
    doc_scores = noisy_or.probability(
        model.leak + np.bincount(text_idx, hazards, len(texts))
    )

    sentence_scores = noisy_or.probability(hazards)
    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, text_idx, sentence_scores)
    cutoffs = np.where(
        doc_scores >= threshold, np.minimum(max_scores, threshold), np.inf
    )
    flagged = np.flatnonzero(
        (sentence_scores >= cutoffs[text_idx]) & (logits > noisy_or.BIAS)
    )
    spans = pa.StructArray.from_arrays(
        [*sentences.spans(flagged), sentence_scores[flagged]], ["start", "end", "score"]
    )
    spans_by_text = _group_by_text(text_idx[flagged], len(texts), spans)
    return pa.StructArray.from_arrays(
        [doc_scores, spans_by_text], ["score", "sentences"]
    )
