"""Shingle sets, MinHash signatures and a sequential Bayesian similarity test.

A signature stores one byte per minimum hash (Li and König, 2010), so two bytes match with
probability ``J + (1 - J) / 256`` at Jaccard similarity ``J``. The test is BayesLSH-Lite
(Satuluri and Parthasarathy, 2012).
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import lengths_to_offsets, byte_view
from tallyhouse.llm.hashing import hash_spans, mix64
from tallyhouse.llm.words import word_spans

_SHINGLE_CHUNK_SIZE = 1 << 16
_POSTERIOR_STEPS = 4000


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, plus per-text offsets.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle,
    and a text with no words yields none.
    """
    data, offsets = byte_view(pc.ascii_lower(texts))
    starts, lengths = word_spans(data, offsets)
    word_offsets = np.searchsorted(starts, offsets)
    # Zero-pad each text so its last shingles do not include words from the next text.
    word_hashes = np.insert(
        hash_spans(data, starts, lengths), np.repeat(word_offsets[1:], width), 0
    )
    shingles = word_hashes[: len(word_hashes) - width]
    for shift in range(1, width):
        shingles = (
            mix64(shingles) + word_hashes[shift : len(word_hashes) - width + shift]
        )

    n_words = np.diff(word_offsets)
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    text_starts = word_offsets[:-1] + width * np.arange(len(texts))
    sorted_shingles = np.concatenate(
        [np.sort(shingles[start : start + n]) for start, n in zip(text_starts, counts)]
    )
    is_new = np.ones(len(sorted_shingles) + 1, bool)
    is_new[1:-1] = sorted_shingles[1:] != sorted_shingles[:-1]
    is_new[lengths_to_offsets(counts)] = True
    distinct_indices = np.flatnonzero(is_new[:-1])
    return sorted_shingles[distinct_indices], np.searchsorted(
        distinct_indices, lengths_to_offsets(counts)
    )


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and similarity tests for near-duplicate detection.

    Texts are similar if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``threshold``. Candidate pairs match on a full band of ``band_size`` hashes. With the
    defaults, a pair exactly at the threshold has a 3 in a million chance of sharing no band.

    A candidate pair's hashes are compared ``batch_size`` at a time. The pair is pruned as soon as
    the posterior probability that it meets the threshold falls below ``miss_probability``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 384
    n_bands: int = 42
    band_size: int = 6
    batch_size: int = 32
    miss_probability: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold < 1:
            raise ValueError("The threshold must lie between 0 and 1.")
        if self.batch_size % 8 or self.n_hashes % self.batch_size:
            raise ValueError(
                "n_hashes must be a multiple of batch_size, and that one of 8."
            )
        if self.n_bands * self.band_size > self.n_hashes:
            raise ValueError("The bands need more hashes than there are.")

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute an ``n_hashes``-byte signature per set. Empty sets get meaningless signatures."""
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(1 << 32, size=self.n_hashes, dtype=np.uint32) | 1
        hashes = mix64(shingles).astype(np.uint32)
        set_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        minima = np.full((self.n_hashes, len(offsets) - 1), (1 << 32) - 1, np.uint32)
        for start in range(0, len(hashes), _SHINGLE_CHUNK_SIZE):
            chunk = slice(start, start + _SHINGLE_CHUNK_SIZE)
            set_starts = np.flatnonzero(np.diff(set_ids[chunk], prepend=-1))
            permuted = np.empty_like(hashes[chunk])
            chunk_minima = [
                np.minimum.reduceat(
                    np.multiply(hashes[chunk], multiplier, out=permuted), set_starts
                )
                for multiplier in multipliers
            ]
            chunk_set_ids = set_ids[chunk][set_starts]
            minima[:, chunk_set_ids] = np.minimum(
                minima[:, chunk_set_ids], chunk_minima
            )
        return mix64(minima.T.astype(np.uint64, order="C")).astype(np.uint8)

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of ``signatures`` row indices not pruned by the sequential test."""
        matches = np.zeros(len(left), np.int64)
        batches = signatures.reshape(-1, self.batch_size)
        stride = len(self.matches_needed)
        for batch_index, min_matches in enumerate(self.matches_needed):
            left_batch, right_batch = (
                batches.take(rows * stride + batch_index, axis=0)
                for rows in (left, right)
            )
            matches = sum(
                np.bitwise_count((left_batch == right_batch).view(np.uint64)).T, matches
            )
            is_candidate = matches >= min_matches
            left, right, matches = (
                left[is_candidate],
                right[is_candidate],
                matches[is_candidate],
            )
        return left, right

    @cached_property
    def matches_needed(self) -> list[int]:
        """Minimum cumulative matches after each batch to avoid pruning, under a uniform prior."""
        similarity = (np.arange(_POSTERIOR_STEPS) + 0.5) / _POSTERIOR_STEPS
        match_prob = similarity + (1 - similarity) / 256
        min_matches = []
        for n_compared in range(self.batch_size, self.n_hashes + 1, self.batch_size):
            matches = np.arange(n_compared + 1)[:, None]
            log_likelihood = matches * np.log(match_prob) + (
                n_compared - matches
            ) * np.log1p(-match_prob)
            posterior = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            tail_prob = posterior[:, similarity >= self.threshold].sum(
                axis=1
            ) / posterior.sum(axis=1)
            min_matches.append(int(np.argmax(tail_prob >= self.miss_probability)))
        return min_matches

    def first_shared_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of each signature pair's first matching band, assuming one exists."""
        is_match = (left == right)[:, : self.n_bands * self.band_size]
        return (
            is_match.reshape(-1, self.n_bands, self.band_size)
            .all(axis=2)
            .argmax(axis=1)
        )

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity meets the threshold.

        Both shingle sets must be sorted and non-empty.
        """
        n_shared = int(
            np.count_nonzero(right[np.searchsorted(right[:-1], left)] == left)
        )
        numerator, denominator = self._exact_threshold
        return n_shared * denominator >= numerator * (len(left) + len(right) - n_shared)

    @cached_property
    def _exact_threshold(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()
