"""Tests for near-duplicate text detection against a brute-force pairwise reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import near_duplicates, queries
from tallyhouse.llm.minhash import MinHash, build_shingle_sets
from tallyhouse.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    run_reference_query,
    documents,
    generate_text,
    split_words,
)


def brute_force_clusters(rows: list[tuple], shingle_words: int) -> list[tuple]:
    shingle_sets = []
    for _, text, *_ in rows:
        lowercased = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(lowercased) - shingle_words + 1, 1) if lowercased else 0)
        shingle_sets.append(
            {b" ".join(lowercased[start : start + shingle_words]) for start in starts}
        )
    components = list(range(len(rows)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            n_shared = len(left & right)
            if n_shared and 100 * n_shared >= 80 * (len(left) + len(right) - n_shared):
                components = [
                    components[j] if c == components[i] else c for c in components
                ]
    cluster_ids = [
        min(
            (
                r[0]
                for r, c in zip(rows, components)
                if c == component and r[0] is not None
            ),
            default=None,
        )
        for component in components
    ]
    return [
        (row[0], len(shingles), cluster_id, row[0] == cluster_id)
        for row, shingles, cluster_id in zip(rows, shingle_sets, cluster_ids)
    ]


def make_numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng = random.Random(seed)
    words = split_words(text)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(3)}"
    return " ".join(words)


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_TILE_SIDE", 16)
    texts = [
        *(apply_random_edits(generate_text(1, 150), n, n % 7) for n in range(150)),
        *(
            f"{generate_text(2, 60)} {generate_text(100 + n, 3 + n % 20)}"
            for n in range(100)
        ),
        *(make_numbered_words("chain", 8 * n, 8 * n + 100) for n in range(30)),
        *[generate_text(3, 40)] * 50,
        *(make_numbered_words("exactly", 0, end) for end in (83, 103)),
        *(make_numbered_words("barely", 0, end) for end in (83, 104)),
        *("One\tTWO", "one two", "two one", "É", "é", "a a a a a", "a a a a", "a a a"),
    ]
    random.Random(0).shuffle(texts)
    rows = EDGE_CASE_DOCUMENTS + list(enumerate(texts)) + [(None, "one two")]
    actual = cluster_near_duplicates(documents(spark, rows), MinHash(shingle_words=4))
    assert to_multiset(actual) == to_multiset(brute_force_clusters(rows, 4))


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    extra_rows = [
        (7, apply_random_edits(generate_text(9003, 80), 0, 1)),
        (8, generate_text(8, 20)),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, EDGE_CASE_DOCUMENTS + extra_rows)
    )
    expected = [
        row for row in EDGE_CASE_DOCUMENTS if row[1] != generate_text(9003, 80)
    ] + extra_rows
    assert to_multiset(deduplicated_df) == to_multiset(documents(spark, expected))


@pytest.mark.parametrize(("shared", "survivors"), [(160, 1000), (110, 0)])
def test_sequential_pruning_keeps_pairs_at_threshold(shared, survivors):
    minhash = MinHash(shingle_words=1)
    n_exclusive = (200 - shared) // 2
    texts = [
        make_numbered_words(f"{n}_", start, start + shared + n_exclusive)
        for n in range(1000)
        for start in (0, n_exclusive)
    ]
    signatures = minhash.signatures(*build_shingle_sets(pa.array(texts), 1))
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(shared / 200, abs=0.005)
    assert (
        match_rates.std()
        < 1.1 * (shared / 200 * (1 - shared / 200) / minhash.n_hashes) ** 0.5
    )

    left, _ = minhash.survivors(
        signatures, np.arange(0, 2000, 2), np.arange(1, 2000, 2)
    )
    assert len(left) == survivors


def test_higher_miss_probability_prunes_earlier():
    default_cutoffs = MinHash().matches_needed
    aggressive_cutoffs = MinHash(miss_probability=0.05).matches_needed
    assert all(low < high for low, high in zip(default_cutoffs, aggressive_cutoffs))


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_matches_reference_query_on_sample_documents(spark, data_dir):
    expected = run_reference_query(data_dir, "near_duplicate_texts")
    assert_same_rows(queries.near_duplicate_texts(spark, data_dir), expected)
