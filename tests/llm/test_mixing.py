"""Tests for the invariants of weighted source mixing."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.mixing import (
    allocate_capped_shares,
    measure_corpus,
    mix_sources,
    permute,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    generate_text,
    split_words,
)

WEIGHTS = {"books": 4, "news": 1, "web": 3, "é": 1, None: 1}
BLOCK, SHARD = 32, 100
SOURCES = ["books", "news", "web", "unweighted"]
ROWS = EDGE_CASE_DOCUMENTS + [
    (n, generate_text(n, n % 250), "en", SOURCES[n % 4]) for n in range(300)
]


def run_mix_sources(spark, rows):
    corpus = measure_corpus(documents(spark, rows))
    return mix_sources(corpus, WEIGHTS, block_words=BLOCK, shard_blocks=SHARD)


@pytest.fixture(scope="module")
def mixture(spark):
    return run_mix_sources(spark, ROWS)


def test_excess_over_cap_is_redistributed_iteratively():
    shares = allocate_capped_shares(
        100, np.array([5.0, 2, 1, 2, 0]), np.array([10, 30, 90, 90, 90])
    )
    assert shares.tolist() == [10, 30, 20, 40, 0]
    with pytest.raises(ValueError):
        allocate_capped_shares(1, np.array([-1.0]), np.array([1]))


@pytest.mark.parametrize("size", [1, 2, 3, 4, 16, 17, 1000])
def test_permutations_use_every_index_once(size):
    permutations = [
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (100, 200)
    ]
    assert all(sorted(permutation) == list(range(size)) for permutation in permutations)
    assert size < 16 or permutations[0] != permutations[1]


def test_each_source_is_sampled_evenly_to_its_target(mixture):
    usage = mixture.usage().collect()
    by_source = defaultdict(list)
    assert to_multiset((r.doc_id, r.size) for r in usage) == to_multiset(
        (r[0], len(split_words(r[1]))) for r in ROWS
    )
    for row in usage:
        by_source[row.source].append(row)
        epochs = row.target / row.source_size
        assert np.floor(epochs) * row.size <= row.taken <= np.ceil(epochs) * row.size
    for rows in by_source.values():
        assert sum(row.size for row in rows) == rows[0].source_size
        assert sum(row.taken for row in rows) == round(rows[0].target)

    targets = {source: rows[0].target for source, rows in by_source.items()}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in usage))
    assert (targets["unweighted"], targets[None]) == (0, 3 * 160)
    assert targets["web"] == pytest.approx(3 * targets["news"])


def test_blocks_are_contiguous_and_shards_mix_sources(mixture):
    pieces_by_slot = defaultdict(list)
    counts_by_shard = defaultdict(Counter)
    sources_df = mixture.documents.select("document", "source")
    for piece in (
        mixture.pieces.join(sources_df, "document").orderBy("offset").collect()
    ):
        pieces_by_slot[piece.shard, piece.slot].append(piece)
    assert sorted(pieces_by_slot) == [
        divmod(index, SHARD) for index in range(len(pieces_by_slot))
    ]

    for (shard, _), pieces in pieces_by_slot.items():
        ends = np.cumsum([piece.length for piece in pieces])
        assert [piece.offset for piece in pieces] == [0, *ends[:-1]] and ends[
            -1
        ] <= BLOCK
        counts_by_shard[shard][pieces[0].source if ends[-1] == BLOCK else "short"] += 1
    book_counts = [
        counts["books"]
        for counts in counts_by_shard.values()
        if counts.total() == SHARD
    ]
    share = np.mean(book_counts) / SHARD
    assert np.std(book_counts) == pytest.approx(
        (SHARD * share * (1 - share)) ** 0.5, rel=0.4
    )
    assert sum(counts["short"] for counts in counts_by_shard.values()) <= 3 * len(
        WEIGHTS
    )


def test_mixed_rows_contain_only_sampled_words(spark, mixture):
    docs_df = documents(spark, ROWS)
    expected_counts = Counter()
    actual_counts = Counter()
    for row in mixture.usage().collect():
        expected_counts[row.doc_id] += row.taken
    mixed_df = mixture.apply_to(docs_df)
    assert mixed_df.dtypes == docs_df.dtypes

    vocabulary = defaultdict(set)
    for doc_id, text, *_ in ROWS:
        vocabulary[doc_id].update(split_words(text))
    for row in mixed_df.collect():
        assert row.n_chars == len(row.text) and vocabulary[row.doc_id] >= set(
            split_words(row.text)
        )
        actual_counts[row.doc_id] += len(split_words(row.text))
    assert actual_counts == expected_counts


def test_mixing_is_independent_of_row_order_and_partitioning(
    spark, mixture, as_if_large
):
    assert to_multiset(run_mix_sources(spark, ROWS[::-1]).pieces) == to_multiset(
        mixture.pieces
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words(spark, rows):
    empty_mixture = run_mix_sources(spark, rows)
    assert to_multiset(empty_mixture.usage()) == to_multiset(
        (doc_id, 0, 0, 0.0, 0, None) for doc_id, _ in rows
    )


def test_source_weights_cycle_five_two_one_in_code_point_order(spark):
    sources = ["Z", "a", "\uffff", "😀", None]
    docs_df = documents(
        spark, [(n, "a b c", "en", source) for n, source in enumerate(sources)]
    )
    usage = sorted(queries.mix_for_training(docs_df).usage().collect())
    assert [(row.target, row.taken) for row in usage] == [
        (5, 5),
        (2, 2),
        (1, 1),
        (5, 5),
        (2, 2),
    ]
