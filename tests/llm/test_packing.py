"""Tests for sequence packing, using a naive first-fit reference and document reconstruction."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.packing import FirstFit, assemble_sequences, pack_documents
from tallyhouse.llm.tokenizing import tokenizer_path
from tallyhouse.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    library_encoder,
    generate_text,
)

TOKENIZER, CAPACITY = "word_bpe_49k.json", 300
ROWS = EDGE_CASE_DOCUMENTS + [(n, generate_text(n, n % 170)) for n in range(400)]


def pack(docs_df):
    return pack_documents(
        docs_df, tokenizer_path(TOKENIZER), 1, CAPACITY, group_documents=100
    )


@pytest.fixture(scope="module")
def pieces(spark):
    return materialize(pack(documents(spark, ROWS)))


def group_by_sequence(pieces_df) -> dict[int, list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    return sequences


def test_tournament_tree_matches_naive_first_fit():
    rng = random.Random(0)
    tree = FirstFit(100)
    bin_loads = [0] * 2000
    for length in (rng.randint(1, 100) for _ in bin_loads[:]):
        expected_bin = next(
            index for index, load in enumerate(bin_loads) if load + length <= 100
        )
        assert tree.place(length) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += length


def test_every_token_appears_in_exactly_one_piece(pieces):
    expected = []
    for doc_id, text, *_ in ROWS:
        token_ids = np.array([*library_encoder(TOKENIZER)(text), 1], "<u4")
        for start in range(0, len(token_ids), CAPACITY):
            chunk = token_ids[start : start + CAPACITY]
            expected.append(
                (doc_id, start, len(chunk), len(token_ids), chunk.tobytes())
            )
    assert to_multiset(pieces.drop("sequence_id", "offset")) == to_multiset(expected)


def test_sequences_are_contiguous_longest_first_and_nearly_full(pieces):
    sizes = []
    for sequence in group_by_sequence(pieces).values():
        lengths = [piece.length for piece in sequence]
        assert [piece.offset for piece in sequence] == [0, *np.cumsum(lengths)[:-1]]
        assert lengths == sorted(lengths, reverse=True)
        sizes.append(sum(lengths))
    assert max(sizes) == CAPACITY and np.mean(sizes) > 0.97 * CAPACITY


def test_assembled_sequences_are_padded_unless_length_is_power_of_two(spark, pieces):
    sequences = group_by_sequence(pieces)
    for row in assemble_sequences(pieces, 7, CAPACITY).collect():
        content = b"".join(piece.ids for piece in sequences.pop(row.sequence_id))
        padding = 0 if row.n_tokens.bit_count() == 1 else CAPACITY - row.n_tokens
        assert row.ids == content + b"\x07\0\0\0" * padding
    assert not sequences
    [short_sequence] = assemble_sequences(
        pack(documents(spark, [(1, "a")])), 7, CAPACITY
    ).collect()
    assert len(short_sequence.ids) == 8


def test_packing_is_independent_of_row_order(spark):
    rows = ROWS[len(EDGE_CASE_DOCUMENTS) :]
    assert to_multiset(pack(documents(spark, rows))) == to_multiset(
        pack(documents(spark, rows[::-1]))
    )


def test_duplicate_rows_are_distributed_across_groups(spark):
    assert len(group_by_sequence(pack(documents(spark, [(1, None)] * 500)))) == 5


def test_empty_input(spark):
    assert pack(documents(spark, [])).collect() == []


def test_sample_documents_need_little_padding(spark, data_dir):
    actual = queries.packed_pieces(spark, data_dir).collect()
    assert sum(row.length for row in actual) > 0.99 * 2048 * len(
        {row.sequence_id for row in actual}
    )

    doc = spark.read.parquet(f"{data_dir}/documents.parquet").first()
    token_ids = np.array([*library_encoder(TOKENIZER)(doc.text), 1][:2048], "<u4")
    assert (doc.doc_id, 0, len(token_ids), zlib.crc32(token_ids)) in {
        row[:4] for row in actual
    }
