"""Tests for cached encoding and token counts against the reference tokenizer libraries."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import queries, tokenizing
from tallyhouse.llm.hashing import FingerprintIndex, compute_fingerprints
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.tokenizing import TokenizerFile, tokenizer_path, worker_encoder
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    library_encoder,
    generate_text,
)

TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
TEXT_FRAGMENTS = [
    *"   \n.,a'é\u0301\u00a0\u2003▁\t\r1Σ😀\x00\x1c\x85!İ",
    "the",
    "It",
    "'s",
    "23",
    "日本",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<s>"]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 14))) for _ in range(count)
    ]


def encode(tokenizer_file: TokenizerFile, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = worker_encoder(tokenizer_file).encode(pa.array(texts))
    return [part.tolist() for part in np.split(token_ids, offsets[1:-1])]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_pretokenization_and_caching_preserve_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_PRETOKENS", 2500)
    tokenizer_file = TokenizerFile.read(tokenizer_path(name))
    texts = generate_edge_case_texts(6000)
    for batch in ([""], texts[:1000], texts[500:4000], texts[3000:]):
        assert encode(tokenizer_file, batch) == list(map(library_encoder(name), batch))
    assert (
        len(worker_encoder(tokenizer_file).pretokenize(pa.array(["one twö, three"]))[0])
        >= 3
    )


def test_unrecognized_tokenizer_config_falls_back_to_whole_texts(tmp_path):
    config = json.loads(tokenizer_path("byte_bpe_50k.json").read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "other.json").write_text(json.dumps(config))
    texts = generate_edge_case_texts(500)
    reference = Tokenizer.from_file(str(path))
    assert encode(TokenizerFile.read(path), texts) == [
        reference.encode(text).ids for text in texts
    ]


def test_fingerprint_index_finds_inserted_keys_as_it_grows():
    keys = compute_fingerprints(
        pa.array([str(n) * (n % 40 + 1) + "." for n in range(5000)] + ["", "\0"])
    )
    keys = np.unique(keys, axis=1)
    index = FingerprintIndex()
    for start, end in ((0, 1), (1, 700), (700, 3000)):
        index.add(keys[:, start:end])
        assert index.find(keys).tolist() == [*range(end)] + [-1] * (keys.shape[1] - end)


@pytest.mark.parametrize("name", [TOKENIZERS[0], TOKENIZERS[2]])
def test_token_counts_are_exact_across_lookup_tiers(spark, name):
    rows = (
        EDGE_CASE_DOCUMENTS
        + [(n, generate_text(n, 50)) for n in range(50)]
        + [*enumerate(generate_edge_case_texts(200))]
    )
    counts_df = count_tokens(
        documents(spark, rows), tokenizer_path(name), 64, sample_documents=40
    )
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, len((text or "").encode()), len(library_encoder(name)(text)))
        for doc_id, text, *_ in rows
    )


def test_count_tokens_on_empty_input(spark):
    assert (
        count_tokens(documents(spark, []), tokenizer_path(TOKENIZERS[2])).collect()
        == []
    )


def test_counts_sample_document_tokens_without_shuffle(spark, data_dir, capsys):
    counts_df = queries.token_counts(spark, data_dir)
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out

    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected_counts = {
        doc_id: len(library_encoder(TOKENIZERS[2])(text)) for doc_id, text in rows
    }
    assert to_multiset(counts_df.drop("n_bytes")) == to_multiset(
        (doc_id, n, n > 4096) for doc_id, n in expected_counts.items()
    )
