"""Tests for Python worker memory usage during and after a task. All texts are synthetic."""

import tracemalloc
import weakref
from functools import partial
from types import SimpleNamespace

import pyarrow as pa
import pytest

from tallyhouse.llm import near_duplicates, packing, toxicity
from tallyhouse.llm.batches import map_batches
from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.tokenizing import TokenizerFile, tokenizer_path, worker_encoder
from tests.llm.corpus import generate_text


@pytest.fixture
def run_here(spark):
    """Return a function that runs a task on Arrow batches in the current process."""

    def run(task, *batches):
        stub_df = SimpleNamespace(
            sparkSession=spark, mapInArrow=lambda func, _: func(iter(batches))
        )
        return list(map_batches(stub_df, task, ""))

    return run


def test_document_counting_has_bounded_peak_memory(run_here):
    batch = pa.record_batch(
        {"text": [generate_text(0, 500)] * 1500, "toxic": [True] * 1500}
    )
    tracemalloc.start()
    try:
        counts = pa.Table.from_batches(run_here(toxicity._count_documents, batch))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    totals = counts.group_by("cue").aggregate([("toxic", "sum")])
    assert set(totals["toxic_sum"].to_pylist()) == {1500}
    assert peak_bytes < 32 << 20


def test_cached_tokenizer_is_released_when_another_operator_runs(run_here):
    tokenizer_file = TokenizerFile.read(tokenizer_path("word_bpe_49k.json"))
    batch = pa.record_batch(
        {"doc_id": [1], "content": [1], "text": [generate_text(1, 50)]}
    )
    run_here(
        partial(
            packing._tokenize_and_split, SimpleNamespace(value=tokenizer_file), 1, 2048
        ),
        batch,
    )
    encoder_ref = weakref.ref(worker_encoder(tokenizer_file))

    run_here(partial(packing._pack_segments, 2048, 1))
    assert encoder_ref() is not None
    run_here(partial(near_duplicates._compute_signatures, MinHash()), batch)
    assert encoder_ref() is None
