"""Tests for near-duplicate embedding detection against a brute-force pairwise reference."""

import math

import numpy as np
import pytest

from tallyhouse.llm import embedding_duplicates
from tallyhouse.llm.embedding_duplicates import cluster_embeddings
from tallyhouse.llm.lattice import ROOTS, LatticeHash, nearest_e8
from tallyhouse.session import temporary_settings
from tests.llm.corpus import to_multiset, with_conflicting_columns


def compute_embedding_classes(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    return cluster_embeddings(with_conflicting_columns(df.coalesce(2)))


def make_vectors_on_circle(rng, angles) -> np.ndarray:
    basis = np.linalg.qr(rng.normal(size=(64, 2))).Q.T
    return np.stack([np.cos(angles), np.sin(angles)], axis=1) @ basis


def brute_force_clusters(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    rounded = vectors.astype(np.float32).astype(float)
    normalized = rounded / np.linalg.norm(rounded, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.93) & (labels[:, None] == labels)
    cluster_ids = np.arange(len(normalized))
    while (
        cluster_ids
        != (min_ids := np.where(adjacency, cluster_ids, len(normalized)).min(axis=1))
    ).any():
        cluster_ids = min_ids
    return [
        (n, adjacency[n].sum() - 1, cluster_id, n == cluster_id)
        for n, cluster_id in enumerate(cluster_ids)
    ]


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).normal(scale=3, size=(2000, 8))
    nearest = nearest_e8(points)
    assert len(ROOTS) == 240 and (nearest.sum(axis=1) % 2 == 0).all()
    assert np.isin((nearest % 1).sum(axis=1), (0, 4)).all()
    assert ((points - nearest) @ ROOTS.T <= 1).all()


def test_multiprobe_needs_fewer_hash_tables():
    without_probes, with_probes = (
        LatticeHash.for_recall(0.93, 0.99, n_probes=n).n_tables for n in (0, 4)
    )
    assert with_probes < without_probes / 2


def test_dense_clusters_duplicates_and_chains_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "_TILE_SIDE", 40)
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=64) + rng.normal(scale=0.1, size=(300, 64))
    chain = make_vectors_on_circle(rng, np.repeat(np.arange(12) * 0.2, 4))
    vectors = np.concatenate([cluster, cluster[[0] * 100], 7 * cluster[:9], chain])
    vectors = rng.permutation(np.concatenate([vectors, rng.normal(size=(200, 64))]))
    labels = rng.integers(2, size=len(vectors))
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
    ):
        actual = compute_embedding_classes(
            spark, list(zip(range(len(labels)), vectors.tolist(), labels.tolist()))
        )
    assert to_multiset(actual) == to_multiset(brute_force_clusters(vectors, labels))


def test_high_recall_at_threshold_and_no_links_below(spark):
    rng = np.random.default_rng(2)
    cosines = [0.9301] * 400 + [0.9299] * 100
    vectors = np.concatenate(
        [make_vectors_on_circle(rng, [0, math.acos(cosine)]) for cosine in cosines]
    )
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    actual = sorted(compute_embedding_classes(spark, rows).collect())
    assert np.mean([row.n_links == 1 for row in actual[:800]]) > 0.97
    assert not any(row.n_links for row in actual[800:])


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [(30, [1.0, 0.0], 1)] * 2 + [(None, [3e38, 1.0], 1), (31, [1e-44, 0.0], 1)]
    linked = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (None, 3, 30, False),
        (31, 3, 30, False),
    ]
    assert to_multiset(compute_embedding_classes(spark, rows)) == to_multiset(
        singletons + linked
    )


def test_empty_input(spark):
    assert compute_embedding_classes(spark, []).collect() == []


def test_out_of_range_threshold_raises():
    with pytest.raises(ValueError):
        LatticeHash.for_recall(1.0, 0.9)
