"""Cluster near-duplicate texts using MinHash LSH, Bayesian pruning and exact verification.

Texts with identical shingle sets are first collapsed into one *node*. Nodes that match on a band
share a bucket, and buckets are searched in two passes:

1. In small buckets, all pairs are compared. In large buckets, members are compared only with the
   first member, which connects most of a large near-duplicate cluster at linear cost.
2. In each large bucket, members outside its largest cluster are compared with all other members.

Every candidate pair is therefore either tested or already connected, and no bucket is capped.
Pairs exist only inside tasks. Only bucket members and edges that merge two clusters are shuffled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import (
    Batches,
    binary_array,
    byte_view,
    chunk_batches,
    map_batches,
)
from tallyhouse.llm.documents import deduplicate_by_key, row_key
from tallyhouse.llm.minhash import MinHash, build_shingle_sets
from tallyhouse.llm.tiles import (
    replicate_to_tiles,
    partition_by_tile,
    iter_tile_pairs,
    align_batches_to_tiles,
)
from tallyhouse.llm.words import select_id_and_text
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import bloom_filtered, lookup_join
from tallyhouse.sources.scratch import materialize_and_cleanup, materialize

_SMALL_BUCKET = 8
_TILE_SIDE = 512
_KEY = ["doc_id", "content"]


def cluster_near_duplicates(
    docs_df: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Assign each row of ``docs_df`` to a cluster of directly or transitively similar texts.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest ``doc_id``) and
    ``kept`` (whether the row has that ID). Every edge is verified against both full shingle sets.

    Text that is null or has no words has no shingles and forms a singleton cluster. Every input row
    produces an output row, so duplicate rows get identical results. ``component_id`` is null only
    if every ``doc_id`` in the cluster is null. Other columns are ignored, and empty input returns
    no rows.
    """
    return _assign_clusters(docs_df, minhash).drop("content")


def drop_near_duplicates(docs_df: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows marked ``kept`` by :func:`cluster_near_duplicates`, with all their columns.

    Rows with the same ``doc_id`` and text are deduplicated.
    """
    duplicate_keys_df = (
        _assign_clusters(docs_df, minhash)
        .filter(~col("kept"))
        .select(struct(*_KEY).alias("key"))
    )
    return (
        deduplicate_by_key(docs_df, row_key())
        .join(duplicate_keys_df, "key", "left_anti")
        .select("row.*")
    )


def _assign_clusters(docs_df: DataFrame, minhash: MinHash) -> DataFrame:
    texts_df = select_id_and_text(docs_df).withColumn("content", row_key()["content"])

    def build_clusters() -> DataFrame:
        schema = "doc_id long, content long, n_shingles long, digest binary, signature binary"
        signatures_df = materialize(
            map_batches(texts_df, partial(_compute_signatures, minhash), schema)
        )
        nodes_df = materialize(
            signatures_df.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("smallest_id"),
                count("*").alias("n_rows"),
                F.min(struct(*_KEY, "signature")).alias("example"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        clustered_df = (
            nodes_df.join(
                _find_similar_components(nodes_df, texts_df, minhash), "node", "left"
            )
            .filter(col("component").isNotNull() | (col("n_rows") > 1))
            .select(
                "digest",
                "smallest_id",
                coalesce("component", "node").alias("component"),
            )
        )
        cluster_ids_df = clustered_df.groupBy("component").agg(
            F.min("smallest_id").alias("name")
        )
        labelled_df = materialize(
            lookup_join(clustered_df, cluster_ids_df, ["component"], "digest")
        )
        component_id = coalesce("name", "doc_id")
        return lookup_join(
            signatures_df, labelled_df.select("digest", "name"), ["digest"], "doc_id"
        ).select(
            *_KEY,
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )

    return materialize_and_cleanup(docs_df.sparkSession, build_clusters)


def _find_similar_components(
    nodes_df: DataFrame, texts_df: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that is similar to another node."""
    signatures_df = nodes_df.select("node", "example.signature")
    members_df = materialize(_find_shared_buckets(signatures_df, minhash))
    shingles_df = materialize(
        _get_node_shingles(
            nodes_df.join(members_df, "node", "left_semi"), texts_df, minhash
        )
    )

    def find_edges(sides_df: DataFrame) -> DataFrame:
        member_signatures_df = sides_df.withColumn("is_right", lit(True)).join(
            signatures_df, "node"
        )
        tiles_df = replicate_to_tiles(member_signatures_df, _TILE_SIDE)
        schema = "tile long, node long, component long, partners array<long>"
        candidates_df = map_batches(
            tiles_df, partial(_prune_candidates, minhash), schema
        ).join(shingles_df, "node")
        verify = partial(_verify_candidates, minhash)
        return map_batches(
            partition_by_tile(candidates_df), verify, "node long, neighbor long"
        )

    is_small = col("n_right") <= _SMALL_BUCKET
    first_pass_columns = {
        "component": col("node"),
        "is_left": is_small | (col("node") == col("first_node")),
        "n_left": when(is_small, col("n_right")).otherwise(1),
    }
    labels_df = connected_components(
        find_edges(members_df.withColumns(first_pass_columns).drop("first_node"))
    )

    large_buckets_df = members_df.filter(~is_small).drop("first_node")
    if large_buckets_df.isEmpty():
        return labels_df
    second_pass_edges_df = find_edges(
        _assign_cross_cluster_sides(large_buckets_df, labels_df)
    )
    return connected_components(second_pass_edges_df.union(labels_df))


def _find_shared_buckets(signatures_df: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one row per ``node`` and ``band`` whose ``bucket`` contains multiple nodes."""
    band, band_size = col("band"), minhash.band_size
    bucket = xxhash64(
        band, substring("signature", band * band_size + 1, band_size)
    ).alias("bucket")
    bands = explode(lit(list(range(minhash.n_bands))))
    bucketed_df = signatures_df.withColumn("band", bands).select("node", band, bucket)
    shared_buckets_df = (
        bucketed_df.groupBy("bucket")
        .agg(count("*").alias("n_right"), F.min("node").alias("first_node"))
        .filter("n_right > 1")
    )
    return lookup_join(bucketed_df, shared_buckets_df, ["bucket"], "node", "inner")


def _get_node_shingles(
    nodes_df: DataFrame, texts_df: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the full ``shingles`` of each ``node``.

    Few texts are needed, so a Bloom filter removes most of them before the shuffle.
    """
    node_keys_df = materialize(
        nodes_df.select("node", *(f"example.{name}" for name in _KEY))
    )
    key = struct(*_KEY)
    examples_df = deduplicate_by_key(bloom_filtered(texts_df, node_keys_df, _KEY), key)
    node_texts_df = examples_df.join(
        node_keys_df.select("node", key.alias("key")), "key"
    ).select("node", "row.text")
    return map_batches(
        node_texts_df, partial(_compute_shingles, minhash), "node long, shingles binary"
    )


def _assign_cross_cluster_sides(members: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the members of buckets that contain multiple clusters.

    ``is_left`` is true for members outside the bucket's largest cluster.
    """
    component = coalesce("component", "node")
    labelled_df = materialize(
        members.join(labels_df, "node", "left").withColumn("component", component)
    )
    largest_component = F.max(struct("count", "component"))["component"].alias(
        "largest"
    )
    mixed_buckets_df = (
        labelled_df.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(largest_component, (F.sum("count") - F.max("count")).alias("n_left"))
        .filter("n_left > 0")
    )
    sides_df = lookup_join(labelled_df, mixed_buckets_df, ["bucket"], "node", "inner")
    return sides_df.withColumn("is_left", col("component") != col("largest")).drop(
        "largest"
    )


def _compute_signatures(minhash: MinHash, batches: Batches) -> Batches:
    for batch in chunk_batches(batches, "text"):
        shingles, offsets = build_shingle_sets(batch["text"], minhash.shingle_words)
        signatures = minhash.signatures(shingles, offsets).ravel()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "content": batch["content"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(shingle_set)
                    for shingle_set in np.split(shingles, offsets[1:-1])
                ],
                "signature": binary_array(
                    signatures, np.arange(len(offsets)) * minhash.n_hashes
                ),
            }
        )


def _compute_shingles(minhash: MinHash, batches: Batches) -> Batches:
    for batch in chunk_batches(batches, "text"):
        shingles = binary_array(
            *build_shingle_sets(batch["text"], minhash.shingle_words)
        )
        yield pa.record_batch({"node": batch["node"], "shingles": shingles})


def _prune_candidates(minhash: MinHash, batches: Batches) -> Batches:
    """Yield the members of each tile that belong to a pair passing the Bayesian test.

    Each pair is emitted once, for its first matching band, in the left member's ``partners``.
    """
    for batch in align_batches_to_tiles(batches):
        node, component, band, is_left = (
            np.asarray(batch[name]) for name in ("node", "component", "band", "is_left")
        )
        signatures = byte_view(batch["signature"])[0].reshape(len(batch), -1)
        candidate_pairs = [np.empty((2, 0), np.int32)]
        for left, right in iter_tile_pairs(batch):
            is_symmetric_duplicate = is_left[right] & (node[left] > node[right])
            should_compare = (
                component[left] != component[right]
            ) & ~is_symmetric_duplicate
            left, right = minhash.survivors(
                signatures, left[should_compare], right[should_compare]
            )
            is_first_band = (
                minhash.first_shared_band(signatures[left], signatures[right])
                == band[left]
            )
            candidate_pairs.append(
                np.array([left[is_first_band], right[is_first_band]], np.int32)
            )
        left, right = np.concatenate(candidate_pairs, axis=1)
        row_indices = np.union1d(left, right)
        offsets = np.searchsorted(left, np.append(row_indices, len(batch))).astype(
            np.int32
        )
        partners = pa.ListArray.from_arrays(offsets, node[right])
        candidates = batch.select(["tile", "node", "component"]).take(row_indices)
        yield candidates.append_column("partners", partners)


def _verify_candidates(minhash: MinHash, batches: Batches) -> Batches:
    """Verify candidate pairs against their full shingle sets, skipping pairs already connected."""
    for batch in align_batches_to_tiles(batches):
        data, offsets = byte_view(batch["shingles"])
        nodes = batch["node"].to_pylist()
        shingle_sets = dict(
            zip(nodes, np.split(data.view(np.uint64), offsets[1:-1] // 8))
        )
        clusters = _UnionFind(dict(zip(nodes, batch["component"].to_pylist())))
        edges = []
        for node, partners in zip(
            nodes, batch["partners"].to_numpy(zero_copy_only=False)
        ):
            for partner in partners.tolist():
                node_root = clusters.find(node)
                partner_root = clusters.find(partner)
                if node_root != partner_root and minhash.are_similar(
                    shingle_sets[node], shingle_sets[partner]
                ):
                    clusters[partner_root] = node_root
                    edges.append((node, partner))
        if edges:
            yield pa.record_batch(list(np.array(edges).T), names=["node", "neighbor"])


class _UnionFind(dict):
    """A union-find forest. A node is a root if it is absent or is its own parent."""

    def find(self, node: int) -> int:
        while (parent := self.get(node, node)) != node:
            self[node] = self.get(parent, parent)
            node = self[node]
        return node
