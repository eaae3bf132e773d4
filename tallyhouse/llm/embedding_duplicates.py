"""Near-duplicate embedding clustering with E8 lattice LSH and exact cosine verification.

Identical vectors with the same label are first deduplicated into one node. Each node probes its
buckets in every hash table and is compared with the nodes whose home bucket it probes. Vectors are
joined only to buckets that contain a candidate pair. A pair is counted in the first table where it
collides, so the list of pairs is never materialized: each task returns link counts and a spanning
forest of its links.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exists,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.batches import Batches, map_batches
from tallyhouse.llm.lattice import LatticeHash, probes_home_cell
from tallyhouse.llm.tiles import (
    replicate_to_tiles,
    iter_tile_pairs,
    align_batches_to_tiles,
)
from tallyhouse.operators.components import (
    connected_components,
    local_connected_components,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize_and_cleanup, materialize

_TILE_SIDE = 256
# With three blocks, a vector has about 20 random collisions among 200,000 unrelated vectors. Each
# additional block reduces that by a factor of about 20.
_BASE_BLOCKS = 3
_BASE_VECTORS = 200_000
_GAIN_PER_BLOCK = 20


def cluster_embeddings(
    vectors_df: DataFrame, threshold: float = 0.93, recall: float = 0.99, seed: int = 0
) -> DataFrame:
    """Cluster rows with the same ``label`` and ``embedding`` cosine similarity >= ``threshold``.

    Returns ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id``
    (the smallest ``vec_id`` in the connected component) and ``kept`` (whether the two IDs match).
    Similarities are computed in double precision. A pair exactly at the threshold is found with a
    probability of about ``recall`` regardless of table size, and closer pairs with a higher one.

    A row is never linked if its label is null, or if its vector is null, empty, all zeros, or has
    a null or non-finite element. Vectors of different dimensions are not linked. Every input row
    gets a result, and duplicate rows are linked to each other. ``component_id`` is null only if
    every ``vec_id`` in the cluster is null. Other columns are ignored; empty input returns no rows.
    """
    is_valid = (
        col("label").isNotNull()
        & forall(
            "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
        )
        & exists("embedding", lambda value: value != 0)
    )
    # Combine two hashes into 128 bits so that distinct vectors are not mistaken for duplicates.
    hashes = (xxhash64(lit(n), "label", "embedding").alias(f"half{n}") for n in (0, 1))
    digest = when(is_valid, struct(*hashes)).alias("digest")
    hashed_df = vectors_df.select(
        col("vec_id").cast("long"), "label", "embedding", digest
    )

    def build_clusters() -> DataFrame:
        nodes_df = materialize(
            hashed_df.dropna(subset="digest")
            .groupBy("digest")
            .agg(
                F.min("vec_id").alias("smallest_id"),
                count("*").alias("n_rows"),
                first(xxhash64("label", size("embedding"))).alias("kind"),
                first("embedding").alias("embedding"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        extra_blocks = math.log(
            max(1, nodes_df.count() / _BASE_VECTORS), _GAIN_PER_BLOCK
        )
        n_blocks = _BASE_BLOCKS + math.ceil(extra_blocks)
        lattice = LatticeHash.for_recall(
            threshold, recall, n_blocks=n_blocks, seed=seed
        )
        clusters_df = _label_clusters(
            nodes_df, materialize(_find_neighbors(nodes_df, lattice))
        )
        component_id = coalesce("name", "vec_id")
        return lookup_join(hashed_df, clusters_df, ["digest"], "vec_id").select(
            "vec_id",
            zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )

    return materialize_and_cleanup(vectors_df.sparkSession, build_clusters)


def _find_neighbors(nodes_df: DataFrame, lattice: LatticeHash) -> DataFrame:
    """Return edges from ``node`` to a ``neighbor`` in its cluster, with partial ``n_links``."""
    vectors_df = nodes_df.select("node", "kind", "n_rows", "embedding")
    probe_schema = "node long, table int, bucket long, is_right boolean"
    probes_df = map_batches(vectors_df, partial(_probe_cells, lattice), probe_schema)
    candidate_buckets_df = (
        probes_df.groupBy("bucket")
        .agg(count("*").alias("n_left"), count_if("is_right").alias("n_right"))
        .filter("n_left > 1 AND n_right > 0")
    )
    members_df = lookup_join(
        probes_df, candidate_buckets_df, ["bucket"], "node", "inner"
    ).join(vectors_df, "node")
    tiles_df = replicate_to_tiles(
        members_df.withColumn("is_left", lit(True)), _TILE_SIDE
    )
    return map_batches(
        tiles_df, partial(_link, lattice), "node long, neighbor long, n_links long"
    )


def _label_clusters(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return ``n_links`` and the cluster ID (``name``) per ``digest`` with links or duplicates."""
    link_counts_df = edges_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_df = materialize(
        nodes_df.join(link_counts_df, "node", "left")
        .join(connected_components(edges_df), "node", "left")
        .select(
            "digest",
            "smallest_id",
            (zeroifnull("n_links") + col("n_rows") - 1).alias("n_links"),
            coalesce("component", "node").alias("component"),
        )
        .filter("n_links > 0")
    )
    cluster_ids_df = linked_df.groupBy("component").agg(
        F.min("smallest_id").alias("name")
    )
    return lookup_join(linked_df, cluster_ids_df, ["component"], "digest").select(
        "digest", "n_links", "name"
    )


def _with_unit_vectors(batches: Batches):
    """Split each batch by vector dimension and yield the rows with their L2-normalized vectors."""
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"])
        for length in lengths.unique():
            rows = batch.filter(pc.equal(lengths, length))
            vectors = (
                rows["embedding"]
                .flatten()
                .to_numpy()
                .astype(float)
                .reshape(len(rows), -1)
            )
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            yield rows, vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _probe_cells(lattice: LatticeHash, batches: Batches) -> Batches:
    for rows, unit_vectors in _with_unit_vectors(batches):
        for table in range(lattice.n_tables):
            cells = (
                lattice.cells(unit_vectors, table) ^ rows["kind"].to_numpy()[:, None]
            )
            yield pa.record_batch(
                {
                    "node": np.repeat(rows["node"].to_numpy(), cells.shape[1]),
                    "table": np.full(cells.size, table, np.int32),
                    "bucket": cells.ravel(),
                    "is_right": np.arange(cells.size) % cells.shape[1] == 0,
                }
            )


def _link(lattice: LatticeHash, batches: Batches) -> Batches:
    for rows, unit_vectors in _with_unit_vectors(align_batches_to_tiles(batches)):
        node, n_rows, table = (
            rows[name].to_numpy() for name in ("node", "n_rows", "table")
        )
        n_links = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        for left, right in iter_tile_pairs(rows):
            similarities = np.einsum(
                "ij,ij->i",
                unit_vectors.take(left, axis=0),
                unit_vectors.take(right, axis=0),
            )
            is_match = similarities >= lattice.threshold
            left, right = _deduplicate_candidate_pairs(
                lattice, unit_vectors, node, table, left[is_match], right[is_match]
            )
            np.add.at(n_links, left, n_rows[right])
            np.add.at(n_links, right, n_rows[left])
            roots = local_connected_components(len(rows), roots[left], roots[right])[
                roots
            ]
        edges = pa.record_batch(
            {"node": node, "neighbor": node[roots], "n_links": n_links}
        )
        yield edges.filter(n_links > 0)


def _deduplicate_candidate_pairs(
    lattice: LatticeHash,
    unit_vectors: np.ndarray,
    node: np.ndarray,
    table: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate candidate pairs so that each is counted exactly once.

    A pair is kept only in the first table where it collides. If both nodes probe each other's home
    cell in that table, the probe from the lower node ID is kept.
    """
    for table_idx in range(lattice.n_tables):
        pending = np.flatnonzero(table[left] >= table_idx)
        if len(pending) == 0:
            break
        src, dst = left[pending], right[pending]
        active_rows = np.flatnonzero(np.bincount(np.concatenate([src, dst])))
        cells = np.empty((len(unit_vectors), 1 + lattice.n_probes), np.int64)
        cells[active_rows] = lattice.cells(unit_vectors[active_rows], table_idx)
        forward_hit = probes_home_cell(cells[src], cells[dst])
        reverse_hit = probes_home_cell(cells[dst], cells[src])
        is_reverse_duplicate = reverse_hit & (node[dst] < node[src])
        is_duplicate = np.where(
            table[src] > table_idx, forward_hit | reverse_hit, is_reverse_duplicate
        )
        left, right = (np.delete(side, pending[is_duplicate]) for side in (left, right))
    return left, right
