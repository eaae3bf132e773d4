"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.skew import rows_per_task
from tallyhouse.shipping import ship_library
from tallyhouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(node, neighbor)`` with a ``component``.

    Each iteration draws a new random ranking, contracts every node into the best-ranked node
    reachable within its partition, and relabels the edges. The graph shrinks by a constant factor
    on average, so even long chains need only O(log n) iterations. Once at most
    ``spark.tallyhouse.hotKeyRows`` edges remain, they are processed in a single task. Each
    component is labelled with its minimum node.
    """
    ship_library(edges.sparkSession)
    edges = _drop_self_loops(edges)
    mappings = []
    while edges.count() > rows_per_task(edges.sparkSession):
        mappings.append(materialize(_contract(edges, seed=len(mappings))))
        for end, other in (("node", "neighbor"), ("neighbor", "node")):
            mapped = lookup_join(
                edges, mappings[-1].withColumnRenamed("node", end), [end], other
            )
            edges = mapped.select(other, col("target").alias(end))
        edges = _drop_self_loops(edges.distinct())

    schema = edges.toDF("node", "component").schema
    labels = materialize(edges.coalesce(1).mapInPandas(_label_by_min_node, schema))
    if not mappings:
        return labels
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, labels.withColumnRenamed("node", "target"), ["target"], "node"
        )
        component = coalesce("component", "target").alias("component")
        labels = materialize(joined.select("node", component))
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    with_min_node = lookup_join(labels, min_nodes, ["component"], "node")
    return materialize(with_min_node.select("node", col("smallest").alias("component")))


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the minimum node of their component, in memory."""
    parent = np.arange(num_nodes)
    while (parent[src] != parent[dst]).any():
        low = np.minimum(parent[src], parent[dst])
        high = np.maximum(parent[src], parent[dst])
        np.minimum.at(parent, high, low)
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    columns = ("node", "neighbor")
    ordered = edges.select(
        least(*columns).alias("node"), greatest(*columns).alias("neighbor")
    )
    return materialize(ordered.where(col("node") != col("neighbor")))


def _label_by_min_node(batches):
    if frames := list(batches):
        edges = pd.concat(frames)
        codes, nodes = pd.factorize(
            pd.concat([edges["node"], edges["neighbor"]]), sort=True
        )
        roots = local_connected_components(len(nodes), *codes.reshape(2, -1))
        yield pd.DataFrame({"node": nodes, "component": nodes[roots]})


def _label_by_best_rank(batches):
    for batch in batches:
        endpoints = pd.concat([batch["node"], batch["neighbor"]], ignore_index=True)
        ranks = np.concatenate([batch["node_rank"], batch["neighbor_rank"]])
        nodes = pd.Index(endpoints.iloc[np.argsort(ranks)].unique())
        roots = local_connected_components(
            len(nodes), *nodes.get_indexer(endpoints).reshape(2, -1)
        )
        yield pd.DataFrame({"node": nodes, "target": nodes[roots]})


def _contract(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the representative ``target`` that it is contracted into."""
    symmetric = edges.select("node", "neighbor").union(edges.select("neighbor", "node"))
    ranked = (
        symmetric.hint("rebalance", "node")
        .sortWithinPartitions("node")
        .withColumns(
            {f"{end}_rank": xxhash64(end, lit(seed)) for end in symmetric.columns}
        )
    )
    candidates = ranked.mapInPandas(
        _label_by_best_rank, symmetric.toDF("node", "target").schema
    )
    best_target = min_by("target", xxhash64("target", lit(seed)))
    return candidates.groupBy("node").agg(best_target.alias("target"))
