"""PageRank on a weighted, undirected bipartite graph."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.operators.joins import fits_broadcast, lookup_join, repartition_by_keys
from tallyhouse.operators.skew import rows_per_task
from tallyhouse.sources.scratch import materialize

_MAX_PASSES = 200

Send = Callable[[DataFrame], GroupedData]


@contextmanager
def sending_along(edges: DataFrame, sender: str, receiver: str) -> Iterator[Send]:
    """Partition and cache ``edges`` by ``sender`` so iterations only need to shuffle scores.

    Yields a function that takes sender scores (``neighbors`` and ``per_weight``), joins them to
    the edges and groups by ``receiver``. Edges of high-degree nodes are salted, and only their
    scores are replicated. ``edges`` should be materialized, as lost cached partitions are
    recomputed from it.
    """
    keys = [sender, "salt"]
    n_salts = coalesce(
        ceil(col("neighbors") / rows_per_task(edges.sparkSession)), lit(1)
    )
    hubs = edges.groupBy(sender).agg(count("*").alias("neighbors")).filter(n_salts > 1)
    salted = lookup_join(edges, materialize(hubs), [sender], receiver).select(
        sender, receiver, "weight", pmod(xxhash64(receiver), n_salts).alias("salt")
    )
    cached_edges = (
        repartition_by_keys(salted, keys).sortWithinPartitions(keys).persist()
    )

    def send(scores: DataFrame) -> GroupedData:
        salt = explode(sequence(lit(0), n_salts - 1)).alias("salt")
        replicas = scores.select(sender, "per_weight", salt)
        strategy = "broadcast" if fits_broadcast(replicas) else "merge"
        return cached_edges.join(replicas.hint(strategy), keys).groupBy(receiver)

    try:
        cached_edges.count()
        yield send
    finally:
        cached_edges.unpersist()


def bipartite_pagerank(
    edges: DataFrame,
    ranked: str,
    other: str,
    damping: float = 0.85,
    tolerance: float = 0.009,
) -> DataFrame:
    """Return the degree (``neighbors``) and ``score`` of each node in the ``ranked`` column.

    ``edges`` has one row per connected pair, with its ``weight``. Scores sum to 1 across both
    sides of the graph. Each is within the relative ``tolerance`` of the exact solution.

    Each iteration propagates scores to the other side and back. This operator has real eigenvalues
    between 0 and ``damping`` squared, so Chebyshev acceleration applies and saves most iterations.
    """
    edges = materialize(edges)
    with sending_along(edges, ranked, other) as out, sending_along(
        edges, other, ranked
    ) as back:
        return _iterate(edges, ranked, other, out, back, damping, tolerance)


def _iterate(
    edges: DataFrame,
    ranked: str,
    other: str,
    send_out: Send,
    send_back: Send,
    damping: float,
    tolerance: float,
) -> DataFrame:
    teleport, contraction = 1 - damping, damping**2
    degree = count("*").alias("neighbors")
    total = F.sum("weight")
    score = teleport + damping * F.sum(col("weight") * col("per_weight"))

    # Scores are scaled by the node count. `base` is the contribution from teleportation alone.
    teleport_per_weight = (teleport / total).alias("per_weight")
    other_nodes = materialize(edges.groupBy(other).agg(degree, teleport_per_weight))
    initial_guess = col("base") / (1 - contraction)
    nodes = materialize(
        send_back(other_nodes)
        .agg(degree, total.alias("total"), score.alias("base"))
        .withColumns({"guess": initial_guess, "last_guess": initial_guess})
    )

    step_size = 2 / (2 - contraction)
    spectral_radius = contraction / (2 - contraction)
    momentum = 1.0
    for iteration in range(1, _MAX_PASSES + 1):
        outgoing = nodes.withColumn("per_weight", col("guess") / col("total"))
        incoming = materialize(
            send_out(outgoing).agg(degree, (score / total).alias("per_weight"))
        )
        scores = send_back(incoming).agg(score.alias("score"))
        nodes = materialize(scores.join(nodes, ranked))

        # The exact scores are a non-negative linear map of `base`, and the errors are the same
        # map of the residuals, so this convergence check bounds the relative error of every score.
        residual = col("score") - col("guess")
        if nodes.filter(F.abs(residual) > tolerance * col("base")).isEmpty():
            n_nodes = max(nodes.count() + other_nodes.count(), 1)
            return nodes.select(
                ranked, "neighbors", (col("score") / n_nodes).alias("score")
            )

        extrapolated = col("guess") + step_size * residual
        next_guess = momentum * extrapolated + (1 - momentum) * col("last_guess")
        nodes = nodes.withColumns(
            {"guess": next_guess, "last_guess": col("guess")}
        ).drop("score")
        momentum = 1 / (
            1 - spectral_radius**2 * (2 if iteration == 1 else momentum) / 4
        )
    raise RuntimeError(f"PageRank did not settle within {_MAX_PASSES} passes")
