"""Merchant graph analytics: customer overlap, duplicate listings and PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, when

from tallyhouse.functions.predicates import is_purchase
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.pagerank import bipartite_pagerank
from tallyhouse.operators.similarity import one_edit_links, jaccard_self_join
from tallyhouse.rules import UNKNOWN_CITY, UNKNOWN_MERCHANT
from tallyhouse.sources.scratch import materialize_and_cleanup, materialize


def compute_customer_overlap(
    payments: DataFrame, min_similarity: float = 0.3, min_customers: int = 10
) -> DataFrame:
    """Return merchant pairs whose customer sets have Jaccard similarity >= ``min_similarity``."""
    purchases = payments.filter(is_purchase())
    pairs = materialize_and_cleanup(
        payments.sparkSession,
        lambda: jaccard_self_join(
            purchases, "merchant_id", "customer_id", min_similarity, min_customers
        ),
    )
    return pairs.toDF("merchant_a", "merchant_b", "similarity")


def cluster_duplicate_merchants(merchants: DataFrame) -> DataFrame:
    """Cluster same-city merchants whose names are transitively linked by single-character edits."""
    name = col("merchant_name")
    city = col("merchant_city")
    is_comparable = ~name.isin(UNKNOWN_MERCHANT, "") & ~city.isin(UNKNOWN_CITY, "")
    normalized_name = when(is_comparable, lower(name)).alias("spelling")
    listings = merchants.select("merchant_id", "merchant_city", normalized_name)

    # Collapse exact name and city matches into one node, identified by the minimum merchant id.
    match_keys = ["spelling", "merchant_city"]
    nodes = materialize(
        listings.dropna(subset="spelling")
        .groupBy(match_keys)
        .agg(F.min("merchant_id").alias("node"), count("*").alias("merchants"))
    )
    components = connected_components(
        one_edit_links(nodes, "node", "merchant_city", "spelling")
    )
    nodes = nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    clusters = nodes.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.sum("merchants").alias("cluster_size")
    )
    clustered_nodes = lookup_join(nodes, clusters, ["component"], "node")
    return lookup_join(listings, clustered_nodes, match_keys, "merchant_id").select(
        "merchant_id",
        coalesce("cluster_id", "merchant_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def compute_merchant_pagerank(payments: DataFrame) -> DataFrame:
    """Compute each merchant's PageRank in the bipartite customer-merchant purchase graph."""
    edges = (
        payments.filter(is_purchase())
        .groupBy("customer_id", "merchant_id")
        .agg(count("*").alias("weight"))
    )
    scores = materialize_and_cleanup(
        payments.sparkSession,
        lambda: bipartite_pagerank(edges, ranked="merchant_id", other="customer_id"),
    )
    return scores.withColumnRenamed("neighbors", "customers")
