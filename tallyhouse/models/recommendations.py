"""Merchant recommendations based on recent popularity in each customer's city.

Scoring every merchant for every customer would require a cross join. Instead, merchants are ranked
per city, and each customer is joined to just enough top ranks to guarantee enough unseen merchants.
Customers with too few candidates in their city are backfilled likewise from the global ranking.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    datediff,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
)

from tallyhouse.functions.predicates import has_time, is_purchase
from tallyhouse.models.learning import holdout_start_date
from tallyhouse.operators.dedup import first_per_key
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import with_running_totals
from tallyhouse.sources.scratch import materialize

# Half-life of a customer's affinity for a merchant, measured from their last purchase there.
_HALF_LIFE_DAYS = 120
_RANKS_PER_TASK = 10_000


def recommend(
    payments: DataFrame, top_k: int = 10, holdout_days: int = 90
) -> DataFrame:
    """Recommend ``top_k`` merchants that each customer had not paid before the holdout period.

    A merchant from the city ranking scores 1 plus its total affinity in that city. A merchant from
    the global fallback scores its share of all affinity, which is at most 1.
    """
    purchases = materialize(
        payments.filter(is_purchase() & has_time()).select(
            "customer_id", "merchant_id", "customer_city", "transaction_date"
        )
    )
    age = datediff(holdout_start_date(purchases, holdout_days), "transaction_date")
    affinities = materialize(
        _compute_affinities(purchases.withColumn("age", age).filter(col("age") > 0))
    )
    customers = materialize(
        affinities.groupBy("customer_id", "customer_city").agg(count("*").alias("paid"))
    )
    popularity = col("votes").cast("double")
    city_recs = materialize(
        _top_unseen_merchants(
            customers, affinities, ["customer_city"], 1 + popularity, top_k
        )
    )
    filled = city_recs.groupBy("customer_id").count().filter(col("count") == top_k)
    underfilled = customers.join(filled, "customer_id", "left_anti")
    global_recs = _top_unseen_merchants(
        underfilled, affinities, [], popularity / col("total_votes"), top_k
    )

    rank_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), "merchant_id"
    )
    return (
        city_recs.unionByName(
            global_recs.join(city_recs, ["customer_id", "merchant_id"], "left_anti")
        )
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_k)
        .select("customer_id", "position", "merchant_id", "score")
    )


def _compute_affinities(purchases: DataFrame) -> DataFrame:
    """Return time-decayed customer-merchant affinities, with each customer's most frequent city."""
    city_counts = purchases.groupBy("customer_id", "customer_city").count()
    home_cities = first_per_key(
        city_counts, ["customer_id"], [desc("count"), asc("customer_city")]
    )
    # Decimal sums are order-independent, which keeps rankings deterministic across runs.
    affinity = greatest(F.pow(0.5, F.min("age") / _HALF_LIFE_DAYS), lit(1e-6)).cast(
        "decimal(9,6)"
    )
    affinities = purchases.groupBy("customer_id", "merchant_id").agg(
        affinity.alias("vote")
    )
    return lookup_join(
        affinities,
        materialize(home_cities.drop("count")),
        ["customer_id"],
        "merchant_id",
    )


def _top_unseen_merchants(
    customers: DataFrame,
    affinities: DataFrame,
    group_keys: list[str],
    score: Column,
    top_k: int,
) -> DataFrame:
    """Return each customer's ``top_k`` unseen merchants by total affinity within ``group_keys``.

    A customer has seen ``paid`` merchants, so the first ``paid + top_k`` ranks always suffice.
    """
    totals = affinities.groupBy(*group_keys, "merchant_id").agg(
        F.sum("vote").alias("votes"), lit(1).alias("rank")
    )
    order_by = [desc("votes"), "merchant_id"]
    ranking = with_running_totals(
        totals, group_keys, order_by, ["rank", "votes"]
    ).select(
        *group_keys,
        col("running_rank").alias("rank"),
        "merchant_id",
        score.alias("score"),
    )
    max_rank = col("paid") + top_k
    start = col("first_rank")
    customer_ranks = (
        customers.withColumn(
            "first_rank", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_TASK)))
        )
        .repartition("customer_id", start)
        .withColumn(
            "rank",
            explode(sequence(start, least(start + _RANKS_PER_TASK - 1, max_rank))),
        )
    )
    candidates = lookup_join(
        customer_ranks, ranking, [*group_keys, "rank"], "customer_id", "inner"
    )
    unseen = candidates.join(affinities, ["customer_id", "merchant_id"], "left_anti")
    top_unseen = first_per_key(unseen, ["customer_id"], [asc("rank")], top_k)
    return top_unseen.select("customer_id", "merchant_id", "score")
