"""Customer analytics: spending tiers, cohort retention and category affinity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    posexplode,
    size,
    sort_array,
)

from tallyhouse.functions.measures import gmv, percent, total_units
from tallyhouse.functions.money import round_for_ranking, from_units
from tallyhouse.functions.predicates import (
    has_category,
    has_customer,
    has_status,
    has_time,
)
from tallyhouse.functions.text import band_label
from tallyhouse.functions.times import months_apart, utc_month
from tallyhouse.operators.calendars import fill_gaps
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import with_running_totals
from tallyhouse.rules import SUCCESS
from tallyhouse.sources.scratch import materialize

# Inclusive upper percentile bound of each spending tier. Anything higher is the top tier.
_SPENDING_TIERS = {"Low": 24, "Medium": 49, "High": 74}


def assign_spending_tiers(payments: DataFrame) -> DataFrame:
    """Assign each customer an exact spending percentile and tier. Ties get the same values."""
    customer_spend = materialize(
        payments.filter(has_customer())
        .groupBy("customer_id")
        .agg(gmv().alias("total_spend"))
    ).withColumn("level", round_for_ranking("total_spend"))
    spend_counts = with_running_totals(
        customer_spend.groupBy("level").count(), [], ["level"], ["count"]
    )
    percentile = expr("100 * (running_count - count) div total_count").cast("int")
    percentiles = materialize(
        spend_counts.select("level", percentile.alias("spend_percentile"))
    )
    tier = band_label(col("spend_percentile"), _SPENDING_TIERS, "Top")
    ranked_customers = lookup_join(
        customer_spend, percentiles, ["level"], "customer_id"
    )
    return ranked_customers.drop("level").withColumn("spending_tier", tier)


def compute_cohort_retention(payments: DataFrame) -> DataFrame:
    """Compute monthly retention and GMV by cohort (month of first successful payment)."""
    active_months = (
        payments.filter(has_status(SUCCESS) & has_time() & has_customer())
        .groupBy("customer_id", utc_month("transaction_timestamp").alias("month"))
        .agg(total_units().alias("units"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    # At most one row per (cohort_month, month) remains, so the windows below stay small.
    cohort_activity = active_months.groupBy("cohort_month", "month").agg(
        count("*").alias("active_customers"), from_units(F.sum("units")).alias("gmv")
    )
    last_month = F.max("month").over(Window.partitionBy())
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return fill_gaps(
        cohort_activity, ["cohort_month"], "month", "month", through=last_month
    ).select(
        "cohort_month",
        months_apart("cohort_month", "month").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        percent("active_customers", cohort_size).alias("retention_pct"),
        "gmv",
    )


def compute_category_affinity(enriched_payments: DataFrame) -> DataFrame:
    """Compute shared customer counts and lift for category pairs with customers in common.

    Each customer is reduced to a basket of categories, bounded in size by the number of categories.
    Identical baskets are aggregated before pairs are generated.
    """
    baskets = materialize(
        enriched_payments.filter(has_status(SUCCESS) & has_customer() & has_category())
        .groupBy("customer_id")
        .agg(sort_array(collect_set("merchant_category")).alias("basket"))
        .groupBy("basket")
        .count()
    )
    basket_items = baskets.select(
        "*", posexplode("basket").alias("place", "category_a")
    )
    category_counts = basket_items.groupBy("category_a").agg(
        F.sum("count").alias("customers_a")
    )
    remaining_items = F.slice("basket", col("place") + 2, size("basket"))
    pairs = (
        basket_items.withColumn("category_b", explode(remaining_items))
        .groupBy("category_a", "category_b")
        .agg(F.sum("count").alias("shared_customers"))
    )
    total_customers = baskets.agg(F.sum("count")).scalar()
    lift = (
        col("shared_customers")
        / col("customers_a")
        * (total_customers / col("customers_b"))
    )
    return (
        pairs.join(category_counts, "category_a")
        .join(category_counts.toDF("category_b", "customers_b"), "category_b")
        .select(
            "category_a", "category_b", "customers_a", "customers_b", "shared_customers"
        )
        .withColumn("lift", lift)
    )
