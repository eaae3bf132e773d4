"""The five data marts, each aggregated from the gold table.

Transaction counts, and therefore rate denominators, include only rows with a transaction ID.
All other measures cover every row. Amounts are summed without currency conversion.

Each payment method has its own conditional count. The methods come from the ``rules`` used to
clean the data or, if none are given, are first collected from the gold table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    isnull,
    lit,
    month,
    struct,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from tallyhouse import schemas
from tallyhouse.functions.measures import (
    gmv,
    mean_amount,
    most_frequent,
    percent,
    status_amount,
    status_count,
    status_units,
    total_units,
    value_with_top_count,
)
from tallyhouse.functions.money import from_units
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.skew import split_hot_keys
from tallyhouse.plans.gold import enrich_merchant_totals
from tallyhouse.rules import (
    FAILED,
    HIGH_VALUE_BUCKET,
    OTHER_METHOD,
    REFUNDED,
    SUCCESS,
    TIME_SEGMENTS,
    CleansingRules,
)

_HOURS = range(24)
_METHOD_AND_SEGMENT = ["payment_method", "time_segment"]


def _transaction_count() -> Column:
    return count("transaction_id")


def _status_rate(status: str) -> Column:
    return percent(status_count(status), _transaction_count())


def _subtotals() -> list[Column]:
    """Return additive measures that a second aggregation can roll up."""
    return [
        count("*").alias("rows"),
        _transaction_count().alias("transactions"),
        status_units(SUCCESS).alias("success_units"),
        total_units().alias("units"),
    ]


def _methods(gold: DataFrame, rules: CleansingRules | None) -> Sequence[str]:
    if rules:
        return rules.method_names
    # Safe to collect: cleansing normalizes payment methods to a small set of values.
    method_rows = gold.select("payment_method").dropna().distinct().collect()
    return [method for (method,) in method_rows] or [OTHER_METHOD]


def _merchant_measures(payments: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Compute the distinct count separately, or every other aggregate would be buffered and shuffled
    # once per customer. For the same reason, group by a hash of the merchant's string attributes.
    attributes = [col(key) for key in keys if key != "merchant_id"]
    attr_hash = xxhash64(lit(0), *attributes, *map(isnull, attributes)).alias("variant")
    customer_counts = payments.groupBy("merchant_id", attr_hash).agg(
        F.count_distinct("customer_id").alias("unique_customers")
    )
    totals = payments.groupBy(*keys).agg(
        _transaction_count().alias("total_transactions"),
        status_count(SUCCESS).alias("successful_transactions"),
        status_count(FAILED).alias("failed_transactions"),
        status_count(REFUNDED).alias("refunded_transactions"),
        _status_rate(SUCCESS).alias("transaction_success_rate"),
        gmv().alias("total_gross_merchandise_value"),
        status_amount(REFUNDED).alias("total_refunded_amount"),
        mean_amount().alias("avg_transaction_value"),
        most_frequent("transaction_hour", _HOURS).alias("peak_transaction_hour"),
    )
    measures = null_safe_join(
        totals.select("*", attr_hash),
        customer_counts.hint("merge"),
        ["merchant_id", "variant"],
    )
    return measures.select(
        *totals.columns[:-1], "unique_customers", "peak_transaction_hour"
    )


def merchant_performance(gold: DataFrame) -> DataFrame:
    """Compute volume, success rate, GMV, refunds, unique customers and peak hour per merchant.

    Only merchants with at least one payment are included.
    """
    return _merchant_measures(gold, schemas.MERCHANT.names).orderBy("merchant_id")


def merchant_performance_from_payments(
    payments: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Compute :func:`merchant_performance` without gold, joining attributes after aggregation."""
    totals = _merchant_measures(payments, ["merchant_id"])
    mart = enrich_merchant_totals(totals, merchants)
    return mart.select(schemas.MARTS["merchants_mart"].names).orderBy("merchant_id")


def customer_behavior(
    gold: DataFrame, rules: CleansingRules | None = None
) -> DataFrame:
    """Compute spend, preferences, weekend ratio and high-value payment count per customer."""
    return _customer_measures(gold, _methods(gold, rules)).orderBy("customer_id")


def _stored_customer_measures(gold: DataFrame, methods: Sequence[str]) -> DataFrame:
    """Compute customer measures, using map-side partial aggregation only for hot keys.

    Other customers have too few payments per task to benefit from it.
    """
    regular_df, hot_df = split_hot_keys(gold, ["customer_id"])
    measures = _customer_measures(regular_df, methods, in_parts=False)
    return (
        measures
        if hot_df is None
        else measures.unionByName(_customer_measures(hot_df, methods))
    )


def _customer_measures(
    gold: DataFrame, methods: Sequence[str], in_parts: bool = True
) -> DataFrame:
    domains = {"payment_method": methods, "time_segment": TIME_SEGMENTS}

    def get_mode(column: str) -> Column:
        counts = {
            value: F.sum(f"{column}_{i}") for i, value in enumerate(domains[column])
        }
        return value_with_top_count(column, counts, total=F.sum("rows"))

    payments = gold.withColumns(
        {
            # IDs are only counted, so a non-null marker is enough.
            "transaction_id": when(col("transaction_id").isNotNull(), True),
            "is_high_value": col("amount_bucket") == HIGH_VALUE_BUCKET,
        }
    )
    if not in_parts:
        payments = payments.repartition("customer_id")
    # Categories are not known in advance, so group by them instead of using conditional counts.
    by_category = payments.groupBy("customer_id", "merchant_category").agg(
        *_subtotals(),
        count_if("is_weekend").alias("weekend_rows"),
        count_if("is_high_value").alias("high_value_rows"),
        *(
            count_if(col(column) == value).alias(f"{column}_{i}")
            for column, values in domains.items()
            for i, value in enumerate(values)
        ),
    )
    top_category = F.min(struct(-col("rows"), "merchant_category"))["merchant_category"]
    # Aggregating a string requires a sort. Customers have few rows here, so shuffle and sort once.
    by_customer = by_category.repartition("customer_id") if in_parts else by_category
    return by_customer.groupBy("customer_id").agg(
        F.sum("transactions").alias("total_transactions"),
        from_units(F.sum("success_units")).alias("total_spend"),
        (from_units(F.sum("units")) / F.sum("rows")).alias("avg_transaction_value"),
        get_mode("payment_method").alias("favorite_payment_method"),
        get_mode("time_segment").alias("favorite_transaction_time_bucket"),
        percent(F.sum("weekend_rows"), F.sum("transactions")).alias(
            "weekend_transaction_ratio"
        ),
        F.sum("high_value_rows").alias("high_value_transaction_count"),
        top_category.alias("merchant_category_preference"),
    )


def payment_behavior(gold: DataFrame) -> DataFrame:
    """Compute volume, success and failure rates and mean amount by method and time segment."""
    return _behavior_measures(gold).orderBy(_METHOD_AND_SEGMENT)


def _behavior_measures(gold: DataFrame) -> DataFrame:
    return gold.groupBy(_METHOD_AND_SEGMENT).agg(
        _transaction_count().alias("transaction_count"),
        _status_rate(SUCCESS).alias("success_rate"),
        _status_rate(FAILED).alias("failure_rate"),
        mean_amount().alias("avg_transaction_amount"),
    )


def daily_volumes(gold: DataFrame) -> DataFrame:
    """Compute the transaction counts of :func:`daily_trend`, reading only IDs and dates."""
    return gold.groupBy("transaction_date").agg(
        _transaction_count().alias("daily_transactions")
    )


def daily_metrics(gold: DataFrame) -> DataFrame:
    """Compute the rows of :func:`daily_trend` without sorting them."""
    # Each distinct count gets its own scan: two in one aggregation would triple every row, and even
    # one would shuffle the other aggregates once per distinct value.
    by_date = gold.groupBy("transaction_date")
    metrics = by_date.agg(
        month("transaction_date").alias("transaction_month"),
        year("transaction_date").alias("transaction_year"),
        _transaction_count().alias("daily_transactions"),
        gmv().alias("daily_gmv"),
        _status_rate(SUCCESS).alias("daily_success_rate"),
        mean_amount().alias("avg_transaction_value"),
        count_if("is_peak_hour").alias("peak_hour_volume"),
    )
    for entity in ("customer", "merchant"):
        distinct_counts = by_date.agg(
            F.count_distinct(f"{entity}_id").alias(f"unique_{entity}s")
        )
        metrics = null_safe_join(metrics, distinct_counts, ["transaction_date"])
    return metrics.select(schemas.MARTS["transaction_trend_mart"].names)


def daily_trend(gold: DataFrame) -> DataFrame:
    """Compute daily volume, GMV and unique customers and merchants, latest date first.

    Payments without a timestamp are grouped under a null date, which sorts last.
    """
    return daily_metrics(gold).orderBy(desc_nulls_last("transaction_date"))


def executive_kpis(gold: DataFrame, rules: CleansingRules | None = None) -> DataFrame:
    """Compute one row of network-wide KPIs. Empty input gives zero counts and nulls elsewhere."""
    subtotals = gold.groupBy("payment_method", "transaction_hour").agg(
        status_count(SUCCESS).alias("successes"), *_subtotals()
    )

    def count_distinct(column: str) -> Column:
        return gold.select(column).distinct().agg(count(column)).scalar()

    n_rows = col("rows")
    return subtotals.agg(
        zeroifnull(F.sum("transactions")).alias("total_transactions"),
        when(F.sum(n_rows) > 0, from_units(F.sum("success_units"))).alias("total_gmv"),
        percent(F.sum("successes"), F.sum("transactions")).alias(
            "overall_success_rate"
        ),
        (from_units(F.sum("units")) / F.sum(n_rows)).alias("avg_transaction_size"),
        count_distinct("customer_id").alias("active_customers"),
        count_distinct("merchant_id").alias("active_merchants"),
        most_frequent("payment_method", _methods(gold, rules), n_rows).alias(
            "top_payment_method"
        ),
        most_frequent("transaction_hour", _HOURS, n_rows).alias(
            "peak_transaction_hour"
        ),
    )


def all_marts(
    gold: DataFrame, rules: CleansingRules | None = None
) -> dict[str, DataFrame]:
    """Return all marts keyed by table name, unsorted because writes do not preserve row order.

    ``gold`` is scanned several times, so it should be materialized.
    """
    return {
        "merchants_mart": _merchant_measures(gold, schemas.MERCHANT.names),
        "customers_mart": _stored_customer_measures(gold, _methods(gold, rules)),
        "payment_behavior_mart": _behavior_measures(gold),
        "transaction_trend_mart": daily_metrics(gold),
        "executive_kpi_mart": executive_kpis(gold, rules),
    }
