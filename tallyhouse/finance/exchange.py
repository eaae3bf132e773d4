"""GMV and refunds in rupees, at each day's exchange rate."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, last, max_by, struct, when

from tallyhouse.functions.measures import gmv, status_amount
from tallyhouse.functions.text import normalize_currency
from tallyhouse.rules import DEFAULT_RULES, REFUNDED, CleansingRules

HOME_CURRENCY = "INR"

_DAY_AND_CURRENCY = ["transaction_date", "transaction_currency"]


def compute_daily_gmv_in_rupees(
    payments: DataFrame, rates: DataFrame, rules: CleansingRules = DEFAULT_RULES
) -> DataFrame:
    """Each day's GMV and refunds per currency, with the rate used and the amounts in rupees.

    A day takes the last rate quoted on or before it, however old. The rupee figures are null for
    foreign payments without a time or without such a quote. Payments are added up first, so rates
    are matched to daily totals and never to single payments.
    """
    totals = payments.groupBy(_DAY_AND_CURRENCY).agg(
        count("*").alias("payments"),
        gmv().alias("gmv"),
        status_amount(REFUNDED).alias("refunded_amount"),
    )
    up_to_the_day = Window.partitionBy("transaction_currency").orderBy(
        "transaction_date"
    )
    is_foreign = ~col("transaction_currency").eqNullSafe(HOME_CURRENCY)
    rate = when(is_foreign, col("quote.inr_per_unit")).otherwise(1.0)
    return (
        totals.unionByName(
            _get_latest_daily_quotes(rates, rules), allowMissingColumns=True
        )
        .withColumn("quote", last("quote", ignorenulls=True).over(up_to_the_day))
        .dropna(subset="payments")
        .select(
            *totals.columns,
            when(is_foreign, col("quote.rate_date")).alias("rate_date"),
            rate.alias("inr_per_unit"),
            (col("gmv") * rate).alias("gmv_inr"),
            (col("refunded_amount") * rate).alias("refunded_inr"),
        )
    )


def _get_latest_daily_quotes(rates: DataFrame, rules: CleansingRules) -> DataFrame:
    """The newest usable ``quote`` of each currency and date. NaN counts as above infinity."""
    rate = col("inr_per_unit")
    currency = normalize_currency("currency", rules)
    newest = max_by(rate, "rate_id").alias("inr_per_unit")
    return (
        rates.filter((rate > 0) & (rate < math.inf) & (currency != ""))
        .dropna(subset="rate_date")
        .groupBy("rate_date", currency)
        .agg(struct("rate_date", newest))
        .toDF(*_DAY_AND_CURRENCY, "quote")
    )
