"""Payment anomaly scoring against customer and merchant baselines, for fraud review.

Each feature is scored as a surprisal in nats: 0 is typical, and each additional 2.3 means the
payment is ten times rarer. The scores are summed, and the largest is reported as the reason.
Baselines are leave-one-out, so an outlier cannot mask itself by shifting its own baseline.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    element_at,
    explode,
    floor,
    greatest,
    lag,
    lit,
    log,
    log1p,
    nullif,
    nullifzero,
    sequence,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from tallyhouse.functions.predicates import has_customer, has_merchant, has_time
from tallyhouse.functions.times import DAY, HOUR
from tallyhouse.operators.group_stats import group_window, with_group_stats
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sizing import bounded_tasks
from tallyhouse.rules import UNKNOWN_CITY, UNKNOWN_DEVICE
from tallyhouse.sources.scratch import materialize

_PAYMENT_COLUMNS = [
    "transaction_id",
    "customer_id",
    "merchant_id",
    "merchant_category",
    "transaction_timestamp",
    "amount",
    "transaction_currency",
]
_BEHAVIOR_FEATURES = ("time", "device", "city")
# Pseudo-count for the unit-variance prior of the Student's t distribution of log amounts.
_PRIOR_PAYMENTS = 4
# Twice the average hourly payment count is treated as 2**3 times rarer.
_VELOCITY_EXPONENT = 3
_HALF_WINDOW_SECONDS = HOUR // 2


def anomaly_scores(gold: DataFrame) -> DataFrame:
    """Return each payment with ten scores, their sum ``anomaly_score`` and the ``main_reason``.

    Amount, time, device, city and velocity are each scored per customer and per merchant.
    A feature scores 0 if its value is unknown or there are no other payments to compare with.
    """
    features = gold.select(
        *_PAYMENT_COLUMNS,
        unix_seconds("transaction_timestamp").alias("second"),
        when(has_time(), col("time_segment")).alias("time"),
        nullif("device_type", lit(UNKNOWN_DEVICE)).alias("device"),
        nullif("customer_city", lit(UNKNOWN_CITY)).alias("city"),
    )
    with bounded_tasks(gold):
        payments = materialize(features)
        scored = _with_customer_scores(_with_merchant_scores(payments), payments)
    score_names = [*_customer_surprisals(), *_merchant_surprisals()]
    scores = [col(f"{name}_score") for name in score_names]
    max_position = array_position(array(*scores), greatest(*scores)).cast("int")
    reason = when(sum(scores) > 0, element_at(lit(list(score_names)), max_position))
    return scored.select(
        *_PAYMENT_COLUMNS,
        *scores,
        sum(scores).alias("anomaly_score"),
        reason.alias("main_reason"),
    )


def _with_merchant_scores(payments: DataFrame) -> DataFrame:
    """Add the five merchant scores using a single shuffle of the materialized ``payments``."""
    with_stats = with_group_stats(
        payments,
        "merchant_id",
        {("transaction_currency",): _moments("merchant")},
        spread_by="transaction_id",
        whole=lambda non_hot: _with_velocity_ratio(
            _with_merchant_rarities(non_hot), "merchant"
        ),
        in_parts=lambda hot: {
            ("merchant_id", "second"): _velocity_ratio(hot, "merchant"),
            **{
                ("merchant_id", name): _merchant_rarity(hot, name)
                for name in _BEHAVIOR_FEATURES
            },
        },
    )
    return with_stats.select(
        *payments.columns, *_score_columns(_merchant_surprisals(), has_merchant())
    )


def _with_customer_scores(payments: DataFrame, source: DataFrame) -> DataFrame:
    """Add the five customer scores to ``payments``, derived from the materialized ``source``."""
    groupings = {
        (): {f"with_{feature}": count(feature) for feature in _BEHAVIOR_FEATURES},
        ("transaction_currency",): _moments("customer"),
        **{
            (feature,): {f"same_{feature}": count(feature)}
            for feature in _BEHAVIOR_FEATURES
        },
    }
    with_stats = with_group_stats(
        payments,
        "customer_id",
        groupings,
        spread_by="transaction_id",
        whole=lambda non_hot: _with_velocity_ratio(non_hot, "customer"),
        in_parts=lambda hot: {
            ("customer_id", "second"): _velocity_ratio(hot, "customer")
        },
        source=source,
    )
    return with_stats.select(
        *payments.columns, *_score_columns(_customer_surprisals(), has_customer())
    )


def _score_columns(surprisals: dict[str, Column], is_known: Column) -> list[Column]:
    return [
        greatest(when(is_known, value), lit(0.0)).alias(f"{name}_score")
        for name, value in surprisals.items()
    ]


def _with_merchant_rarities(payments: DataFrame) -> DataFrame:
    """Add :func:`_merchant_rarity` for each feature, using windows over non-hot merchants."""
    day = col("day")
    payments = payments.withColumn("day", floor(col("second") / DAY))
    for feature in _BEHAVIOR_FEATURES:
        window, name = group_window("merchant_id", feature), f"{feature}_rarity"
        valid_rank = when(col(feature).isNotNull() & day.isNotNull(), col(name))
        ranked = payments.withColumn(
            name, dense_rank().over(window.orderBy(day.asc_nulls_last()))
        )
        payments = ranked.withColumn(name, F.max(valid_rank).over(window))
    names = [f"{feature}_rarity" for feature in _BEHAVIOR_FEATURES]
    rarities = {
        name: F.max(name).over(group_window("merchant_id")) / col(name)
        for name in names
    }
    return payments.withColumns(rarities).drop("day")


def _with_velocity_ratio(payments: DataFrame, entity: str) -> DataFrame:
    """Add :func:`_velocity_ratio`, using windows over non-hot customers or merchants."""
    second = col("second")
    window = group_window(f"{entity}_id")
    time_window = window.orderBy(second)
    windowed = payments.withColumns(
        {
            "nearby": _centered_window_sum(count(second), time_window),
            "before": lag(second).over(time_window),
        }
    )
    is_new_hour = ~floor(second / HOUR).eqNullSafe(floor(col("before") / HOUR))
    hourly_mean = try_divide(
        count(second).over(window), count_if(is_new_hour).over(window)
    )
    ratio = when(col("nearby") > 1, col("nearby") / hourly_mean)
    return windowed.withColumn(f"{entity}_rush", ratio).drop("nearby", "before")


def _centered_window_sum(aggregate: Column, time_window: WindowSpec) -> Column:
    """Sum over a centered one-hour window. Subtracting two running totals stays fast on bursts."""
    start_total, end_total = (
        aggregate.over(time_window.rangeBetween(Window.unboundedPreceding, offset))
        for offset in (-_HALF_WINDOW_SECONDS, _HALF_WINDOW_SECONDS)
    )
    return end_total - zeroifnull(start_total)


def _merchant_rarity(payments: DataFrame, feature: str) -> DataFrame:
    """Compute how many times rarer each ``feature`` value is than the merchant's most common one.

    Frequency is measured in distinct days, not payments, so a burst cannot inflate its baseline.
    """
    day_counts = (
        payments.dropna(subset=[feature, "second"])
        .groupBy("merchant_id", feature)
        .agg(count_distinct(floor(col("second") / DAY)).alias("days"))
    )
    rarity = F.max("days").over(Window.partitionBy("merchant_id")) / col("days")
    name = f"{feature}_rarity"
    return day_counts.select("merchant_id", feature, rarity.alias(name)).filter(
        col(name) > 1
    )


def _velocity_ratio(payments: DataFrame, entity: str) -> DataFrame:
    """Divide the entity's payment count in a centered one-hour window by its mean per active hour.

    A sliding window avoids splitting bursts. Per-second counts are partitioned by day, with
    boundary rows replicated to adjacent days, which caps a partition at about one row per second.
    """
    key, second = f"{entity}_id", col("second")
    per_second = materialize(
        payments.dropna(subset="second").groupBy(key, second).count()
    )
    hourly_means = per_second.groupBy(key).agg(
        (F.sum("count") / count_distinct(floor(second / HOUR))).alias("usual")
    )
    window_days = sequence(
        floor((second - _HALF_WINDOW_SECONDS) / DAY),
        floor((second + _HALF_WINDOW_SECONDS) / DAY),
    )
    time_window = Window.partitionBy(key, "day").orderBy(second)
    window_counts = (
        per_second.withColumn("day", explode(window_days))
        .withColumn("nearby", _centered_window_sum(F.sum("count"), time_window))
        .filter((col("day") == floor(second / DAY)) & (col("nearby") > 1))
    )
    ratio = (col("nearby") / col("usual")).alias(f"{entity}_rush")
    return lookup_join(window_counts, hourly_means, [key], "second").select(
        key, second, ratio
    )


def _customer_surprisals() -> dict[str, Column]:
    return {
        "customer_amount": _amount_surprisal("customer"),
        **{
            name: log(try_divide(f"with_{name}", f"same_{name}"))
            for name in _BEHAVIOR_FEATURES
        },
        "pace": _VELOCITY_EXPONENT * log("customer_rush"),
    }


def _merchant_surprisals() -> dict[str, Column]:
    return {
        "merchant_amount": _amount_surprisal("merchant"),
        **{f"merchant_{name}": log(f"{name}_rarity") for name in _BEHAVIOR_FEATURES},
        "merchant_pace": _VELOCITY_EXPONENT * log("merchant_rush"),
    }


def _moments(entity: str) -> dict[str, Column]:
    log_amount = log("amount")
    return {
        f"{entity}_rows": count(log_amount),
        f"{entity}_sum": F.sum(log_amount),
        f"{entity}_squares": F.sum(log_amount * log_amount),
    }


def _amount_surprisal(entity: str) -> Column:
    """Return the surprisal of the log amount relative to the entity's leave-one-out mean."""
    log_amount = log("amount")
    n = nullifzero(col(f"{entity}_rows") - 1)
    mean = (col(f"{entity}_sum") - log_amount) / n
    sum_sq_dev = col(f"{entity}_squares") - log_amount * log_amount - n * mean * mean
    variance = (sum_sq_dev + _PRIOR_PAYMENTS) / (n - 1 + _PRIOR_PAYMENTS) * (1 + 1 / n)
    return (
        (_PRIOR_PAYMENTS + 1)
        / 2
        * log1p((log_amount - mean) ** 2 / variance / _PRIOR_PAYMENTS)
    )
