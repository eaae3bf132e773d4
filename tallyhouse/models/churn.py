"""Customer churn prediction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    date_sub,
    datediff,
    log,
    log1p,
    when,
)

from tallyhouse.functions.predicates import has_customer, has_time
from tallyhouse.models.learning import holdout_start_date, with_predicted_probability
from tallyhouse.sources.scratch import materialize

_RECENT_DAYS = (30, 90, 180)
# Smoothing term added to a customer's active span, so one visit does not imply a daily frequency.
_PRIOR_DAYS = 60


def churn_probabilities(payments: DataFrame, test_days: int = 90) -> DataFrame:
    """Return the churn probability and actual label for each customer seen before the test period.

    Churn means no payment in the last ``test_days``. The model is trained with a cutoff one period
    earlier, so the test period leaks into neither its features nor its labels.
    """
    activity = materialize(
        payments.filter(has_time() & has_customer()).select(
            "customer_id", "transaction_date"
        )
    )
    cutoff = holdout_start_date(activity, test_days)
    test_df = _build_churn_features(activity, cutoff, test_days)
    train_df = _build_churn_features(activity, date_sub(cutoff, test_days), test_days)
    passthrough_columns = ["customer_id", "prior_payments", "churned"]
    features = test_df.drop(*passthrough_columns).columns
    scored = with_predicted_probability(
        test_df, train_df, features, "churned", "churn_probability"
    )
    return scored.select(*passthrough_columns, "churn_probability")


def _build_churn_features(
    activity: DataFrame, cutoff: Column, horizon_days: int
) -> DataFrame:
    """Build each customer's features from before ``cutoff`` and churn label from the horizon."""
    age = col("age")
    visits = (
        activity.groupBy(
            "customer_id", datediff(cutoff, "transaction_date").alias("age")
        )
        .count()
        .filter(age > -horizon_days)
    )
    is_before_cutoff = age > 0
    visit_days = count_if(is_before_cutoff)
    recency = F.min(when(is_before_cutoff, age))
    tenure = F.max(age)
    frequency = visit_days / (tenure - recency + _PRIOR_DAYS)
    features = visits.groupBy("customer_id").agg(
        F.sum(when(is_before_cutoff, col("count"))).alias("prior_payments"),
        bool_and(is_before_cutoff).alias("churned"),
        log(visit_days).alias("log_visits"),
        log(recency).alias("log_idle"),
        log(tenure).alias("log_tenure"),
        log(frequency).alias("log_pace"),
        log1p(recency * frequency).alias("log_missed_visits"),
        *(
            log1p(count_if(age.between(1, lookback))).alias(f"log_visits_{lookback}d")
            for lookback in _RECENT_DAYS
        ),
    )
    return features.dropna(subset="prior_payments")
