"""Entry points that train and apply each model on the landing directory ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.adjusted_risk import adjusted_failure_risk
from tallyhouse.models.anomalies import anomaly_scores
from tallyhouse.models.categories import predict_categories
from tallyhouse.models.churn import churn_probabilities
from tallyhouse.models.failures import failure_probabilities
from tallyhouse.models.forecast import forecast_volumes
from tallyhouse.models.personas import assign_personas
from tallyhouse.models.recommendations import recommend
from tallyhouse.plans.inputs import (
    load_enriched_payments,
    load_gold,
    load_merchants,
    load_payments,
)


def merchant_adjusted_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merchant's failures with those expected for its method, device and time mix."""
    return adjusted_failure_risk(load_payments(spark, data_dir, through="device_type"))


def payment_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict failure probabilities for payments in the last 90 days, training on earlier ones."""
    return failure_probabilities(
        load_enriched_payments(spark, data_dir, through="device_type")
    )


def customer_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four personas by payment amount, frequency and timing."""
    return assign_personas(load_payments(spark, data_dir, through="customer_id"))


def customer_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn probability and actual outcome for the last 90 days."""
    return churn_probabilities(load_payments(spark, data_dir, through="customer_id"))


def merchant_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new merchants per customer, holding out the last 90 days."""
    return recommend(load_payments(spark, data_dir, through="customer_city"))


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily volume per payment method for the last four weeks."""
    return forecast_volumes(load_payments(spark, data_dir, through="payment_method"))


def merchant_category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each merchant's category, training on the other merchants' names and payments."""
    return predict_categories(
        load_merchants(spark, data_dir), load_payments(spark, data_dir)
    )


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each payment for anomalies in amount, time, device, city and velocity."""
    return anomaly_scores(load_gold(spark, data_dir))
