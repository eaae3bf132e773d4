"""Finance jobs that read the landing directory ``data_dir`` and write to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.finance.closing import compute_monthly_closes
from tallyhouse.finance.disputes import compute_chargeback_rates, compute_review_yield
from tallyhouse.finance.exchange import compute_daily_gmv_in_rupees
from tallyhouse.finance.payouts import compute_weekly_payouts
from tallyhouse.models.queries import payment_anomaly_scores
from tallyhouse.plans.inputs import load_payments
from tallyhouse.sources.landing import read_landed
from tallyhouse.sources.warehouse import Warehouse

_PAYMENT_TABLES = ("raw_transactions", "transaction_updates")


def month_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return month-end closes, with late-arriving payments booked as adjustments."""
    closes = compute_monthly_closes(
        *(read_landed(spark, data_dir, table) for table in _PAYMENT_TABLES)
    )
    return Warehouse.in_scratch(spark).replace("finance", "closes", closes)


def merchant_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return weekly payouts net of refunds and chargebacks, carrying debt forward."""
    tables = (
        read_landed(spark, data_dir, table)
        for table in (*_PAYMENT_TABLES, "payment_disputes")
    )
    return Warehouse.in_scratch(spark).replace(
        "finance", "payouts", compute_weekly_payouts(*tables)
    )


def gmv_in_rupees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily GMV and refunds per currency, converted to INR at the daily rate."""
    rates = read_landed(spark, data_dir, "exchange_rates")
    return compute_daily_gmv_in_rupees(load_payments(spark, data_dir), rates)


def merchant_chargeback_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dispute, chargeback and confirmed-fraud metrics per merchant and payment month."""
    disputes = read_landed(spark, data_dir, "payment_disputes")
    return compute_chargeback_rates(load_payments(spark, data_dir), disputes)


def fraud_review_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review volume and confirmed fraud detected at each anomaly score threshold."""
    disputes = read_landed(spark, data_dir, "payment_disputes")
    return compute_review_yield(payment_anomaly_scores(spark, data_dir), disputes)
