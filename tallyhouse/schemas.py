"""Schemas for the landing tables and every warehouse layer."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT, _FLAG = StringType(), BooleanType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE, _TIME = DateType(), TimestampType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _concat_schemas(*schemas: StructType) -> StructType:
    return StructType([field for schema in schemas for field in schema])


TRANSACTION_FEED = _build_schema(
    transaction_id=_TEXT,
    customer_id=_TEXT,
    merchant_id=_TEXT,
    amount=_DOUBLE,
    currency=_TEXT,
    transaction_timestamp=_TEXT,
    payment_method=_TEXT,
    transaction_status=_TEXT,
    city=_TEXT,
    device_type=_TEXT,
)
MERCHANT_FEED = _build_schema(
    merchant_id=_TEXT,
    merchant_name=_TEXT,
    merchant_category=_TEXT,
    city=_TEXT,
    merchant_tier=_TEXT,
)
FEEDS = {"transactions": TRANSACTION_FEED, "merchants": MERCHANT_FEED}
FEED_LINES = _build_schema(line_id=_LONG, file_name=_TEXT, line_text=_TEXT)

BRONZE_LINEAGE = _build_schema(data_source=_TEXT, layer=_TEXT, ingested_at=_TIME)
SILVER_LINEAGE = _concat_schemas(BRONZE_LINEAGE, _build_schema(transformed_at=_TIME))
GOLD_LINEAGE = _concat_schemas(SILVER_LINEAGE, _build_schema(enriched_at=_TIME))

BRONZE_TRANSACTIONS = _concat_schemas(TRANSACTION_FEED, BRONZE_LINEAGE)
BRONZE_MERCHANTS = _concat_schemas(MERCHANT_FEED, BRONZE_LINEAGE)
STREAMED_BRONZE = _concat_schemas(
    _build_schema(line_id=_LONG, file_name=_TEXT), BRONZE_TRANSACTIONS
)
TRANSACTION_UPDATES = _concat_schemas(
    _build_schema(update_id=_LONG), BRONZE_TRANSACTIONS
)
MERCHANT_UPDATES = _concat_schemas(
    _build_schema(update_id=_LONG),
    MERCHANT_FEED,
    _build_schema(is_deleted=_FLAG, changed_at=_TIME),
)
EXCHANGE_RATES = _build_schema(
    rate_id=_LONG, rate_date=_DATE, currency=_TEXT, inr_per_unit=_DOUBLE
)
PAYMENT_DISPUTES = _build_schema(
    dispute_id=_LONG,
    transaction_id=_TEXT,
    reason=_TEXT,
    opened_at=_TIME,
    is_upheld=_FLAG,
    decided_at=_TIME,
)

LANDED_TABLES = {
    "raw_transactions": BRONZE_TRANSACTIONS,
    "raw_merchants": BRONZE_MERCHANTS,
    "transaction_updates": TRANSACTION_UPDATES,
    "merchant_updates": MERCHANT_UPDATES,
    "transaction_feed_lines": FEED_LINES,
    "merchant_feed_lines": FEED_LINES,
    "exchange_rates": EXCHANGE_RATES,
    "payment_disputes": PAYMENT_DISPUTES,
}

PAYMENT = _build_schema(
    transaction_id=_TEXT,
    customer_id=_TEXT,
    merchant_id=_TEXT,
    amount=_DOUBLE,
    transaction_currency=_TEXT,
    transaction_timestamp=_TIME,
    payment_method=_TEXT,
    transaction_status=_TEXT,
    customer_city=_TEXT,
    device_type=_TEXT,
)
MERCHANT = _build_schema(
    merchant_id=_TEXT,
    merchant_name=_TEXT,
    merchant_category=_TEXT,
    merchant_city=_TEXT,
    merchant_tier=_TEXT,
)
MERCHANT_ATTRIBUTES = tuple(MERCHANT.names[1:])

SILVER_TRANSACTIONS = _concat_schemas(PAYMENT, SILVER_LINEAGE)
SILVER_MERCHANTS = _concat_schemas(MERCHANT, SILVER_LINEAGE)

ENRICHED_PAYMENT = _build_schema(
    transaction_id=_TEXT,
    customer_id=_TEXT,
    merchant_id=_TEXT,
    merchant_name=_TEXT,
    amount=_DOUBLE,
    transaction_currency=_TEXT,
    transaction_timestamp=_TIME,
    payment_method=_TEXT,
    transaction_status=_TEXT,
    customer_city=_TEXT,
    device_type=_TEXT,
    merchant_category=_TEXT,
    merchant_city=_TEXT,
    merchant_tier=_TEXT,
    transaction_date=_DATE,
    transaction_hour=_INT,
    transaction_day_name=_TEXT,
    transaction_month=_INT,
    transaction_quarter=_INT,
    transaction_year=_INT,
    transaction_week_of_year=_INT,
    is_weekend=_FLAG,
    time_segment=_TEXT,
    is_peak_hour=_FLAG,
    amount_bucket=_TEXT,
)
GOLD_TRANSACTIONS = _concat_schemas(ENRICHED_PAYMENT, GOLD_LINEAGE)

MARTS = {
    "merchants_mart": _concat_schemas(
        MERCHANT,
        _build_schema(
            total_transactions=_LONG,
            successful_transactions=_LONG,
            failed_transactions=_LONG,
            refunded_transactions=_LONG,
            transaction_success_rate=_DOUBLE,
            total_gross_merchandise_value=_DOUBLE,
            total_refunded_amount=_DOUBLE,
            avg_transaction_value=_DOUBLE,
            unique_customers=_LONG,
            peak_transaction_hour=_INT,
        ),
    ),
    "customers_mart": _build_schema(
        customer_id=_TEXT,
        total_transactions=_LONG,
        total_spend=_DOUBLE,
        avg_transaction_value=_DOUBLE,
        favorite_payment_method=_TEXT,
        favorite_transaction_time_bucket=_TEXT,
        weekend_transaction_ratio=_DOUBLE,
        high_value_transaction_count=_LONG,
        merchant_category_preference=_TEXT,
    ),
    "payment_behavior_mart": _build_schema(
        payment_method=_TEXT,
        time_segment=_TEXT,
        transaction_count=_LONG,
        success_rate=_DOUBLE,
        failure_rate=_DOUBLE,
        avg_transaction_amount=_DOUBLE,
    ),
    "transaction_trend_mart": _build_schema(
        transaction_date=_DATE,
        transaction_month=_INT,
        transaction_year=_INT,
        daily_transactions=_LONG,
        daily_gmv=_DOUBLE,
        daily_success_rate=_DOUBLE,
        avg_transaction_value=_DOUBLE,
        unique_customers=_LONG,
        unique_merchants=_LONG,
        peak_hour_volume=_LONG,
    ),
    "executive_kpi_mart": _build_schema(
        total_transactions=_LONG,
        total_gmv=_DOUBLE,
        overall_success_rate=_DOUBLE,
        avg_transaction_size=_DOUBLE,
        active_customers=_LONG,
        active_merchants=_LONG,
        top_payment_method=_TEXT,
        peak_transaction_hour=_INT,
    ),
}
