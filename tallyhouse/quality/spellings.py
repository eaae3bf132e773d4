"""Raw-to-cleaned value mappings that show gaps in the rules and how many rows they affect.

Rows are aggregated first, so the rules run only once per distinct raw value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from tallyhouse.functions import text, times
from tallyhouse.rules import DEFAULT_RULES, UNKNOWN_CITY, UNKNOWN_STATUS, CleansingRules


def _build_value_mapping(
    bronze: DataFrame, column: str, **column_exprs: Column
) -> DataFrame:
    counts = bronze.groupBy(col(column).alias("raw_value")).agg(
        count("*").alias("row_count")
    )
    return counts.withColumns(column_exprs).select(
        "raw_value", *column_exprs, "row_count"
    )


def currencies(bronze: DataFrame, rules: CleansingRules = DEFAULT_RULES) -> DataFrame:
    """Map each raw currency to its standard code and flag whether it is recognized."""
    code = text.normalize_currency("raw_value", rules)
    is_known = code.isin(*rules.currencies).eqNullSafe(True)
    return _build_value_mapping(
        bronze, "currency", transaction_currency=code, is_known=is_known
    )


def payment_methods(
    bronze: DataFrame, rules: CleansingRules = DEFAULT_RULES
) -> DataFrame:
    """Map each raw payment method to its standard name."""
    method = text.normalize_method("raw_value", rules)
    return _build_value_mapping(bronze, "payment_method", payment_method=method)


def devices(bronze: DataFrame, rules: CleansingRules = DEFAULT_RULES) -> DataFrame:
    """Map each raw device type to its standard name."""
    return _build_value_mapping(
        bronze, "device_type", device_type=text.normalize_device("raw_value", rules)
    )


def build_status_mapping(bronze: DataFrame) -> DataFrame:
    """Map each raw status to its cleaned value. GMV excludes misspelled success statuses."""
    status = coalesce(text.title_case("raw_value"), lit(UNKNOWN_STATUS))
    return _build_value_mapping(bronze, "transaction_status", transaction_status=status)


def build_city_mapping(bronze: DataFrame) -> DataFrame:
    """Map each raw customer city to its cleaned value."""
    city = coalesce(text.title_case("raw_value"), lit(UNKNOWN_CITY))
    return _build_value_mapping(bronze, "city", customer_city=city)


def build_timestamp_mapping(
    bronze: DataFrame, rules: CleansingRules = DEFAULT_RULES
) -> DataFrame:
    """Map each raw payment timestamp to its matching format (or ``unparsed``) and parsed value."""
    raw = col("raw_value")
    return _build_value_mapping(
        bronze,
        "transaction_timestamp",
        time_format=coalesce(
            times.time_format_name(raw, rules.time_formats), lit("unparsed")
        ),
        transaction_timestamp=times.parse_time(raw, rules.time_formats),
    )
