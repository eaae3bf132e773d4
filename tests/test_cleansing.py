"""Tests for the silver-layer cleansing rules."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tallyhouse import rules, schemas
from tallyhouse.plans import silver
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.rows import START_TIME, at, make_landing_df, make_merchant, payment


def cleanse_values(
    spark,
    input_column: str,
    values,
    output_column: str,
    cleansing_rules=rules.DEFAULT_RULES,
) -> list:
    rows = [
        payment(f"t{n:03}", **{input_column: value}) for n, value in enumerate(values)
    ]
    standardized_df = silver.standardize_transactions(
        make_landing_df(spark, "raw_transactions", rows), cleansing_rules
    )
    return [
        value
        for _, value in to_sorted_tuples(
            standardized_df.select("transaction_id", output_column)
        )
    ]


@pytest.mark.parametrize(
    ("field", "column", "aliases"),
    [
        ("currency", "transaction_currency", rules.CURRENCIES),
        ("device_type", "device_type", rules.DEVICES),
        ("payment_method", "payment_method", rules.PAYMENT_METHODS),
    ],
)
def test_alias_matching_ignores_case_and_padding(spark, field, column, aliases):
    cases = {
        variant: canonical_value
        for canonical_value, spellings in aliases.items()
        for alias in spellings
        for variant in (alias.lower(), f"  {alias.upper()} ")
    }
    assert cleanse_values(spark, field, cases, column) == list(cases.values())


@pytest.mark.parametrize(
    ("field", "column", "cases"),
    [
        (
            "currency",
            "transaction_currency",
            {" chf": "CHF", "inr₹": "INR₹", " ": "", None: None},
        ),
        (
            "payment_method",
            "payment_method",
            {"_net-banking_": "Net Banking"}
            | dict.fromkeys(
                ["net__banking", "upi\t", "Online Wallet", "", None], "Other Method"
            ),
        ),
        (
            "device_type",
            "device_type",
            dict.fromkeys(["ios_app", "", None], "Unknown Device"),
        ),
        (
            "city",
            "customer_city",
            {" NEW navi-ORSEL": "New Navi-orsel", "éLAN": "Élan"},
        ),
        ("city", "customer_city", {" ": "", None: "Unknown City"}),
        (
            "status",
            "transaction_status",
            {"success\t": "Success\t", None: "Unknown Status"},
        ),
        (
            "merchant_id",
            "merchant_id",
            {" m1": " m1", "": "", None: "Unknown Merchant"},
        ),
    ],
)
def test_standardizes_unmapped_values(spark, field, column, cases):
    assert cleanse_values(spark, field, cases, column) == list(cases.values())


def test_rules_can_be_extended(spark):
    extended_rules = replace(
        rules.DEFAULT_RULES,
        payment_methods=rules.PAYMENT_METHODS | {"E-Wallet": ("online wallet",)},
        time_formats={"iso_t": "yyyy-MM-dd'T'HH:mm:ss"},
    )
    method_column = "payment_method"
    time_column = "transaction_timestamp"
    assert cleanse_values(
        spark, method_column, ["Online Wallet"], method_column, extended_rules
    ) == ["E-Wallet"]
    assert cleanse_values(
        spark, time_column, [START_TIME.isoformat()], time_column, extended_rules
    ) == [START_TIME]


def test_parses_only_valid_timestamps_in_supported_formats(spark):
    cases = {
        "2024-03-10 02:30:59": datetime(2024, 3, 10, 2, 30, 59),
        "01-02-2025 23:59:59": datetime(2025, 2, 1, 23, 59, 59),
        "29-02-2024 00:00": datetime(2024, 2, 29),
    } | dict.fromkeys(
        [
            "2024-05-01",
            "2024-05-01 10:00",
            "2024-05-01T10:00:00",
            "2024-05-01 10:00:00.123",
            "2024-05-01 10:00:00 ",
            "2024-05-01 10:00:00\n",
            "2024-05-01 1:00:00",
            "2024-05-01 24:00:00",
            "2024-05-01 23:59:60",
            "2024-02-30 10:00:00",
            "0000-00-00 00:00:00",
            "0000-01-01 00:00:00",
            "२०२४-05-01 10:00:00",
            "",
            None,
        ]
    )
    time_column = "transaction_timestamp"
    assert cleanse_values(spark, time_column, cases, time_column) == list(
        cases.values()
    )


def test_amounts_are_cast_and_validated(spark):
    amounts = [
        " 12.5 ",
        "100000",
        "0.01",
        "0",
        "-1",
        "100000.01",
        "NaN",
        "abc",
        "1,200",
    ]
    raw_df = make_landing_df(spark, "raw_transactions", map(payment, amounts))
    cleaned_df = silver.clean_transactions(
        raw_df.withColumn("amount", col("transaction_id"))
    )
    assert to_sorted_tuples(cleaned_df.select("amount")) == [
        (0.01,),
        (12.5,),
        (100_000.0,),
    ]


def test_deduplication_keeps_first_valid_row_in_sort_order_and_groups_null_ids(spark):
    rows = [
        payment("t1", at(hours=-1), amount=-5.0),
        payment("t1", None, amount=1.0),
        payment("t1", at(hours=1), amount=2.0),
        payment("t1", amount=4.0),
        payment("t1", amount=3.0),
        payment(None, amount=6.0),
        payment(None, amount=5.0),
    ]
    cleaned_df = silver.clean_transactions(
        make_landing_df(spark, "raw_transactions", rows), run_time=at(days=9)
    )

    assert (
        cleaned_df.schema.simpleString() == schemas.SILVER_TRANSACTIONS.simpleString()
    )
    assert to_sorted_tuples(
        cleaned_df.select("transaction_id", "amount", "layer", "transformed_at")
    ) == [
        ("t1", 3.0, "silver", at(days=9)),
        (None, 5.0, "silver", at(days=9)),
    ]


def test_cleansing_is_invariant_to_duplicates_and_row_order(spark, awkward_dir):
    raw_df = spark.read.parquet(f"{awkward_dir}/raw_transactions.parquet")
    assert_same_rows(
        silver.clean_transactions(raw_df.union(raw_df).repartition(7), START_TIME),
        silver.clean_transactions(raw_df, START_TIME),
    )


def test_merchants_are_deduplicated_on_raw_values_before_cleansing(spark):
    rows = [
        make_merchant("m1", "Alpha"),
        make_merchant("m1", " zeta mart ", city=" NEW delhi", data_source=" Master"),
        make_merchant("m1 ", None, merchant_category="", city=None, merchant_tier=None),
        make_merchant(None),
    ]
    cleaned_df = silver.clean_merchants(
        make_landing_df(spark, "raw_merchants", rows), START_TIME
    )

    assert cleaned_df.schema.simpleString() == schemas.SILVER_MERCHANTS.simpleString()
    lineage = ("master", "silver", START_TIME, START_TIME)
    assert to_sorted_tuples(cleaned_df) == [
        ("m1", "zeta mart", "Grocery", "New Delhi", "Gold", *lineage),
        ("m1 ", "Unknown Merchant", "", "Unknown City", "Unknown Tier", *lineage),
    ]
