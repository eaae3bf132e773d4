"""Tests for gold features and marts against hand-calculated results."""

from datetime import date, datetime

import pytest

from tallyhouse import schemas
from tallyhouse.plans import marts, reports, silver
from tallyhouse.plans.gold import enrich_transactions
from tallyhouse.rules import DEFAULT_RULES, PAYMENT_METHODS, CleansingRules
from tallyhouse.sources.scratch import materialize
from tests.comparing import to_sorted_tuples, to_tuples
from tests.rows import (
    START_TIME,
    at,
    make_landing_df,
    make_gold_df,
    make_merchant,
    payment,
)


@pytest.fixture(scope="module")
def gold(spark):
    rows = [
        payment("t1", datetime(2024, 5, 4, 6), amount=500.0),
        payment("t2", at(hours=2), amount=500.01, payment_method="CC", status="FAILED"),
        payment(
            "t3",
            at(hours=11),
            amount=100_000.0,
            merchant_id="m2",
            payment_method="wallet",
        ),
        payment(
            "t4",
            datetime(2024, 12, 30, 22),
            amount=2e4,
            merchant_id=None,
            status="refunded",
        ),
        payment(
            "t5", "soon", amount=5e4, customer_id=None, payment_method="CC", status=None
        ),
        payment(
            None,
            datetime(2024, 5, 5, 17),
            amount=5e3,
            customer_id="c2",
            payment_method="DB",
        ),
    ]
    merchants = [
        make_merchant("m1"),
        make_merchant("m2", merchant_category="fuel"),
        make_merchant("idle"),
    ]
    return materialize(make_gold_df(spark, rows, merchants))


def test_gold_schema_and_derived_features(gold):
    assert gold.schema == schemas.GOLD_TRANSACTIONS
    calendar_cols = [
        "transaction_year",
        "transaction_week_of_year",
        "is_weekend",
        "is_peak_hour",
    ]
    features_df = gold.select(
        "transaction_id", "merchant_category", *calendar_cols, "amount_bucket"
    )
    assert to_sorted_tuples(features_df) == [
        ("t1", "Grocery", 2024, 18, True, True, "Micro (0-500)"),
        ("t2", "Grocery", 2024, 19, False, False, "Small (501-5000)"),
        ("t3", "Fuel", 2024, 19, False, True, "High Value (50001-100000)"),
        ("t4", "Unknown Category", 2024, 1, False, False, "Medium (5001-20000)"),
        ("t5", "Grocery", None, None, None, False, "Large (20001-50000)"),
        (None, "Grocery", 2024, 18, True, True, "Small (501-5000)"),
    ]


def test_every_hour_maps_to_expected_time_segment(spark):
    gold_df = make_gold_df(
        spark, [payment(f"t{n}", START_TIME.replace(hour=n)) for n in range(24)]
    )
    segments = [
        name
        for _, name in to_sorted_tuples(
            gold_df.select("transaction_hour", "time_segment")
        )
    ]
    daytime = ["Morning"] * 6 + ["Afternoon"] * 5 + ["Evening"] * 5
    assert segments == ["Night"] * 6 + daytime + ["Night"] * 2


def test_marts_match_declared_schemas(gold):
    for name, mart_df in marts.all_marts(gold).items():
        assert mart_df.schema.simpleString() == schemas.MARTS[name].simpleString()


def test_kpis_exclude_null_transaction_id_only_from_rate_denominator(gold):
    assert to_tuples(marts.executive_kpis(gold)) == [
        (5, 105_500.0, 60.0, 176_000.01 / 6, 2, 3, "Credit Card", 6)
    ]


def test_customer_mart_sorts_nulls_first_and_breaks_ties_by_smallest_value(gold):
    assert to_tuples(marts.customer_behavior(gold)) == [
        (None, 1, 0.0, 5e4, "Credit Card", "Night", 0.0, 0, "Grocery"),
        ("c1", 4, 100_500.0, 121_000.01 / 4, "UPI", "Afternoon", 25.0, 1, "Grocery"),
        ("c2", 0, 5e3, 5e3, "Debit Card", "Evening", None, 0, "Grocery"),
    ]


def test_other_marts_and_reports_are_sorted(gold):
    merchants_df = marts.merchant_performance(gold)
    behavior_df = marts.payment_behavior(gold)
    expected_dates = [
        date(2024, 12, 30),
        date(2024, 5, 6),
        date(2024, 5, 5),
        date(2024, 5, 4),
        None,
    ]

    assert [row[0] for row in to_tuples(merchants_df)] == [
        "Unknown Merchant",
        "m1",
        "m2",
    ]
    assert [row[0] for row in to_tuples(marts.daily_trend(gold))] == expected_dates
    assert to_tuples(behavior_df) == to_sorted_tuples(behavior_df)
    assert to_tuples(reports.top_categories(merchants_df)) == [
        ("Fuel", 100_000.0, 1),
        ("Grocery", 5_500.0, 2),
        ("Unknown Category", 0.0, 3),
    ]


def test_sums_have_no_floating_point_error(spark):
    gold_df = make_gold_df(spark, [payment(f"t{n}", amount=0.1) for n in range(1000)])
    assert marts.executive_kpis(gold_df).first().total_gmv == 100.0


def test_kpis_handle_empty_input(spark):
    kpis_df = marts.executive_kpis(make_gold_df(spark, []))
    assert to_tuples(kpis_df) == [(0, None, None, None, 0, 0, None, None)]


@pytest.mark.parametrize("mart", [marts.executive_kpis, marts.customer_behavior])
def test_custom_payment_method_can_be_most_frequent(spark, mart):
    rules = CleansingRules(payment_methods={**PAYMENT_METHODS, "BNPL": ("bnpl",)})
    rows = [payment(f"t{n}", payment_method="bnpl" if n else "UPI") for n in range(6)]
    payments_df = silver.clean_transactions(
        make_landing_df(spark, "raw_transactions", rows), rules=rules
    )
    gold_df = enrich_transactions(
        payments_df, silver.clean_merchants(make_landing_df(spark, "raw_merchants", []))
    )

    assert "BNPL" in tuple(mart(gold_df).first())
    with pytest.raises(Exception, match="payment_method has values other than"):
        mart(gold_df, DEFAULT_RULES).collect()
