"""Boundary tests for analytics queries, with hand-computed expected results."""

from datetime import date

import pytest

from tallyhouse.catalog import QUERIES
from tests.comparing import assert_matches_reference, to_sorted_tuples
from tests.rows import at, make_merchant, payment, write_landing


@pytest.fixture
def run(spark, tmp_path):
    """Provide a query runner that checks against the reference SQL and returns sorted rows."""

    def run_query(name: str, **tables) -> list[tuple]:
        landing_dir = write_landing(tmp_path, **tables)
        result = QUERIES[name](spark, landing_dir).toArrow()
        assert_matches_reference(result, landing_dir, name)
        return to_sorted_tuples(result)

    return run_query


def make_payment_attempts(
    merchant_id: str, num_attempts: int, num_failed: int, time=at(), **fields
) -> list[dict]:
    return [
        payment(
            f"{merchant_id}-{time}-{n}",
            time,
            merchant_id=merchant_id,
            customer_id=f"c{n}",
        )
        | {"transaction_status": "Failed" if n < num_failed else "Success"}
        | fields
        for n in range(num_attempts)
    ]


def test_flags_double_charges_within_two_minutes(run, either_size):
    offsets = {"a": 0, "b": 120, "c": 241, "d": 241}
    rows = [
        payment(transaction_id, at(seconds=offset))
        for transaction_id, offset in offsets.items()
    ]
    rows += [payment("dearer", amount=100.01), payment("failed", status="Failed")]
    assert run("suspected_double_charges", raw_transactions=rows) == [
        ("b", "c1", "m1", 100.0, at(seconds=120), "a", 120),
        ("d", "c1", "m1", 100.0, at(seconds=241), "c", 0),
    ]


def test_merchant_is_dormant_after_90_inactive_days(run):
    days = {"today": 100, "idle 89": 11, "idle 90": 10}
    rows = [payment(name, at(days=day), merchant_id=name) for name, day in days.items()]
    merchants = [make_merchant(name) for name in [*days, "never"]]
    assert run("dormant_merchants", raw_transactions=rows, raw_merchants=merchants) == [
        ("idle 90", "Alpha Mart", "Gold", "dormant", 1, 100.0, date(2024, 5, 16), 90),
        ("never", "Alpha Mart", "Gold", "never_active", 0, 0.0, None, None),
    ]


def test_unreliable_merchant_requires_30_payments_and_z_score_of_3(run):
    cases = {"29": (29, 29), "30": (30, 30), "z 2.67": (36, 26), "z 3": (36, 27)}
    rows, merchants = [], []
    for name, (num_attempts, num_failed) in cases.items():
        rows += make_payment_attempts(
            name, num_attempts, num_failed
        ) + make_payment_attempts(f"peer {name}", 2, 1)
        merchants += [
            make_merchant(merchant_id, merchant_category=name)
            for merchant_id in (name, f"peer {name}")
        ]
    assert run(
        "unreliable_merchants", raw_transactions=rows, raw_merchants=merchants
    ) == [
        ("30", "30", 30, 30, 100.0, 50.0, pytest.approx(30**0.5)),
        ("z 3", "Z 3", 36, 27, 75.0, 50.0, 3.0),
    ]


def test_outage_spans_midnight_and_ends_at_hour_without_payments(run):
    # Hour 14 is midnight. Hour 15 is empty, 17 has too few failures and 18 too low a failure rate.
    hourly_counts = {13: (6, 3), 14: (4, 4), 16: (3, 3), 17: (2, 2), 18: (7, 3)}
    rows = [
        row
        for n, counts in hourly_counts.items()
        for row in make_payment_attempts("m1", *counts, at(hours=n))
    ]
    assert run("gateway_outage_episodes", raw_transactions=rows) == [
        ("UPI", at(hours=13), at(hours=15), 2, 10, 7, 700.0, 4),
        ("UPI", at(hours=16), at(hours=17), 1, 3, 3, 300.0, 3),
    ]


def test_audience_overlap_requires_30_percent_jaccard_and_10_customers(run):
    audiences = {
        "a": range(13),
        "b": range(7, 20),
        "c": range(15, 28),
        "nine": range(9),
    }
    rows = [
        payment(f"{name}{n}", merchant_id=name, customer_id=f"c{n}")
        for name, customers in audiences.items()
        for n in customers
    ]
    assert run("merchant_audience_overlap", raw_transactions=rows) == [("a", "b", 0.3)]


@pytest.mark.parametrize(("customer_id", "reach"), [("c1", 1), (None, 0)])
def test_rollup_retains_groups_with_only_null_customer_ids(run, customer_id, reach):
    rows = [
        payment("t1", customer_id=customer_id),
        payment("t2", customer_id=None, merchant_id="m2", amount=900.0),
    ]
    merchants = [make_merchant("m1"), make_merchant("m2", city="Delhi")]
    levels = {1: (None, None), 2: ("Grocery", None), 3: ("Grocery", "Gold")}
    city_metrics = {"Delhi": (1, 900.0, 0.0, 0, 1), "Pune": (1, 100.0, 0.0, reach, 1)}
    assert run(
        "city_category_rollup", raw_transactions=rows, raw_merchants=merchants
    ) == [
        (0, None, None, None, 2, 1000.0, 0.0, reach, 2),
        *(
            (depth, city, *levels[depth], *city_metrics[city])
            for depth in levels
            for city in city_metrics
        ),
    ]


def test_refund_turnaround_excludes_reverted_refunds(run):
    updates = [
        payment("taken back", update_id=1, status="Refunded", ingested_at=at(days=9)),
        payment("taken back", update_id=2),
        payment("refunded", update_id=3),
        payment("refunded", update_id=4, status="Refunded", ingested_at=at(days=3)),
    ]
    rows = [payment("taken back"), payment("refunded")]
    assert run(
        "refund_turnaround", raw_transactions=rows, transaction_updates=updates
    ) == [("Unknown Category", 2, 1, 50.0, 100.0, 3.0, 3.0)]


def test_month_end_close_is_immutable_and_later_closes_post_adjustments(run):
    rows = [
        payment("moved"),
        payment("copied", at(days=30), amount=7.0),
        payment("copied", at(days=30), amount=5.0, ingested_at=at(days=60)),
        payment("invalid", amount=0.0, ingested_at=at(days=90)),
    ]
    updates = [payment("moved", at(days=30), update_id=1, amount=0.1)]
    may, june, july, august = (date(2024, month, 1) for month in (5, 6, 7, 8))
    assert run(
        "month_end_close", raw_transactions=rows, transaction_updates=updates
    ) == [
        (may, may, 1, 100.0, 1, 100.0),
        (june, may, 0, 0.0, -1, -100.0),
        (june, june, 2, 7.1, 2, 7.1),
        (july, june, 2, 5.1, 0, -2.0),
        (august, june, 2, 5.1, 0, 0.0),
    ]


def test_payouts_reverse_sale_once_and_carry_negative_balance_forward(run):
    rows = [
        payment("reversed twice"),
        payment("refunded at once", amount=0.3, status="Refunded"),
        payment("small", at(days=14), amount=30.0),
        payment("large", at(days=28), amount=90.0),
    ]
    updates = [
        payment(
            "reversed twice", update_id=1, status="Refunded", ingested_at=at(days=21)
        )
    ]
    disputes = [
        {
            "transaction_id": "reversed twice",
            "is_upheld": True,
            "decided_at": at(days=13),
        },
        {"transaction_id": "small", "is_upheld": False, "decided_at": at(days=15)},
        {"transaction_id": "large", "is_upheld": True},
    ]
    actual = run(
        "merchant_payouts",
        raw_transactions=rows,
        transaction_updates=updates,
        payment_disputes=disputes,
    )
    assert [row[2:] for row in actual] == [
        (date(2024, 5, 6), 100.3, 0.3, 100.0, 0.0),
        (date(2024, 5, 13), 0.0, 100.0, 0.0, 100.0),
        (date(2024, 5, 20), 30.0, 0.0, 0.0, 70.0),
        (date(2024, 6, 3), 90.0, 0.0, 20.0, 0.0),
    ]


def test_uses_latest_valid_exchange_rate_as_of_transaction_date(run):
    rows = [payment(f"t{day}", at(days=day), currency="¥") for day in (0, 1, 9)] + [
        payment("home")
    ]
    quotes = [(1, 0.4), (1, 0.5), (2, float("nan")), (3, 0.0), (10, 9.0)]
    rates = [
        {
            "rate_id": n,
            "rate_date": at(days=day).date(),
            "currency": " jpy",
            "inr_per_unit": rate,
        }
        for n, (day, rate) in enumerate(quotes)
    ]
    actual = run("gmv_in_rupees", raw_transactions=rows, exchange_rates=rates)
    assert [row[5:8] for row in actual] == [
        (None, 1.0, 100.0),
        (None, None, None),
        (date(2024, 5, 7), 0.5, 50.0),
        (date(2024, 5, 7), 0.5, 50.0),
    ]
