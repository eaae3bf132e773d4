"""Tests comparing sketches, scores and merchant name clusters with exact or brute-force results."""

import random
from itertools import combinations

import pandas as pd
import pytest

from tallyhouse.analytics import queries
from tallyhouse.analytics.network import cluster_duplicate_merchants
from tallyhouse.analytics.sketches import estimate_daily_actives
from tallyhouse.plans.silver import clean_merchants
from tests.comparing import run_reference_query, to_sorted_tuples, to_tuples
from tests.rows import make_landing_df, make_merchant


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_estimates(actual, expected, num_approx_columns: int) -> None:
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected), strict=True
    ):
        assert actual_row[:-num_approx_columns] == expected_row[:-num_approx_columns]
        assert actual_row[-num_approx_columns:] == pytest.approx(
            expected_row[-num_approx_columns:], rel=0.03
        )


def test_approx_daily_actives_within_tolerance(spark, folder):
    columns = "transaction_date, daily_transactions, unique_customers, unique_merchants"
    expected = run_reference_query(
        folder, "mart_daily_trend", f"SELECT {columns} FROM it"
    )
    assert_estimates(queries.approx_daily_actives(spark, folder), expected, 2)


def test_approx_daily_actives_at_high_cardinality(spark):
    payments_df = spark.range(600_000).selectExpr(
        "id AS transaction_id",
        "date_from_unix_date(int(id % 2)) AS transaction_date",
        "string(id % 400000) AS customer_id",
        "string(id % 50000) AS merchant_id",
    )
    for _, _, *estimates in to_tuples(estimate_daily_actives(payments_df)):
        assert estimates == pytest.approx([200_000, 25_000], rel=0.03)


def test_approx_category_reach_within_tolerance(spark, folder):
    reference_sql = """
        SELECT
            merchant_category, period_type, date_trunc(period_type, transaction_date)::DATE,
            count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS period_type FROM it)
        WHERE transaction_date IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY ALL"""
    actual_df = queries.approx_category_reach(spark, folder)
    assert_estimates(
        actual_df, run_reference_query(folder, "enriched_payments", reference_sql), 1
    )


def test_approx_amount_percentiles_within_rank_error(spark, folder):
    group_keys = "merchant_category, payment_method, transaction_currency"
    reference_sql = (
        f"SELECT {group_keys}, list(amount ORDER BY amount) FROM it GROUP BY ALL"
    )
    groups = {
        row[:3]: row[3]
        for row in to_tuples(
            run_reference_query(folder, "enriched_payments", reference_sql)
        )
    }
    actual = {
        row[:3]: row[3:]
        for row in to_tuples(queries.approx_amount_percentiles(spark, folder))
    }

    assert actual.keys() == groups.keys()
    for key, (count, min_amount, *percentiles, max_amount) in actual.items():
        amounts = groups[key]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            ranks = (rank for rank, amount in enumerate(amounts, 1) if amount == value)
            assert any(
                abs(rank - quantile * count) <= 0.001 * count + 1 for rank in ranks
            )


def test_merchant_influence_matches_pagerank_power_iteration(spark, folder):
    edges_sql = """
        SELECT customer_id, merchant_id, count(*) AS weight
        FROM it
        WHERE is_success AND customer_id IS NOT NULL AND merchant_id <> 'Unknown Merchant'
        GROUP BY ALL"""
    edges = run_reference_query(folder, "payments", edges_sql).to_pandas()
    num_nodes = edges.customer_id.nunique() + edges.merchant_id.nunique()

    def propagate(scores: pd.Series, src_column: str, dst_column: str) -> pd.Series:
        transition_probs = edges.weight / edges.groupby(src_column).weight.transform(
            "sum"
        )
        contributions = (
            (transition_probs * edges[src_column].map(scores))
            .groupby(edges[dst_column])
            .sum()
        )
        return 0.15 / num_nodes + 0.85 * contributions

    customer_counts = edges.groupby("merchant_id").size()
    expected = customer_counts * 0.0
    for _ in range(60):
        expected = propagate(
            propagate(expected, "merchant_id", "customer_id"),
            "customer_id",
            "merchant_id",
        )

    actual = to_tuples(queries.merchant_influence_rank(spark, folder))
    assert {
        merchant_id: count for merchant_id, count, _ in actual
    } == customer_counts.to_dict()
    assert {merchant_id: score for merchant_id, _, score in actual} == pytest.approx(
        expected.to_dict(), rel=0.009
    )


def are_one_edit_apart(first: str, second: str) -> bool:
    while first and second and first[0] == second[0]:
        first, second = first[1:], second[1:]
    return first[1:] == second[1:] or first[1:] == second or first == second[1:]


def brute_force_clusters(merchants: list[tuple]) -> list[tuple]:
    clusters = {merchant_id: {merchant_id} for merchant_id, *_ in merchants}
    candidates = [
        (merchant_id, name.lower(), city)
        for merchant_id, name, _, city, *_ in merchants
        if name not in ("Unknown Merchant", "") and city not in ("Unknown City", "")
    ]
    for (id_a, name_a, city_a), (id_b, name_b, city_b) in combinations(candidates, 2):
        if city_a == city_b and are_one_edit_apart(name_a, name_b):
            merged = clusters[id_a] | clusters[id_b]
            clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (member, min(cluster), len(cluster)) for member, cluster in clusters.items()
    )


def test_duplicate_merchant_clusters_on_sample_data(spark, data_dir):
    expected = brute_force_clusters(
        to_tuples(run_reference_query(data_dir, "silver_merchants"))
    )
    assert (
        to_sorted_tuples(queries.merchant_duplicate_clusters(spark, data_dir))
        == expected
    )


def test_duplicate_merchant_clusters_with_edge_case_names(spark):
    rng = random.Random(0)
    names = ["".join(rng.choices("aAbé𝔪 ", k=rng.randint(1, 6))) for _ in range(500)]
    names += [None, "unknown merchant", "Unknown Merchants", "ab", "ba"] * 4
    cities = ["Pune", "Pune", "Delhi", "", None]
    rows = [
        make_merchant(f"m{n}", name, city=rng.choice(cities))
        for n, name in enumerate(names)
    ]
    rows += [
        make_merchant(f"long {suffix}", "xy" * 1500 + suffix)
        for suffix in ("", "a", "bcd")
    ]
    merchants_df = clean_merchants(make_landing_df(spark, "raw_merchants", rows))
    assert to_sorted_tuples(
        cluster_duplicate_merchants(merchants_df)
    ) == brute_force_clusters(to_tuples(merchants_df))
