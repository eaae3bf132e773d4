"""Tests for the generic operators against brute-force results on synthetic data."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    last,
    spark_partition_id,
    when,
)

from tallyhouse.operators import joins, similarity
from tallyhouse.operators.as_of import as_of_join
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import fan_out_join, lookup_join, semi_join
from tallyhouse.operators.ordered import with_previous, with_running_totals
from tallyhouse.operators.pagerank import bipartite_pagerank
from tallyhouse.operators.similarity import jaccard_self_join
from tallyhouse.operators.skew import split_hot_keys
from tallyhouse.session import temporary_settings
from tallyhouse.sources.scratch import materialize
from tests.comparing import assert_same_rows, to_sorted_tuples, to_tuples


@pytest.fixture
def skewed(spark):
    """Return data with two hot keys (one null) and values so sparse that some slices have none."""
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", None, f"k{rng.randrange(300)}"]),
            position,
            position if rng.random() < 0.01 else None,
        )
        for position in range(900)
    ]
    return spark.createDataFrame(rows, "key string, place int, value int")


def test_only_hot_keys_are_split_off(skewed, as_if_large):
    split_dfs = split_hot_keys(skewed, ["key"])
    normal_counts, hot_counts = (
        dict(to_tuples(df.groupBy("key").count())) for df in split_dfs
    )
    assert max(normal_counts.values()) <= 3 and {"hot", None} <= set(hot_counts)
    assert sum((normal_counts | hot_counts).values()) == 900


@pytest.mark.parametrize("keys", [["key"], []])
def test_skew_aware_windows_match_native_windows(skewed, as_if_large, keys):
    order, value = [desc("place")], col("value")
    window = Window.partitionBy(*keys).orderBy(*order)
    previous = last(value, True).over(window.rowsBetween(Window.unboundedPreceding, -1))
    sums = {
        "running_place": F.sum("place").over(window),
        "total_place": F.sum("place").over(Window.partitionBy(*keys)),
    }
    assert_same_rows(
        with_previous(skewed, keys, order, value, "b"), skewed.withColumn("b", previous)
    )
    assert_same_rows(
        with_running_totals(skewed, keys, order, ["place"]), skewed.withColumns(sums)
    )


def test_lookup_join_is_null_safe_and_preserves_all_fact_rows(
    spark, skewed, either_size
):
    labels = {"hot": "a", None: "b", "absent": "c"}
    lookup_df = spark.sql(
        "FROM VALUES ('hot', 'a'), (NULL, 'b'), ('absent', 'c') AS t(key, label)"
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], "place")
    assert to_sorted_tuples(joined_df) == [
        (*row, labels.get(row[0])) for row in to_sorted_tuples(skewed)
    ]


@pytest.mark.parametrize("filter_words", [1, 1 << 22])
def test_semi_join_is_exact_even_with_saturated_filter(
    skewed, as_if_large, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", filter_words)
    right_df = skewed.filter("place < 200")
    keys = {key for key, *_ in to_tuples(right_df)}
    expected = [row for row in to_sorted_tuples(skewed) if row[0] in keys]
    assert to_sorted_tuples(semi_join(skewed, right_df, ["key"])) == expected


@pytest.mark.parametrize("short_history", [64, 1])
def test_as_of_join_selects_valid_version_at_interval_boundaries(
    spark, as_if_large, short_history
):
    versions_df = spark.createDataFrame(
        [("a", None, 10, 1), ("a", 10, 20, 2), ("a", 30, None, 3), ("b", 15, None, 1)],
        "key string, valid_from int, valid_to int, version int",
    )
    expected = {("a", -5): 1, ("a", 9): 1, ("a", 10): 2, ("a", 30): 3, ("b", 15): 1}
    expected |= dict.fromkeys([("a", 20), ("a", None), ("b", 14), ("c", 15)])
    events_df = spark.createDataFrame(
        [(*event, copy_id) for event in expected for copy_id in range(9)],
        "key string, time int, id int",
    )
    actual = to_tuples(
        as_of_join(events_df, versions_df, "key", "time", "id", short_history)
    )
    assert len(actual) == 9 * len(expected)
    assert all(row[-1] == expected[row[:2]] for row in actual)


def test_connected_components_handles_long_chains_across_tasks(spark, either_size):
    chains = [(node, node + 1) for node in range(600) if node % 200 != 199]
    star = [(1000, 1001 + leaf) for leaf in range(199)]
    edges_df = spark.createDataFrame(
        chains + star + [(5, 5), (7, 6)], "node long, neighbor long"
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        labels = to_tuples(connected_components(edges_df))

    components = defaultdict(list)
    for node, label in sorted(labels):
        components[label].append(node)
    assert components == {n: list(range(n, n + 200)) for n in (0, 200, 400, 1000)}


@pytest.mark.parametrize(
    ("threshold", "min_size", "block"), [(0.3, 10, 256), (0.3, 10, 40), (0.5, 1, 40)]
)
def test_jaccard_self_join_matches_brute_force(
    spark, monkeypatch, threshold, min_size, block
):
    monkeypatch.setattr(similarity, "_BLOCK", block)
    rng = random.Random(0)
    sets = {
        f"s{n:03}": {
            -1,
            *rng.sample(range(n % 4 * 10, n % 4 * 10 + 40), rng.randint(0, 35)),
        }
        for n in range(150)
    }
    rows = [(name, member) for name, members in sets.items() for member in members]
    memberships_df = spark.createDataFrame(rows + rows[:99], "name string, item int")

    eligible = [
        (name, members) for name, members in sets.items() if len(members) >= min_size
    ]
    pairs = [
        (a, b, len(x & y) / len(x | y)) for (a, x), (b, y) in combinations(eligible, 2)
    ]
    expected = [pair for pair in pairs if pair[2] >= threshold]
    assert any(score == threshold for *_, score in expected)
    assert (
        to_sorted_tuples(
            jaccard_self_join(memberships_df, "name", "item", threshold, min_size)
        )
        == expected
    )


def make_ten_member_sets(spark, num_sets: int, num_shared_members: int):
    position = col("id") % 10
    member = when(position < num_shared_members, -1 - position).otherwise(col("id"))
    memberships_df = spark.range(10 * num_sets).select(col("id") - position, member)
    return similarity.order_members_by_frequency(
        memberships_df.toDF("owner", "member"), 10
    )


def test_shared_members_below_threshold_produce_no_prefix_matches(spark):
    assert (
        similarity.find_prefix_matches(
            make_ten_member_sets(spark, 8000, 4), 0.3, 2
        ).count()
        == 0
    )


def test_prefix_matches_for_hot_member_are_spread_across_partitions(spark):
    matches_df = similarity.find_prefix_matches(
        make_ten_member_sets(spark, 2000, 5), 0.3, 2
    )
    counts = [n for _, n in matches_df.groupBy(spark_partition_id()).count().collect()]
    assert sum(counts) == 2000 * 1999 // 2 and max(counts) < sum(counts) / 3


def test_fan_out_join_salts_only_hot_keys(spark):
    facts_df = materialize(
        spark.range(900).withColumn("key", expr("least(id DIV 5, 3)"))
    )
    joined_df = fan_out_join(
        facts_df, spark.range(5).toDF("key"), "key", "id", facts_per_salt=10
    )
    by_key = joined_df.withColumn("task", spark_partition_id()).groupBy("key")
    actual = to_sorted_tuples(by_key.agg(count("*"), count_distinct("task")))
    assert actual == [(0, 5, 1), (1, 5, 1), (2, 5, 1), (3, 885, 8)]


def test_pagerank_matches_exact_solution_for_chain_hub_and_isolated_edges(spark):
    weights = {(n, 40 + n + step): 1 + n % 3 for n in range(30) for step in (0, 1)}
    weights |= {(0, 80 + n): 1 for n in range(300)} | {(30, 70): 100_000, (31, 71): 2}
    edges = [(*pair, weight) for pair, weight in weights.items()]
    ranks_df = bipartite_pagerank(
        spark.createDataFrame(edges, "a int, b int, weight long"), "a", "b"
    )

    nodes = sorted({node for pair in weights for node in pair})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in weights.items():
        adjacency[nodes.index(a), nodes.index(b)] = adjacency[
            nodes.index(b), nodes.index(a)
        ] = weight
    system_matrix = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    exact_scores = np.linalg.solve(
        system_matrix, np.full(len(nodes), 0.15 / len(nodes))
    )

    ranked_nodes, degrees, scores = zip(*to_sorted_tuples(ranks_df))
    assert list(ranked_nodes) == nodes[:32]
    assert list(degrees) == list((adjacency[:32] > 0).sum(axis=1))
    assert scores == pytest.approx(exact_scores[:32], rel=0.009)
