"""Tests for the physical plan properties that determine job scalability."""

import re

import pytest
from pyspark.sql.functions import count, lit

from tallyhouse.catalog import QUERIES
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.pagerank import sending_along
from tallyhouse.plans.inputs import load_enriched_payments, load_payments
from tallyhouse.session import temporary_settings
from tallyhouse.sources.scratch import materialize


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_cleansing_deduplicates_before_its_only_shuffle(spark, data_dir, plan_of):
    plan = plan_of(load_payments(spark, data_dir))
    operators = extract_operators(plan)
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    assert "GreaterThan(amount,0.0), LessThanOrEqual(amount,100000.0)" in plan


def test_query_prunes_unused_columns(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["daily_volume_spikes"](spark, data_dir))
    assert (
        "struct<transaction_id:string,amount:double,transaction_timestamp:string>"
        in plan
    )


def test_small_merchant_dimension_is_broadcast(spark, data_dir, plan_of):
    assert "BroadcastHashJoin" in extract_operators(
        plan_of(load_enriched_payments(spark, data_dir))
    )


def test_large_merchant_dimension_is_not_broadcast_or_replicated(
    spark, data_dir, plan_of, as_if_large
):
    operators = extract_operators(plan_of(load_enriched_payments(spark, data_dir)))
    assert "BroadcastExchange" not in operators and "Generate" not in operators


def test_large_merchant_join_is_salted_without_aqe(
    spark, data_dir, plan_of, as_if_large
):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = plan_of(load_enriched_payments(spark, data_dir))
    assert "BroadcastExchange" not in extract_operators(
        plan
    ) and "Generate" in extract_operators(plan)
    assert re.search(r"hashpartitioning\(.*merchant_id.*_salt", plan)


def test_skew_join_applies_even_when_grouping_by_join_key(spark, plan_of, as_if_large):
    facts_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, id, 1) AS key"
    )
    lookup_df = spark.range(90_000).selectExpr("id AS key", "id AS value")
    size_configs = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    with temporary_settings(
        spark, {f"spark.sql.adaptive.{name}": "16k" for name in size_configs}
    ):
        totals_df = (
            lookup_join(facts_df, lookup_df, ["key"], "id")
            .groupBy("key")
            .sum("id", "value")
        )
        assert len(totals_df.collect()) == 30_001
    assert "skew=true" in plan_of(totals_df)


def test_pagerank_does_not_reshuffle_cached_edges(spark, as_if_large):
    edges_df = materialize(
        spark.range(99).selectExpr("id % 7 AS a", "id AS b", "1 AS weight")
    )
    columns = ["a", "neighbors", "per_weight"]
    scores_df = materialize(
        edges_df.groupBy("a").agg(count("*"), lit(1.0)).toDF(*columns)
    )
    with sending_along(edges_df, "a", "b") as propagate_scores:
        contributions_df = propagate_scores(scores_df).sum("per_weight")
        plan = contributions_df._jdf.queryExecution().executedPlan().toString()
        assert contributions_df.count() == 99
    assert (
        "Exchange"
        not in plan[plan.index("SortMergeJoin") : plan.index("InMemoryTableScan")]
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith(("mart", "report"))]
)
def test_marts_and_reports_avoid_python_udfs_and_expensive_operators(
    spark, data_dir, plan_of, name
):
    operators = " ".join(extract_operators(plan_of(QUERIES[name](spark, data_dir))))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|ObjectHashAggregate", operators
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if name.startswith("mart")])
def test_marts_avoid_expand_operator(spark, data_dir, plan_of, name):
    assert "Expand" not in extract_operators(plan_of(QUERIES[name](spark, data_dir)))
