"""Tests for broadcasts, shuffle volume and task sizing. All test data is synthetic."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    initcap,
    input_file_name,
    lit,
    trim,
)

from tallyhouse.finance.disputes import compute_review_yield
from tallyhouse.functions.text import title_case
from tallyhouse.incremental.derived import read_merchant_totals
from tallyhouse.incremental.ledger import Ledger
from tallyhouse.jobs.enrich import GOLD_TABLE, enrich
from tallyhouse.jobs.publish import export_marts, publish_marts
from tallyhouse.models.anomalies import anomaly_scores
from tallyhouse.operators.skew import HOT_KEY_ROWS
from tallyhouse.plans.marts import all_marts
from tallyhouse.plans.silver import clean_merchants, clean_transactions
from tallyhouse.quality.profile import profile_columns
from tallyhouse.rules import DEFAULT_RULES
from tallyhouse.session import temporary_settings
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.events import get_on_time_events
from tallyhouse.streaming.running import replay_tables
from tallyhouse.streaming.sinks import for_each_batch
from tests.comparing import to_sorted_tuples
from tests.rows import at, make_landing_df, make_gold_df, make_merchant, payment


def collect_exchange_metrics(
    df, node_name: str = "Exchange"
) -> list[tuple[set[str], int]]:
    """Execute ``df`` and return the column names and row count of each shuffle or broadcast."""
    df = df.select("*")
    df.collect()
    exchanges = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == node_name:
            metric = (
                "shuffleRecordsWritten" if node_name == "Exchange" else "numOutputRows"
            )
            exchanges.append(
                (set(node.schema().fieldNames()), node.metrics().apply(metric).value())
            )
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes.extend(map(node.children().apply, range(node.children().size())))
    return exchanges


def count_exchanged_rows(df, column: str, node_name: str = "Exchange") -> int:
    """Count the rows containing ``column`` that are shuffled or broadcast to compute ``df``."""
    return sum(
        count
        for columns, count in collect_exchange_metrics(df, node_name)
        if column in columns
    )


@pytest.fixture(scope="module")
def gold(spark):
    payments = [
        payment(
            f"t{n}" if n else None,
            at(days=n % 4, hours=13, minutes=10 * (n % 13)) if n % 17 else None,
            customer_id=f"c{n % 7}" if n % 7 else None,
            merchant_id=f"m{n % 3}" if n % 19 else None,
            amount=1.0 + n * n % 97,
            city=f"Town {n % 23}" if n % 5 else None,
            device_type="web" if n % 11 else "ussd",
        )
        for n in range(200)
    ]
    return materialize(make_gold_df(spark, payments, [make_merchant("m1")]).coalesce(1))


def test_anomaly_scores_shuffle_each_payment_once_per_party(spark, gold):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_exchanged_rows(anomaly_scores(gold), "transaction_id") == 2 * 200


def test_hot_key_handling_preserves_anomaly_scores(spark, gold):
    expected = to_sorted_tuples(anomaly_scores(gold))
    with temporary_settings(spark, {HOT_KEY_ROWS: "28"}):
        actual = to_sorted_tuples(anomaly_scores(gold))
    assert [row[:7] for row in actual] == [row[:7] for row in expected]
    assert [row[7:] for row in actual] == [pytest.approx(row[7:]) for row in expected]


def test_review_yield_buckets_scores_before_shuffle(spark, as_if_large):
    scores_df = materialize(
        spark.range(4).selectExpr(
            "string(id) AS transaction_id", "id / 2 AS anomaly_score"
        )
    )
    disputes_df = materialize(
        spark.sql("SELECT '3' AS transaction_id, true AS is_upheld, 'fraud' AS reason")
    )
    bands_df = compute_review_yield(scores_df, disputes_df)
    assert to_sorted_tuples(bands_df) == [(0, 4, 1, 25, 100), (1, 2, 1, 50, 100)]
    assert count_exchanged_rows(bands_df, "anomaly_score") == 0


def test_clean_transactions_shuffles_only_duplicates(spark, as_if_large):
    unique_payments = [payment(f"t{n}") for n in range(50)]
    duplicates = [
        payment(txn_id, amount=amount)
        for txn_id in ("twice", None)
        for amount in (2.0, 1.0)
    ]
    cleaned_df = clean_transactions(
        make_landing_df(spark, "raw_transactions", unique_payments + duplicates)
    )
    assert sorted(row.amount for row in cleaned_df.collect()) == [1, 1] + [100] * 50
    assert count_exchanged_rows(cleaned_df, "amount") <= len(duplicates)


def test_marts_do_not_shuffle_counts_with_party_ids(gold):
    marts = all_marts(gold, DEFAULT_RULES)
    for name in ("merchants_mart", "customers_mart", "transaction_trend_mart"):
        party_key = "merchant_id" if name == "transaction_trend_mart" else "customer_id"
        assert not any(
            {party_key, "count"} <= columns
            for columns, _ in collect_exchange_metrics(marts[name])
        )


def test_ledger_applies_payments_and_updates_in_single_merge(
    spark, tmp_path, as_if_large
):
    ledger = Ledger(spark, str(tmp_path))
    raw_df = make_landing_df(spark, "raw_transactions", [payment("t1"), payment("t2")])
    updates = [payment("t2", update_id=n, amount=float(n)) for n in (1, 2)]
    ledger.catch_up(
        raw_df, make_landing_df(spark, "transaction_updates", updates), at(days=1)
    )
    assert to_sorted_tuples(read_merchant_totals(ledger.merchant_totals)) == [
        ("m1", 2, 102, 0, 0)
    ]
    assert ledger.payments.next_version() == 1


def test_warehouse_uses_zstd_unless_session_sets_codec(spark, tmp_path, gold):
    warehouse = Warehouse(spark, str(tmp_path))
    assert (
        warehouse.replace("gold", "rows", gold)
        .inputFiles()[0]
        .endswith(".zstd.parquet")
    )
    with temporary_settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert (
            warehouse.replace("gold", "rows", gold)
            .inputFiles()[0]
            .endswith(".snappy.parquet")
        )


@pytest.fixture
def tasks_of_writes(spark, monkeypatch):
    """Run a job at a given task size and return the minimum scan task count of ``df`` across writes."""

    def run(job, df, task_bytes: str, write_method: str) -> int:
        original_write = getattr(DataFrameWriter, write_method)
        task_counts = []

        def recording_write(writer, *args, **kwargs):
            task_counts.append(df.select("*").rdd.getNumPartitions())
            original_write(writer, *args, **kwargs)

        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, write_method, recording_write)
            with temporary_settings(spark, {"spark.tallyhouse.taskBytes": task_bytes}):
                job()
        assert df.select("*").rdd.getNumPartitions() == 1
        return min(task_counts)

    return run


def test_publish_marts_limits_task_size(spark, tmp_path, gold, tasks_of_writes):
    warehouse = Warehouse(spark, str(tmp_path))
    assert (
        tasks_of_writes(lambda: publish_marts(gold, warehouse), gold, "4k", "save") > 2
    )


def test_shuffle_partitions_scale_with_gold_table_size(spark, tmp_path, gold):
    partition_counts = []

    class RecordingWarehouse(Warehouse):
        def replace(self, layer, table, df):
            partition_counts.append(
                gold.repartition("customer_id").rdd.getNumPartitions()
            )
            return df

    settings = {
        "spark.tallyhouse.taskBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with temporary_settings(spark, settings | {"spark.sql.shuffle.partitions": "1"}):
        publish_marts(gold, RecordingWarehouse(spark, str(tmp_path)), DEFAULT_RULES)
    assert min(partition_counts) > 1


def test_enrich_splits_skewed_merchant_across_tasks(spark, tmp_path, as_if_large):
    template_df = materialize(
        clean_transactions(make_landing_df(spark, "raw_transactions", [payment("t")]))
    )
    id_columns = {
        "transaction_id": expr("md5(string(id))"),
        "merchant_id": expr("concat('m', if(id % 3 = 0, 0, id))"),
    }
    replicated_df = spark.range(6000, numPartitions=12).crossJoin(
        broadcast(template_df)
    )
    payments_df = materialize(replicated_df.withColumns(id_columns).drop("id"))
    merchants_df = materialize(
        clean_merchants(make_landing_df(spark, "raw_merchants", [make_merchant("m0")]))
    )
    warehouse = Warehouse(spark, str(tmp_path))
    with temporary_settings(spark, {"spark.tallyhouse.taskBytes": "48k"}):
        enrich(payments_df, merchants_df, warehouse)

    enriched_df = warehouse.read("gold", GOLD_TABLE)
    hot_merchant_df = enriched_df.filter(
        col("merchant_name") == merchants_df.first().merchant_name
    )
    rows_per_task = [
        count
        for _, count in hot_merchant_df.groupBy(input_file_name()).count().collect()
    ]
    assert (enriched_df.count(), sum(rows_per_task)) == (6000, 2000)
    assert max(rows_per_task) <= 1200


def test_partitions_scale_with_backfill_size(spark, tmp_path):
    raw_df = materialize(
        make_landing_df(spark, "raw_transactions", [payment("t1")]).coalesce(1)
    )
    partition_counts = []

    def build_writer(stream_df):
        def process_batch(batch_df, _):
            counts_df = batch_df.groupBy("customer_id").count()
            partition_counts.append(len(counts_df.rdd.glom().collect()))

        return for_each_batch(
            get_on_time_events(stream_df), str(tmp_path), process_batch
        )

    settings = {
        "spark.tallyhouse.taskBytes": "512",
        "spark.sql.shuffle.partitions": "1",
    }
    with temporary_settings(spark, settings):
        replay_tables([raw_df], "ingested_at", build_writer, batches=1)
    assert (
        1 < len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) < partition_counts[0]
    )


def test_export_marts_limits_task_size(spark, tmp_path, gold, tasks_of_writes):
    marts = all_marts(gold, DEFAULT_RULES)
    assert (
        tasks_of_writes(
            lambda: export_marts(spark, marts, str(tmp_path)), gold, "4k", "csv"
        )
        > 2
    )


def test_profile_columns_limits_task_size(gold, tasks_of_writes):
    def run_profile():
        [row] = profile_columns(gold, ["transaction_id"]).collect()
        assert tuple(row) == ("transaction_id", 200, 1, 199, 0, 0, 4)

    assert tasks_of_writes(run_profile, gold, "4k", "parquet") > 2


def test_title_case_uses_fast_path_for_ascii_words(spark, monkeypatch):
    ascii_words = [
        f"{chr(code)}aB{chr(code)}cD" for code in range(128) if code != 32
    ] + ["", " sUCCESS "]
    fallback_inputs = [None, "new  dELHI", "élanPUR", "ǆa", "ßa", "ΟΔΟΣ"]
    df = spark.createDataFrame(
        [(text,) for text in ascii_words + fallback_inputs], "text string"
    )
    expected = df.select(initcap(trim("text"))).collect()
    assert df.select(title_case("text")).collect() == expected

    monkeypatch.setattr(F, "initcap", lambda _: lit("by Unicode rules"))
    assert (
        df.select(title_case("text")).collect()[: len(ascii_words)]
        == expected[: len(ascii_words)]
    )
