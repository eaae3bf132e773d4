"""Streaming jobs that keep bronze, gold and mart tables consistent with their batch equivalents.

Duplicates of a transaction can arrive arbitrarily far apart, so a watermark cannot bound the
state store. Instead, the target table serves as state and each micro-batch is merged into it.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse import schemas
from tallyhouse.incremental.derived import refresh_daily_trend, refresh_merchant_totals
from tallyhouse.incremental.transactions import apply_corrections, with_date
from tallyhouse.operators.dedup import asc_nulls_last
from tallyhouse.plans import bronze, silver
from tallyhouse.plans.gold import enrich_transactions, prune_merchants_for_batch
from tallyhouse.rules import DEFAULT_RULES, CleansingRules
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.streaming.sinks import cached, for_each_batch


def ingest_lines(lines: DataFrame, feed: str, folder: str) -> list[DataStreamWriter]:
    """Append parsed records to ``<folder>/bronze`` and malformed lines to ``<folder>/quarantine``.

    Spark's file sink logs the files of each batch, giving both tables exactly-once semantics.
    """
    parsed_df = bronze.parse_lines(lines)
    outputs = {
        "bronze": bronze.to_bronze_records(parsed_df, schemas.FEEDS[feed]),
        "quarantine": bronze.malformed_lines(parsed_df),
    }
    return [
        df.writeStream.format("parquet").options(
            path=f"{folder}/{name}", checkpointLocation=f"{folder}/checkpoint/{name}"
        )
        for name, df in outputs.items()
    ]


def maintain_gold(
    raw_transactions: DataFrame,
    merchants: DataFrame,
    gold_table: VersionedTable,
    rules: CleansingRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Upsert one enriched row per transaction, keeping the highest-priority duplicate."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(silver.clean_transactions(batch_df, rules=rules)) as cleaned_df:
            enrich = partial(
                enrich_transactions,
                merchants=prune_merchants_for_batch(cleaned_df, merchants),
            )
            gold_table.merge(
                cleaned_df, asc_nulls_last(silver.TRANSACTION_DEDUP_ORDER), widen=enrich
            )

    return for_each_batch(raw_transactions, gold_table.folder, upsert_batch)


def maintain_daily_trend(
    raw_transactions: DataFrame,
    payments_table: VersionedTable,
    trend_table: VersionedTable,
    rules: CleansingRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Upsert into ``payments_table`` and recompute the exact daily trend for affected dates."""
    dedup_order = silver.dedup_order_through("transaction_status")

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        valid_df = silver.get_valid_transactions(batch_df, rules).select(
            "transaction_id", *dedup_order
        )
        payments_table.merge(with_date(valid_df), asc_nulls_last(dedup_order))
        refresh_daily_trend(trend_table, payments_table)

    return for_each_batch(raw_transactions, trend_table.folder, upsert_batch)


def maintain_merchant_totals(
    updates: DataFrame,
    payments_table: VersionedTable,
    totals_table: VersionedTable,
    rules: CleansingRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Apply a stream of corrections to ``payments_table`` and refresh the merchant totals."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        apply_corrections(payments_table, batch_df, rules)
        refresh_merchant_totals(totals_table, payments_table)

    return for_each_batch(updates, totals_table.folder, upsert_batch)
