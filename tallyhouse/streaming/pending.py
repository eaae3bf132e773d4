"""Match pending payments to settlements from a second stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.predicates import has_status
from tallyhouse.functions.times import HOUR, seconds_between
from tallyhouse.incremental.transactions import identified_copies
from tallyhouse.operators.dedup import asc_nulls_last
from tallyhouse.operators.joins import lookup_join
from tallyhouse.rules import DEFAULT_RULES, FAILED, PENDING, SUCCESS, CleansingRules
from tallyhouse.sources.numbered import NumberedFolders
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.streaming.sinks import cached, for_each_batch

UNRESOLVED = "Unresolved"


def maintain_resolutions(
    raw_transactions: DataFrame,
    updates: DataFrame,
    outcomes_table: VersionedTable,
    within_seconds: int = 48 * HOUR,
    rules: CleansingRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Upsert one row per pending payment with its first settlement within the time limit.

    Each stream must be ordered by ``ingested_at``, but either may run ahead of the other. A
    payment is written as unresolved immediately and updated once settled, whereas a stream-stream
    outer join would not emit it until later rows advanced the watermark. Settlements are buffered
    only until the payments stream has advanced past their ingestion time.
    """
    columns = ["transaction_id", "transaction_status", "ingested_at"]
    pending_stream = (
        identified_copies(raw_transactions, rules)
        .filter(has_status(PENDING))
        .select(columns)
    )
    settled_stream = identified_copies(updates, rules).filter(
        has_status(SUCCESS, FAILED)
    )
    combined_stream = settled_stream.select(*columns, "update_id").unionByName(
        pending_stream, allowMissingColumns=True
    )
    settlement_buffer = NumberedFolders(
        raw_transactions.sparkSession, f"{outcomes_table.folder}/early_settlements"
    )

    def resolve_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            pending_df = cached_df.filter(has_status(PENDING)).select(
                "transaction_id", col("ingested_at").alias("pending_since")
            )
            settlements = cached_df.filter(~has_status(PENDING)).withColumnsRenamed(
                {"transaction_status": "outcome", "ingested_at": "resolved_at"}
            )
            if (buffered_df := settlement_buffer.read_before(batch_id)) is not None:
                settlements = buffered_df.unionByName(settlements)
            _merge_outcomes(outcomes_table, pending_df, settlements, within_seconds)

            is_expired = (
                col("resolved_at") < pending_df.agg(F.max("pending_since")).scalar()
            )
            settlement_buffer.write(
                batch_id, settlements.filter(~is_expired.eqNullSafe(True))
            )

    return for_each_batch(combined_stream, outcomes_table.folder, resolve_batch)


def _merge_outcomes(
    outcomes_table: VersionedTable,
    pending_df: DataFrame,
    settlements: DataFrame,
    within_seconds: int,
) -> None:
    if outcomes_table.next_version() > 0:
        pending_df = (
            outcomes_table.read(matching=settlements)
            .select(pending_df.columns)
            .unionByName(pending_df)
        )
    pending_df = pending_df.groupBy("transaction_id").agg(
        F.min("pending_since").alias("pending_since")
    )
    with cached(pending_df):
        is_within_window = seconds_between("pending_since", "resolved_at").between(
            0, within_seconds
        )
        matched_df = lookup_join(
            settlements,
            pending_df,
            ["transaction_id"],
            "update_id",
            "inner",
            where=is_within_window,
        )
        candidates = pending_df.unionByName(
            matched_df, allowMissingColumns=True
        ).select(
            "transaction_id",
            "pending_since",
            coalesce("outcome", lit(UNRESOLVED)).alias("outcome"),
            "update_id",
            "resolved_at",
        )
        outcomes_table.merge(
            candidates, asc_nulls_last(["pending_since", "resolved_at", "update_id"])
        )
