"""Incrementally maintained tables, run on a schedule as an alternative to a full refresh."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.incremental.derived import refresh_daily_trend, refresh_merchant_totals
from tallyhouse.incremental.progress import new_rows
from tallyhouse.incremental.transactions import (
    apply_corrections,
    merge_landed_payments,
    payments_table,
)
from tallyhouse.rules import DEFAULT_RULES, CleansingRules
from tallyhouse.sources.versioned import VersionedTable


class Ledger:
    """The corrected payments, daily trend and merchant totals tables stored under ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: CleansingRules = DEFAULT_RULES,
        partition_days: int = 1,
    ):
        self.payments = payments_table(spark, f"{folder}/payments", partition_days)
        self.daily_trend = VersionedTable(
            spark, f"{folder}/daily_trend", ["transaction_date"]
        )
        self.merchant_totals = VersionedTable(
            spark, f"{folder}/merchant_totals", ["merchant_id"]
        )
        self._rules = rules

    def catch_up(
        self, bronze_df: DataFrame, updates_df: DataFrame, until: datetime
    ) -> None:
        """Merge new payments and corrections ingested up to ``until``. Idempotent."""
        folder = self.payments.folder
        with (
            new_rows(
                updates_df, until, f"{folder}/corrected_until.txt"
            ) as new_updates_df,
            new_rows(bronze_df, until, f"{folder}/loaded_until.txt") as new_payments_df,
        ):
            # Commit both as one version, since each version triggers a recompute of the
            # affected days and merchants.
            if new_payments_df is not None:
                merge_landed_payments(
                    self.payments, new_payments_df, self._rules, new_updates_df
                )
            elif new_updates_df is not None:
                apply_corrections(self.payments, new_updates_df, self._rules)
        refresh_daily_trend(self.daily_trend, self.payments)
        refresh_merchant_totals(self.merchant_totals, self.payments)
