"""Real-time metrics over event-time windows.

A metric is emitted as soon as its window has an event, and is updated when late events arrive.
Only about one day of windows is open at any time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_seconds, window
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.measures import percent, status_count, status_units
from tallyhouse.functions.money import TOTAL_UNITS_TYPE, from_units
from tallyhouse.functions.predicates import is_outage
from tallyhouse.functions.times import HOUR, period_number
from tallyhouse.plans.gold import enrich_merchant_totals, prune_merchants_for_batch
from tallyhouse.rules import FAILED, SUCCESS
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.streaming.events import event_time_watermark
from tallyhouse.streaming.sinks import IncrementalResultTable, cached, for_each_batch

METHOD_WINDOW_KEYS = ("window_start", "payment_method")


def maintain_method_health(
    events: DataFrame, table: VersionedTable
) -> DataStreamWriter:
    """Maintain failure metrics and outage alerts per payment method.

    Windows are one hour long and slide every 15 minutes.
    """
    health_metrics = (
        events.groupBy(
            window("transaction_timestamp", "1 hour", "15 minutes"), "payment_method"
        )
        .agg(count("*").alias("payments"), status_count(FAILED).alias("failed"))
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "payment_method",
            "payments",
            "failed",
            percent("failed", "payments").alias("failure_rate"),
            is_outage(col("failed"), col("payments")).alias("is_alert"),
        )
    )
    return for_each_batch(
        health_metrics, table.folder, lambda batch_df, _: table.put(batch_df), "update"
    )


def maintain_category_hours(
    events: DataFrame, merchants: DataFrame, hours: IncrementalResultTable
) -> DataStreamWriter:
    """Maintain payment count and GMV per merchant category in hourly tumbling windows.

    Joining the stream directly to a large dimension table would shuffle all merchants in every
    batch. Instead, each batch is pre-aggregated by merchant and only those merchants are looked up.
    """

    def update_hourly_totals(batch_df: DataFrame, batch_id: int) -> None:
        hour = period_number("transaction_timestamp", HOUR).alias("hour")
        merchant_totals = batch_df.groupBy(hour, "merchant_id").agg(
            count("*").alias("payments"), status_units(SUCCESS).alias("units")
        )
        with cached(merchant_totals) as cached_df:
            enriched_df = enrich_merchant_totals(
                cached_df, prune_merchants_for_batch(cached_df, merchants)
            )
            enriched_df = enriched_df.select(
                "hour", "merchant_category", "payments", "units"
            )
            totals = (
                hours.with_open_rows(batch_id, enriched_df)
                .groupBy("hour", "merchant_category")
                .agg(
                    F.sum("payments").alias("payments"),
                    F.sum("units").cast(TOTAL_UNITS_TYPE).alias("units"),
                )
            )
            hour_start = col("hour") * HOUR
            hours.write(
                batch_id,
                totals,
                is_settled=hour_start + HOUR
                <= event_time_watermark(cached_df, hour_start),
            )

    return for_each_batch(events, hours.folder, update_hourly_totals)


def read_hourly_category_metrics(hours: IncrementalResultTable) -> DataFrame:
    """Return hourly payment count and GMV per merchant category, including open windows."""
    return hours.read().select(
        timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
        "merchant_category",
        "payments",
        from_units(col("units")).alias("gmv"),
    )
