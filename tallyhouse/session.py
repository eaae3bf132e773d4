"""SparkSession helpers. The library works in any session; these settings are optional tuning."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Results are always in UTC. This makes Spark display them in UTC too.
    "spark.sql.session.timeZone": "UTC",
    # The default timestamp encoding has no statistics, so time filters could not skip any data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Read row counts of stored tables from the Parquet footers.
    "spark.sql.parquet.aggregatePushdown": "true",
    # Keep a few years of daily sketches in the hash table to avoid sorting all payments.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``settings``, applying recommended values to unset keys."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` to the session and restore the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
