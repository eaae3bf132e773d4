"""Watermark-based incremental reads of the rows ingested since the last run."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.sources.files import read_text, write_text

logger = logging.getLogger(__name__)


def process_new_rows(
    landed: DataFrame,
    until: datetime,
    mark_file: str,
    process: Callable[[DataFrame], None],
) -> None:
    """Call ``process`` with the rows ingested after the stored watermark, up to ``until``.

    All rows up to ``until`` (UTC if naive) must already be present. The watermark advances only
    after ``process`` returns, so a failed run is replayed and ``process`` must be idempotent.
    """
    with new_rows(landed, until, mark_file) as new_df:
        if new_df is not None:
            process(new_df)


@contextmanager
def new_rows(
    landed: DataFrame, until: datetime, mark_file: str
) -> Iterator[DataFrame | None]:
    """Context manager form of :func:`process_new_rows`.

    Yields ``None`` if the watermark is already at or past ``until``.
    """
    spark = landed.sparkSession
    until = until if until.tzinfo else until.replace(tzinfo=UTC)
    watermark_text = read_text(spark, mark_file)
    # Ignore a watermark with no trailing newline, which indicates an interrupted write.
    if watermark_text and watermark_text.endswith("\n"):
        watermark = datetime.fromisoformat(watermark_text.strip())
        if watermark >= until:
            yield None
            return
        landed = landed.filter(col("ingested_at") > watermark)
    yield landed.filter(col("ingested_at") <= until)
    write_text(spark, mark_file, f"{until.isoformat()}\n")
    logger.info("Moved %s to %s", mark_file, until)
