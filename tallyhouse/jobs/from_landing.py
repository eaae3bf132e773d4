"""Build job inputs (feed files and a warehouse) from the tables in a landing folder."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallyhouse.jobs.stages import STAGES, run_stage
from tallyhouse.jobs.together import for_each_table
from tallyhouse.schemas import FEEDS
from tallyhouse.sources.feeds import write_feed_files
from tallyhouse.sources.landing import read_landed, read_landed_lines
from tallyhouse.sources.scratch import temporary_folder
from tallyhouse.sources.warehouse import Warehouse


@contextmanager
def unpacked_feeds(
    spark: SparkSession, data_dir: str, feeds: Iterable[str] = FEEDS
) -> Iterator[list[str]]:
    """Unpack the archived lines of ``feeds`` into files; yield one temporary folder per feed."""
    with temporary_folder(spark, "feeds") as root:

        def unpack(feed: str) -> str:
            write_feed_files(read_landed_lines(spark, data_dir, feed), f"{root}/{feed}")
            return f"{root}/{feed}"

        yield list(for_each_table(spark, feeds, unpack).values())


def build_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Load both raw tables into a scratch warehouse as bronze and run all downstream stages."""
    warehouse = Warehouse.in_scratch(spark)

    def write_bronze(feed: str) -> None:
        warehouse.replace("bronze", feed, read_landed(spark, data_dir, f"raw_{feed}"))

    for_each_table(spark, FEEDS, write_bronze)
    for stage in STAGES[1:]:
        run_stage(stage, warehouse)
    return warehouse
