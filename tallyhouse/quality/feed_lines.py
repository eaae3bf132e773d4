"""Line-level checks of the JSON feeds: permissive ingestion and schema drift detection."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from tallyhouse.functions.json_text import infer_field_types
from tallyhouse.jobs.together import for_each_table
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import with_running_totals
from tallyhouse.operators.shaping import union_all
from tallyhouse.plans import bronze
from tallyhouse.schemas import FEEDS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse


def ingest_with_quarantine(
    feeds: Mapping[str, DataFrame],
    warehouse: Warehouse,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write each feed's well-formed records to bronze and return the stored quarantine table.

    Unlike strict ingestion, this rejects only the malformed line rather than its whole file.
    """
    run_time = run_time or datetime.now(UTC)

    def ingest_feed(feed: str) -> DataFrame:
        parsed = bronze.parse_lines(feeds[feed])
        warehouse.replace(
            "bronze", feed, bronze.to_bronze_records(parsed, FEEDS[feed], run_time)
        )
        return _with_line_numbers(
            materialize(bronze.malformed_lines(parsed)), feeds[feed]
        ).select(
            lit(feed).alias("feed"),
            "line_id",
            "file_name",
            "line_number",
            "line_text",
            "reason",
        )

    quarantined = for_each_table(warehouse.spark, feeds, ingest_feed)
    return warehouse.replace(
        "quarantine", "feed_lines", union_all(quarantined.values())
    )


def _with_line_numbers(malformed: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each malformed line's number in its file, sorting only the line ids of affected files."""
    affected_files = malformed.select("file_name").distinct()
    line_ids = lookup_join(
        lines, affected_files, ["file_name"], "line_id", "left_semi"
    ).select("file_name", "line_id", lit(1).alias("lines"))
    numbered = with_running_totals(line_ids, ["file_name"], ["line_id"], ["lines"])
    return malformed.join(
        numbered.selectExpr("line_id", "running_lines AS line_number"), "line_id"
    )


def observed_fields(feed: str, lines: DataFrame) -> DataFrame:
    """Return the counts and first file for each top-level field and JSON type in a feed."""
    fields = explode(infer_field_types(col("line_text"))).alias(
        "field_name", "json_type"
    )
    per_file = lines.select("file_name", fields).groupBy(
        "file_name", "field_name", "json_type"
    )
    return (
        per_file.count()
        .groupBy(lit(feed).alias("feed"), "field_name", "json_type")
        .agg(
            F.sum("count").alias("records"),
            count("*").alias("files"),
            F.min("file_name").alias("first_file"),
            col("field_name").isin(FEEDS[feed].names).alias("is_expected"),
        )
    )
