"""Bronze layer: parse JSON lines into typed, uncleaned records with lineage metadata."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, explode, lit, when
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyhouse.functions import json_text
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.shaping import with_layer_metadata
from tallyhouse.rules import FEED_SOURCE


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``record`` (the parsed JSON object, or null) and the ``is_malformed`` flag."""
    text = col("line_text")
    # Wrapping the parse in a generator stops the optimizer from inlining it into each filter.
    parsed = lines.withColumn("record", explode(array(json_text.parse_object(text))))
    return parsed.withColumn(
        "is_malformed", col("record").isNull() & ~json_text.is_blank(text)
    )


def to_bronze_records(
    parsed: DataFrame,
    schema: StructType,
    run_time: datetime | None = None,
    source: str = FEED_SOURCE,
) -> DataFrame:
    """Return one bronze row per parsed JSON object.

    Fields not in ``schema`` are kept in ``extra_fields``, so a feed can add fields without data
    loss or a table schema change. Source lineage columns are passed through.
    """
    lineage_cols = parsed.drop("line_text", "record", "is_malformed").columns
    records = parsed.filter(col("record").isNotNull()).select(
        *lineage_cols,
        *map(_typed_field, schema),
        json_text.extract_unknown_fields(col("record"), schema.names).alias(
            "extra_fields"
        ),
        lit(source).alias("data_source"),
    )
    return with_layer_metadata(records, "bronze", run_time)


def _typed_field(column: StructField) -> Column:
    text = json_text.field(col("record"), column.name)
    value = json_text.parse_decimal(text) if column.dataType == DoubleType() else text
    return value.alias(column.name)


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return non-blank lines that are not a single JSON object, with the rejection ``reason``."""
    is_json = json_text.is_json_value(col("line_text"))
    reason = when(is_json, "not_an_object").otherwise("invalid_json")
    return (
        parsed.filter("is_malformed")
        .drop("record", "is_malformed")
        .withColumn("reason", reason)
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Count total, blank and malformed lines per file. Any malformed line rejects the file."""
    counts = (
        parse_lines(lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("total_lines"),
            count_if(json_text.is_blank(col("line_text"))).alias("blank_lines"),
            count_if("is_malformed").alias("malformed_lines"),
        )
    )
    is_valid = col("malformed_lines") == 0
    record_count = col("total_lines") - col("blank_lines")
    return counts.withColumns(
        {
            "status": when(is_valid, "landed").otherwise("rejected"),
            "landed_rows": when(is_valid, record_count).otherwise(0),
        }
    )


def rejected_files(audit: DataFrame) -> DataFrame:
    """Return the names of the files rejected by :func:`audit_files`."""
    return audit.filter(col("status") == "rejected").select("file_name")


def drop_rejected_files(lines: DataFrame, audit: DataFrame) -> DataFrame:
    """Drop all lines that belong to rejected files."""
    return lookup_join(
        lines, rejected_files(audit), ["file_name"], "line_text", "left_anti"
    )
