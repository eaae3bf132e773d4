"""Read and write directories of JSON Lines files.

A feed directory holds either plain files, or one ``file_name=<name>`` partition per file with
any number of part files. The partitioned layout lets many tasks write one large file.

A byte order mark (BOM) at the start of a plain file is part of its encoding and is dropped.
Anywhere else, including in any archived line, it is part of the line and makes it malformed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, replace, url_decode, when

from tallyhouse.sources.files import has_entry


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a feed as one row per line, with ``file_name`` and ``line_text`` columns."""
    reader = spark.read.option("lineSep", "\n")
    if has_entry(spark, path, "file_name=*"):
        lines = reader.schema("value string, file_name string").text(path)
        file_name = coalesce("file_name", lit(""))
    else:
        lines = reader.text(path)
        # Spark URI-encodes the name but leaves "+" literal. Escape it to avoid decoding to a space.
        file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return lines.select(file_name.alias("file_name"), col("value").alias("line_text"))


def write_feed_files(lines: DataFrame, path: str) -> None:
    """Write archived lines to a new feed directory, partitioned by file name, without a shuffle."""
    # An embedded LF would split the line. Replace it with CR, which JSON treats the same way.
    text = replace("line_text", lit("\n"), lit("\r"))
    # Any line may start a part file. Prepend a space, which JSON ignores, to preserve its BOM.
    text = when(text.startswith("\ufeff"), concat(lit(" "), text)).otherwise(text)
    lines.select("file_name", text).write.partitionBy("file_name").text(path)
