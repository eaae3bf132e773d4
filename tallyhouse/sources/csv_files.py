"""Lossless CSV reading and writing in the RFC 4180 dialect used by dashboards.

Nulls are written as empty fields and empty strings as ``""``.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV export at ``path``. Every part file has its own header."""
    df.write.csv(path, mode="overwrite", **_DIALECT)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export, failing if a header or value does not match ``schema``."""
    return spark.read.csv(
        path,
        schema=schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        # Empty fields are always null. With the default nullValue, "" would be read as null too.
        nullValue=uuid.uuid4().hex,
        **_DIALECT,
    )
