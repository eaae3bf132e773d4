"""Versioned output tables, laid out as ``<root>/<layer>/<table>/<version>``.

Each write creates a numbered version (edition) in a new folder. Reads use the latest committed
version that has not been rolled back, so a failed write leaves the existing data intact and a
committed write can be undone. Table formats such as Delta support both natively and are written
in place.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import (
    children,
    list_subfolders_with_marker,
    list_committed_subfolders,
    write_text,
)
from tallyhouse.sources.scratch import scratch_folder

_FILE_FORMATS = ("parquet", "orc")
_WITHDRAWN = "_WITHDRAWN"


class UnfinishedTableError(RuntimeError):
    """Raised when a table is missing or has no committed version to read."""


@dataclass(frozen=True)
class Warehouse:
    """Named tables under one folder, in Parquet, ORC or a table format such as Delta."""

    spark: SparkSession
    root: str
    table_format: str = "parquet"

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in a new scratch folder."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def edition(self, layer: str, table: str) -> int:
        """Return the table's current version number (1-based), or 0 if it has none."""
        folder = self._folder(layer, table)
        rolled_back = list_subfolders_with_marker(self.spark, folder, _WITHDRAWN)
        return max(
            map(
                int,
                set(list_committed_subfolders(self.spark, folder)) - set(rolled_back),
            ),
            default=0,
        )

    def path(self, layer: str, table: str) -> str:
        """Return the path of the table's current data, for use by external readers."""
        if not self._has_editions:
            return self._folder(layer, table)
        if version := self.edition(layer, table):
            return self._folder(layer, table, version)
        raise UnfinishedTableError(f"No finished table at {self._folder(layer, table)}")

    def is_readable(self, layer: str, table: str) -> bool:
        """Return ``False`` only for a Parquet or ORC table with no current version."""
        return not self._has_editions or self.edition(layer, table) > 0

    def read(self, layer: str, table: str) -> DataFrame:
        """Read the table's current snapshot, which is unaffected by later writes."""
        return self.spark.read.format(self.table_format).load(self.path(layer, table))

    def replace(
        self, layer: str, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Atomically overwrite the table's data and schema, then read back the result."""
        writer = df.write.format(self.table_format).partitionBy(*partition_by)
        reader = self.spark.read.format(self.table_format)
        path = self._folder(layer, table)
        if self._has_editions:
            path = self._folder(
                layer, table, max(self._attempts(layer, table), default=0) + 1
            )
            reader = reader.schema(df.schema)
            # All versions are retained, so use zstd to save space unless the session sets a codec.
            codec = self.spark.conf.get(
                f"spark.sql.{self.table_format}.compression.codec", "zstd"
            )
            writer.save(path, compression=codec)
        else:
            writer = writer.options(
                overwriteSchema=True, partitionOverwriteMode="static"
            )
            writer.save(path, mode="overwrite")
        return reader.load(path).select(*df.columns)

    def restore(self, layer: str, table: str, version: int) -> None:
        """Roll back to ``version`` by marking later versions as withdrawn. Their files are kept."""
        if not self._has_editions:
            raise NotImplementedError(
                f"Restore {self.table_format} tables by their own history."
            )
        for later_version in sorted(
            n for n in self._attempts(layer, table) if n > version
        ):
            write_text(
                self.spark,
                f"{self._folder(layer, table, later_version)}/{_WITHDRAWN}",
                "",
            )

    @property
    def _has_editions(self) -> bool:
        return self.table_format in _FILE_FORMATS

    def _attempts(self, layer: str, table: str) -> list[int]:
        return list(
            map(int, children(self.spark, self._folder(layer, table), "[0-9]*"))
        )

    def _folder(self, layer: str, table: str, version: int | None = None) -> str:
        return f"{self.root}/{layer}/{table}" + (f"/{version:06d}" if version else "")
