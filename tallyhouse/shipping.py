"""Distribute the library to executors so their Python workers can import it."""

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhouse.sources.files import write_bytes
from tallyhouse.sources.scratch import application_folder

_PACKAGE = Path(__file__).parent
_shipped_contexts = weakref.WeakSet()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library's modules to all current and future executors, once per application.

    This is a no-op if the library was itself loaded from an archive via ``--py-files``.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module in sorted(_PACKAGE.rglob("*.py")):
                archive.write(module, module.relative_to(_PACKAGE.parent))
        archive_path = (
            f"{application_folder(spark, 'library')}/{_PACKAGE.name}-modules.zip"
        )
        write_bytes(spark, archive_path, buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path)
        _shipped_contexts.add(spark.sparkContext)
