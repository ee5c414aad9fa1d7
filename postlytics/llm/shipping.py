"""Make this package importable in the executors' Python workers, regardless of where the session was started."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from postlytics.sources.folders import Folder
from postlytics.sources.scratch import ScratchSpace

_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = f"{_PACKAGE.name}.zip"


def ship_package(spark: SparkSession) -> None:
    """Zip the package sources and distribute them to the executors, unless already added (e.g. via ``--py-files``)."""
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(
        file.endswith(f"/{_ARCHIVE}") for file in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE.parent))
    sc.addPyFile(
        Folder(spark, ScratchSpace(spark).path(_ARCHIVE))
        .write_bytes(buffer.getvalue())
        .path
    )
