"""Distribute the library for the few steps that run Python on the executors."""

from __future__ import annotations

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from seatledger.files import StorageFolder
from seatledger.runtime import new_scratch_path


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip this library and ship it to all current and future executors, so it need not be installed there."""
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        # The package was imported from an archive already submitted with the application.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for source_file in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    parent, _, name = new_scratch_path(spark, "library").rpartition("/")
    folder = StorageFolder(spark, parent)
    folder.create(f"{name}.zip", buffer.getvalue())
    spark.sparkContext.addPyFile(folder.path(f"{name}.zip"))
