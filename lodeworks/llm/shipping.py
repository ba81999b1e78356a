"""Distribute this library to Python workers on clusters where it is not installed."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import lodeworks
from lodeworks.sources.filesystem import resolve_path
from lodeworks.sources.workspace import new_scratch_path

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship the source files to all current and future executors via the shared directory, once per application.

    Does nothing if the library was imported from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    package_dir = Path(lodeworks.__file__).parent
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    fs, zip_path = resolve_path(spark, f"{new_scratch_path(spark, 'library')}.zip")
    stream = fs.create(zip_path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(zip_path.toUri().toASCIIString())
    _shipped_app_ids.add(sc.applicationId)
