"""Directory and JSON file utilities for any file system that Spark can access.

Outputs are written to a hidden staging path next to their destination and renamed once complete.
A destination therefore either does not exist or is complete, and nothing is ever overwritten.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and the fully qualified ``Path`` for a path or URI."""
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(str(path))
    fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_suffixes(spark: SparkSession, directory: str, prefix: str) -> list[str]:
    """Return the sorted suffixes of entries named ``<prefix><suffix>``, or ``[]`` if the directory is missing."""
    fs, hadoop_path = resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(
        name.removeprefix(prefix) for name in names if name.startswith(prefix)
    )


def max_numeric_suffix(spark: SparkSession, directory: str, prefix: str) -> int | None:
    """Return the highest ``n`` among directory entries named ``<prefix><n>``, or ``None`` if there are none."""
    return max(map(int, list_suffixes(spark, directory, prefix)), default=None)


def require_path_available(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists and will not be overwritten")


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path for a file or directory, and rename it to ``path`` if the block succeeds.

    Each attempt uses a unique staging path, so partial files from a killed run never end up in the
    output of the next.
    """
    require_path_available(spark, path)
    fs, destination = resolve_path(spark, path)
    staging_path = f"{destination.getParent().toString()}/.staging-{uuid.uuid4().hex}"
    _, staging_hadoop_path = resolve_path(spark, staging_path)
    try:
        yield staging_path
        require_path_available(spark, path)
        if not fs.rename(staging_hadoop_path, destination):
            raise OSError(f"could not move the finished output to {path}")
    except BaseException:
        fs.delete(staging_hadoop_path, True)
        raise


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Atomically write a small JSON document, such as a fitted model."""
    with publishing(spark, path) as staging_path:
        fs, hadoop_path = resolve_path(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a JSON document written by :func:`write_json`."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
