"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table cuts lineage, survives the loss of any executor, and has a known size, which is what
later joins check before they broadcast it.
"""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from lodeworks.sources.filesystem import resolve_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_Arguments = ParamSpec("_Arguments")
_TempPaths = list[tuple[SparkSession, str]]

_scratch_dirs: dict[tuple[str, str], str] = {}
_scoped_temp_paths: ContextVar[_TempPaths | None] = ContextVar(
    "written_in_block", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lodeworks-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for output that outlives the application."""
    return f"{get_shared_dir(spark)}/lodeworks-output/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    shared_dir = get_shared_dir(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _scratch_dirs:
        scratch_dir = f"{shared_dir}/lodeworks-scratch-{uuid.uuid4().hex}"
        fs, hadoop_path = resolve_path(spark, scratch_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _scratch_dirs[cache_key] = scratch_dir
    return f"{_scratch_dirs[cache_key]}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, for reuse or as input to the next iteration.

    The files are kept until the enclosing :func:`temporary_tables` block exits, or else until the application ends.
    """
    return _write_and_read(
        df, new_scratch_path(df.sparkSession, "table"), _scoped_temp_paths.get()
    )


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope whose materialised tables are deleted on exit.

    Yields a function that materialises a DataFrame in the enclosing scope, so that it outlives the block.
    """
    outer_paths = _scoped_temp_paths.get()
    temp_paths = []
    token = _scoped_temp_paths.set(temp_paths)
    try:
        yield lambda df: _write_and_read(
            df, new_scratch_path(df.sparkSession, "table"), outer_paths
        )
    finally:
        _scoped_temp_paths.reset(token)
        for spark, path in temp_paths:
            _delete_path(spark, path)


def stored_result(
    step: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate a function to materialise its result and delete its intermediate tables."""

    @functools.wraps(step)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        with temporary_tables() as materialize_result:
            return materialize_result(step(*args, **kwargs))

    return wrapper


class IterationState:
    """Materialised loop state, where each iteration is computed from the previous one and replaces it."""

    def __init__(self) -> None:
        self._path: str | None = None
        self._block = _scoped_temp_paths.get()

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialise the next state, then delete the previous state written by this instance."""
        path = new_scratch_path(df.sparkSession, "state")
        stored_df = _write_and_read(df, path, self._block)
        if self._path:
            _delete_path(df.sparkSession, self._path)
        self._path = path
        return stored_df


def _write_and_read(
    df: DataFrame, path: str, temp_paths: _TempPaths | None
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back.

    Shuffle file cleanup is enabled for the write, since those files are not needed once the data is on disk.
    """
    spark = df.sparkSession
    if temp_paths is not None:
        temp_paths.append((spark, path))
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_setting)
    return spark.read.schema(df.schema).parquet(path)


def _delete_path(spark: SparkSession, scratch_path: str) -> None:
    fs, hadoop_path = resolve_path(spark, scratch_path)
    fs.delete(hadoop_path, True)
