"""Discover predefined queries and run them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lodeworks.plans import (
    catalogs,
    clusters,
    corpus,
    indexes,
    logs,
    matrices,
    projections,
)
from lodeworks.sources.filesystem import require_path_available
from lodeworks.sources.stored import publish_table

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions in ``lodeworks.plans`` that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in (logs, indexes, catalogs, corpus, matrices, clusters, projections)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def store_query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a predefined query on a directory of tables and write the result as Parquet."""
    require_path_available(spark, output)
    publish_table(discover_queries()[name](spark, data_dir), output)
