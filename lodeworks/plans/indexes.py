"""Queries that build and read inverted indexes of the crawl log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lodeworks.operators.logs import index
from lodeworks.operators.logs.index import INDEX_FIELDS, StoredIndexes
from lodeworks.plans import inputs
from lodeworks.sources.workspace import new_output_path


def log_index_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fields: Sequence[str] = INDEX_FIELDS,
) -> DataFrame:
    """Write an inverted index of all records for each field and return the record counts per key."""
    index.validate_index_fields(fields)
    path = output or new_output_path(spark, "log-index")
    return StoredIndexes.build(
        inputs.records(spark, data_dir), fields, path
    ).key_sizes()


def log_index_lookup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    client: str = inputs.WATCHED_CLIENT,
) -> DataFrame:
    """Write an index of all repository mentions keyed by client, then look up ``client`` in it."""
    mentions = inputs.read_mentions(spark, data_dir).drop("repo")
    indexes = StoredIndexes.build(
        mentions, ["download_id"], output or new_output_path(spark, "mention-index")
    )
    return indexes.lookup("download_id", client)


def log_index_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group distinct records by the second in which they were logged."""
    return index.group_records_by_second(inputs.records(spark, data_dir))


def log_index_preview(
    spark: SparkSession, data_dir: str, field: str = "download_id"
) -> DataFrame:
    """Preview the first ten records with their index keys, as a check before building an index."""
    preview = index.preview_index_keys(inputs.records(spark, data_dir), field)
    return preview.select("line_id", *preview.drop("line_id").columns)


def inverted_index(
    spark: SparkSession, data_dir: str, field: str = "download_id"
) -> DataFrame:
    """Build an inverted index on ``field``, keeping duplicate records."""
    return index.build_inverted_index(inputs.records(spark, data_dir), field)


def inverted_index_distinct(
    spark: SparkSession, data_dir: str, field: str = "download_id"
) -> DataFrame:
    """Build a deduplicated inverted index on ``field``."""
    return index.build_distinct_inverted_index(inputs.records(spark, data_dir), field)
