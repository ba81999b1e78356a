"""Reporting and indexing jobs for raw crawler logs in plain or compressed text files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodeworks.functions.aggregates import sum_or_zero
from lodeworks.functions.messages import DEFAULT_HOST
from lodeworks.operators.logs import parsing
from lodeworks.operators.logs.index import (
    StoredIndexes,
    validate_index_fields,
    preview_index_keys,
    record_digest,
)
from lodeworks.operators.logs.statistics import build_log_report
from lodeworks.sources.text import read_lines, read_lines_with_ids
from lodeworks.sources.workspace import materialize, new_scratch_path


def log_statistics(
    spark: SparkSession, log_path: str, host: str = DEFAULT_HOST
) -> DataFrame:
    """Report a log's line and warning counts and its most active client, hours and repository."""
    return build_log_report(parsing.parse_logs(read_lines(spark, log_path)), host)


def index_log(
    spark: SparkSession,
    log_path: str,
    client: str,
    index_path: str | None = None,
    host: str = DEFAULT_HOST,
) -> DataFrame:
    """Index a log's mentions by client and count one client's repositories by both full scan and index lookup.

    Comparing the two counts validates the index. The index is temporary unless ``index_path`` is provided.
    """
    mentions_df = materialize(
        parsing.parse_log_mentions(read_lines(spark, log_path), host)
    )
    index = StoredIndexes.build(
        mentions_df, ["download_id"], index_path or new_scratch_path(spark, "index")
    )
    index_counts_df = (
        index.lookup("download_id", client)
        .groupBy(record_digest(), "repo")
        .agg(F.count("*").alias("copies"))
        .agg(
            sum_or_zero("copies").alias("indexed_records"),
            F.count("*").alias("distinct_records"),
            F.count_distinct("repo").alias("repos_by_index"),
        )
    )
    repo_counts_df = materialize(
        parsing.drop_null_repos(mentions_df)
        .groupBy("repo")
        .agg(
            F.count("*").alias("n"),
            F.bool_or(F.col("download_id") == client).alias("by_client"),
        )
    )
    top_repo_df = repo_counts_df.orderBy(F.desc("n"), "repo").limit(1)
    return index_counts_df.select(
        F.lit(client).alias("download_id"),
        "indexed_records",
        "distinct_records",
        repo_counts_df.agg(F.count_if("by_client")).scalar().alias("repos_by_scan"),
        "repos_by_index",
        top_repo_df.select("repo").scalar().alias("top_repo"),
        top_repo_df.select("n").scalar().alias("top_repo_mentions"),
    )


def build_field_index(
    spark: SparkSession,
    log_path: str,
    index_path: str,
    fields: Sequence[str],
    distinct: bool = False,
) -> StoredIndexes:
    """Write an index of all log records for each given field, deduplicating them if ``distinct`` is set."""
    validate_index_fields(fields)
    records_df = parsing.parse_log_records(read_lines(spark, log_path))
    return StoredIndexes.build(
        records_df.distinct() if distinct else records_df, fields, index_path
    )


def look_up_records(
    spark: SparkSession, index_path: str, field: str, key: str
) -> DataFrame:
    """Return the records for a key from a stored index, without reading the source log."""
    return StoredIndexes(spark, index_path).lookup(field, key)


def preview_log(
    spark: SparkSession, log_path: str, field: str | Sequence[str], count: int = 10
) -> DataFrame:
    """Return the first ``count`` log records in file order, with their index key for ``field``.

    Multiple fields share a single scan of the log, and a ``field_name`` column identifies each row's field.
    """
    validate_index_fields([field] if isinstance(field, str) else field)
    return preview_index_keys(
        parsing.parse_log_records(read_lines_with_ids(spark, log_path)), field, count
    ).drop("line_id")
