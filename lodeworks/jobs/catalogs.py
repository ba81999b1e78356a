"""Jobs that process a repository catalog stored as unquoted CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodeworks.functions.messages import DEFAULT_HOST
from lodeworks.operators.catalog import exports
from lodeworks.operators.catalog.matching import join_catalog, join_counts
from lodeworks.operators.logs.parsing import parse_log_mentions
from lodeworks.sources.filesystem import require_path_available
from lodeworks.sources.stored import publish_table
from lodeworks.sources.text import read_lines
from lodeworks.sources.workspace import materialize, temporary_tables


def ingest_catalog(
    spark: SparkSession, catalog_path: str, output: str, host: str = DEFAULT_HOST
) -> DataFrame:
    """Write a catalog as typed entries with repository keys, and return the stored entries.

    Valid entries go to the ``sink=entries`` partition. Invalid lines go to ``sink=quarantine`` with a reason.
    """
    routed_df = exports.route_catalog_lines(read_lines(spark, catalog_path), host)
    published_df = publish_table(routed_df, output, partition_by=["sink"])
    return published_df.filter(F.col("sink") == exports.ENTRIES_SINK).select(
        *exports.ENTRY_FIELDS, "repo"
    )


def count_catalog_matches(
    spark: SparkSession, log_path: str, catalog_path: str, host: str = DEFAULT_HOST
) -> DataFrame:
    """Count the matches between a log and a catalog, and how many of them report a failure."""
    entries = exports.catalog_entries(read_lines(spark, catalog_path), host)
    return join_counts(entries, parse_log_mentions(read_lines(spark, log_path), host))


def export_catalog_matches(
    spark: SparkSession,
    log_path: str,
    catalog_path: str,
    output: str,
    match_null_keys: bool = False,
    host: str = DEFAULT_HOST,
) -> DataFrame:
    """Join catalog entries to log records on the repository key and write the result."""
    require_path_available(spark, output)
    with temporary_tables():
        entries = exports.catalog_entries(read_lines(spark, catalog_path), host)
        mentions = materialize(parse_log_mentions(read_lines(spark, log_path), host))
        return publish_table(join_catalog(entries, mentions, match_null_keys), output)
