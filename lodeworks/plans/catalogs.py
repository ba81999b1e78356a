"""Queries over the repository catalog, on its own and joined with the crawl log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodeworks.operators.catalog import history, matching
from lodeworks.operators.catalog.exports import catalog_entries
from lodeworks.operators.catalog.forks import fork_families
from lodeworks.operators.catalog.versions import CurrentCatalog
from lodeworks.plans import inputs
from lodeworks.sources.tables import read_table
from lodeworks.sources.workspace import new_output_path


def catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days_per_merge: int = 5,
) -> DataFrame:
    """Load the catalog, upsert its daily deltas in batches, and return the latest version of each id."""
    catalog = CurrentCatalog(spark, output or new_output_path(spark, "catalog"))
    catalog.merge(inputs.read_raw_lines(spark, data_dir, "repo_catalog"))
    deltas = read_table(spark, data_dir, "repo_catalog_delta")
    file_dates = sorted(
        row.file_date for row in deltas.select("file_date").distinct().collect()
    )
    for start in range(0, len(file_dates), days_per_merge):
        catalog.merge(
            deltas.filter(
                F.col("file_date").isin(file_dates[start : start + days_per_merge])
            )
        )
    return catalog.read()


def catalog_log_join(
    spark: SparkSession, data_dir: str, match_null_keys: bool = False
) -> DataFrame:
    """Join each mention of a catalogued repository to that repository's catalog fields."""
    entries = inputs.read_catalog_entries(spark, data_dir)
    mentions = inputs.read_mentions(spark, data_dir)
    return matching.join_catalog(entries, mentions, match_null_keys)


def catalog_history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time join each mention to the repository version valid at ``logged_at``, using all exports."""
    snapshot, deltas = (
        inputs.read_raw_lines(spark, data_dir, name)
        for name in ("repo_catalog", "repo_catalog_delta")
    )
    versions = history.version_history(
        catalog_entries(snapshot.unionByName(deltas, allowMissingColumns=True))
    )
    version_cols = [
        "id",
        "owner_id",
        "name",
        "language",
        "forked_from",
        "deleted",
        "valid_from",
        "valid_to",
    ]
    mentions = inputs.read_mentions(spark, data_dir).select(
        "line_id", "logged_at", "repo"
    )
    joined = history.join_as_logged(mentions, versions.select("repo", *version_cols))
    return joined.select(*mentions.columns, *version_cols)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each repository appears in the catalog, the crawl log or both."""
    return matching.coverage(
        inputs.read_catalog_entries(spark, data_dir),
        inputs.read_mentions(spark, data_dir),
    )


def language_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate crawl volume and failures by programming language."""
    return matching.language_activity(
        inputs.read_catalog_entries(spark, data_dir),
        inputs.read_mentions(spark, data_dir),
    )


def fork_family_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, depth and crawl activity of each root repository's fork tree."""
    return fork_families(
        inputs.read_catalog_entries(spark, data_dir),
        inputs.read_mentions(spark, data_dir),
    )
