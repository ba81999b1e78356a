"""Join catalog entries to log mentions on the repository key.

The join is many-to-many, so a hot key can produce a very large number of rows. Only :func:`join_catalog`
performs the row-level join; the reports multiply per-key counts instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodeworks.functions import messages
from lodeworks.functions.aggregates import sum_or_zero
from lodeworks.functions.strings import null_if_empty
from lodeworks.operators.catalog.exports import ENTRY_FIELDS
from lodeworks.operators.joins import skew_aware_join
from lodeworks.operators.logs.clients import count_client_repo_mentions
from lodeworks.operators.logs.parsing import drop_null_repos
from lodeworks.sources.workspace import materialize


def join_catalog(
    entries: DataFrame, mentions: DataFrame, match_null_keys: bool = False
) -> DataFrame:
    """Inner join catalog entries to mentions on ``repo``.

    If ``match_null_keys`` is set, the join is null-safe: null keys match each other.
    """
    entries = materialize(entries.select("repo", *ENTRY_FIELDS))
    columns = [*entries.columns, *mentions.drop("repo").columns]
    if not match_null_keys:
        return skew_aware_join(
            drop_null_repos(mentions), drop_null_repos(entries), ["repo"]
        ).select(*columns)
    # Valid keys are never empty, so the empty string is a safe sentinel for null.
    joined = skew_aware_join(
        mentions.fillna({"repo": ""}), entries.fillna({"repo": ""}), ["repo"]
    )
    return joined.withColumn("repo", null_if_empty(F.col("repo"))).select(*columns)


def join_counts(entries: DataFrame, mentions: DataFrame) -> DataFrame:
    """Count the rows and failures :func:`join_catalog` would return, with and without ``match_null_keys``."""

    def build_counts_struct(match_null_keys: bool) -> Column:
        matching_entries = F.when(
            F.col("repo").isNotNull() | F.lit(match_null_keys), F.col("entries")
        )
        return F.struct(
            F.lit(match_null_keys).alias("match_null_keys"),
            sum_or_zero(matching_entries * F.col("mentions")).alias("joined"),
            sum_or_zero(matching_entries * F.col("failed")).alias("joined_failed"),
        )

    totals = _count_by_repo(entries, mentions).agg(
        F.array(build_counts_struct(False), build_counts_struct(True)).alias("outcomes")
    )
    return totals.select(F.inline("outcomes"))


def coverage(entries: DataFrame, mentions: DataFrame) -> DataFrame:
    """Classify each repository key as present in the catalog, the log, or both."""
    category = (
        F.when(F.col("mentions") == 0, "catalog_only")
        .when(F.col("entries") == 0, "log_only")
        .otherwise("both")
    )
    return drop_null_repos(_count_by_repo(entries, mentions)).select(
        "repo", "entries", "mentions", category.alias("coverage")
    )


def language_activity(entries: DataFrame, mentions: DataFrame) -> DataFrame:
    """Count entries, crawled entries, joined rows, failures and distinct clients per ``language``."""
    entry_counts = materialize(
        entries.groupBy("language", "repo").agg(F.count("*").alias("entries"))
    )
    matches = skew_aware_join(
        materialize(count_client_repo_mentions(drop_null_repos(mentions))),
        drop_null_repos(entry_counts),
        ["repo"],
    )
    repo_totals = matches.groupBy("language", "repo").agg(
        F.max("entries").alias("crawled_entries"),
        F.sum(F.col("entries") * F.col("mentions")).alias("joined"),
        F.sum(F.col("entries") * F.col("failed")).alias("joined_failed"),
    )
    clients = (
        matches.select("language", "download_id")
        .distinct()
        .withColumn("clients", F.lit(1))
    )
    metric_columns = [
        "entries",
        "crawled_entries",
        "joined",
        "joined_failed",
        "clients",
    ]
    return (
        entry_counts.unionByName(repo_totals, allowMissingColumns=True)
        .unionByName(clients, allowMissingColumns=True)
        .groupBy("language")
        .agg(*[sum_or_zero(name).alias(name) for name in metric_columns])
    )


def _count_by_repo(entries: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return ``repo, entries, mentions, failed`` for every key in either input, including the null key."""
    entry_flags = entries.select("repo", F.lit(True).alias("is_entry"))
    mention_flags = mentions.select(
        "repo", messages.reports_failure().alias("is_failure")
    )
    return (
        entry_flags.unionByName(mention_flags, allowMissingColumns=True)
        .groupBy("repo")
        .agg(
            F.count("is_entry").alias("entries"),
            F.count("is_failure").alias("mentions"),
            F.count_if("is_failure").alias("failed"),
        )
    )
