"""Group repositories into fork families: a root repository and all of its direct and transitive forks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodeworks.functions.aggregates import sum_or_zero
from lodeworks.operators.catalog.versions import get_latest_versions
from lodeworks.operators.graphs import find_roots
from lodeworks.operators.joins import skew_aware_join
from lodeworks.operators.logs.repositories import count_mentions_per_repo
from lodeworks.sources.workspace import materialize

# Sentinel that exports write in ``forked_from`` when a repository is not a fork.
_NO_PARENT = "NULL"


def fork_families(entries: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return ``root_id, members, max_depth, mentions`` per fork family, using the latest version of each id.

    Mentions of a ``repo`` key shared by several members are counted once. Entries whose parent chain leads to
    a cycle are excluded.
    """
    parent = F.nullif(F.col("forked_from"), F.lit(_NO_PARENT))
    repos = get_latest_versions(entries).select(
        F.col("id").alias("node"), parent.alias("parent"), "repo"
    )
    family_repos = materialize(
        find_roots(materialize(repos))
        .groupBy(F.col("root").alias("root_id"), "repo")
        .agg(F.count("*").alias("members"), F.max("depth").alias("depth"))
    )
    return (
        skew_aware_join(
            family_repos,
            materialize(count_mentions_per_repo(mentions)),
            ["repo"],
            "left",
        )
        .groupBy("root_id")
        .agg(
            F.sum("members").alias("members"),
            F.max("depth").alias("max_depth"),
            sum_or_zero("n").alias("mentions"),
        )
    )
