"""Per-repository crawl metrics. Mentions without a repository key are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodeworks.functions import messages
from lodeworks.functions.times import utc_date
from lodeworks.operators.logs.parsing import drop_null_repos
from lodeworks.operators.ranking import top_k_per_group


def count_mentions_per_repo(mentions: DataFrame) -> DataFrame:
    """Count mentions per repository as ``repo, n``."""
    return drop_null_repos(mentions).groupBy("repo").agg(F.count("*").alias("n"))


def get_top_repos(mentions: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` repositories by mention count, breaking ties by ascending ``repo``."""
    return count_mentions_per_repo(mentions).orderBy(F.desc("n"), "repo").limit(k)


def summarize_repo_activity(mentions: DataFrame) -> DataFrame:
    """Return each repository's mention counts, distinct client count, and first and last mention timestamps."""
    return (
        drop_null_repos(mentions)
        .groupBy("repo")
        .agg(
            *messages.mention_counters(),
            F.count_distinct("download_id").alias("clients"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
        )
    )


def get_daily_top_repos(mentions: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most mentioned repositories per UTC date, with their counts for the previous day."""
    daily_counts = (
        drop_null_repos(mentions)
        .groupBy(utc_date("logged_at").alias("log_date"), "repo")
        .agg(F.count("*").alias("mentions"))
    )
    previous_day = (
        Window.partitionBy("repo").orderBy(F.unix_date("log_date")).rangeBetween(-1, -1)
    )
    daily_counts = daily_counts.withColumn(
        "previous_mentions", F.coalesce(F.sum("mentions").over(previous_day), F.lit(0))
    )
    ranked = top_k_per_group(
        daily_counts, ["log_date"], [F.desc("mentions"), "repo"], k
    )
    return ranked.select("log_date", "place", "repo", "mentions", "previous_mentions")
