"""Per-client crawl metrics: requests, hourly activity and repository mentions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodeworks.functions import messages
from lodeworks.functions.aggregates import sum_if
from lodeworks.functions.times import HOURS_PER_DAY, utc_hour
from lodeworks.operators.logs.parsing import (
    filter_failed_requests,
    filter_by_field,
    filter_http_requests,
    drop_null_repos,
)
from lodeworks.sources.workspace import materialize


def count_requests_per_client(records: DataFrame) -> DataFrame:
    """Count HTTP requests as ``download_id, n`` for each client with at least one."""
    return (
        filter_http_requests(records)
        .groupBy("download_id")
        .agg(F.count("*").alias("n"))
    )


def count_failures_per_client(records: DataFrame) -> DataFrame:
    """Count failed HTTP requests as ``download_id, n`` for each client with at least one."""
    return (
        filter_failed_requests(records)
        .groupBy("download_id")
        .agg(F.count("*").alias("n"))
    )


def get_top_clients(records: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` clients by HTTP request count, breaking ties by ascending ``download_id``."""
    return (
        count_requests_per_client(records).orderBy(F.desc("n"), "download_id").limit(k)
    )


def get_top_failing_clients(records: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` clients by failed request count, breaking ties by ascending ``download_id``."""
    return (
        count_failures_per_client(records).orderBy(F.desc("n"), "download_id").limit(k)
    )


def compute_request_stats(records: DataFrame) -> DataFrame:
    """Compute each client's HTTP request count, failure count and failure rate."""
    return (
        filter_http_requests(records)
        .groupBy("download_id")
        .agg(*messages.request_counters())
        .withColumn("failure_rate", F.col("failures") / F.col("requests"))
    )


def compute_hourly_profiles(records: DataFrame) -> DataFrame:
    """Compute each client's share of records in each of the 24 UTC hours (``profile``) and its ``peak_hour``."""
    hourly = records.groupBy("download_id", utc_hour("logged_at").alias("hour")).agg(
        F.count("*").alias("n")
    )
    counts = [sum_if(F.col("hour") == hour, "n") for hour in range(HOURS_PER_DAY)]
    clients = hourly.groupBy("download_id").agg(
        F.array(*counts).alias("counts"), F.sum("n").alias("total")
    )
    return clients.select(
        "download_id",
        F.transform("counts", lambda count: count / F.col("total")).alias("profile"),
        (F.array_position("counts", F.array_max("counts")) - 1)
        .cast("int")
        .alias("peak_hour"),
    )


def count_client_repo_mentions(mentions: DataFrame) -> DataFrame:
    """Aggregate to ``download_id, repo, mentions, failed``. Mentions without a repository key have a null ``repo``."""
    return mentions.groupBy("download_id", "repo").agg(*messages.mention_counters())


def distinct_repos(mentions: DataFrame, client: str) -> DataFrame:
    """Return the exact number of distinct repositories mentioned by ``client`` as ``n``."""
    return filter_by_field(mentions, "download_id", client).agg(
        F.count_distinct("repo").alias("n")
    )


def count_repos_per_client(mentions: DataFrame) -> DataFrame:
    """Count each client's mentions, distinct repositories, and repositories that no other client mentions."""
    mention_counts = materialize(count_client_repo_mentions(mentions).drop("failed"))
    client_repos = mention_counts.select(
        "download_id", "mentions", F.col("repo").isNotNull().alias("is_repo")
    )
    exclusivity_flags = (
        drop_null_repos(mention_counts)
        .groupBy("repo")
        .agg(
            F.min("download_id").alias("download_id"),
            (F.count("*") == 1).alias("is_sole"),
        )
        .select("download_id", "is_sole")
    )
    return (
        client_repos.unionByName(exclusivity_flags, allowMissingColumns=True)
        .groupBy("download_id")
        .agg(
            F.sum("mentions").alias("mentions"),
            F.count_if("is_repo").alias("repos"),
            F.count_if("is_sole").alias("sole_repos"),
        )
    )
