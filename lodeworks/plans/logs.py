"""Queries over the crawl log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodeworks.functions.messages import API_STAGE, WARNING_LEVEL
from lodeworks.operators import sketches, text
from lodeworks.operators.clustering.fitting import cluster_points
from lodeworks.operators.logs import (
    clients,
    parsing,
    repositories,
    statistics,
    timelines,
)
from lodeworks.operators.logs.deliveries import compute_delivery_quality
from lodeworks.operators.logs.message_kinds import summarize_message_kinds
from lodeworks.operators.logs.outages import outages
from lodeworks.operators.similarity import nearest_rows
from lodeworks.plans import inputs
from lodeworks.sources.stored import publish_table
from lodeworks.sources.workspace import materialize, new_output_path


def log_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return parsed records partitioned by UTC date, quarantining malformed lines with a reason.

    Both are published atomically to ``output``, under ``sink=records`` and ``sink=quarantine``. Reruns are
    idempotent: an interrupted run restarts from scratch and a completed run returns the stored records,
    so no line is written twice. An output directory built from different input is rejected.
    """
    routed = parsing.route_log_lines(inputs.read_log_lines(spark, data_dir))
    path = output or new_output_path(spark, "log")
    published = publish_table(
        routed, path, partition_by=["sink", "log_date"], keep_finished=True
    )
    return published.filter(F.col("sink") == parsing.RECORDS_SINK).select(
        "line_id", *parsing.RECORD_FIELDS
    )


def parse_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-empty line into a typed row, with all five fields null for malformed lines."""
    return parsing.parse_logs(inputs.read_log_lines(spark, data_dir))


def log_parse_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-empty line leniently, keeping any fields that can be extracted."""
    return parsing.parse_logs_lenient(inputs.read_log_lines(spark, data_dir))


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, late and duplicate lines per machine and file date."""
    return compute_delivery_quality(inputs.read_delivered_log_lines(spark, data_dir))


def log_repo_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that mention a repository, with their repository keys."""
    mentions = inputs.read_mentions(spark, data_dir)
    return mentions.select(
        "line_id", "logged_at", "download_id", "retrieval_stage", "repo"
    )


def http_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all HTTP requests made by the crawlers."""
    return inputs.read_requests(spark, data_dir)


def log_failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all failed HTTP requests for investigation or retry."""
    return parsing.parse_log_failures(inputs.read_log_lines(spark, data_dir))


def count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-empty lines, including malformed ones."""
    return statistics.count_lines(
        parsing.drop_empty_lines(inputs.read_log_lines(spark, data_dir))
    )


def count_level(
    spark: SparkSession, data_dir: str, level: str = WARNING_LEVEL
) -> DataFrame:
    """Count the records at the given log level (warnings by default)."""
    return statistics.count_level(
        inputs.records(spark, data_dir, containing=level), level
    )


def count_stage(
    spark: SparkSession, data_dir: str, stage: str = API_STAGE
) -> DataFrame:
    """Count the records from the given stage (the API client stage by default)."""
    return statistics.count_stage(
        inputs.records(spark, data_dir, containing=stage), stage
    )


def count_stage_repo_rows(
    spark: SparkSession, data_dir: str, stage: str = API_STAGE
) -> DataFrame:
    """Count the records from the given stage whose message contains a repository keyword."""
    return statistics.count_stage_repo_rows(
        inputs.records(spark, data_dir, containing=stage), stage
    )


def log_level_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by log level and stage to show where warnings and errors originate."""
    return statistics.count_by_level_and_stage(inputs.records(spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by UTC hour of day across all dates."""
    return statistics.hourly_activity(inputs.records(spark, data_dir))


def client_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the HTTP request count, failure count and failure rate per client."""
    return clients.compute_request_stats(inputs.read_requests(spark, data_dir))


def top_clients(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Return the top ``k`` clients by HTTP request count."""
    return clients.get_top_clients(inputs.read_requests(spark, data_dir), k)


def top_failing_clients(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Return the top ``k`` clients by failed HTTP request count."""
    return clients.get_top_failing_clients(log_failed_requests(spark, data_dir), k)


def top_repos(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Return the top ``k`` repositories by mention count."""
    return repositories.get_top_repos(inputs.read_mentions(spark, data_dir), k)


def top_repos_per_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each day's top ``k`` repositories by mention count, with the previous day's counts."""
    return repositories.get_daily_top_repos(inputs.read_mentions(spark, data_dir), k)


def repo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the mentions, distinct clients and crawl time range of each repository."""
    return repositories.summarize_repo_activity(inputs.read_mentions(spark, data_dir))


def distinct_repos(
    spark: SparkSession, data_dir: str, client: str = inputs.WATCHED_CLIENT
) -> DataFrame:
    """Count the distinct repositories crawled by ``client``."""
    mentions = parsing.extract_repo_mentions(
        inputs.records(spark, data_dir, containing=client)
    )
    return clients.distinct_repos(mentions, client)


def client_distinct_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct repositories per client and how many are exclusive to that client."""
    return clients.count_repos_per_client(inputs.read_mentions(spark, data_dir))


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's records, splitting on inactivity gaps longer than 30 minutes."""
    return timelines.sessionize_clients(inputs.records(spark, data_dir))


def repo_failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each failed request to the next successful one for the same repository."""
    return timelines.compute_failure_recovery(inputs.read_requests(spark, data_dir))


def client_similarity(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each client's ``k`` most similar clients by repository mentions, to detect redundant crawling."""
    mention_counts = clients.count_client_repo_mentions(
        parsing.drop_null_repos(inputs.read_mentions(spark, data_dir))
    )
    cells = materialize(
        mention_counts.select("download_id", "repo", "mentions").toDF("i", "j", "v")
    )
    return nearest_rows(cells, k).toDF(
        "download_id", "place", "other_id", "cosine", "shared_repos"
    )


def client_activity_clusters(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Group clients into five clusters by their hourly activity profiles."""
    profiles = materialize(
        clients.compute_hourly_profiles(inputs.records(spark, data_dir))
    )
    assignments = cluster_points(
        profiles.withColumn("features", F.col("profile")), "download_id", seed=seed
    )
    return assignments.select(*profiles.columns, "cluster_no")


def log_message_word_pairs(
    spark: SparkSession, data_dir: str, k: int = 20
) -> DataFrame:
    """Return the top ``k`` bigrams in each stage's messages, to show what the stage typically logs."""
    tokenized = text.tokenize(inputs.records(spark, data_dir), "rest")
    return text.get_top_bigrams(tokenized, "retrieval_stage", k)


def log_message_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the message kinds in the crawl log, flagging rare, new and failure-related kinds."""
    return summarize_message_kinds(inputs.records(spark, data_dir))


def worker_message_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the message kinds in the worker log, to surface new failures introduced by a release."""
    return summarize_message_kinds(
        parsing.parse_log_records(inputs.read_raw_lines(spark, data_dir, "worker_log"))
    )


def log_outage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages, where requests fail across many clients at once, and report the impact of each."""
    return outages(inputs.read_requests(spark, data_dir))


def approx_distinct_repos(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate each client's distinct repositories per day and overall."""
    daily_sketches = sketches.build_daily_repo_sketches(
        inputs.read_mentions(spark, data_dir)
    )
    published = publish_table(
        daily_sketches, output or new_output_path(spark, "repo-summaries")
    )
    by_day = published.withColumn("period", F.col("log_date").cast("string")).drop(
        "log_date"
    )
    overall = sketches.merge_repo_sketches(published, "download_id").withColumn(
        "period", F.lit("all")
    )
    estimates = sketches.estimate_distinct_repos(by_day.unionByName(overall))
    return estimates.select("download_id", "period", "mentions", "repos")


def approx_top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which repositories account for at least 0.5% of all mentions, using bounded memory."""
    frequent_repos = sketches.find_frequent_items(
        inputs.read_mentions(spark, data_dir), "repo", share=0.005, error=0.001
    )
    return frequent_repos.withColumnRenamed("n", "mentions")
