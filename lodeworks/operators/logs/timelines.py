"""Time-ordered log analysis: sessionization and failure recovery.

A window over the raw records of a hot client or repository would send them all to one task. Both
operators pre-aggregate into time buckets, so a window partition holds at most one row per bucket.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodeworks.functions import messages
from lodeworks.functions.aggregates import sum_each
from lodeworks.functions.messages import DEFAULT_HOST
from lodeworks.functions.times import DAY, time_bucket
from lodeworks.operators.joins import skew_aware_join, join_lookups
from lodeworks.operators.logs.parsing import (
    filter_http_requests,
    drop_null_repos,
    extract_repo_mentions,
    with_mentioned_repo,
)
from lodeworks.sources.workspace import materialize

_CLIENT_SLOT_KEYS = ["download_id", "slot"]
_REPO_DAY_KEYS = ["repo", "day"]
_REPO_SECOND_KEYS = ["repo", "day", "logged_at"]


def sessionize_clients(
    records: DataFrame, gap_seconds: int = 1800, host: str = DEFAULT_HOST
) -> DataFrame:
    """Return one row per client session. A session ends after more than ``gap_seconds`` of inactivity.

    Time buckets are ``gap_seconds`` long, so a client's records in one bucket always share a session.
    """
    if gap_seconds < 1:
        raise ValueError("the gap must be at least one second")
    bucket_stats = materialize(
        with_mentioned_repo(records, host)
        .groupBy(
            "download_id", time_bucket("logged_at", gap_seconds).alias("slot"), "repo"
        )
        .agg(
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
            F.count("*").alias("records"),
            *messages.request_counters(),
        )
    )
    return (
        skew_aware_join(
            bucket_stats,
            materialize(_assign_session_numbers(bucket_stats, gap_seconds)),
            _CLIENT_SLOT_KEYS,
        )
        .groupBy("download_id", "session")
        .agg(
            *_time_range_aggregations(),
            *sum_each("records", "requests", "failures"),
            F.count_distinct("repo").alias("repos"),
        )
        .drop("session")
    )


def compute_failure_recovery(records: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """For each failed request, keyed by ``line_id``, find the next successful request to the same repository.

    Timestamps have one-second resolution, so the window per repository and day has at most 86,400 rows. A
    failure with no later success on the same day falls back to the first success on a later day.
    """
    requests = drop_null_repos(
        extract_repo_mentions(filter_http_requests(records), host)
    ).select(
        "repo",
        time_bucket("logged_at", DAY).alias("day"),
        "logged_at",
        F.when(messages.is_failed_request(), F.col("line_id")).alias("failed_line"),
    )
    requests = materialize(requests)
    failures = join_lookups(
        requests.filter(F.col("failed_line").isNotNull()),
        (
            materialize(_find_next_success(requests, _REPO_SECOND_KEYS, "same_day")),
            _REPO_SECOND_KEYS,
        ),
        (
            materialize(_find_next_success(requests, _REPO_DAY_KEYS, "later_day")),
            _REPO_DAY_KEYS,
        ),
    )
    recovered_at = F.coalesce("same_day", "later_day")
    return failures.select(
        F.col("failed_line").alias("line_id"),
        "repo",
        F.col("logged_at").alias("failed_at"),
        recovered_at.alias("recovered_at"),
        (F.unix_seconds(recovered_at) - F.unix_seconds("logged_at")).alias(
            "wait_seconds"
        ),
    )


def _time_range_aggregations() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]


def _assign_session_numbers(bucket_stats: DataFrame, gap_seconds: int) -> DataFrame:
    """Assign a ``session`` number to each client time bucket using a running count of inactivity gaps."""
    client_window = Window.partitionBy("download_id").orderBy("slot")
    idle_seconds = F.unix_seconds("started_at") - F.unix_seconds(
        F.lag("ended_at").over(client_window)
    )
    return (
        bucket_stats.groupBy(*_CLIENT_SLOT_KEYS)
        .agg(*_time_range_aggregations())
        .withColumn("after_break", idle_seconds > gap_seconds)
        .select(
            *_CLIENT_SLOT_KEYS,
            F.count_if("after_break").over(client_window).alias("session"),
        )
    )


def _find_next_success(
    requests: DataFrame, bucket_keys: list[str], output_col: str
) -> DataFrame:
    """For each time bucket with a failure, return the earliest success in a later bucket as ``output_col``.

    The window is ordered by the last column in ``bucket_keys`` and partitioned by the others.
    """
    *partition_cols, time_col = bucket_keys
    is_failure = F.col("failed_line").isNotNull()
    lookahead_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(F.desc(time_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        requests.groupBy(*bucket_keys)
        .agg(
            F.min(F.when(~is_failure, F.col("logged_at"))).alias("success_at"),
            F.bool_or(is_failure).alias("has_failure"),
        )
        .withColumn(output_col, F.min("success_at").over(lookahead_window))
        .filter("has_failure")
        .select(*bucket_keys, output_col)
    )
