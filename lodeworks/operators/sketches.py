"""Approximate aggregations using mergeable, bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodeworks.functions.times import utc_date

# A theta sketch keeps the 2^13 smallest hashes: exact up to 8,192 keys, with about 1.1% error beyond.
_LG_NOMINAL_ENTRIES = 13
# The maximum error of Spark's frequent-items sketch is this factor * total count / number of counters.
_FREQUENCY_ERROR_FACTOR = 3.5
_MERGE_GROUPS = 256


def build_daily_repo_sketches(mentions: DataFrame) -> DataFrame:
    """Count ``mentions`` with a non-null repo and sketch their repos (``summary``), per client and UTC date.

    A theta sketch depends only on the set of keys, so duplicates and input order do not affect it.
    """
    return (
        mentions.dropna(subset=["repo"])
        .groupBy("download_id", utc_date("logged_at").alias("log_date"))
        .agg(
            F.count("*").alias("mentions"),
            F.theta_sketch_agg("repo", _LG_NOMINAL_ENTRIES).alias("summary"),
        )
    )


def merge_repo_sketches(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Merge daily sketches into one per group. Filter the input first to select a date range."""
    return sketches.groupBy(*group_cols).agg(
        F.sum("mentions").alias("mentions"),
        F.theta_union_agg("summary", _LG_NOMINAL_ENTRIES).alias("summary"),
    )


def estimate_distinct_repos(sketches: DataFrame) -> DataFrame:
    """Replace each ``summary`` sketch with ``repos``, its estimated number of distinct repositories."""
    return sketches.withColumn("repos", F.theta_sketch_estimate("summary")).drop(
        "summary"
    )


def find_frequent_items(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Return ``column, n, total`` for every string making up at least ``share`` of the non-null values.

    Each ``n`` is within ``error * total`` of the true count, and no value with a frequency below
    ``share - error`` is reported. Both bounds are deterministic. The input is scanned once, and the per-task
    sketches are merged in two stages so that no single task receives them all.
    """
    if not 0 < error < share:
        raise ValueError("the error must be positive and below the share")
    margin = error / 2
    num_counters = math.ceil(_FREQUENCY_ERROR_FACTOR / margin)
    max_items = math.ceil(1 / (share - error))
    sketches = (
        df.dropna(subset=[column])
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(`{column}`, {num_counters})").alias(
                "summary"
            ),
            F.count("*").alias("total"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global merge would fail on it.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(summary, {num_counters})").alias("summary"),
        F.sum("total").alias("total"),
    )
    top_items = F.inline(
        F.expr(f"approx_top_k_estimate(summary, {min(max_items, num_counters)})")
    )
    is_frequent = F.col("n") >= (share - margin) * F.col("total")
    return merged.select(top_items.alias(column, "n"), "total").filter(is_frequent)
