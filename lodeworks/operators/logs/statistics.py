"""Aggregate log statistics by level, stage and hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodeworks.functions import messages
from lodeworks.functions.messages import API_STAGE, DEFAULT_HOST, WARNING_LEVEL
from lodeworks.functions.times import HOUR, HOURS_PER_DAY, time_bucket_start, utc_hour
from lodeworks.operators.columns import unpivot_values
from lodeworks.operators.logs.parsing import filter_by_field, with_mentioned_repo
from lodeworks.operators.ranking import top_k_per_group
from lodeworks.sources.tables import create_local_table

_TOTAL_ITEM = "all"


def count_lines(logs: DataFrame) -> DataFrame:
    """Return the number of parsed lines, including malformed ones, as ``n``."""
    return logs.agg(F.count("*").alias("n"))


def count_level(logs: DataFrame, level: str = WARNING_LEVEL) -> DataFrame:
    """Return the number of records at the given log level as ``n``."""
    return count_lines(filter_by_field(logs, "debug_level", level))


def count_stage(logs: DataFrame, stage: str = API_STAGE) -> DataFrame:
    """Return the number of records in the given retrieval stage as ``n``."""
    return count_lines(filter_by_field(logs, "retrieval_stage", stage))


def count_stage_repo_rows(logs: DataFrame, stage: str = API_STAGE) -> DataFrame:
    """Return the number of records in a stage that contain a repository token as ``n``, including duplicates."""
    return count_stage(logs.filter(messages.has_repo_word()), stage)


def count_by_level_and_stage(records: DataFrame) -> DataFrame:
    """Count records by level and stage, with each count's fraction of the stage total."""
    counts = records.groupBy("debug_level", "retrieval_stage").agg(
        F.count("*").alias("records"),
        F.count_if(messages.has_repo_word()).alias("repo_records"),
    )
    stage_total = F.sum("records").over(Window.partitionBy("retrieval_stage"))
    return counts.withColumn("stage_share", F.col("records") / stage_total)


def hourly_activity(records: DataFrame) -> DataFrame:
    """Count records by UTC hour of day across all dates, returning ``hour, n``."""
    return records.groupBy(utc_hour("logged_at").alias("hour")).agg(
        F.count("*").alias("n")
    )


def count_by_date_and_hour(records: DataFrame) -> DataFrame:
    """Count records, warnings, requests and failures by UTC date and hour."""
    return records.groupBy(
        time_bucket_start("logged_at", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("records"),
        F.count_if(messages.is_warning()).alias("warnings"),
        *messages.request_counters(),
    )


def build_log_report(logs: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Compute totals, top items and the hourly histogram in one pass, returning ``metric, item, n``.

    ``logs`` must come from ``parse_logs``, so that malformed lines contribute only to the line count.
    Each line is unpivoted into ``(metric, item)`` pairs, which are counted in a single aggregation.
    """
    is_api_stage = F.col("retrieval_stage") == API_STAGE
    total_metrics = {
        "lines": F.lit(_TOTAL_ITEM),
        "warn": F.when(messages.is_warning(), _TOTAL_ITEM),
        "api": F.when(is_api_stage, _TOTAL_ITEM),
        "api_repo": F.when(is_api_stage & messages.has_repo_word(), _TOTAL_ITEM),
    }
    metrics = {
        **total_metrics,
        "hour": F.lpad(utc_hour("logged_at").cast("string"), 2, "0"),
        "top_client": F.when(messages.is_request(), F.col("download_id")),
        "top_failing_client": F.when(
            messages.is_failed_request(), F.col("download_id")
        ),
        "top_repo": F.col("repo"),
    }
    unpivoted = (
        with_mentioned_repo(logs, host)
        .select(unpivot_values(metrics).alias("metric", "item"), F.lit(1).alias("n"))
        .filter(F.col("item").isNotNull())
    )
    zero_counts = create_local_table(
        logs.sparkSession,
        [(metric, _TOTAL_ITEM, 0) for metric in total_metrics],
        unpivoted.schema,
    )
    counts = (
        unpivoted.unionByName(zero_counts)
        .groupBy("metric", "item")
        .agg(F.sum("n").alias("n"))
    )
    ranked = top_k_per_group(counts, ["metric"], [F.desc("n"), "item"], HOURS_PER_DAY)
    return ranked.filter((F.col("metric") == "hour") | (F.col("place") == 1)).drop(
        "place"
    )
