"""Outage detection: find periods in which requests failed across many clients at once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodeworks.functions import messages
from lodeworks.functions.aggregates import sum_each
from lodeworks.functions.messages import DEFAULT_HOST
from lodeworks.functions.times import time_bucket
from lodeworks.operators.joins import skew_aware_join
from lodeworks.operators.logs.parsing import with_mentioned_repo
from lodeworks.operators.ranking import with_row_index
from lodeworks.sources.workspace import materialize, stored_result


@stored_result
def outages(
    requests: DataFrame,
    slot_seconds: int = 600,
    min_clients: int = 3,
    host: str = DEFAULT_HOST,
) -> DataFrame:
    """Return one row per run of consecutive down time slots, with counts of affected clients and repositories.

    A slot is down if at least half of its requests failed and the failures span at least ``min_clients`` clients.
    """
    is_failed = messages.is_failed_request()
    affected_columns = [
        F.when(is_failed, F.col(name)).alias(name) for name in ("download_id", "repo")
    ]
    grouped = with_mentioned_repo(requests, host).groupBy(
        time_bucket("logged_at", slot_seconds).alias("slot"), *affected_columns
    )
    counts = materialize(grouped.agg(*messages.request_counters()))

    aggregations = [
        *sum_each("requests", "failures"),
        F.count_distinct("download_id").alias("clients"),
    ]
    is_down = (2 * F.col("failures") >= F.col("requests")) & (
        F.col("clients") >= min_clients
    )
    down_slots = (
        counts.groupBy("slot")
        .agg(*aggregations)
        .filter(is_down)
        .select("slot")
        .orderBy("slot")
    )
    # Gaps and islands: slot minus row index is constant within a run of consecutive slots.
    runs = with_row_index(down_slots, "number", F.spark_partition_id()).selectExpr(
        "slot", "slot - number AS run"
    )
    return (
        skew_aware_join(counts, materialize(runs), ["slot"])
        .groupBy("run")
        .agg(
            F.timestamp_seconds(F.min("slot") * slot_seconds).alias("started_at"),
            F.timestamp_seconds((F.max("slot") + 1) * slot_seconds).alias("ended_at"),
            *aggregations,
            F.count_distinct("repo").alias("repos"),
        )
        .drop("run")
    )
