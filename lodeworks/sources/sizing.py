"""DataFrame size estimation and partition sizing."""

import math

from pyspark.sql import DataFrame, SparkSession

MIN_ROWS_PER_TASK = 20_000

_MAX_ROWS_PER_TASK = 4_000_000
_MAX_TASKS = 100_000
_MIN_REPARTITION_BYTES = 1 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate. For a file scan, this is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a stored table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions for joins and aggregations."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_full_parallelism(spark: SparkSession) -> int:
    """Return a shuffle partition count high enough to use every core."""
    return max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def estimate_num_tasks(
    spark: SparkSession, num_rows: float, max_rows_per_task: int = _MAX_ROWS_PER_TASK
) -> int:
    """Estimate how many tasks to use for ``num_rows`` output rows.

    Uses full parallelism unless tasks would be too small to justify their overhead or too large to fit in memory.
    """
    preferred_tasks = min(
        math.ceil(num_rows / MIN_ROWS_PER_TASK), get_full_parallelism(spark)
    )
    required_tasks = min(math.ceil(num_rows / max_rows_per_task), _MAX_TASKS)
    return max(preferred_tasks, required_tasks, 1)


def repartition_scan(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a file scan evenly if it has too few partitions, as with a single gzip file.

    Input with enough partitions is returned unchanged, as is anything other than a plain scan, since its size is
    unknown. Passing a unique key makes the shuffle cheaper.
    """
    size_bytes = _estimate_scan_bytes(df)
    if size_bytes < _MIN_REPARTITION_BYTES:
        return df
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        size_bytes // spark._jconf.filesMaxPartitionBytes(),
    )
    if 2 * df.rdd.getNumPartitions() > num_partitions:
        return df
    return df.repartition(num_partitions, *unique_key)


def _estimate_scan_bytes(df: DataFrame) -> int:
    """Return the input file size if the plan is a scan with only filters and projections, otherwise 0."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return (
        int(str(plan.stats().sizeInBytes()))
        if plan.nodeName() == "LogicalRelation"
        else 0
    )
