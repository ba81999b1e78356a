"""Data quality metrics for log deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodeworks.functions.aggregates import sum_if
from lodeworks.functions.strings import digest
from lodeworks.functions.times import utc_date
from lodeworks.operators.logs import parsing

_DELIVERY_KEYS = ("machine", "file_date")


def compute_delivery_quality(lines: DataFrame) -> DataFrame:
    """Count empty, malformed, late and duplicate lines per ``machine`` and ``file_date``.

    A record is a duplicate if a line with a smaller ``line_id`` has the same text. Lines are pre-aggregated per
    delivery, so each text's window partition has one row per delivery regardless of how often it was sent.
    """
    is_valid = parsing.is_valid_record()
    line_counts = (
        parsing.with_log_fields(lines)
        .groupBy(
            *_DELIVERY_KEYS,
            parsing.rejection_reason().alias("defect"),
            (is_valid & (utc_date("logged_at") < F.col("file_date"))).alias("late"),
            F.when(is_valid, digest("line")).alias("text"),
        )
        .agg(F.count("*").alias("n"), F.min("line_id").alias("first_id"))
    )
    has_first_occurrence = F.col("first_id") == F.min("first_id").over(
        Window.partitionBy("text")
    )
    defect = F.col("defect")
    return (
        line_counts.withColumn("repeats", F.col("n") - has_first_occurrence.cast("int"))
        .groupBy(*_DELIVERY_KEYS)
        .agg(
            F.sum("n").alias("n_lines"),
            sum_if(defect == parsing.EMPTY_LINE, "n").alias("empty_lines"),
            sum_if(defect == parsing.TOO_FEW_FIELDS, "n").alias("short_lines"),
            sum_if(defect == parsing.BAD_TIME, "n").alias("bad_times"),
            sum_if(defect.isNull(), "n").alias("records"),
            sum_if(F.col("late"), "n").alias("late_records"),
            sum_if(defect.isNull(), "repeats").alias("repeated_records"),
        )
    )
