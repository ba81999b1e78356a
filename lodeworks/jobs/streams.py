"""Streaming jobs that incrementally update a table as text files arrive in a directory."""

from pyspark.sql import SparkSession

from lodeworks.streaming.arrivals import read_line_stream
from lodeworks.streaming.logs import (
    ClientIndex,
    FailureAlerts,
    HourlyActivity,
    LogIngest,
)
from lodeworks.streaming.word_pairs import WordPairCounts

STREAMING_TABLES = {
    "log-ingest": LogIngest,
    "hourly-activity": HourlyActivity,
    "failure-alerts": FailureAlerts,
    "client-index": ClientIndex,
    "word-pairs": WordPairCounts,
}


def follow_files(
    spark: SparkSession, table: str, inbox: str, folder: str, every: str | None = None
) -> None:
    """Update a streaming table from the files in an input directory, either once or on a trigger interval."""
    STREAMING_TABLES[table](spark, folder).start(
        read_line_stream(spark, inbox), every
    ).awaitTermination()
