"""Streaming tables built from the crawl log. Each takes a stream with a ``line`` column.

Lines may arrive days late and out of order, and are still counted by event time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lodeworks.functions import messages
from lodeworks.functions.aggregates import sum_each
from lodeworks.functions.messages import DEFAULT_HOST
from lodeworks.functions.times import utc_date
from lodeworks.operators.logs import parsing, statistics
from lodeworks.operators.logs.index import record_digest
from lodeworks.operators.logs.parsing import RECORD_FIELDS, RECORD_SCHEMA
from lodeworks.sources.stored import DeduplicatedTable, MergedTable
from lodeworks.sources.workspace import materialize, temporary_tables
from lodeworks.streaming.live_table import StreamingTable, RunningTotals

_WINDOW_KEYS = ["download_id", "window_start"]


class LogIngest(StreamingTable):
    """Parsed records partitioned by UTC date under ``sink=records``, and malformed lines under ``sink=quarantine``.

    A single file sink writes both, so its commit log guarantees that each line appears exactly once.
    """

    def read(self) -> DataFrame:
        """Return every ingested line with its ``sink`` and either parsed fields or raw text and rejection reason."""
        schema = f"line_id bigint, {RECORD_SCHEMA}, line string, reason string, sink string, log_date date"
        return self.spark.read.schema(schema).parquet(self.table_path)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = parsing.route_log_lines(stream_df).writeStream.format("parquet")
        return writer.partitionBy("sink", "log_date").option("path", self.table_path)


class HourlyActivity(RunningTotals):
    """Record, warning, request and failure counts per UTC hour."""

    schema = "hour_start timestamp, records bigint, warnings bigint, requests bigint, failures bigint"

    def _totals(self, lines_df: DataFrame) -> DataFrame:
        return statistics.count_by_date_and_hour(parsing.parse_log_records(lines_df))

    def _merge(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.groupBy("hour_start").agg(
            *sum_each("records", "warnings", "requests", "failures")
        )


class CatalogActivity(RunningTotals):
    """Running totals per repository of the join between the log and the static catalog in ``catalog_df``."""

    schema = "repo string, joined bigint, joined_failed bigint, last_at timestamp"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog_df: DataFrame,
        host: str = DEFAULT_HOST,
    ):
        super().__init__(spark, folder)
        self.host = host
        self._listed = materialize(
            catalog_df.groupBy("repo").agg(F.count("*").alias("entries"))
        )

    def _totals(self, lines_df: DataFrame) -> DataFrame:
        """Count matches per repository, aggregating both sides before the join to avoid key skew."""
        return (
            parsing.parse_log_mentions(lines_df, self.host)
            .groupBy("repo")
            .agg(*messages.mention_counters(), F.max("logged_at").alias("last_at"))
            .join(self._listed, "repo")
            .select(
                "repo",
                (F.col("entries") * F.col("mentions")).alias("joined"),
                (F.col("entries") * F.col("failed")).alias("joined_failed"),
                "last_at",
            )
        )

    def _merge(self, totals_df: DataFrame) -> DataFrame:
        latest_timestamp = F.max("last_at").alias("last_at")
        return totals_df.groupBy("repo").agg(
            *sum_each("joined", "joined_failed"), latest_timestamp
        )


class FailureAlerts(RunningTotals):
    """Alerts for ten-minute windows, sliding every five minutes, in which a client's failure rate is at least 50%.

    ``table`` holds the totals for all windows. After each batch, the affected windows are looked up there to
    update the much smaller ``alerts`` table. A line can raise or retract an alert no matter how late it arrives.
    """

    schema = (
        "download_id string, window_start timestamp, requests bigint, failures bigint"
    )

    def __init__(self, spark: SparkSession, folder: str, min_requests: int = 5):
        super().__init__(spark, folder)
        self.min_requests = min_requests
        self.alerts = MergedTable(
            spark, f"{folder}/alerts", self.schema, self._latest_counts
        )

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return self.alerts.read().filter(2 * F.col("failures") >= F.col("requests"))

    def _totals(self, lines_df: DataFrame) -> DataFrame:
        window = F.window("logged_at", "10 minutes", "5 minutes")
        counts_df = (
            parsing.parse_log_requests(lines_df)
            .groupBy("download_id", window)
            .agg(*messages.request_counters())
        )
        return counts_df.selectExpr(
            "download_id", "window.start AS window_start", "requests", "failures"
        )

    def _merge(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.groupBy(*_WINDOW_KEYS).agg(*sum_each("requests", "failures"))

    def _store(self, lines_df: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            totals_df = materialize(self._totals(lines_df))
            self.table.add(batch_id, totals_df)
            # Counts never decrease, so a window that has ever raised an alert keeps passing this filter.
            may_have_alerted = (
                F.least("requests", 2 * F.col("failures")) >= self.min_requests
            )
            min_window_start = totals_df.agg(
                F.unix_seconds(F.min("window_start"))
            ).first()[0]
            recent_df = self.table.read().filter(
                F.col("window_start") >= F.timestamp_seconds(F.lit(min_window_start))
            )
            self.alerts.add(
                batch_id,
                recent_df.filter(may_have_alerted).join(
                    totals_df, _WINDOW_KEYS, "left_semi"
                ),
            )

    @staticmethod
    def _latest_counts(versions_df: DataFrame) -> DataFrame:
        """Return the latest counts per client and window. Counts never decrease, so the maximum is the latest."""
        return versions_df.groupBy(*_WINDOW_KEYS).agg(
            *[F.max(name).alias(name) for name in ("requests", "failures")]
        )


class ClientIndex(StreamingTable):
    """A deduplicated inverted index from each client to its records."""

    def __init__(self, spark: SparkSession, folder: str, host: str = DEFAULT_HOST):
        super().__init__(spark, folder)
        self.host = host
        schema = f"{RECORD_SCHEMA}, log_date date, digest binary"
        self.table = DeduplicatedTable(
            spark, self.table_path, schema, "digest", "log_date", order=["download_id"]
        )

    def read(self) -> DataFrame:
        """Return the distinct record count, distinct repository count and latest timestamp for each client."""
        return (
            parsing.with_mentioned_repo(self.table.read(), self.host)
            .groupBy("download_id")
            .agg(
                F.count("*").alias("distinct_records"),
                F.count_distinct("repo").alias("repos"),
                F.max("logged_at").alias("last_at"),
            )
        )

    def lookup(self, client_id: str) -> DataFrame:
        """Return the distinct records for one client."""
        return parsing.filter_by_field(
            self.table.read(), "download_id", client_id
        ).select(*RECORD_FIELDS)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        records_df = parsing.parse_log_records(stream_df).select(
            *RECORD_FIELDS,
            utc_date("logged_at").alias("log_date"),
            record_digest().alias("digest"),
        )
        return records_df.writeStream.foreachBatch(self._store)

    def _store(self, records_df: DataFrame, batch_id: int) -> None:
        self.table.add(batch_id, records_df)
