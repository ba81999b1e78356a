"""Base classes for streaming jobs, each with one directory, one query and a result that is always readable."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lodeworks.sources.stored import MergedTable


class StreamingTable(ABC):
    """A result table maintained by a streaming query.

    ``folder`` holds the ``table`` and ``checkpoint`` subdirectories. Restarting with the same folder resumes
    from the checkpoint after any shutdown or failure, with exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table_path = f"{folder}/table"

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or else process available data and stop."""
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer that transforms the stream and writes it to the table."""


class RunningTotals(StreamingTable):
    """Running totals per key over a stream of lines, persisted in a table instead of the state store.

    Bounding the streaming state would require a watermark, which would drop lines that arrive too late.
    """

    schema: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = MergedTable(spark, self.table_path, self.schema, self._merge)

    def read(self) -> DataFrame:
        """Return the totals as of the last committed batch."""
        return self.table.read()

    @abstractmethod
    def _totals(self, lines_df: DataFrame) -> DataFrame:
        """Aggregate one batch into partial totals that match the table's schema."""

    @abstractmethod
    def _merge(self, totals_df: DataFrame) -> DataFrame:
        """Merge partial totals from multiple batches into one row per key."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.select("line").writeStream.foreachBatch(self._store)

    def _store(self, lines_df: DataFrame, batch_id: int) -> None:
        self.table.add(batch_id, self._totals(lines_df))
