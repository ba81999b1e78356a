"""Parquet tables that are written in one atomic step or appended to batch by batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodeworks.sources.filesystem import (
    list_suffixes,
    exists,
    max_numeric_suffix,
    publishing,
)
from lodeworks.sources.tables import create_local_table
from lodeworks.sources.workspace import materialize, temporary_tables

# The partition of an ingested table that holds rejected records.
QUARANTINE = "quarantine"

_BATCH_PREFIX = "batch-"
_DAY_SLOTS = 512


def publish_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    keep_finished: bool = False,
) -> DataFrame:
    """Atomically write a DataFrame to a new directory and return the stored table.

    An existing directory is an error, unless ``keep_finished`` is set and an earlier run wrote the same rows.
    """
    spark = df.sparkSession
    is_rerun = keep_finished and exists(spark, f"{path}/_SUCCESS")
    if not is_rerun:
        with publishing(spark, path) as staging_path:
            df.write.partitionBy(*partition_by).parquet(staging_path)
    stored_df = spark.read.schema(df.schema).parquet(path)
    if is_rerun and compute_fingerprint(
        stored_df.select(*df.columns)
    ) != compute_fingerprint(df):
        raise FileExistsError(
            f"{path} was made from other input and will not be overwritten"
        )
    return stored_df


def compute_fingerprint(df: DataFrame) -> str:
    """Return an order-independent fingerprint of a DataFrame's rows, including duplicates."""
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(38)")
    return "{}:{}".format(*df.agg(F.count("*"), F.sum(row_hash)).first())


class BatchTable:
    """An append-only table with one immutable directory per batch.

    A single writer assigns sequential batch IDs starting at 0. Adding a batch is idempotent, so
    a writer that is interrupted at any point can safely retry its last batch.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def next_batch(self) -> int:
        """Return the ID of the next batch to commit."""
        last_batch_id = max_numeric_suffix(self.spark, self.path, _BATCH_PREFIX)
        return 0 if last_batch_id is None else last_batch_id + 1

    def add(self, batch_id: int, df: DataFrame) -> bool:
        """Write a batch unless it is already committed, and return whether it was written."""
        expected_id = self.next_batch()
        if batch_id > expected_id:
            raise ValueError(f"{self.path} expects batch {expected_id}, not {batch_id}")
        if batch_id == expected_id:
            with publishing(self.spark, self._folder(batch_id)) as staging_path:
                self._write(self._content(batch_id, df), staging_path)
        return batch_id == expected_id

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._scan(range(self.next_batch()))

    def _content(self, batch_id: int, df: DataFrame) -> DataFrame:
        return df

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{_BATCH_PREFIX}{batch_id:010d}"

    def _scan(self, batch_ids: Sequence[int]) -> DataFrame:
        return self._open([self._folder(batch_id) for batch_id in batch_ids])

    def _open(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_local_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )


class MergedTable(BatchTable):
    """A :class:`BatchTable` with one row per key, such as running totals or latest versions.

    ``merge`` reduces rows to one per key and must be associative, because it is applied in stages.
    Rewriting the table for every batch would make small batches as costly as the whole table. Instead,
    every second batch is compacted with the previous one, every fourth with the previous three, and so on.
    After n batches, no row has been rewritten more than log2(n) times, and a read merges O(log n) directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self.merge = merge

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        active_ids = _active_batch_ids(self.next_batch())
        return (
            self.merge(self._scan(active_ids))
            if len(active_ids) > 1
            else self._scan(active_ids)
        )

    def absorbed_folders(self) -> list[str]:
        """List directories that new readers no longer need after compaction, for a retention job to delete."""
        stored_ids = [
            int(suffix)
            for suffix in list_suffixes(self.spark, self.path, _BATCH_PREFIX)
        ]
        active_ids = _active_batch_ids(max(stored_ids, default=-1) + 1)
        return [
            self._folder(batch_id)
            for batch_id in stored_ids
            if batch_id not in active_ids
        ]

    def _content(self, batch_id: int, df: DataFrame) -> DataFrame:
        ids_to_compact = sorted(
            set(_active_batch_ids(batch_id)) - set(_active_batch_ids(batch_id + 1))
        )
        return self.merge(
            self._scan(ids_to_compact).unionByName(df) if ids_to_compact else df
        )


class DeduplicatedTable(MergedTable):
    """A table deduplicated on ``key``, no matter how often or how late duplicates arrive.

    The table itself is the deduplication state. Duplicates have the same ``date`` as the original, and each batch
    is partitioned by day, so a new batch scans only the matching partitions in a logarithmic number of directories.
    Dates 512 days apart share a partition, which caps the number of partitions that corrupt dates can create.
    Files are sorted by ``order``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        date: str,
        order: Sequence[str] = (),
    ):
        super().__init__(spark, path, f"{schema}, added_by bigint", merge=lambda df: df)
        self.key, self.date, self.order = key, date, order

    def add(self, batch_id: int, df: DataFrame) -> bool:
        """Insert one row per new key unless the batch is already committed, and return whether it was written."""
        if batch_id < self.next_batch():
            return False
        with temporary_tables():
            deduped_df = materialize(df.dropDuplicates([self.key]))
            new_df = deduped_df.join(
                self.on_days_of(deduped_df).select(self.key), self.key, "left_anti"
            )
            return super().add(
                batch_id, new_df.withColumn("added_by", F.lit(batch_id).cast("bigint"))
            )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return super().read().drop("added_by")

    def added_by(self, batch_id: int) -> DataFrame:
        """Return the rows inserted by the given batch."""
        return (
            self._scan([batch_id])
            .filter(F.col("added_by") == batch_id)
            .drop("added_by")
        )

    def on_days_of(self, df: DataFrame) -> DataFrame:
        """Read only the day partitions that could contain duplicates of the rows in ``df``."""
        buckets = {
            str(bucket) for (bucket,) in df.select(self._slot()).distinct().collect()
        }
        paths = map(self._folder, _active_batch_ids(self.next_batch()))
        return self._open(
            [
                f"{path}/day={bucket}"
                for path in paths
                for bucket in buckets & {*list_suffixes(self.spark, path, "day=")}
            ]
        )

    def _write(self, df: DataFrame, path: str) -> None:
        rebalanced_df = df.withColumn("day", self._slot()).hint("rebalance", "day")
        rebalanced_df.sortWithinPartitions("day", *self.order).write.partitionBy(
            "day"
        ).parquet(path)

    def _slot(self) -> Column:
        return F.coalesce(F.pmod(F.unix_date(self.date), F.lit(_DAY_SLOTS)), F.lit(0))


def _active_batch_ids(num_batches: int) -> list[int]:
    """Return the batch IDs whose directories cover the first ``num_batches`` batches, one ID per set bit."""
    active_ids = []
    while num_batches:
        active_ids.append(num_batches - 1)
        num_batches &= num_batches - 1
    return active_ids
