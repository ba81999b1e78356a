"""Inverted indexes that map a log field to full records.

An index is a flat table of postings: ``index_key`` followed by a record. A single level or client can account
for much of the log. A flat table can spread such a hot key over many files, unlike an array per key.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodeworks.functions.aggregates import sum_or_zero
from lodeworks.functions.messages import DEFAULT_HOST
from lodeworks.functions.strings import digest
from lodeworks.functions.times import format_utc
from lodeworks.operators.columns import unpivot_values
from lodeworks.operators.logs.parsing import RECORD_FIELDS, extract_repo_mentions
from lodeworks.sources.filesystem import publishing, read_json, write_json

INDEX_FIELDS = ("debug_level", "timestamp", "download_id", "retrieval_stage")

_TEXT_FIELDS = ("debug_level", "download_id", "retrieval_stage", "rest")
_MANIFEST = "_index.json"
_MAX_BUCKETS = 1024
_MAX_SHARED_BUCKETS = 4
_SALTS_PER_BUCKET = 8


def validate_index_fields(fields: Sequence[str]) -> None:
    """Raise ``ValueError`` if ``fields`` is empty or contains a field that cannot be indexed."""
    if not fields:
        raise ValueError("name at least one field to index by")
    for field in fields:
        if field not in INDEX_FIELDS:
            raise ValueError(
                f"cannot index by {field!r}; choose from {', '.join(INDEX_FIELDS)}"
            )


def index_key(field: str) -> Column:
    """Return the index key expression for ``field``. Timestamps are formatted in UTC."""
    validate_index_fields([field])
    return format_utc("logged_at") if field == "timestamp" else F.col(field)


def record_digest() -> Column:
    """Return a compact hash of all five record fields."""
    return digest(F.unix_seconds("logged_at").cast("string"), *_TEXT_FIELDS)


def build_inverted_index(records: DataFrame, field: str) -> DataFrame:
    """Index records by ``field``, keeping duplicates."""
    return records.select(index_key(field).alias("index_key"), "*")


def build_distinct_inverted_index(records: DataFrame, field: str) -> DataFrame:
    """Deduplicate records and index them by ``field``."""
    return build_inverted_index(records.select(*RECORD_FIELDS).distinct(), field)


def index_lookup(index: DataFrame, key: str) -> DataFrame:
    """Return the records indexed under ``key``."""
    return index.filter(F.col("index_key") == key).drop("index_key")


def count_distinct_repos_indexed(
    index: DataFrame, key: str, host: str = DEFAULT_HOST
) -> DataFrame:
    """Return the number of distinct repositories mentioned by the records under ``key`` as ``n``."""
    return extract_repo_mentions(index_lookup(index, key), host).agg(
        F.count_distinct("repo").alias("n")
    )


def preview_index_keys(
    records: DataFrame, field: str | Sequence[str], n: int = 10
) -> DataFrame:
    """Return the first ``n`` records by ``line_id``, with their index keys.

    Given a list of fields, the records are selected once and then exploded to one row per ``field_name``.
    """
    preview = records.orderBy("line_id").limit(n)
    return (
        build_inverted_index(preview, field)
        if isinstance(field, str)
        else _explode_index_keys(preview, field)
    )


def group_records_by_second(records: DataFrame) -> DataFrame:
    """Build a deduplicated timestamp index with one sorted array of records per second.

    Only the timestamp is granular enough for an array per key. Deduplication shuffles on the full record first,
    so the task for each second receives only the rows that end up in its array.
    """
    sorted_records = F.sort_array(F.collect_list(F.struct(*_TEXT_FIELDS)))
    return (
        records.select(*RECORD_FIELDS)
        .distinct()
        .groupBy("logged_at")
        .agg(sorted_records.alias("records"), F.count("*").alias("n_records"))
    )


class StoredIndexes:
    """Indexes of the same records by one or more fields, partitioned as ``field_name=<field>/bucket=<hash of key>``.

    A lookup reads a single bucket, whose files are sorted by key to enable data skipping with Parquet statistics.
    """

    def __init__(self, spark: SparkSession, path: str):
        manifest = read_json(spark, f"{path}/{_MANIFEST}")
        self.fields: list[str] = manifest["fields"]
        self._buckets: int = manifest["buckets"]
        self._postings = spark.read.schema(
            StructType.fromJson(manifest["schema"])
        ).parquet(path)

    @classmethod
    def build(
        cls,
        records: DataFrame,
        fields: Sequence[str],
        path: str,
        buckets: int | None = None,
    ) -> "StoredIndexes":
        """Write one index per field, scanning and shuffling each record only once.

        Records are shuffled by their bucket in one of the indexes. Each bucket is salted across a few tasks, and
        the rebalance splits any partitions that are still large, so hot keys are written in parallel and each sort
        fits in memory. The other indexes reuse the same shuffle output, with every task writing to every bucket.
        For that reason, ``buckets`` defaults to a small number for multiple indexes and one per core for a single one.
        """
        validate_index_fields(fields)
        spark = records.sparkSession
        fields = list(dict.fromkeys(fields))
        max_buckets = _MAX_BUCKETS if len(fields) == 1 else _MAX_SHARED_BUCKETS
        buckets = buckets or min(spark.sparkContext.defaultParallelism, max_buckets)
        # Records from the same client are similar and compress best when co-located.
        shuffle_field = "download_id" if "download_id" in fields else fields[0]
        shuffled = (
            records.withColumn(
                "bucket", _hash_bucket(index_key(shuffle_field), buckets)
            )
            .withColumn("salt", F.spark_partition_id() % _SALTS_PER_BUCKET)
            .hint("rebalance", "bucket", "salt")
            .drop("bucket", "salt")
        )
        indexes = [
            build_inverted_index(shuffled, field).select(
                F.lit(field).alias("field_name"), "*"
            )
            for field in fields
        ]
        postings = (
            reduce(DataFrame.unionByName, indexes)
            .withColumn("bucket", _hash_bucket(F.col("index_key"), buckets))
            .sortWithinPartitions("field_name", "bucket", "index_key")
        )
        manifest = {
            "fields": fields,
            "buckets": buckets,
            "schema": postings.schema.jsonValue(),
        }
        with publishing(spark, path) as staging_path:
            postings.write.partitionBy("field_name", "bucket").parquet(
                staging_path, compression="zstd"
            )
            write_json(spark, f"{staging_path}/{_MANIFEST}", manifest)
        return cls(spark, path)

    def lookup(self, field: str, key: str) -> DataFrame:
        """Return the records for ``key`` from the index on ``field``."""
        bucket_postings = self._index_by(field).filter(
            F.col("bucket") == _hash_bucket(F.lit(key), self._buckets)
        )
        return index_lookup(bucket_postings.drop("bucket"), key)

    def key_sizes(self) -> DataFrame:
        """Return ``field_name, field_value, records, distinct_records`` for every key of every index.

        All indexes contain the same records, so duplicates only need to be counted in one of them.
        """
        duplicates = (
            self._index_by(self.fields[0])
            .groupBy(
                *[name for name in RECORD_FIELDS if name != "rest"],
                digest("rest").alias("message"),
            )
            .agg((F.count("*") - 1).alias("repeats"))
            .filter(F.col("repeats") > 0)
        )
        key_columns = ["field_name", F.col("index_key").alias("field_value")]
        record_counts = self._postings.select(*key_columns, F.lit(1).alias("records"))
        duplicate_counts = _explode_index_keys(duplicates, self.fields).select(
            *key_columns, "repeats"
        )
        distinct_records = F.sum("records") - sum_or_zero("repeats")
        return (
            record_counts.unionByName(duplicate_counts, allowMissingColumns=True)
            .groupBy("field_name", "field_value")
            .agg(
                F.sum("records").alias("records"),
                distinct_records.alias("distinct_records"),
            )
        )

    def _index_by(self, field: str) -> DataFrame:
        if field not in self.fields:
            raise ValueError(
                f"there is no index by {field!r}, only by {', '.join(self.fields)}"
            )
        return self._postings.filter(F.col("field_name") == field).drop("field_name")


def _explode_index_keys(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode each record to one row per field, adding ``field_name`` and the corresponding ``index_key``."""
    keys = unpivot_values({field: index_key(field) for field in fields})
    return records.select(keys.alias("field_name", "index_key"), "*")


def _hash_bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
