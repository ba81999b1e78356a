"""Write and read web pages as a sharded WARC archive.

The same pages and layout produce byte-identical files regardless of input partitioning. Each file is written
under a temporary name and renamed once complete, so task retries and speculative execution are safe. The
manifest is published last, and readers see only the files that it lists.

Tasks access the folder through PyArrow, which supports shared mounts, HDFS and the common object stores.
"""

import bisect
import hashlib
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodeworks.llm.buffers import chunk_slices
from lodeworks.llm.shipping import ship_library
from lodeworks.llm.warc_records import (
    build_info_record,
    build_page_record,
    read_records,
)
from lodeworks.operators.joins import skew_aware_join
from lodeworks.sources.filesystem import exists, require_path_available, resolve_path
from lodeworks.sources.sizing import get_full_parallelism, repartition_scan
from lodeworks.sources.stored import publish_table
from lodeworks.sources.workspace import materialize, temporary_tables

MANIFEST_SCHEMA = "file string, shard int, bytes bigint, records bigint, sha256 string, cuts array<bigint>"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary, "
    "payload_bytes bigint, payload_digest string"
)

_SORT_COLUMNS = ["sort_url", "sort_id"]
_SORT_URL_CHARS = 200
_HEADER_BYTES = 500
_KEYS_PER_SHARD = 16
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, file size and deduplication settings for an archive.

    A shard is a URL range with about ``shard_bytes`` of pages, or more if needed to stay within ``max_shards``.
    It rolls over to a new file at ``file_bytes`` compressed bytes. The manifest stores a record offset every
    ``split_bytes``, so that tasks can read one file in parallel. Identical payloads of at least ``revisit_bytes``
    are deduplicated. All records use the given ``date``.
    """

    shard_bytes: int = 32 << 20
    max_shards: int = 10_000
    file_bytes: int = 1 << 30
    split_bytes: int = 4 << 20
    revisit_bytes: int = 1000
    date: str = "1970-01-01T00:00:00Z"


def write_warc(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to a new folder, sorted by URL and id; return the manifest.

    The payload is the UTF-8 encoded HTML, or empty for null. Among large identical payloads, the highest id is the
    ``response`` and the others become ``revisit`` records. Duplicate rows produce duplicate records, and a row with
    a null id is always a response. A null or empty URL is written as ``about:blank``, and spaces and control
    characters are percent-encoded. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    require_path_available(spark, folder)
    ship_library(spark)
    keyed_pages = _with_keys(pages)
    with temporary_tables():
        page_index = materialize(
            keyed_pages.withColumn("bytes", F.length("payload")).drop("payload")
        )
        boundaries = spark.sparkContext.broadcast(
            _compute_shard_boundaries(page_index, layout)
        )
        joined_df = skew_aware_join(
            keyed_pages,
            _select_canonical_pages(page_index, layout),
            ["content"],
            "left",
        )
        joined_df = joined_df.withColumn(
            "original", F.expr("IF(original.page_id > page_id, original, NULL)")
        )
        schema = "shard int, sort_url string, sort_id bigint, member binary"
        members = joined_df.mapInArrow(
            partial(_compress_records, boundaries, layout.date), schema
        )
        shards = members.repartitionById(len(boundaries.value) + 1, "shard")

        fs, path = resolve_path(spark, folder)
        fs.mkdirs(path)
        write = partial(
            _write_shards,
            _resolve_uri(spark, folder),
            layout,
            _arrow_schema(MANIFEST_SCHEMA),
        )
        manifest = shards.sortWithinPartitions(
            "shard", *_SORT_COLUMNS, "member"
        ).mapInArrow(write, MANIFEST_SCHEMA)
        return publish_table(manifest, f"{folder}/manifest")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive into a DataFrame with ``RECORD_SCHEMA``, verifying each record's digest.

    A revisit has a null ``payload`` and the id of its response in ``refers_to``. Raises ``FileNotFoundError``
    if the folder has no manifest, which means the write was never committed.
    """
    if not exists(spark, f"{folder}/manifest"):
        raise FileNotFoundError(f"{folder} has no manifest")
    ship_library(spark)
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    byte_ranges = F.arrays_zip(
        F.array_prepend("cuts", 0).alias("start"), F.col("cuts").alias("end")
    )
    splits = manifest.select("file", F.inline(byte_ranges)).where("end > start")
    read = partial(
        _read_splits, _resolve_uri(spark, folder), _arrow_schema(RECORD_SCHEMA)
    )
    return splits.repartition(get_full_parallelism(spark)).mapInArrow(
        read, RECORD_SCHEMA
    )


def _with_keys(pages: DataFrame) -> DataFrame:
    """Derive the payload, content hash and sort keys. Uses SHA-256 because SHA-1 collisions can be crafted."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    return repartition_scan(
        pages.select(F.col("page_id").cast("bigint"), "url", "html"), "page_id"
    ).select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
        F.left(F.coalesce("url", F.lit("")), F.lit(_SORT_URL_CHARS)).alias("sort_url"),
        F.coalesce("page_id", F.xxhash64(payload)).alias("sort_id"),
    )


def _select_canonical_pages(page_index: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Return the canonical page for each large duplicated payload as ``content, original``."""
    eligible = page_index.where(
        (F.col("bytes") >= layout.revisit_bytes) & F.col("page_id").isNotNull()
    )
    groups = eligible.groupBy("content").agg(
        F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
    )
    return materialize(groups.where("n > 1").drop("n"))


def _compute_shard_boundaries(
    page_index: DataFrame, layout: ArchiveLayout
) -> list[tuple[str, int]]:
    """Return the sort keys at which a new shard starts.

    Spark's range partitioning samples differently on every run. Instead, keys are sampled deterministically by
    hash, with probability proportional to size, which yields about ``_KEYS_PER_SHARD`` keys per shard.
    """
    record_bytes = F.col("bytes") + _HEADER_BYTES
    total_bytes = page_index.agg(F.sum(record_bytes)).first()[0] or 1
    num_shards = min(math.ceil(total_bytes / layout.shard_bytes), layout.max_shards)
    uniform_hash = F.shiftrightunsigned(F.xxhash64(*_SORT_COLUMNS), 11) / float(1 << 53)
    sample = (
        page_index.where(
            uniform_hash < record_bytes * (num_shards * _KEYS_PER_SHARD / total_bytes)
        )
        .select(*_SORT_COLUMNS)
        .distinct()
    )
    keys = sorted(map(tuple, sample.collect())) if num_shards > 1 else []
    return sorted(
        {
            keys[len(keys) * shard // num_shards]
            for shard in range(1, num_shards)
            if keys
        }
    )


def _compress_records(
    boundaries: Broadcast, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each page to a shard and compress its record before the shuffle."""
    for batch in batches:
        for chunk in chunk_slices(batch["payload"], _BATCH_BYTES):
            pages = zip(
                *[
                    batch[name][chunk].to_pylist()
                    for name in ("page_id", "url", "payload", "original")
                ]
            )
            key_cols = {name: batch[name][chunk] for name in _SORT_COLUMNS}
            sort_keys = zip(*[column.to_pylist() for column in key_cols.values()])
            shards = pa.array(
                [bisect.bisect_right(boundaries.value, key) for key in sort_keys],
                pa.int32(),
            )
            yield pa.record_batch(
                {
                    "shard": shards,
                    **key_cols,
                    "member": [build_page_record(*p, date) for p in pages],
                }
            )


def _write_shards(
    uri: str,
    layout: ArchiveLayout,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        zip(batch["shard"].to_pylist(), batch["member"]) for batch in batches
    )
    for shard, shard_rows in groupby(rows, itemgetter(0)):
        members = (member.as_py() for _, member in shard_rows)
        for file_idx, first_member in zip(count(), members):
            file_name = f"shard-{shard:05d}-{file_idx:05d}.warc.gz"
            manifest_entry = _write_file(
                uri, file_name, chain([first_member], members), layout
            )
            yield pa.RecordBatch.from_pylist(
                [manifest_entry | {"shard": shard}], schema
            )


def _write_file(
    uri: str, file_name: str, members: Iterator[bytes], layout: ArchiveLayout
) -> dict:
    """Write gzip members until the file is full or the iterator is exhausted, and return its manifest entry."""
    fs, folder = FileSystem.from_uri(uri)
    temp_path = f"{folder}/.{file_name}.{uuid.uuid4().hex}.open"
    info_record = build_info_record(file_name, layout.date)
    digest = hashlib.sha256(info_record)
    size = len(info_record)
    num_records = 0
    offsets = [0]
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        stream.write(info_record)
        for member in members:
            if size - offsets[-1] >= layout.split_bytes:
                offsets.append(size)
            stream.write(member)
            digest.update(member)
            size, num_records = size + len(member), num_records + 1
            if size >= layout.file_bytes:
                break
    fs.move(temp_path, f"{folder}/{file_name}")
    return {
        "file": file_name,
        "bytes": size,
        "records": num_records,
        "sha256": digest.hexdigest(),
        "cuts": [*offsets[1:], size],
    }


def _read_splits(
    uri: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    records, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{folder}/{split['file']}") as file:
            members = file.read_at(split["end"] - split["start"], split["start"])
        if len(members) != split["end"] - split["start"]:
            raise ValueError(f"{split['file']} is shorter than the manifest says")
        for record in read_records(members):
            records.append(record._asdict())
            buffered_bytes += record.payload_bytes + _HEADER_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    return resolve_path(spark, folder)[1].toUri().toASCIIString()


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
