"""Tests for atomic output writes and idempotent batch writes to stored tables."""

import gzip
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from lodeworks.plans import logs
from lodeworks.sources import workspace
from lodeworks.sources.stored import MergedTable, publish_table
from lodeworks.sources.tables import create_local_table
from lodeworks.sources.text import read_lines
from tests.support import rows

TOTALS_SCHEMA = "key string, n bigint"


def totals_table(spark, table_dir):
    return MergedTable(
        spark,
        str(table_dir),
        TOTALS_SCHEMA,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
    )


def make_failing_table(spark):
    return spark.range(4).selectExpr(
        "'a' AS key", "if(id < 3, id, raise_error('stopped')) AS n"
    )


def test_publish_table_is_atomic_and_does_not_overwrite(spark, tmp_path):
    path = f"{tmp_path}/table"
    with pytest.raises(Exception, match="stopped"):
        publish_table(make_failing_table(spark), path)
    assert not Path(path).exists()
    published_df = publish_table(spark.range(3), path)
    with pytest.raises(FileExistsError):
        publish_table(spark.range(9), path)
    assert published_df.count() == 3


def test_log_ingest_is_idempotent(spark, data_dir, tmp_path):
    record_count = logs.log_ingest(spark, data_dir, f"{tmp_path}/log").count()
    assert logs.log_ingest(spark, data_dir, f"{tmp_path}/log").count() == record_count
    quarantine_df = spark.read.parquet(f"{tmp_path}/log/sink=quarantine").dropna(
        subset=["line_id", "line", "reason"]
    )
    assert [(record_count + quarantine_df.count(),)] == rows(
        logs.count_lines(spark, data_dir)
    )
    assert len(list(tmp_path.glob("log/sink=records/log_date=2*"))) > 1


def test_merged_table_applies_each_batch_once_and_compacts_directories(spark, tmp_path):
    assert rows(totals_table(spark, tmp_path).read()) == []
    for batch_id in range(7):
        table, changes_df = totals_table(spark, tmp_path), create_local_table(
            spark, [("all", 1), (str(batch_id), 1)], TOTALS_SCHEMA
        )
        assert table.add(batch_id, changes_df) and not table.add(batch_id, changes_df)
        per_batch_rows = [(str(i), 1) for i in range(batch_id + 1)]
        assert rows(table.read()) == [*per_batch_rows, ("all", batch_id + 1)]
    assert [int(directory[-1]) for directory in table.absorbed_folders()] == [
        0,
        1,
        2,
        4,
    ]
    with pytest.raises(ValueError, match="expects batch 7"):
        table.add(9, changes_df)


def test_failed_merge_leaves_table_readable(spark, tmp_path):
    table = totals_table(spark, tmp_path)
    changes_df = create_local_table(spark, [("a", 1)], TOTALS_SCHEMA)
    table.add(0, changes_df)
    with pytest.raises(Exception, match="stopped"):
        table.add(1, make_failing_table(spark))
    assert rows(table.read()) == [("a", 1)]
    table.add(1, changes_df)
    assert rows(table.read()) == [("a", 2)]


def test_materialize_writes_to_shared_directory(spark):
    shared_dir = urlparse(workspace.get_shared_dir(spark)).path
    files = workspace.materialize(spark.range(5)).inputFiles()
    assert files and all(
        Path(urlparse(file).path).is_relative_to(shared_dir) for file in files
    )


def test_large_gzip_file_is_repartitioned_to_default_parallelism(spark, tmp_path):
    rng = random.Random(0)
    text = "\n".join(rng.randbytes(64).hex() for _ in range(20_000))
    (tmp_path / "log.gz").write_bytes(gzip.compress(text.encode()))
    lines_df = read_lines(spark, str(tmp_path))
    assert lines_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert lines_df.count() == 20_000
