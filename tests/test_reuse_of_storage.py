"""Tests for reruns against existing output, long-lived incremental tables and temporary storage cleanup."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from lodeworks.plans.logs import log_ingest
from lodeworks.sources.stored import DeduplicatedTable
from lodeworks.sources.tables import SCHEMAS, create_local_table
from lodeworks.sources.workspace import materialize, stored_result, temporary_tables
from tests.support import log_line, rows


def get_input_dirs(df):
    return {Path(urlparse(file).path).parent for file in df.inputFiles()}


def test_ingest_rerun_accepts_same_input_and_rejects_different_input(spark, tmp_path):
    for name in ("first", "second"):
        lines = [
            (1, None, date(2024, 3, 4), log_line(rest=name)),
            (2, None, date(2024, 3, 4), "no record"),
        ]
        create_local_table(spark, lines, SCHEMAS["crawl_log"]).write.parquet(
            f"{tmp_path}/{name}/crawl_log.parquet"
        )
    for _ in range(2):
        assert rows(
            log_ingest(spark, f"{tmp_path}/first", f"{tmp_path}/out"), "rest"
        ) == [("first",)]
    with pytest.raises(FileExistsError, match="other input"):
        log_ingest(spark, f"{tmp_path}/second", f"{tmp_path}/out")


def test_batch_reads_only_matching_date_partitions_after_compaction(spark, tmp_path):
    schema = "id bigint, sent date"
    table = DeduplicatedTable(spark, str(tmp_path), schema, key="id", date="sent")
    records = [(i, date(2024, 3, 4 + i % 3)) for i in range(12)]
    for batch_id in range(4):
        assert table.add(
            batch_id, create_local_table(spark, records[: 3 * batch_id + 3], schema)
        )
    assert rows(table.read()) == records and rows(table.added_by(3)) == records[9:]
    pruned_df = table.on_days_of(create_local_table(spark, records[:1], schema))
    assert (
        rows(pruned_df, "id", "sent") == records[::3]
        and len(get_input_dirs(pruned_df)) == 1
    )


def test_stored_result_deletes_intermediates_and_keeps_result_until_context_exit(spark):
    intermediate_dirs = set()

    @stored_result
    def double_ids():
        ids_df = materialize(spark.range(3))
        intermediate_dirs.update(get_input_dirs(ids_df))
        return ids_df.selectExpr("2 * id AS id")

    with temporary_tables():
        result_df = double_ids()
        assert intermediate_dirs and not any(
            directory.exists() for directory in intermediate_dirs
        )
        assert rows(result_df) == [(0,), (2,), (4,)]
    assert not any(directory.exists() for directory in get_input_dirs(result_df))
