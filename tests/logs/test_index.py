"""Tests for in-memory and stored inverted indexes."""

import pytest

from lodeworks.operators.logs import index, parsing
from lodeworks.operators.logs.index import INDEX_FIELDS, StoredIndexes
from lodeworks.plans import indexes
from tests.samples import LOG
from tests.support import lines_table, log_line, rows, track_shuffle_metrics


@pytest.fixture
def mentions(spark):
    return parsing.extract_repo_mentions(
        parsing.parse_log_records(lines_table(spark, LOG))
    ).drop("repo")


def test_only_distinct_index_removes_duplicates(mentions):
    full_index = index.build_inverted_index(mentions, "download_id")
    distinct_index = index.build_distinct_inverted_index(mentions, "download_id")
    assert index.index_lookup(full_index, "crawler-22").count() == 4
    assert index.index_lookup(distinct_index, "crawler-22").count() == 3
    assert rows(index.count_distinct_repos_indexed(full_index, "crawler-22")) == [(2,)]


def test_stored_index_lookup_matches_filter(spark, tmp_path):
    lines = [*LOG, log_line(client=""), log_line(client="crawler-220")]
    records = parsing.parse_log_records(lines_table(spark, lines))
    StoredIndexes.build(records, INDEX_FIELDS, f"{tmp_path}/index", buckets=3)
    stored_indexes = StoredIndexes(spark, f"{tmp_path}/index")
    for client in ("crawler-22", "", "nobody"):
        assert rows(stored_indexes.lookup("download_id", client)) == rows(
            records.filter(records.download_id == client)
        )
    assert rows(
        stored_indexes.lookup("timestamp", "2017-03-23T10:00:00Z"), "line_id"
    ) == [(5,)]


def test_duplicate_records_are_written_by_multiple_tasks_and_counted_once(
    spark, setting, tmp_path
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = lines_table(
        spark, [log_line()] * 400 + [log_line(level="WARN")]
    ).repartition(8)
    stored_indexes = StoredIndexes.build(
        parsing.parse_log_records(lines),
        ["download_id", "debug_level"],
        f"{tmp_path}/index",
    )
    assert len(list(tmp_path.glob("index/field_name=download_id/*/part-*"))) >= 3
    assert rows(stored_indexes.key_sizes()) == [
        ("debug_level", "INFO", 400, 1),
        ("debug_level", "WARN", 1, 1),
        ("download_id", "crawler-1", 401, 2),
    ]


def test_records_are_shuffled_once_regardless_of_index_count(spark, tmp_path):
    lines = [
        log_line(f"2024-03-04T10:00:{i % 60:02d}Z", f"crawler-{i % 7}", f"step {i}")
        for i in range(200)
    ]
    records = parsing.parse_log_records(lines_table(spark, lines))
    with track_shuffle_metrics(spark) as shuffle_metrics:
        stored_indexes = StoredIndexes.build(records, INDEX_FIELDS, f"{tmp_path}/index")
    assert dict(
        rows(stored_indexes.key_sizes().groupBy("field_name").sum("records"))
    ) == dict.fromkeys(INDEX_FIELDS, 200)
    assert shuffle_metrics["rows"] == 200


def test_empty_index_can_be_stored_and_read(mentions, tmp_path):
    stored_indexes = StoredIndexes.build(
        mentions.limit(0), ["download_id"], f"{tmp_path}/index"
    )
    assert (
        rows(stored_indexes.key_sizes())
        == rows(stored_indexes.lookup("download_id", "crawler-22"))
        == []
    )
    with pytest.raises(ValueError, match="no index by"):
        stored_indexes.lookup("debug_level", "WARN")


def test_rejects_unknown_field_before_reading_data(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot index by 'rest'"):
        indexes.log_index_build(spark, f"{tmp_path}/missing", fields=["rest"])
