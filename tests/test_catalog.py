"""Tests for parsing the catalog, upserting exports and joining the catalog with the log."""

from datetime import date, datetime

import pytest

from lodeworks.operators.catalog import exports, forks, matching
from lodeworks.operators.catalog.versions import CurrentCatalog
from lodeworks.operators.logs import parsing
from lodeworks.sources.tables import SCHEMAS, create_local_table
from tests.samples import CATALOG, LOG, catalog_line
from tests.support import lines_table, log_line, rows


def parse_catalog_entries(spark, lines):
    return exports.catalog_entries(lines_table(spark, lines).drop("line_id"))


def parse_repo_mentions(spark, lines):
    return parsing.extract_repo_mentions(
        parsing.parse_log_records(lines_table(spark, lines))
    )


def test_entry_requires_id_and_well_formed_timestamps(spark):
    edge_cases = [
        None,
        "",
        catalog_line("", "a/b"),
        catalog_line(8, "a/b", '"C, old"'),
        catalog_line(9, "a/b", updated="1-2-3 4:5:6x"),
    ]
    parsed_df = exports.parse_catalog(lines_table(spark, CATALOG + edge_cases))
    assert rows(parsed_df.dropna(subset=["reason"]), "line_id", "id", "reason") == [
        (0, None, "no_time"),
        (6, None, "too_few_fields"),
        (10, None, "no_id"),
        (11, None, "no_time"),
    ]
    incomplete_df = exports.filter_valid_entries(parsed_df).filter(
        "id in ('3', '7', '9')"
    )
    assert rows(incomplete_df, "id", "language", "updated_at") == [
        ("3", None, datetime(2016, 1, 1)),
        ("7", "Go", None),
        ("9", "C", None),
    ]


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_join_counts_match_standard_and_null_safe_joins(spark, setting, threshold):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    entries_df = parse_catalog_entries(spark, CATALOG)
    mentions_df = parse_repo_mentions(spark, LOG)
    assert rows(matching.join_counts(entries_df, mentions_df)) == [
        (False, 5, 2),
        (True, 6, 2),
    ]
    assert matching.join_catalog(entries_df, mentions_df).count() == 5
    null_safe_rows = rows(
        matching.join_catalog(entries_df, mentions_df, match_null_keys=True),
        "repo",
        "id",
        "rest",
    )
    assert len(null_safe_rows) == 6 and null_safe_rows[0] == (None, "5", "Unknown Repo")


def test_join_counts_are_zero_without_matches(spark):
    counts_df = matching.join_counts(
        parse_catalog_entries(spark, []), parse_repo_mentions(spark, [])
    )
    assert rows(counts_df) == [(False, 0, 0), (True, 0, 0)]


@pytest.mark.usefixtures("no_broadcast")
def test_language_activity_counts_duplicate_entries(spark):
    activity_df = matching.language_activity(
        parse_catalog_entries(spark, [*CATALOG, CATALOG[1]]),
        parse_repo_mentions(spark, LOG),
    )
    assert rows(activity_df) == [
        (None, 1, 1, 1, 1, 1),
        ("C", 2, 0, 0, 0, 0),
        ("Go", 1, 0, 0, 0, 0),
        ("Java", 1, 1, 1, 0, 1),
        ("Scala", 2, 2, 6, 2, 2),
    ]


def test_fork_families_deduplicate_repo_keys_and_exclude_cycles(spark):
    lines = [
        catalog_line(1, "a/b"),
        catalog_line(2, "a/b", parent=1),
        catalog_line(3, "c/d", parent=2),
        catalog_line(3, "c/d", parent=3, updated="2015-01-01 00:00:00"),
        catalog_line(4, "e/f", parent=404),
        catalog_line(5, "a/b", parent=5),
        catalog_line(6, "a/b", parent=5),
        catalog_line("NULL", ""),
    ]
    mentions_df = parse_repo_mentions(
        spark, [log_line(rest=f"Repo {repo}") for repo in ("a/b", "a/b", "c/d")]
    )
    families_df = forks.fork_families(parse_catalog_entries(spark, lines), mentions_df)
    assert rows(families_df) == [("1", 3, 2, 3), ("4", 1, 0, 0), ("NULL", 1, 0, 0)]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1, 2)])
def test_catalog_merge_is_order_independent_and_idempotent(spark, tmp_path, order):
    first_date = date(2024, 3, 4)
    second_date = date(2024, 3, 5)
    newer_ts = "2020-01-01 00:00:00"
    batches = [
        [
            (None, catalog_line(1, "a/b", "Base", updated=newer_ts)),
            (None, catalog_line(2, "c/d", "Base")),
        ],
        [
            (first_date, catalog_line(2, "c/d", "Earlier")),
            (first_date, catalog_line(3, "e/f", "A")),
            (first_date, catalog_line(3, "e/f", "B")),
        ],
        [
            (second_date, catalog_line(1, "a/b", "Stale")),
            (second_date, catalog_line(2, "c/d", "Delivered last")),
            (
                second_date,
                catalog_line(3, "e/f", "Undated", updated="0000-00-00 00:00:00"),
            ),
        ],
    ]
    for idx in order:
        batch_df = create_local_table(
            spark, batches[idx], SCHEMAS["repo_catalog_delta"]
        )
        CurrentCatalog(spark, f"{tmp_path}/catalog").merge(batch_df)
    assert rows(
        CurrentCatalog(spark, f"{tmp_path}/catalog").read(),
        "id",
        "language",
        "file_date",
    ) == [
        ("1", "Base", None),
        ("2", "Delivered last", second_date),
        ("3", "B", first_date),
    ]
