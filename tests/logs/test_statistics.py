"""Tests for counts, rankings, sessionization and failure recovery on small logs with known results."""

from datetime import date, datetime

import pytest

from lodeworks.operators.logs import (
    clients,
    deliveries,
    parsing,
    repositories,
    statistics,
    timelines,
)
from lodeworks.sources.tables import SCHEMAS, create_local_table
from tests.samples import LOG
from tests.support import lines_table, log_line, request_line, rows


@pytest.fixture
def parsed(spark):
    return parsing.parse_logs(lines_table(spark, LOG))


def parse_records(spark, lines):
    return parsing.parse_log_records(lines_table(spark, lines))


def test_malformed_lines_count_only_toward_line_total(parsed):
    assert rows(statistics.count_lines(parsed)) == [(12,)]
    assert rows(statistics.count_level(parsed)) == [(2,)]
    assert rows(statistics.count_stage(parsed)) == [(5,)]
    assert rows(statistics.count_stage_repo_rows(parsed)) == [(4,)]


def test_rankings_break_ties_by_name(parsed):
    records_df = parsing.filter_valid_logs(parsed)
    mentions_df = parsing.extract_repo_mentions(records_df)
    assert rows(clients.get_top_clients(records_df)) == [("crawler-22", 3)]
    assert rows(clients.get_top_failing_clients(records_df)) == [("crawler-13", 2)]
    assert rows(repositories.get_top_repos(mentions_df, 3)) == [
        ("Added", 1),
        ("ann/alpha", 3),
        ("bob/beta", 1),
    ]
    assert rows(clients.distinct_repos(mentions_df, "crawler-22")) == [(2,)]


def test_build_log_report(parsed):
    assert rows(statistics.build_log_report(parsed)) == [
        ("api", "all", 5),
        ("api_repo", "all", 4),
        ("hour", "00", 2),
        ("hour", "10", 4),
        ("hour", "11", 2),
        ("hour", "23", 1),
        ("lines", "all", 12),
        ("top_client", "crawler-22", 3),
        ("top_failing_client", "crawler-13", 2),
        ("top_repo", "ann/alpha", 3),
        ("warn", "all", 2),
    ]


def test_report_on_empty_log_has_only_zero_totals(spark):
    report_df = statistics.build_log_report(parsing.parse_logs(lines_table(spark, [])))
    assert rows(report_df) == [
        (metric, "all", 0) for metric in ("api", "api_repo", "lines", "warn")
    ]


def test_duplicate_detection_treats_lowest_line_id_as_original(spark):
    monday = date(2024, 3, 4)
    tuesday = date(2024, 3, 5)
    line = log_line()
    monday_lines = [line, line, None, "", " ", " ", log_line(time="soon")]
    log_rows = [
        (idx + 2, "node-1", monday, text) for idx, text in enumerate(monday_lines)
    ]
    log_rows += [(1, None, tuesday, line), (99, None, tuesday, line)]
    assert rows(
        deliveries.compute_delivery_quality(
            create_local_table(spark, log_rows, SCHEMAS["crawl_log"])
        )
    ) == [
        (None, tuesday, 2, 0, 0, 0, 2, 2, 1),
        ("node-1", monday, 7, 2, 2, 1, 2, 0, 2),
    ]


def test_previous_mentions_use_previous_calendar_day(spark):
    lines = [request_line(f"2024-03-0{day}T12:00:00Z", "a/b") for day in (4, 4, 5, 7)]
    top_repos_df = repositories.get_daily_top_repos(
        parsing.extract_repo_mentions(parse_records(spark, lines))
    )
    assert [row[3:] for row in rows(top_repos_df)] == [(2, 0), (1, 2), (1, 0)]


@pytest.mark.usefixtures("no_broadcast")
def test_session_ends_only_when_inactivity_gap_is_exceeded(spark):
    lines = [
        request_line("2024-03-04T23:45:00Z", "a/b"),
        request_line("2024-03-05T00:15:00Z", "a/b", failed=True),
        log_line("2024-03-05T00:15:00Z", rest="Repo c/d exists"),
        log_line("2024-03-05T00:45:01Z"),
        log_line("2024-03-05T00:30:00Z", client=""),
    ]
    empty_client_ts = datetime(2024, 3, 5, 0, 30)
    after_gap_ts = datetime(2024, 3, 5, 0, 45, 1)
    assert rows(timelines.sessionize_clients(parse_records(spark, lines))) == [
        ("", empty_client_ts, empty_client_ts, 1, 0, 0, 0),
        (
            "crawler-1",
            datetime(2024, 3, 4, 23, 45),
            datetime(2024, 3, 5, 0, 15),
            3,
            2,
            1,
            2,
        ),
        ("crawler-1", after_gap_ts, after_gap_ts, 1, 0, 0, 0),
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_recovery_is_strictly_after_failure_and_can_span_days(spark):
    lines = [
        request_line("2024-03-04T09:59:50Z", "a/b", failed=True),
        request_line("2024-03-04T10:00:00Z", "a/b", failed=True),
        request_line("2024-03-05T10:00:00Z", "a/b", failed=True),
        request_line("2024-03-04T10:00:00Z", "A/b", failed=True),
        request_line("2024-03-04T10:00:00Z", "", failed=True),
        request_line("2024-03-04T10:00:00Z", "a/b", client="crawler-2"),
        request_line("2024-03-07T10:00:00Z", "a/b"),
        request_line("2024-03-07T11:00:00Z", "a/b"),
    ]
    wait_times = rows(
        timelines.compute_failure_recovery(parse_records(spark, lines)),
        "line_id",
        "wait_seconds",
    )
    assert wait_times == [(0, 10), (1, 3 * 86400), (2, 2 * 86400), (3, None)]
