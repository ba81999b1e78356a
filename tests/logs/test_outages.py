"""Tests for outage detection on a small synthetic log."""

from datetime import datetime

from lodeworks.operators.logs.outages import outages
from lodeworks.operators.logs.parsing import parse_log_requests
from tests.support import lines_table, request_line, rows


def make_slot_lines(timestamp, failing_clients, successes=0):
    failures = [
        request_line(timestamp, f"a/{client}", f"crawler-{client}", failed=True)
        for client in failing_clients
    ]
    return failures + [request_line(timestamp, "fine/repo", "crawler-0")] * successes


def test_merges_adjacent_slots_across_midnight_and_ends_outage_at_gap_or_healthy_slot(
    spark,
):
    lines = make_slot_lines(
        "2024-03-04T23:59:59Z", [1, 2, 3], successes=3
    ) + make_slot_lines("2024-03-05T00:00:00Z", [3, 4, 5, 5])
    lines += make_slot_lines("2024-03-05T00:20:00Z", [1, 2, 3]) + make_slot_lines(
        "2024-03-05T00:30:00Z", [1, 2, 3], successes=4
    )
    lines += make_slot_lines("2024-03-05T00:40:00Z", [1, 1, 2])
    assert rows(outages(parse_log_requests(lines_table(spark, lines)))) == [
        (datetime(2024, 3, 4, 23, 50), datetime(2024, 3, 5, 0, 10), 10, 7, 5, 5),
        (datetime(2024, 3, 5, 0, 20), datetime(2024, 3, 5, 0, 30), 3, 3, 3, 3),
    ]
