"""Tests for parsing log lines into records and extracting repository keys from messages."""

import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lodeworks.functions import times
from lodeworks.functions.messages import repo_key
from lodeworks.operators.logs import parsing
from lodeworks.operators.logs.parsing import RECORD_FIELDS
from tests.samples import LOG
from tests.support import API, lines_table, log_line, rows

TEN_AM = datetime(2024, 3, 4, 10)


def evaluate(spark, column_fn, texts):
    return dict(
        lines_table(spark, texts).select("line", column_fn(F.col("line"))).collect()
    )


def test_parse_instant_requires_exact_format_and_valid_timestamp(spark):
    valid = [
        "10:00:00Z",
        "10:00:00+00:00",
        "12:00:00+02",
        "15:30:00+0530",
        "05:00:00-05:00",
    ]
    invalid = [
        "10:00:00",
        "10:00:00.5Z",
        "24:00:00Z",
        "23:59:60Z",
        "10:00:00+18:01",
        "10:00:00+0560",
        "10:00:00Z ",
    ]
    expected = {
        **{f"2024-03-04T{time_str}": TEN_AM for time_str in valid},
        **{f"2024-03-04T{time_str}": None for time_str in invalid},
        "2024-03-05T04:00:00+18:00": TEN_AM,
        "2024-02-30T10:00:00Z": None,
        "2024-03-04T10:00:00Z\N{LINE SEPARATOR}": None,
        "0000-01-01T00:00:00Z": None,
        "yesterday": None,
    }
    assert evaluate(spark, times.parse_instant, expected) == expected


def test_utc_functions_ignore_session_timezone_dst_gap(spark):
    timestamp = times.parse_instant(F.col("line"))
    texts = ["1969-12-31T23:59:59Z", "2024-03-10T02:30:00Z"]
    result_df = lines_table(spark, texts).select(
        times.format_utc(timestamp),
        times.utc_date(timestamp),
        times.utc_hour(timestamp),
    )
    assert rows(result_df) == [
        (texts[0], date(1969, 12, 31), 23),
        (texts[1], date(2024, 3, 10), 2),
    ]


def test_repo_key_extraction(spark):
    expected = {
        f"{API}a/b/c?x=1": "a/b",
        f"{API}a?x=/y": "a",
        f"{API}a//": "a",
        f"{API}a//b": "a/",
        f"{API}a/b, Status: 404": "a/b, Status: 404",
        f"{API}a -- api.forge.example/repos/c/d": "a -- api.",
        f"Repo x/y at {API}a/b": "a/b",
        API: None,
        f"{API}?x=1": None,
        "Repo a/b exists": "a/b",
        "Repo Repo a/b": "Repo",
        "myRepo then Repo a/b": "a/b",
        "Repo  a/b": None,
        "Added Repository a/b": "Added",
        " Repository": None,
        "Unknown Repo": None,
        "Unknown Repo ": None,
        "https://example.org/a/b": "https://example.org/a/b",
        "": None,
        None: None,
    }
    assert evaluate(spark, repo_key, expected) == expected


def test_extract_repo_mentions_supports_custom_host(spark):
    records_df = parsing.parse_log_records(
        lines_table(spark, [log_line(rest="Got https://code.test/repos/a/b")])
    )
    assert rows(parsing.extract_repo_mentions(records_df), "repo") == []
    assert rows(
        parsing.extract_repo_mentions(records_df, host="code.test"), "repo"
    ) == [("a/b",)]


def test_splits_on_either_delimiter_and_preserves_later_delimiters(spark):
    lines = [
        "warn  -- 2024-03-04T10:00:00Z -- , a, b: c: d, e -- é🌍",
        ", 2024-03-04T10:00:00Z, ,  é: ",
    ]
    assert rows(parsing.parse_log_records(lines_table(spark, lines))) == [
        (0, "warn ", TEN_AM, "", "a, b", "c: d, e -- é🌍"),
        (1, "", TEN_AM, "", " é", ""),
    ]


def test_lenient_parsing_matches_regex_split_on_fuzzed_lines(spark):
    # Synthetic random lines with many delimiters and partial delimiters.
    rng = random.Random(0)
    tokens = [", ", " -- ", ": ", ",", " ", "-", "--", ":", "a", "é", "🌍"]
    lines = ["".join(rng.choices(tokens, k=rng.randrange(1, 20))) for _ in range(3000)]
    expected = []
    for line_id, line in enumerate(lines):
        fields = re.split(", | -- ", line, maxsplit=3)
        fields[3:] = fields[3].split(": ", 1) if len(fields) == 4 else []
        level, _, *other_fields = fields + [None] * (5 - len(fields))
        expected.append((line_id, level, None, *other_fields))
    assert rows(parsing.parse_logs_lenient(lines_table(spark, lines))) == expected


def test_prefiltering_lines_matches_filtering_parsed_records(spark):
    false_positives = [
        log_line(client="Repo repos Failed request", rest=f"api_client.rb {API[:8]}")
    ]
    lines_df = lines_table(spark, [*LOG, *false_positives, None])
    records_df = parsing.parse_log_records(lines_df)
    assert rows(parsing.parse_log_requests(lines_df)) == rows(
        parsing.filter_http_requests(records_df)
    )
    assert rows(parsing.parse_log_failures(lines_df)) == rows(
        parsing.filter_failed_requests(records_df)
    )
    assert rows(parsing.parse_log_mentions(lines_df)) == rows(
        parsing.extract_repo_mentions(records_df)
    )


def test_lenient_parsing_keeps_fields_that_strict_parsing_nulls(spark):
    # Synthetic malformed lines.
    lines_df = lines_table(
        spark,
        [
            None,
            "",
            " ",
            "A, 2024-03-04T10:00:00Z",
            "A, soon, c -- s: m",
            "A, soon, c -- s",
        ],
    )
    assert rows(parsing.parse_logs_lenient(lines_df)) == [
        (2, " ", None, None, None, None),
        (3, "A", TEN_AM, None, None, None),
        (4, "A", None, "c", "s", "m"),
        (5, "A", None, "c", "s", None),
    ]
    assert rows(parsing.parse_logs(lines_df), *RECORD_FIELDS) == [(None,) * 5] * 4


def test_routes_every_non_empty_line_to_one_sink(spark):
    routed_df = parsing.route_log_lines(lines_table(spark, LOG))
    assert rows(routed_df.groupBy("sink", "reason", "log_date").count()) == [
        ("quarantine", "bad_time", None, 1),
        ("quarantine", "too_few_fields", None, 2),
        ("records", None, date(2017, 3, 23), 7),
        ("records", None, date(2017, 3, 24), 2),
    ]
    assert rows(routed_df.dropna(subset=["line"]), "line_id", "line") == [
        (idx, LOG[idx]) for idx in (9, 10, 11)
    ]


def test_filter_by_field_rejects_non_record_field(spark):
    with pytest.raises(ValueError, match="machine"):
        parsing.filter_by_field(
            parsing.parse_log_records(lines_table(spark, LOG)), "machine", "node-1"
        )
