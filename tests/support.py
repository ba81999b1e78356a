"""Test helpers for building small inputs and comparing results."""

import math
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb

from lodeworks.sources.tables import SCHEMAS, create_local_table

API = "https://api.forge.example/repos/"


def lines_table(spark, lines):
    """Create a ``line_id, line`` DataFrame with zero-based IDs."""
    return create_local_table(spark, enumerate(lines), "line_id bigint, line string")


def points_table(spark, vectors):
    """Create a ``point_id, features`` DataFrame with zero-based IDs."""
    features = [[float(value) for value in vector] for vector in vectors]
    return create_local_table(
        spark, enumerate(features), "point_id bigint, features array<double>"
    )


def log_line(
    time="2024-03-04T10:00:00Z",
    client="crawler-1",
    rest="Idle",
    stage="crawler.rb",
    level="INFO",
):
    """Build a well-formed log line."""
    return f"{level}, {time}, {client} -- {stage}: {rest}"


def request_line(time, repo, client="crawler-1", failed=False):
    """Build a log line for an HTTP request to a repository URL."""
    outcome = "Failed" if failed else "Successful"
    return log_line(
        time, client, f"{outcome} request. URL: {API}{repo}?page=1", "api_client.rb"
    )


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(map(_normalize_value, records), key=_sort_key)
        for records in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def track_shuffle_metrics(spark):
    """Yield a counter of the ``rows`` and ``bytes`` shuffled by jobs in the ``with`` block, populated on exit."""
    return _track_stage_metrics(
        spark,
        lambda stage: {
            "rows": stage.shuffleWriteRecords(),
            "bytes": stage.shuffleWriteBytes(),
        },
    )


def track_scan_metrics(spark):
    """Yield a counter of the ``rows`` read from files by jobs in the ``with`` block, populated on exit."""
    return _track_stage_metrics(spark, lambda stage: {"rows": stage.inputRecords()})


@contextmanager
def _track_stage_metrics(spark, figures_of):
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        totals.update(figures_of(sc._jsc.sc().statusStore().lastStageAttempt(stage_id)))


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row):
    """Return a sort key that compares non-float values first, so rounding errors cannot reorder rows."""
    return [
        (value is not None, value)
        for value in sorted(row, key=lambda value: isinstance(value, float))
    ]


def _is_close(got, wanted):
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
