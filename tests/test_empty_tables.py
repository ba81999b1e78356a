"""Tests that every built-in query handles input tables with no usable rows."""

from datetime import date

import pytest

from lodeworks.jobs.queries import discover_queries
from lodeworks.sources.tables import SCHEMAS, create_local_table
from tests.support import rows

DAY = date(2024, 3, 4)
INITIAL_CENTROID = (1.0, 2.0, 3.0, 4.0)
INPUT_ROWS = {
    "crawl_log": [(1, None, DAY, None)],
    "sentence_lines": [("",)],
    "matrix_lines": [("3\t3\t0",)],
    "measurements": [(1, None, 1.0, 1.0, 1.0, None)],
    "embeddings": [(1, None)],
    "start_centroids": [("main", 7, *INITIAL_CENTROID)],
}

# Expected output of queries that still return rows. All other queries return an empty result.
EXPECTED = {
    "count_lines": [(0,)],
    "count_level": [(0,)],
    "count_stage": [(0,)],
    "count_stage_repo_rows": [(0,)],
    "distinct_repos": [(0,)],
    "log_quality_report": [(None, DAY, 1, 1, 0, 0, 0, 0, 0)],
    "matrix_validation_report": [(1, 0, 1, 0, 0, 0, 1, 0, 0, None)],
    "centroid_update": [(7, 0, *INITIAL_CENTROID, 0.0)],
    "kmeans_from_given_start": [(7, *INITIAL_CENTROID, 0, 0.0)],
    "approx_kmeans": [(7, *INITIAL_CENTROID, 0, 0.0)],
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    for name, schema in SCHEMAS.items():
        create_local_table(spark, INPUT_ROWS.get(name, []), schema).write.parquet(
            f"{tables_dir}/{name}.parquet"
        )
    return str(tables_dir)


@pytest.mark.parametrize("name", discover_queries())
def test_query_without_usable_rows(spark, empty_dir, name):
    assert rows(discover_queries()[name](spark, empty_dir)) == EXPECTED.get(name, [])
