"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from lodeworks.plans import catalogs, clusters, corpus, indexes, logs, matrices


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query):
        query(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_selective_query_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(logs.log_failed_requests)
    assert re.search(r"PushedFilters: .*StringContains\(line,Failed request\)", plan)
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan


def test_lines_are_parsed_once_regardless_of_downstream_filters(plan_of):
    assert plan_of(logs.top_repos).count("RLIKE") == 1


def test_index_lookup_prunes_partitions_by_field_and_bucket(plan_of):
    plan = plan_of(indexes.log_index_lookup)
    assert re.search(
        r"PartitionFilters: .*field_name#\d+ = download_id.*bucket#\d+ = \d", plan
    )
    assert "EqualTo(index_key,crawler-22)" in plan


@pytest.mark.parametrize(
    "query", [logs.top_repos_per_day, corpus.next_word_suggestions]
)
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query))


@pytest.mark.parametrize(
    "query", [clusters.centroid_distances, clusters.cluster_assign]
)
def test_small_model_scoring_avoids_joins_shuffles_and_python_udfs(plan_of, query):
    assert not re.search("Join|Exchange|Python", plan_of(query))


def test_catalog_coverage_avoids_joins(plan_of):
    assert "Join" not in plan_of(catalogs.catalog_coverage)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "query", [catalogs.catalog_log_join, matrices.matrix_row_column_cosine]
)
def test_large_tables_use_sort_merge_join_without_broadcast(plan_of, query):
    plan = plan_of(query)
    assert "SortMergeJoin" in plan
    assert not re.search("Broadcast|Cartesian|Python", plan)
