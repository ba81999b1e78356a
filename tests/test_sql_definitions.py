"""Tests that every query expressible in SQL matches its reference SQL."""

import pytest

from lodeworks.plans import (
    catalogs,
    catalogs_sql,
    clusters,
    clusters_sql,
    corpus,
    corpus_sql,
    indexes,
    indexes_sql,
    logs,
    logs_sql,
    matrices,
    matrices_sql,
)
from tests.support import assert_matches_sql

REFERENCE_QUERIES = {
    logs.log_ingest: logs_sql.LOG_RECORDS,
    logs.parse_logs: logs_sql.PARSED_LINES,
    logs.log_parse_lenient: logs_sql.LENIENT_PARSED_LINES,
    logs.log_quality_report: logs_sql.DELIVERY_QUALITY,
    logs.log_repo_mentions: logs_sql.REPO_MENTIONS,
    logs.http_requests: logs_sql.HTTP_REQUESTS,
    logs.log_failed_requests: logs_sql.FAILED_REQUESTS,
    logs.count_lines: logs_sql.LINE_COUNT,
    logs.count_level: logs_sql.WARNING_COUNT,
    logs.count_stage: logs_sql.API_COUNT,
    logs.count_stage_repo_rows: logs_sql.API_REPO_COUNT,
    logs.log_level_stage_counts: logs_sql.LEVEL_STAGE_COUNTS,
    logs.hourly_activity: logs_sql.HOURLY_ACTIVITY,
    logs.client_request_counts: logs_sql.CLIENT_REQUEST_COUNTS,
    logs.top_clients: logs_sql.TOP_CLIENT,
    logs.top_failing_clients: logs_sql.TOP_FAILING_CLIENT,
    logs.top_repos: logs_sql.TOP_REPO,
    logs.top_repos_per_day: logs_sql.TOP_REPOS_PER_DAY,
    logs.repo_activity: logs_sql.REPO_ACTIVITY,
    logs.distinct_repos: logs_sql.WATCHED_CLIENT_REPOS,
    logs.client_distinct_repos: logs_sql.CLIENT_DISTINCT_REPOS,
    logs.client_sessions: logs_sql.CLIENT_SESSIONS,
    logs.repo_failure_recovery: logs_sql.FAILURE_RECOVERY,
    logs.client_similarity: logs_sql.CLIENT_SIMILARITY,
    logs.log_message_word_pairs: logs_sql.MESSAGE_WORD_PAIRS,
    logs.log_outage_report: logs_sql.OUTAGES,
    indexes.log_index_build: indexes_sql.INDEX_KEY_SIZES,
    indexes.log_index_lookup: indexes_sql.WATCHED_CLIENT_MENTIONS,
    indexes.log_index_distinct: indexes_sql.RECORDS_BY_SECOND,
    indexes.log_index_preview: indexes_sql.KEYED_PREVIEW,
    indexes.inverted_index: indexes_sql.CLIENT_POSTINGS,
    indexes.inverted_index_distinct: indexes_sql.DISTINCT_CLIENT_POSTINGS,
    catalogs.catalog_upsert: catalogs_sql.LATEST_VERSIONS,
    catalogs.catalog_log_join: catalogs_sql.CATALOGUED_MENTIONS,
    catalogs.catalog_history_join: catalogs_sql.MENTIONS_WITH_VERSIONS,
    catalogs.catalog_coverage: catalogs_sql.CATALOG_COVERAGE,
    catalogs.language_activity: catalogs_sql.LANGUAGE_ACTIVITY,
    catalogs.fork_family_activity: catalogs_sql.FORK_FAMILY_ACTIVITY,
    corpus.sentence_tokens: corpus_sql.SENTENCE_TOKENS,
    corpus.word_counts: corpus_sql.WORD_COUNTS,
    corpus.anchored_pair_counts: corpus_sql.ANCHORED_PAIR_COUNTS,
    corpus.bigram_counts: corpus_sql.BIGRAM_COUNTS,
    corpus.next_word_suggestions: corpus_sql.NEXT_WORD_SUGGESTIONS,
    corpus.bigram_collocations: corpus_sql.BIGRAM_COLLOCATIONS,
    corpus.word_pair_matrix: corpus_sql.WORD_PAIR_MATRIX,
    corpus.word_context_similarity: corpus_sql.WORD_CONTEXT_SIMILARITY,
    matrices.matrix_ingest: matrices_sql.MATRIX_CELLS,
    matrices.matrix_validation_report: matrices_sql.VALIDATION_REPORT,
    matrices.matrix_norms: matrices_sql.MATRIX_NORMS,
    matrices.matrix_product: matrices_sql.MATRIX_PRODUCT,
    matrices.matrix_power: matrices_sql.MATRIX_CUBE,
    matrices.matrix_row_column_cosine: matrices_sql.ROW_COLUMN_COSINE,
    matrices.matrix_top_neighbours: matrices_sql.TOP_NEIGHBOURS,
    matrices.matrix_similar_pairs: matrices_sql.SIMILAR_PAIRS,
    matrices.matrix_similarity_groups: matrices_sql.SIMILARITY_GROUPS,
    matrices.matrix_random_walk_rank: matrices_sql.RANDOM_WALK_RANK,
    clusters.centroid_distances: clusters_sql.CENTROID_DISTANCES,
    clusters.cluster_assign: clusters_sql.NEAREST_CENTROIDS,
    clusters.centroid_update: clusters_sql.UPDATED_CENTROIDS,
}


@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_QUERIES[query], data_dir)
