import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from lodeworks.llm.threshold_search import (
    quantize,
    threshold_algorithm,
    top_inner_products,
)
from lodeworks.sources.tables import create_local_table
from tests.support import rows


def make_vectors(spark, input_rows):
    return create_local_table(spark, input_rows, "vec_id bigint, vector array<bigint>")


def brute_force_top_k(query_id, query, candidates, k):
    scored = [
        (-sum(map(math.prod, zip(query, vector))), vec_id)
        for vec_id, vector in candidates
        if vec_id != query_id
    ]
    return [(vec_id, -score) for score, vec_id in sorted(scored)[:k]]


@settings(deadline=None)
@given(
    arrays(np.int64, (40, 3), elements=st.integers(-3, 3)),
    st.integers(1, 6),
    st.integers(1, 3),
)
def test_search_matches_brute_force_with_ties_and_negative_values(
    matrix, k, num_queries
):
    ids = np.arange(len(matrix))
    result = threshold_algorithm(
        matrix[:num_queries], ids[:num_queries], matrix, ids, k
    )
    for query_id in range(num_queries):
        assert list(
            zip(result.rows[query_id], result.scores[query_id])
        ) == brute_force_top_k(query_id, matrix[query_id], enumerate(matrix), k)


def test_search_terminates_early_in_low_dimensions():
    matrix = np.random.default_rng(0).integers(-1000, 1000, (20_000, 2))
    result = threshold_algorithm(
        np.array([[3, -2]]), np.array([-1]), matrix, np.arange(len(matrix)), 5
    )
    assert result.scored < len(matrix) / 5


def test_preserves_query_order_across_batches():
    matrix = np.random.default_rng(0).integers(-9, 10, (2500, 5))
    ids = np.arange(2500)
    result = threshold_algorithm(matrix, ids + len(ids), matrix[:50], ids[:50], 3)
    assert np.array_equal(
        result.rows, np.argsort(-matrix @ matrix[:50].T, axis=1, kind="stable")[:, :3]
    )


def test_vectors_are_shuffled_once(spark):
    vectors_df = make_vectors(spark, [(vec_id, [vec_id]) for vec_id in range(20)])
    plan = (
        top_inner_products(vectors_df, vectors_df, 1, block_rows=8, shard_rows=8)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "hashpartitioning(task" not in plan.toString()


def test_large_scores_are_exact_or_raise_overflow_error():
    ids = np.arange(2)
    matrix = np.array([[2**30, 0], [2**30, 1]])
    result = threshold_algorithm(matrix[1:], np.array([-1]), matrix, ids, 2)
    assert result.scores.tolist() == [[2**60 + 1, 2**60]]
    with pytest.raises(OverflowError):
        threshold_algorithm(matrix << 10, ids, matrix, ids, 1)


@pytest.mark.parametrize("k", [7, 500])
def test_ranking_is_exact_across_shards_and_blocks(spark, k):
    valid_rows = list(
        enumerate(
            np.random.default_rng(1).integers(-3, 4, (200, 6)).tolist() + [[1, 2]] * 100
        )
    )
    valid_rows += [(300, []), (310, [0] * 6), valid_rows[20]]
    vectors_df = make_vectors(
        spark, [*valid_rows, (320, None), (330, [1, None]), (None, [9] * 6)]
    ).withColumn("shard", F.lit(1))
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, k, block_rows=8, shard_rows=40
    )
    assert rows(result_df) == [
        (query_id, rank, *hit)
        for query_id, query in sorted(dict(valid_rows).items())
        if query_id % 10 == 0
        for rank, hit in enumerate(brute_force_top_k(query_id, query, valid_rows, k), 1)
    ]


def test_empty_queries_or_candidates_return_no_hits(spark):
    vectors_df = make_vectors(spark, [(1, [1])])
    empty_df = make_vectors(spark, [])
    assert (
        rows(top_inner_products(vectors_df, empty_df, 3))
        == rows(top_inner_products(empty_df, vectors_df, 3))
        == []
    )


def test_quantize_floors_values_and_returns_null_for_non_finite_input(spark):
    embeddings = [[-0.001, 0.5, 0.999], [math.nan], [math.inf], [None], None]
    embeddings_df = create_local_table(
        spark, enumerate(embeddings), "id int, embedding array<float>"
    )
    quantized = rows(embeddings_df.select("id", quantize(F.col("embedding"), 64)))
    assert [vector for _, vector in quantized] == [[-1, 32, 63], None, None, None, None]
