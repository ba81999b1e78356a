"""Tests for cosine operators against brute force, on matrices with skewed columns, duplicate rows and ties."""

import random

import numpy as np
import pytest

from lodeworks.operators import similarity
from lodeworks.operators.matrices.algebra import CELL_SCHEMA
from lodeworks.operators.similarity.pruning import SplitRows
from lodeworks.operators.similarity.row_blocks import RowBlocks
from lodeworks.plans import matrices, matrices_sql
from lodeworks.sources.tables import create_local_table
from lodeworks.sources.workspace import materialize
from tests import brute_force
from tests.support import assert_matches_sql, assert_same_rows, rows

ALL_PAIRS, PRUNED = 10_000, 1


def make_skewed_cells(seed):
    """Generate signed cells over four frequent and many rare columns, with scaled rows, near-duplicates and a dense row."""
    rng, matrix = random.Random(seed), []
    for _ in range(90):
        columns = rng.sample(range(4), rng.randrange(4)) + rng.sample(
            range(10, 90), rng.randrange(1, 4)
        )
        matrix.append({j: rng.choice([-3, -1, 1, 1, 2, 3, 9]) for j in columns})
    matrix += [{0: 2 * factor, 5: factor} for factor in [1] * 6 + [2, 3, 7, -1, -2]]
    matrix += [{6: 20 + idx, 7: 20, 100 + idx: 1} for idx in range(12)]
    matrix += [{8: 1, 200 + idx // 4: 1 if idx % 4 else -1} for idx in range(16)]
    matrix.append(dict.fromkeys(range(120), 1))
    return [(i, j, value) for i, row in enumerate(matrix) for j, value in row.items()]


def make_cells_table(spark, cells):
    return materialize(create_local_table(spark, cells, CELL_SCHEMA))


def as_rows(cosines):
    return [(i, j, cosine) for (i, j), cosine in cosines.items()]


def brute_force_neighbours(cells, k):
    neighbours_by_row = {}
    for (i, j), cosine in brute_force.pairwise_cosines(cells).items():
        if i != j and cosine > 0:
            neighbours_by_row.setdefault(i, []).append((-round(cosine, 9), j, cosine))
    return [
        (i, rank, j, cosine)
        for i, neighbours in neighbours_by_row.items()
        for rank, (_, j, cosine) in enumerate(sorted(neighbours)[:k], start=1)
    ]


def test_row_cosine(spark):
    cells = make_skewed_cells(0)
    assert_same_rows(
        similarity.row_cosine(make_cells_table(spark, cells)).collect(),
        as_rows(brute_force.pairwise_cosines(cells)),
    )


def test_row_cosine_avoids_overflow_and_cancellation_at_int64_limits(spark):
    int64_max = 2**63 - 1
    matrix = [
        [int64_max, int64_max, int64_max, int64_max],
        [int64_max, -int64_max, int64_max, -int64_max],
        [int64_max, int64_max - 1],
        [int64_max - 2, 1 - int64_max],
        [-int64_max - 1],
    ]
    cells = [
        (i, j, value) for i, row in enumerate(matrix) for j, value in enumerate(row)
    ]
    expected = brute_force.pairwise_cosines(cells)
    assert (0, 1) not in expected and (2, 3) in expected
    assert_same_rows(
        similarity.row_cosine(make_cells_table(spark, cells)).collect(),
        as_rows(expected),
    )


def test_row_cosine_uses_full_norms_and_skips_pairs_without_shared_columns(spark):
    cells_df = make_cells_table(
        spark, [(0, 0, 1), (0, 1, 2), (1, 1, 3), (1, 2, 4), (2, 0, 5)]
    )
    upper_triangle = [(0, 1, 6 / (5 * 5**0.5)), (0, 2, 1 / 5**0.5)]
    expected = [
        *upper_triangle,
        *[(j, i, cosine) for i, j, cosine in upper_triangle],
        *[(i, i, 1.0) for i in range(3)],
    ]
    assert_same_rows(similarity.row_cosine(cells_df).collect(), expected)


def test_row_column_cosine(spark):
    cells_df = make_cells_table(
        spark, [(0, 0, 1), (0, 1, 2), (1, 1, 3), (1, 2, 4), (2, 0, 5)]
    )
    second_row = [
        cosine
        for _, _, cosine in rows(similarity.row_column_cosine(cells_df).filter("i = 1"))
    ]
    assert second_row == pytest.approx([0.784465, 0.499230, 0.6], abs=1e-6)


@pytest.mark.parametrize(
    ("pairs_per_cell", "threshold"), [(ALL_PAIRS, 0.8), (PRUNED, 0.8), (PRUNED, 0.5)]
)
def test_similar_pairs(spark, pairs_per_cell, threshold):
    cells = make_skewed_cells(1)
    cosines = as_rows(brute_force.pairwise_cosines(cells))
    expected = [
        (i, j, cos) for i, j, cos in cosines if i < j and round(cos, 9) >= threshold
    ]
    pairs_df = similarity.similar_pairs(
        make_cells_table(spark, cells), threshold, pairs_per_cell
    )
    assert_same_rows(pairs_df.collect(), expected)


@pytest.mark.parametrize(
    ("pairs_per_cell", "k"), [(ALL_PAIRS, 3), (PRUNED, 2), (PRUNED, 10), (0, 3)]
)
def test_nearest_rows(spark, pairs_per_cell, k):
    cells = make_skewed_cells(k)
    nearest_df = similarity.nearest_rows(
        make_cells_table(spark, cells), k, pairs_per_cell
    )
    assert_same_rows(
        nearest_df.drop("shared").collect(), brute_force_neighbours(cells, k)
    )


def test_nearest_rows_with_small_blocks_and_oversized_rows(spark):
    int64_max = 2**63 - 1
    cells = make_skewed_cells(5) + [
        (900, 900, int64_max),
        (900, 901, int64_max - 1),
        (901, 900, 2 - int64_max),
        (901, 901, int64_max - 1),
    ]
    nearest_df = similarity.nearest_rows(
        make_cells_table(spark, cells), k=3, pairs_per_cell=0, block_cells=24
    )
    assert_same_rows(
        nearest_df.drop("shared").collect(), brute_force_neighbours(cells, 3)
    )


@pytest.mark.parametrize("pairs_per_cell", [ALL_PAIRS, PRUNED])
def test_similarity_groups(spark, pairs_per_cell):
    cells = make_skewed_cells(4)
    edges = [
        pair
        for pair, cosine in brute_force.pairwise_cosines(cells).items()
        if round(cosine, 9) >= 0.8
    ]
    components = brute_force.components({i for i, _, _ in cells}, edges)
    groups_df = similarity.similarity_groups(
        make_cells_table(spark, cells), pairs_per_cell=pairs_per_cell
    )
    assert rows(groups_df) == sorted(
        (i, min(component), len(component)) for i, component in components.items()
    )


def test_similar_pairs_requires_positive_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        similarity.similar_pairs(make_cells_table(spark, []), threshold=0)


def test_approx_similar_pairs_has_full_recall_with_low_pairs_per_cell(spark, data_dir):
    pairs_df = matrices.approx_similar_pairs(spark, data_dir, pairs_per_cell=4)
    assert_matches_sql(pairs_df, matrices_sql.SIMILAR_PAIRS, data_dir)


@pytest.fixture
def candidates(monkeypatch):
    """Record the number of candidate pairs scored by each ``SplitRows.popular_cosines`` call."""
    counts = []
    original_score = SplitRows.popular_cosines

    def count_and_score(split_rows, pairs_df):
        counts.append(pairs_df.count())
        return original_score(split_rows, pairs_df)

    monkeypatch.setattr(SplitRows, "popular_cosines", count_and_score)
    return counts


def test_similar_pairs_matches_duplicates_at_threshold_and_prunes_low_weight_shared_column(
    spark, candidates
):
    matrix = (
        [{4: 1, 5: 2}] * 10
        + [{4: 2, 5: 1}] * 10
        + [{0: 1000, 10 + idx: 1000 + idx} for idx in range(2000)]
    )
    cells = [(i, j, value) for i, row in enumerate(matrix) for j, value in row.items()]
    assert (
        similarity.similar_pairs(
            make_cells_table(spark, cells), pairs_per_cell=0
        ).count()
        == 190
    )
    assert sum(candidates) < 10


@pytest.fixture
def visits(monkeypatch):
    """Record the number of query rows routed to blocks in each ``RowBlocks.search`` call."""
    counts, original_search = [], RowBlocks.search

    def count_and_search(blocks, queries_df, k):
        counts.append(queries_df.count())
        return original_search(blocks, queries_df, k)

    monkeypatch.setattr(RowBlocks, "search", count_and_search)
    return counts


def check_dense_column_search(spark, size, width, block_cells):
    rng = random.Random(size)
    cells = [
        (i, j, rng.choice([-1, 1, 1]) * rng.randrange(1, 9999))
        for i in range(size)
        for j in range(width)
    ]
    nearest_df = similarity.nearest_rows(
        make_cells_table(spark, cells), k=3, block_cells=block_cells
    )
    normalized = brute_force.normalize_rows(cells)
    expected = -np.sort(-normalized @ normalized.T)[:, 1:4]
    assert [
        cosine for *_, cosine in rows(nearest_df, "i", "place", "cosine")
    ] == pytest.approx(expected.ravel(), abs=2e-9)
    assert rows(nearest_df.select("shared").distinct()) == [(width,)]


def test_candidate_count_scales_subquadratically_with_dense_columns(
    spark, candidates, visits
):
    totals = []
    for size in (600, 1200):
        check_dense_column_search(spark, size, width=2, block_cells=64)
        totals.append(sum(candidates) + sum(visits) - sum(totals))
    assert totals[1] < 2.5 * totals[0]


def test_no_pairs_are_shuffled_when_bounds_cannot_prune(spark, candidates, visits):
    check_dense_column_search(spark, size=1200, width=16, block_cells=16 * 400)
    assert not candidates
    assert sum(visits) <= 1200 * 3
