"""Tests for ranking, clustering and projecting sparse matrix rows against dense NumPy references."""

import numpy as np
import pytest

from lodeworks.operators.matrices.algebra import CELL_SCHEMA
from lodeworks.operators.matrices.column_vectors import ColumnVectors
from lodeworks.operators.matrices.linear_maps import SparseMap
from lodeworks.operators.matrices.random_walk import compute_random_walk_rank
from lodeworks.operators.matrices.row_clusters import cluster_rows
from lodeworks.operators.matrices.row_projection import (
    project_rows,
    strongest_directions,
)
from lodeworks.operators.matrices.rows import Rows
from lodeworks.plans import inputs, matrices
from lodeworks.sources.tables import create_local_table
from tests import brute_force
from tests.support import rows, track_shuffle_metrics


def test_sparse_map_applies_each_edge_once_when_source_is_sliced(spark):
    edges = [(0, j, 2.0) for j in range(50)] + [(1, 0, 3.0)]
    vector_df = create_local_table(
        spark, [(0, 1.0), (1, 10.0), (7, 5.0)], "idx bigint, x double"
    )
    cells_df = create_local_table(spark, edges, "i bigint, j bigint, weight double")
    with SparseMap(cells_df, "i", "j", smallest_slice=5) as sparse_map:
        assert rows(sparse_map.apply(vector_df)) == [(0, 32.0)] + [
            (j, 2.0) for j in range(1, 50)
        ]


@pytest.mark.parametrize(
    "cells", [[(0, 0, 1), (0, 1, -3), (1, 2, 4), (3, 0, 5)], [(0, 1, 1), (2, 3, 1)]]
)
def test_random_walk_handles_dangling_nodes_and_nodes_without_incoming_edges(
    spark, cells
):
    adjacency = np.zeros((4, 4))
    for i, j, value in cells:
        adjacency[i, j] = abs(value)
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(4, 1 / 4)
    for _ in range(7):
        scores = 0.15 / 4 + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    ranked_df = compute_random_walk_rank(
        create_local_table(spark, cells, CELL_SCHEMA), iterations=7
    )
    assert dict(rows(ranked_df)) == pytest.approx(dict(enumerate(scores)), rel=1e-12)


def test_row_clusters_converge(spark, data_dir):
    normalized = brute_force.normalize_rows(rows(inputs.cells(spark, data_dir)))
    _, labels, distances = map(
        np.array, zip(*rows(matrices.matrix_row_clusters(spark, data_dir)))
    )
    assert set(labels) == set(range(5))
    assert (
        brute_force.misassigned_fraction(normalized, labels, distances, 1e-12) <= 0.01
    )


def test_three_distinct_directions_in_2d_form_three_clusters(spark):
    vectors = [(1, 1), (2, 2), (1, -1), (-3, 1), (-6, 2)]
    cells = [
        (i, j, value) for i, row in enumerate(vectors) for j, value in enumerate(row)
    ]
    _, labels, distances = zip(
        *rows(cluster_rows(create_local_table(spark, cells, CELL_SCHEMA)))
    )
    assert labels[0] == labels[1] and labels[3] == labels[4] and len(set(labels)) == 3
    assert distances == pytest.approx([0] * 5, abs=1e-12)


def test_projection_captures_nearly_all_rank_3_svd_energy(spark, data_dir, tmp_path):
    normalized = brute_force.normalize_rows(rows(inputs.cells(spark, data_dir)))
    projected_df = matrices.matrix_row_projection(
        spark, data_dir, f"{tmp_path}/directions"
    )
    coordinates = np.array(rows(projected_df))[:, 1:]
    saved_rows = np.array(rows(spark.read.parquet(f"{tmp_path}/directions")))
    columns = saved_rows[:, 0].astype(int)
    components = saved_rows[:, 1:]
    np.testing.assert_allclose(components.T @ components, np.eye(3), atol=1e-9)
    np.testing.assert_allclose(
        coordinates, normalized[:, columns] @ components, atol=1e-9
    )
    energy = np.square(coordinates).sum(axis=0)
    assert energy[0] >= energy[1] >= energy[2]
    assert (
        energy.sum()
        >= 0.95 * np.square(np.linalg.svd(normalized, compute_uv=False)[:3]).sum()
    )


def test_rank_1_matrix_projects_onto_single_component(spark):
    normalized_df = Rows.of(
        create_local_table(
            spark, [(0, 0, 3), (0, 9, 4), (5, 0, 6), (5, 9, 8)], CELL_SCHEMA
        )
    ).unit_cells()
    projected = np.array(
        rows(project_rows(normalized_df, strongest_directions(normalized_df)))
    )
    np.testing.assert_allclose(
        np.abs(projected), [[0, 1, 0, 0], [5, 1, 0, 0]], atol=1e-7
    )


HEAVY_COLUMNS = [(10 * j + row, j, 1) for j in range(20) for row in range(10)]
LIGHT_BLOCK = [(200 + row, 100 + j, 1) for row in range(20) for j in range(200)]


@pytest.mark.parametrize(
    ("cells", "best"), [(HEAVY_COLUMNS + LIGHT_BLOCK, 40), (HEAVY_COLUMNS, 30)]
)
def test_projection_finds_component_in_low_norm_columns_and_converges_on_flat_spectrum(
    spark, cells, best
):
    normalized_df = Rows.of(create_local_table(spark, cells, CELL_SCHEMA)).unit_cells()
    coordinates = np.array(
        rows(project_rows(normalized_df, strongest_directions(normalized_df)))
    )[:, 1:]
    assert np.square(coordinates).sum() == pytest.approx(best, rel=1e-3)


def test_fits_raise_when_not_converged_within_max_iterations(spark):
    cells_df = create_local_table(spark, HEAVY_COLUMNS + LIGHT_BLOCK, CELL_SCHEMA)
    with pytest.raises(RuntimeError, match="did not settle"):
        strongest_directions(Rows.of(cells_df).unit_cells(), max_iterations=1)
    with pytest.raises(RuntimeError, match="did not settle"):
        cluster_rows(
            create_local_table(spark, [(0, 0, 1), (1, 0, -1)], CELL_SCHEMA),
            max_iterations=1,
        )


def test_slowly_converging_fit_limits_shuffle_bytes_and_stays_accurate(spark):
    rng = np.random.default_rng(0)
    cells = [
        (i, int(j), 1) for i in range(1000) for j in rng.choice(1000, 4, replace=False)
    ]
    normalized_df = Rows.of(create_local_table(spark, cells, CELL_SCHEMA)).unit_cells()
    with track_shuffle_metrics(spark) as shuffle_metrics:
        components_df = strongest_directions(normalized_df, tolerance=1e-3)
    energy = np.square(
        np.array(rows(project_rows(normalized_df, components_df)))[:, 1:]
    ).sum(axis=0)
    optimal_energy = np.square(
        np.linalg.svd(brute_force.normalize_rows(cells), compute_uv=False)[:3]
    )
    assert energy == pytest.approx(optimal_energy, rel=1e-3)
    assert 0 < shuffle_metrics["bytes"] < 1500 * len(cells)


def test_block_vector_products_match_numpy_with_dense_row_and_column(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(40, 40)) * (rng.random((40, 40)) < 0.05)
    matrix[7], matrix[:, 30] = rng.normal(size=(2, 40))
    ids = [2**57 * idx + 1 for idx in range(40)]
    initial_vectors = rng.normal(size=(40, 2))
    cells = [(ids[i], ids[j], matrix[i, j]) for i, j in np.argwhere(matrix)]
    krylov_basis = np.hstack([initial_vectors, matrix.T @ matrix @ initial_vectors])
    with ColumnVectors(
        create_local_table(spark, cells, "i bigint, j bigint, weight double"),
        cells_per_block=15,
    ) as vectors:
        vectors.load(
            create_local_table(
                spark, zip(ids, *initial_vectors.T), "j bigint, x double, y double"
            )
        )
        np.testing.assert_allclose(
            vectors.advance(np.eye(2), np.eye(2)),
            krylov_basis.T @ krylov_basis,
            rtol=1e-10,
        )
        vectors.checkpoint(np.eye(4)[:, 3:])
        vectors.advance(np.eye(1), np.eye(1))
        result_df = vectors.table(np.eye(2), ["once", "twice"])
    actual_ids, *products = zip(*rows(result_df))
    assert list(actual_ids) == ids
    np.testing.assert_allclose(
        products,
        [krylov_basis[:, 3], matrix.T @ matrix @ krylov_basis[:, 3]],
        rtol=1e-10,
    )
