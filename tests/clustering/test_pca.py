"""Tests for PCA, using NumPy's singular value decomposition as the reference."""

import numpy as np

from lodeworks.operators.clustering.pca import PcaModel, fit_pca, pca_project
from lodeworks.plans import projections
from lodeworks.sources.filesystem import read_json
from tests import brute_force
from tests.support import points_table, rows


def test_components_and_saved_model_match_reference(spark, data_dir, tmp_path):
    _, points = brute_force.load_points(data_dir)
    components = brute_force.principal_components(points)
    variances = brute_force.project(points, points).var(axis=0, ddof=1)
    expected = np.column_stack(
        [[1, 2, 3], components, variances, variances / points.var(axis=0, ddof=1).sum()]
    )
    np.testing.assert_allclose(
        rows(projections.pca_components(spark, data_dir, f"{tmp_path}/model.json")),
        expected,
    )
    model = PcaModel.from_document(read_json(spark, f"{tmp_path}/model.json"))
    np.testing.assert_allclose(
        [model.mean, *model.components], [points.mean(axis=0), *components]
    )


def test_point_projection_matches_reference(spark, data_dir):
    pdf, points = brute_force.load_points(data_dir)
    expected = np.column_stack([pdf.point_id, brute_force.project(points, points)])
    np.testing.assert_allclose(
        rows(projections.pca_projection(spark, data_dir)), expected, atol=1e-9
    )


def test_centroid_projection_matches_reference_for_both_bases(spark, data_dir):
    _, points = brute_force.load_points(data_dir)
    centroids, _ = brute_force.lloyd(
        points, brute_force.load_initial_centroids(data_dir)["main"]
    )
    result = rows(projections.pca_centroid_projection(spark, data_dir))
    for basis, training_points in (("points", points), ("centroids", centroids)):
        coordinates = [row[2:] for row in result if row[0] == basis]
        np.testing.assert_allclose(
            coordinates, brute_force.project(centroids, training_points), atol=1e-9
        )


def test_embedding_projection_and_reconstruction_error_match_reference(spark, data_dir):
    vectors = brute_force.load_embeddings(data_dir)
    coordinates = brute_force.project(vectors, vectors)
    reconstructed = vectors.mean(
        axis=0
    ) + coordinates @ brute_force.principal_components(vectors)
    expected = np.column_stack(
        [coordinates, np.square(vectors - reconstructed).sum(axis=1)]
    )
    np.testing.assert_allclose(
        np.array(rows(projections.embedding_pca(spark, data_dir)))[:, 1:],
        expected,
        atol=1e-9,
    )


def test_components_are_numerically_stable_with_large_offset(spark):
    vectors = np.random.default_rng(0).integers(-50, 50, size=(200, 4)) * [8.0, 4, 2, 1]
    model = fit_pca(points_table(spark, vectors + 1e9), width=4)
    np.testing.assert_allclose(
        model.components, brute_force.principal_components(vectors), atol=1e-7
    )


def test_identical_points_have_zero_variance_and_single_point_has_no_projection(spark):
    assert (
        fit_pca(points_table(spark, [[0.1, 0.7, 1e9]] * 100), width=3).total_variance
        == 0
    )
    single_point_df = points_table(spark, [[1, 2, 3]])
    assert rows(pca_project(single_point_df, fit_pca(single_point_df, width=3))) == []


def test_components_beyond_feature_count_are_zero(spark):
    points_df = points_table(spark, [[0, 0], [0, 2], [10, 0], [10, 2], [5, 1]])
    projected = rows(
        pca_project(points_df, fit_pca(points_df, width=2)),
        "point_id",
        "pc1",
        "pc2",
        "pc3",
    )
    expected = [
        [0, -5, -1, 0],
        [1, -5, 1, 0],
        [2, 5, -1, 0],
        [3, 5, 1, 0],
        [4, 0, 0, 0],
    ]
    np.testing.assert_allclose(projected, expected, atol=1e-12)
