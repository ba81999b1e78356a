"""Tests for the block-level numeric kernels and both code paths that apply them to a DataFrame."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from lodeworks.functions import kernels, vectors
from tests import brute_force
from tests.support import points_table, rows


def make_grid_points(n_points):
    """Return a strategy for points on a small integer grid, so that ties are common."""
    return arrays(float, (n_points, 3), elements=st.integers(-3, 3).map(float))


@settings(deadline=None, database=None)
@given(
    points=make_grid_points(20),
    previous=make_grid_points(4),
    moves=make_grid_points(4),
    step=st.sampled_from([0, 1 / 16, 1]),
)
def test_cluster_totals_counts_all_reassigned_points(points, previous, moves, step):
    centroids = previous + step * moves
    labels = brute_force.squared_distances(points, centroids).argmin(axis=1)
    previous_labels = brute_force.squared_distances(points, previous).argmin(axis=1)
    totals = kernels.cluster_totals(points.T, centroids, previous)
    assert totals[:, 0].tolist() == np.bincount(labels, minlength=4).tolist()
    assert totals[:, 2].sum() == (labels != previous_labels).sum()


@settings(deadline=None, database=None)
@given(points=make_grid_points(20), cut=st.integers(1, 19))
def test_merged_partial_moments_match_full_moments(points, cut):
    merged = kernels.merge_moments(
        3, kernels.moments(points[:cut].T), kernels.moments(points[cut:].T)
    )
    np.testing.assert_allclose(merged, kernels.moments(points.T), atol=1e-9)


@pytest.mark.parametrize(("count", "width"), [(3, 4), (3, 500), (500, 4)])
def test_vector_functions_match_numpy_across_model_shapes(spark, count, width):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(9, width))
    model = rng.normal(size=(count, width))
    _, distances, dot_products = zip(
        *rows(
            points_table(spark, points),
            "point_id",
            vectors.squared_distances("features", model),
            vectors.centred_dot_products("features", points[0], model),
        )
    )
    np.testing.assert_allclose(distances, brute_force.squared_distances(points, model))
    np.testing.assert_allclose(dot_products, (points - points[0]) @ model.T, atol=1e-9)
