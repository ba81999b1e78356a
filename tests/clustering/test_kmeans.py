"""Tests for k-means and its reports, using NumPy references and small datasets with known results."""

import numpy as np
import pytest

from lodeworks.operators.clustering import features, fitting, kmeans, reports, seeding
from lodeworks.operators.clustering.blocks import cached_blocks
from lodeworks.operators.clustering.centroids import (
    Centroids,
    assign_clusters,
    update_centroids,
)
from lodeworks.plans import clusters, logs
from lodeworks.sources.filesystem import read_json
from lodeworks.sources.tables import create_local_table
from lodeworks.sources.workspace import materialize
from tests import brute_force
from tests.support import assert_same_rows, points_table, rows

CORNERS_AND_MIDDLE = [[0, 0], [0, 2], [10, 0], [10, 2], [5, 1]]
NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture(scope="module")
def measurements(data_dir):
    """Return the NumPy reference fit: rows with cluster and distance, the feature matrix, and centroids."""
    pdf, points = brute_force.load_points(data_dir)
    centroids, _ = brute_force.lloyd(
        points, brute_force.load_initial_centroids(data_dir)["main"]
    )
    distances = brute_force.squared_distances(points, centroids)
    return (
        pdf.assign(cluster=distances.argmin(axis=1), distance=distances.min(axis=1)),
        points,
        centroids,
    )


def expected_cluster_summary(points, centroids):
    distances = brute_force.squared_distances(points, centroids)
    cluster_distances = [
        distances[distances.argmin(axis=1) == i, i] for i in range(len(centroids))
    ]
    return [
        (i, *centroids[i], len(dists), dists.sum())
        for i, dists in enumerate(cluster_distances)
    ]


def test_feature_assembly_drops_rows_with_invalid_features(spark):
    values = [[1.0, -0.0], [None, 1.0], [NAN, 1.0], [1.0, INFINITY], [-INFINITY, 1.0]]
    columns_df = create_local_table(
        spark,
        [(i, *row) for i, row in enumerate(values)],
        "id int, `a.b` double, c double",
    )
    vectors_df = create_local_table(
        spark, enumerate([*values, None, [], [1.0] * 3]), "id int, vector array<float>"
    )
    assert rows(features.assemble_features(columns_df, ["a.b", "c"])) == [
        (0, [1.0, 0.0])
    ]
    assert rows(features.array_to_features(vectors_df, "vector", 2)) == [
        (0, [1.0, 0.0])
    ]


def test_ties_use_lowest_cluster_id_and_empty_cluster_keeps_centroid(spark):
    points_df = points_table(spark, CORNERS_AND_MIDDLE)
    initial = Centroids((3, 7, 2**40), np.array([[0.0, 0], [10, 0], [99, 99]]))
    assigned_df = assign_clusters(points_df, initial)
    assert [
        cluster_no for _, cluster_no in rows(assigned_df, "point_id", "cluster_no")
    ] == [3, 3, 7, 7, 3]
    expected = [
        (3, 3, [5 / 3, 1.0], 34**0.5 / 3),
        (7, 2, [10.0, 1.0], 1.0),
        (2**40, 0, [99.0, 99.0], 0.0),
    ]
    assert_same_rows(update_centroids(assigned_df, initial).collect(), expected)
    fit = kmeans.fit_kmeans(points_df, initial)
    np.testing.assert_allclose(
        fit.centroids.positions, [position for _, _, position, _ in expected]
    )
    assert [iteration.reassigned for iteration in fit.history] == [5, 0]


def test_fit_is_independent_of_partition_count(spark):
    vectors = np.random.default_rng(0).normal(size=(300, 20))
    fit = kmeans.fit_kmeans(
        points_table(spark, vectors).repartition(70),
        Centroids.numbered(vectors[:3]),
        max_iterations=2,
    )
    np.testing.assert_allclose(
        fit.centroids.positions, brute_force.lloyd(vectors, vectors[:3], 2)[0]
    )


def test_fit_continues_after_cache_eviction(spark):
    vectors = np.random.default_rng(0).normal(size=(300, 4))
    with cached_blocks(points_table(spark, vectors), width=4) as blocks:
        fits = kmeans.run_lloyd(
            blocks, [kmeans.Fit(Centroids.numbered(vectors[:3]))], max_iterations=2
        )
        spark.catalog.clearCache()
        [fit] = kmeans.run_lloyd(blocks, fits, max_iterations=4)
    np.testing.assert_allclose(
        fit.centroids.positions, brute_force.lloyd(vectors, vectors[:3], 4)[0]
    )


def test_fit_from_initial_centroids_writes_expected_outputs(
    spark, data_dir, measurements, tmp_path
):
    pdf, points, centroids = measurements
    result_df = clusters.kmeans_from_given_start(spark, data_dir, f"{tmp_path}/fit")
    assert_same_rows(result_df.collect(), expected_cluster_summary(points, centroids))
    saved_centroids = Centroids.from_document(
        read_json(spark, f"{tmp_path}/fit/centroids.json")
    )
    np.testing.assert_allclose(saved_centroids.positions, centroids)
    assignments_df = spark.read.parquet(f"{tmp_path}/fit/assignments")
    assert rows(assignments_df, "point_id", "cluster_no") == list(
        zip(pdf.point_id, pdf.cluster)
    )


def test_resumed_fit_history_matches_uninterrupted_fit(spark, data_dir, measurements):
    _, history = brute_force.lloyd(
        measurements[1], brute_force.load_initial_centroids(data_dir)["main"]
    )
    expected = [
        (iteration, *metrics) for iteration, metrics in enumerate(history, start=1)
    ]
    assert_same_rows(clusters.kmeans_resume(spark, data_dir).collect(), expected)


def test_resume_ignores_partial_checkpoint_and_rejects_changed_input(spark, tmp_path):
    points_df = points_table(spark, CORNERS_AND_MIDDLE)
    initial = Centroids.numbered([[0, 0], [1, 0]])
    kmeans.fit_resumable_kmeans(points_df, initial, str(tmp_path), max_iterations=1)
    # Simulate the truncated staging file left by a run that was killed mid-write.
    (tmp_path / ".staging-killed").write_text('{"centroids": {"numb')
    resumed = kmeans.fit_resumable_kmeans(points_df, initial, str(tmp_path))
    assert resumed.history == kmeans.fit_kmeans(points_df, initial).history
    with pytest.raises(ValueError, match="other starting centroids"):
        kmeans.fit_resumable_kmeans(
            points_df, Centroids.numbered([[0, 0], [2, 0]]), str(tmp_path)
        )
    with pytest.raises(ValueError, match="other points"):
        kmeans.fit_resumable_kmeans(
            points_table(spark, CORNERS_AND_MIDDLE * 3), initial, str(tmp_path)
        )


def test_batched_initializations_match_independent_fits(
    spark, data_dir, measurements, tmp_path
):
    points, summaries = measurements[1], []
    for name, initial in brute_force.load_initial_centroids(data_dir).items():
        centroids, history = brute_force.lloyd(points, initial)
        summaries.append(
            (
                name,
                len(history),
                history[-1][0],
                sum(
                    row[-2] == 0 for row in expected_cluster_summary(points, centroids)
                ),
            )
        )
    min_cost = min(summary[2] for summary in summaries)
    result_df = clusters.kmeans_compare_starts(spark, data_dir, f"{tmp_path}/best.json")
    assert_same_rows(
        result_df.collect(),
        [(*summary, summary[2] <= min_cost * 1.000000001) for summary in summaries],
    )
    best = Centroids.from_document(read_json(spark, f"{tmp_path}/best.json"))
    assert brute_force.squared_distances(points, best.positions).min(
        axis=1
    ).sum() == pytest.approx(min_cost)


def test_each_k_converges_and_cost_does_not_increase(spark, data_dir, measurements):
    points = measurements[1]
    result = rows(clusters.kmeans_choose_k(spark, data_dir))
    costs = []
    for k in range(2, 11):
        cluster_rows = [row[1:] for row in result if row[0] == k]
        centroids = np.array([row[1:5] for row in cluster_rows])
        assert len(cluster_rows) == k and all(row[5] > 0 for row in cluster_rows)
        assert_same_rows(cluster_rows, expected_cluster_summary(points, centroids))
        labels = brute_force.squared_distances(points, centroids).argmin(axis=1)
        means = brute_force.cluster_means(points, labels, centroids)
        assert np.linalg.norm(means - centroids, axis=1).max() <= 0.01
        costs.append(sum(row[6] for row in cluster_rows))
    assert costs == sorted(costs, reverse=True)


def test_rare_points_form_clusters_and_k_is_capped_at_distinct_count(spark):
    points_df = points_table(spark, [[0.1, 0.7]] * 20_000 + [[5, 5], [9, 1]])
    fits = fitting.fit_kmeans_per_k(points_df, "point_id", range(2, 6))
    assert list(fits) == [2, 3] and sorted(fits[3].sizes) == [1, 1, 20_000]
    sizes_df = (
        fitting.cluster_points(points_df, "point_id").groupBy("cluster_no").count()
    )
    assert rows(sizes_df, "count") == [(1,), (1,), (20_000,)]


def test_approx_kmeans_cost_is_within_two_percent_of_full_fit(
    spark, data_dir, measurements
):
    pdf, points, _ = measurements
    result = rows(clusters.approx_kmeans(spark, data_dir))
    assert_same_rows(
        result, expected_cluster_summary(points, np.array([row[1:5] for row in result]))
    )
    assert sum(row[-1] for row in result) <= 1.02 * pdf.distance.sum()


@pytest.fixture(scope="module")
def far_points(spark):
    """Return points around the origin with ten distant outliers, as both an array and a DataFrame."""
    vectors = np.random.default_rng(0).normal(size=(200_000, 4))
    vectors[-10:, 0] = 2000
    return vectors, materialize(points_table(spark, vectors).coalesce(2))


def test_coreset_retains_outliers_across_seeds(far_points):
    vectors, points_df = far_points
    initial = Centroids.numbered(
        [[0, 1, 0, 0], [0, -1, 0, 0], [0, 0, 1, 0], [0, 0, -1, 0], [5, 0, 0, 0]]
    )
    initial_fit = kmeans.fit_kmeans(points_df, initial, max_iterations=1)
    for seed in range(10):
        assert (
            seeding.sample_coreset(points_df, "point_id", initial_fit, 1000, seed)
            .filter("features[0] = 2000")
            .count()
            == 10
        )
    approx = fitting.fit_coreset_kmeans(
        points_df, "point_id", initial, coreset_size=4000
    ).positions
    reference, _ = brute_force.lloyd(vectors, initial.positions, 40)
    costs = [
        brute_force.squared_distances(vectors, centroids).min(axis=1).sum()
        for centroids in (approx, reference)
    ]
    assert costs[0] <= 1.02 * costs[1]


def test_seeding_covers_all_points_with_bounded_candidate_count(far_points):
    vectors, points_df = far_points
    candidates = seeding.oversample_candidates(points_df, "point_id", k=5, seed=0)
    assert candidates.shape[1] <= 60 and candidates[-1].sum() == len(vectors)
    assert (
        seeding.initialize_centroids(points_df, candidates, k=5, seed=0)
        .positions[:, 0]
        .max()
        == 2000
    )


def test_seeded_sampling_is_independent_of_partitioning(spark):
    points_df = points_table(spark, [[i, -i] for i in range(200)])
    sample = rows(seeding.sample_centroids(points_df, "point_id", seed=1))
    assert [cluster_no for cluster_no, _, _ in sample] == list(range(5))
    assert all(position == [point_id, -point_id] for _, point_id, position in sample)
    assert (
        rows(seeding.sample_centroids(points_df.repartition(7), "point_id", seed=1))
        == sample
    )
    assert rows(seeding.sample_centroids(points_df, "point_id", seed=2)) != sample


def test_sampling_succeeds_but_fit_raises_with_fewer_than_k_points(spark):
    points_df = points_table(spark, CORNERS_AND_MIDDLE[:3])
    assert seeding.sample_centroids(points_df, "point_id").count() == 3
    with pytest.raises(ValueError, match="at least 5 points"):
        fitting.fit_random_init_kmeans(points_df, "point_id")


def test_silhouette_scores_match_pairwise_reference(spark):
    vectors = np.vstack(
        [np.random.default_rng(1).normal(size=(60, 2)), [[3, 3], [3, 3], [50, 50]]]
    )
    centroids = Centroids.numbered([[-1, 0], [1, 0], [3, 3], [40, 40], [-99, -99]])
    labels = brute_force.squared_distances(vectors, centroids.positions).argmin(axis=1)
    assigned_df = assign_clusters(points_table(spark, vectors), centroids)
    expected = brute_force.silhouette_scores(vectors, labels)
    assert_same_rows(
        reports.compute_silhouette_scores(assigned_df, centroids).collect(), expected
    )
    assert rows(
        reports.compute_silhouette_scores(
            assigned_df.filter("cluster_no = 0"), centroids
        ),
        "silhouette",
    ) == [(0.0,)]


def test_cluster_silhouette_matches_reference(spark, data_dir, measurements):
    pdf, points, _ = measurements
    expected = brute_force.silhouette_scores(points, pdf.cluster.to_numpy())
    assert_same_rows(clusters.cluster_silhouette(spark, data_dir).collect(), expected)


def test_cluster_label_agreement_matches_reference(spark, data_dir, measurements):
    expected = [
        (cluster, label, count, count / counts.sum(), label == counts.idxmax())
        for cluster, group in measurements[0].groupby("cluster")
        for counts in [group.label.value_counts().sort_index()]
        for label, count in counts.items()
    ]
    assert_same_rows(
        clusters.cluster_label_agreement(spark, data_dir).collect(), expected
    )


def test_label_agreement_skips_null_labels_and_breaks_ties_by_name(spark):
    labelled = [
        (0, "b"),
        (0, "B"),
        (0, None),
        (1, "a"),
        (1, "b"),
        (1, "b"),
        (1, "b"),
        (2, None),
    ]
    assert rows(
        reports.compute_label_agreement(
            create_local_table(spark, labelled, "cluster_no bigint, label string")
        )
    ) == [
        (0, "B", 1, 0.5, True),
        (0, "b", 1, 0.5, False),
        (1, "a", 1, 0.25, False),
        (1, "b", 3, 0.75, True),
    ]


def test_cluster_outliers_match_reference(spark, data_dir, measurements):
    pdf = measurements[0]
    sorted_pdf = pdf.assign(nearness=-pdf.distance.round(6)).sort_values(
        ["nearness", "point_id"]
    )
    outliers_pdf = sorted_pdf.assign(
        place=sorted_pdf.groupby("cluster").cumcount() + 1
    ).query("place <= 20")
    expected = zip(
        outliers_pdf.cluster,
        outliers_pdf.place,
        outliers_pdf.point_id,
        outliers_pdf.distance,
    )
    assert_same_rows(clusters.cluster_outliers(spark, data_dir).collect(), expected)


def test_approx_radius_quantiles_are_within_rank_error_bound(
    spark, data_dir, measurements
):
    pdf = measurements[0]
    result = clusters.approx_cluster_radius(spark, data_dir).collect()
    assert len(result) == pdf.cluster.nunique()
    for cluster, size, *estimates in result:
        distances = np.sort(pdf.distance[pdf.cluster == cluster])
        assert size == len(distances)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                abs(np.searchsorted(distances, estimate - 1e-9) - quantile * size)
                <= 0.001 * size + 1
            )


def test_embedding_kmeans_converges_to_five_clusters(spark, data_dir):
    _, labels, distances = map(
        np.array, zip(*rows(clusters.embedding_kmeans(spark, data_dir)))
    )
    assert set(labels) == set(range(5))
    assert (
        brute_force.misassigned_fraction(
            brute_force.load_embeddings(data_dir), labels, distances, 1e-9
        )
        <= 0.01
    )


def test_client_activity_kmeans_converges_to_five_clusters(spark, data_dir):
    _, profiles, peaks, labels = map(
        np.array, zip(*rows(logs.client_activity_clusters(spark, data_dir)))
    )
    np.testing.assert_allclose(profiles.sum(axis=1), 1)
    assert (profiles.argmax(axis=1) == peaks).all() and set(labels) == set(range(5))
    assert brute_force.misassigned_fraction(profiles, labels, None, 1e-9) == 0
