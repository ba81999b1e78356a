"""Queries that cluster the measurements and embeddings and evaluate the clusters."""

from pyspark.sql import DataFrame, SparkSession

from lodeworks.operators.clustering import centroids, fitting, kmeans, reports, seeding
from lodeworks.operators.clustering.centroids import Centroids, assign_clusters
from lodeworks.plans import inputs
from lodeworks.plans.inputs import unpack_features
from lodeworks.sources.filesystem import publishing, write_json
from lodeworks.sources.stored import publish_table
from lodeworks.sources.tables import create_local_table
from lodeworks.sources.workspace import new_output_path

_ASSIGNMENT_COLUMNS = ("point_id", "cluster_no", "sq_dist")
# Treat costs within this ratio as tied, since they differ only by floating-point error.
_COST_TIE_RATIO = 1.000000001


def fitted_centroids(spark: SparkSession, data_dir: str) -> Centroids:
    """Fit k-means on the measurements from the main initial centroid set and return the final centroids."""
    return kmeans.fit_kmeans(
        inputs.points(spark, data_dir), inputs.start(spark, data_dir)
    ).centroids


def centroid_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample five points uniformly as initial centroids for k-means."""
    sampled = seeding.sample_centroids(
        inputs.points(spark, data_dir), "point_id", seed=seed
    )
    return sampled.select("cluster_no", "point_id", *unpack_features())


def centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the squared distance from every point to each initial centroid."""
    distances = centroids.compute_centroid_distances(
        inputs.points(spark, data_dir), inputs.start(spark, data_dir)
    )
    return distances.select(*_ASSIGNMENT_COLUMNS)


def cluster_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its nearest initial centroid."""
    assignments = assign_clusters(
        inputs.points(spark, data_dir), inputs.start(spark, data_dir)
    )
    return assignments.select(*_ASSIGNMENT_COLUMNS)


def centroid_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one k-means iteration, updating each initial centroid to the mean of its assigned points."""
    initial_centroids = inputs.start(spark, data_dir)
    updated = centroids.update_centroids(
        assign_clusters(inputs.points(spark, data_dir), initial_centroids),
        initial_centroids,
    )
    return updated.select("cluster_no", "points", *unpack_features(), "shift")


def kmeans_from_given_start(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit to convergence, write ``centroids.json`` and ``assignments``, and summarize each cluster."""
    path = output or new_output_path(spark, "kmeans")
    with publishing(spark, path) as staging_dir:
        final_centroids = fitted_centroids(spark, data_dir)
        assignments = assign_clusters(
            inputs.points(spark, data_dir), final_centroids
        ).select(*_ASSIGNMENT_COLUMNS)
        publish_table(assignments, f"{staging_dir}/assignments")
        write_json(
            spark, f"{staging_dir}/centroids.json", final_centroids.to_document()
        )
    return _summarize_clusters(
        spark.read.schema(assignments.schema).parquet(f"{path}/assignments"),
        final_centroids,
    )


def kmeans_resume(
    spark: SparkSession, data_dir: str, output: str | None = None, pause_after: int = 3
) -> DataFrame:
    """Pause a k-means fit, resume it from its checkpoint, and return the convergence history."""
    points = inputs.points(spark, data_dir)
    initial_centroids = inputs.start(spark, data_dir)
    checkpoint_dir = output or new_output_path(spark, "kmeans-iterations")
    kmeans.fit_resumable_kmeans(
        points, initial_centroids, checkpoint_dir, max_iterations=pause_after
    )
    history = kmeans.fit_resumable_kmeans(
        points, initial_centroids, checkpoint_dir
    ).history
    rows = [(iteration, *metrics) for iteration, metrics in enumerate(history, start=1)]
    return create_local_table(
        spark, rows, "round_no int, cost double, reassigned bigint"
    )


def kmeans_compare_starts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare all initializations, since one may reach a poor local optimum, and write the best centroids."""
    results = kmeans.compare_initializations(
        inputs.points(spark, data_dir),
        inputs.read_initial_centroid_sets(spark, data_dir),
    )
    best_fit = min(results.values(), key=lambda fit: fit.cost, default=None)
    if best_fit:
        write_json(
            spark,
            output or new_output_path(spark, "best-centroids"),
            best_fit.centroids.to_document(),
        )
    rows = [
        (
            name,
            fit.iterations,
            fit.cost,
            fit.empty_clusters,
            fit.cost <= best_fit.cost * _COST_TIE_RATIO,
        )
        for name, fit in results.items()
    ]
    schema = (
        "start_set string, rounds int, cost double, empty_clusters bigint, best boolean"
    )
    return create_local_table(spark, rows, schema)


def kmeans_choose_k(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Fit k-means for k from 2 to 10 and report per-cluster costs to help choose k."""
    fits = fitting.fit_kmeans_per_k(
        inputs.points(spark, data_dir), "point_id", range(2, 11), seed
    )
    rows = [
        (k, *cluster)
        for k, fit in fits.items()
        for cluster in zip(
            fit.previous.numbers, fit.previous.positions.tolist(), fit.sizes, fit.costs
        )
    ]
    schema = (
        "k int, cluster_no bigint, features array<double>, points bigint, cost double"
    )
    return create_local_table(spark, rows, schema).select(
        "k", "cluster_no", *unpack_features(), "points", "cost"
    )


def approx_kmeans(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Approximate k-means in a few passes using a coreset, and return exact cluster sizes and costs."""
    points = inputs.points(spark, data_dir)
    final_centroids = fitting.fit_coreset_kmeans(
        points, "point_id", inputs.start(spark, data_dir), seed=seed
    )
    return _summarize_clusters(
        assign_clusters(points, final_centroids), final_centroids
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of each fitted cluster."""
    final_centroids = fitted_centroids(spark, data_dir)
    return reports.compute_silhouette_scores(
        assign_clusters(inputs.points(spark, data_dir), final_centroids),
        final_centroids,
    )


def cluster_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fitted clusters with the ground-truth labels, which are not used in fitting."""
    return reports.compute_label_agreement(_assign_fitted_clusters(spark, data_dir))


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 points in each cluster farthest from its centroid, which are likely measurement errors."""
    return reports.find_outliers(_assign_fitted_clusters(spark, data_dir), "point_id")


def approx_cluster_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate radius quantiles for each fitted cluster, for setting outlier thresholds."""
    return reports.compute_radius_quantiles(_assign_fitted_clusters(spark, data_dir))


def embedding_kmeans(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Group the embeddings into five clusters, iterating until at least 99% of assignments are stable."""
    embeddings = inputs.read_embeddings(spark, data_dir)
    assignments = fitting.cluster_points(
        embeddings, "vec_id", seed=seed, unsettled_share=0.009
    )
    return assignments.select("vec_id", "cluster_no", "sq_dist")


def _assign_fitted_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_clusters(
        inputs.points(spark, data_dir), fitted_centroids(spark, data_dir)
    )


def _summarize_clusters(
    assignments: DataFrame, final_centroids: Centroids
) -> DataFrame:
    return centroids.compute_cluster_costs(assignments, final_centroids).select(
        "cluster_no", *unpack_features(), "points", "cost"
    )
