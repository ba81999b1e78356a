"""k-means centroid initialization. Deterministic for a given seed, regardless of row order or partitioning."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodeworks.functions import kernels
from lodeworks.operators.clustering.blocks import VectorBlocks
from lodeworks.operators.clustering.centroids import (
    Centroids,
    assign_clusters,
    get_cluster_value,
)
from lodeworks.operators.clustering.kmeans import DEFAULT_CLUSTERS, Fit, run_iteration

_OVERSAMPLING_ROUNDS = 3
_OVERSAMPLING_FACTOR = 3
_INIT_TRIALS = 4
_TRIAL_ITERATIONS = 15
_HASH_RANGE = 2**64


def sample_centroids(
    points: DataFrame, id_column: str, k: int = DEFAULT_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Sample ``k`` points uniformly without replacement, returning ``cluster_no``, id and ``features``.

    The sample is the ``k`` points whose unique ids have the lowest hashes, so each task emits at most ``k`` rows.
    """
    return (
        points.select(_seeded_hash(id_column, seed).alias("lot"), id_column, "features")
        .orderBy("lot", id_column)
        .limit(k)
        .agg(F.sort_array(F.collect_list(F.struct("*"))).alias("drawn"))
        .select(F.posexplode("drawn").alias("at", "point"))
        .select(F.col("at").cast("bigint").alias("cluster_no"), "point.*")
        .drop("lot")
    )


def oversample_candidates(
    points: DataFrame, id_column: str, k: int, seed: int
) -> np.ndarray | None:
    """Sample up to ``12 * k`` candidate centroids with k-means|| (Bahmani et al.). Return None for empty input.

    Each round samples from all points, weighted by squared distance to the nearest existing candidate.
    The result is a block whose last row holds the weights: the number of points nearest to each candidate.
    """
    vectors = points.select(id_column, "features")
    sample_size = k * _OVERSAMPLING_FACTOR
    sampled = {
        tuple(row.features)
        for row in vectors.orderBy(_seeded_hash(id_column, seed), id_column).take(
            sample_size
        )
    }
    if not sampled:
        return None
    for round_no in range(1, _OVERSAMPLING_ROUNDS + 1):
        assignments = assign_clusters(vectors, Centroids.numbered(sorted(sampled)))
        sampling_key = F.col("sq_dist") / -F.log(
            _hash_to_uniform(id_column, seed, round_no)
        )
        round_sample = (
            assignments.withColumn("urgency", sampling_key)
            .orderBy(F.desc("urgency"), id_column)
            .take(sample_size)
        )
        sampled |= {tuple(row.features) for row in round_sample}
    candidates = Centroids.numbered(sorted(sampled))
    [candidate_fit] = run_iteration(
        VectorBlocks(points.select("features"), candidates.width), [Fit(candidates)]
    )
    return np.vstack([candidates.positions.T, candidate_fit.sizes])


def initialize_centroids(
    points: DataFrame, candidates: np.ndarray, k: int, seed: int
) -> Centroids:
    """Return ``k`` well-separated centroids, or one per distinct point if there are fewer than ``k``.

    Run several k-means++ trials on the weighted candidates and keep the lowest-cost result. If there are
    too few candidates, fill the remainder with the farthest points in the full dataset.
    """
    if candidates.shape[1] <= k:
        return add_farthest_centroids(points, candidates[:-1].T, k)
    rng = np.random.default_rng([seed % _HASH_RANGE, k])
    trials = [
        _fit_candidates(candidates, _kmeans_plus_plus(candidates, k, rng))
        for _ in range(_INIT_TRIALS)
    ]
    return min(trials, key=lambda trial: trial.history[-1].cost).centroids


def sample_coreset(
    points: DataFrame, id_column: str, fit: Fit, size: int, seed: int
) -> DataFrame:
    """Sample a coreset of about ``size`` points, appending an inverse-probability weight to ``features``.

    A point's sampling probability grows with its share of its cluster's cost and size in the last iteration
    of ``fit``, so outliers and small clusters are represented at any dataset size (Bachem, Lucic and Krause).
    """
    cluster_size, cluster_cost = (
        get_cluster_value(fit.previous, F.lit(list(values)))
        for values in (fit.sizes, fit.costs)
    )
    importance = 1 / cluster_size + F.coalesce(
        F.try_divide(F.col("sq_dist"), cluster_cost), 1 / cluster_size
    )
    probability = F.least(importance * size / (2 * len(fit.sizes)), F.lit(1.0))
    assignments = assign_clusters(points.select(id_column, "features"), fit.previous)
    sampled = assignments.filter(_hash_to_uniform(id_column, seed, 0) < probability)
    return sampled.select(F.array_append("features", 1 / probability).alias("features"))


def add_farthest_centroids(
    points: DataFrame, positions: np.ndarray, k: int
) -> Centroids:
    """Add centroids by farthest-first traversal until there are ``k`` or every point coincides with one."""
    centroids = Centroids.numbered(positions)
    while len(centroids.numbers) < k:
        assignments = assign_clusters(points.select("features"), centroids)
        farthest = assignments.orderBy(F.desc("sq_dist"), "features").first()
        if farthest.sq_dist == 0:
            break
        centroids = Centroids.numbered([*centroids.positions, farthest.features])
    return centroids


def _kmeans_plus_plus(
    candidates: np.ndarray, k: int, rng: np.random.Generator
) -> Centroids:
    """Sample ``k`` candidates in proportion to weight times squared distance to the nearest one selected."""
    block, weights = candidates[:-1], candidates[-1]
    selected_indices = []
    distances = np.ones(len(weights))
    while len(selected_indices) < k:
        selected_indices.append(
            np.argmax(weights * distances / rng.exponential(size=len(weights)))
        )
        _, distances, _ = kernels.find_nearest_centroids(
            block, block.T[selected_indices]
        )
    return Centroids.numbered(block.T[selected_indices])


def _fit_candidates(candidates: np.ndarray, init: Centroids) -> Fit:
    fit = Fit(init)
    for _ in range(_TRIAL_ITERATIONS):
        fit = fit.advanced(kernels.cluster_totals(candidates, fit.centroids.positions))
    return fit


def _hash_to_uniform(id_column: str, seed: int, round_no: int) -> Column:
    """Hash each id to a deterministic uniform value in the open interval (0, 1)."""
    return (
        F.shiftrightunsigned(
            F.xxhash64(_seeded_hash(id_column, seed), F.lit(round_no)), 12
        )
        + 0.5
    ) / 2**52


def _seeded_hash(id_column: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed).cast("bigint"), id_column)
