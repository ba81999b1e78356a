"""k-means with automatic initialization, and a coreset approximation that needs fewer passes."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from lodeworks.operators.clustering import seeding
from lodeworks.operators.clustering.blocks import VectorBlocks, cached_blocks
from lodeworks.operators.clustering.centroids import (
    MAX_CENTROIDS,
    Centroids,
    assign_clusters,
    sq_dist_to_assigned_centroid,
)
from lodeworks.operators.clustering.kmeans import (
    DEFAULT_CLUSTERS,
    MAX_ITERATIONS,
    Fit,
    run_iteration,
    fit_kmeans,
    run_lloyd,
)
from lodeworks.sources.workspace import materialize, temporary_tables


def fit_random_init_kmeans(
    points: DataFrame,
    id_column: str,
    k: int = DEFAULT_CLUSTERS,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = 0,
) -> Fit:
    """Run Lloyd's k-means from ``k`` uniformly sampled points. Raise ValueError if there are fewer."""
    if not 1 <= k <= MAX_CENTROIDS:
        raise ValueError(f"there must be between 1 and {MAX_CENTROIDS} clusters")
    sampled = sorted(seeding.sample_centroids(points, id_column, k, seed).collect())
    if len(sampled) < k:
        raise ValueError(
            f"{k} clusters need at least {k} points, but there are {len(sampled)}"
        )
    return fit_kmeans(
        points, Centroids.numbered([row.features for row in sampled]), max_iterations
    )


def cluster_points(
    points: DataFrame,
    id_column: str,
    k: int = DEFAULT_CLUSTERS,
    seed: int = 0,
    unsettled_share: float = 0.0,
) -> DataFrame:
    """Cluster the points, adding ``cluster_no`` and ``sq_dist`` to the cluster mean. No cluster is empty.

    ``unsettled_share`` is the maximum fraction of points that may be closer to another cluster's mean.
    If there are fewer than ``k`` distinct points, each gets its own cluster.
    """
    candidates = seeding.oversample_candidates(points, id_column, k, seed)
    if candidates is None:
        return points.selectExpr(
            "*", "bigint(NULL) AS cluster_no", "double(NULL) AS sq_dist"
        )

    def has_converged(fit: Fit) -> bool:
        return len(fit.history) > 1 and fit.history[
            -1
        ].reassigned <= unsettled_share * sum(fit.sizes)

    init = seeding.initialize_centroids(points, candidates, k, seed)
    with cached_blocks(points, init.width) as blocks:
        [fit] = _fit_without_empty_clusters(points, blocks, [init], has_converged)
    # The last iteration counted the misassigned points in the preceding assignment, so return that assignment.
    return assign_clusters(points, fit.before_previous).withColumn(
        "sq_dist", sq_dist_to_assigned_centroid(fit.previous)
    )


def fit_kmeans_per_k(
    points: DataFrame,
    id_column: str,
    k_values: Sequence[int],
    seed: int = 0,
    tolerance: float = 0.005,
) -> dict[int, Fit]:
    """Fit k-means for each ``k`` in shared passes, skipping values above the number of distinct points.

    In each fit, ``sizes`` and ``costs`` describe the ``previous`` centroids, which have no empty clusters
    and lie within ``tolerance`` of their cluster means. A fit that costs more than the fit for a smaller
    ``k`` is restarted from that fit's centroids, so cost never increases with ``k``.
    """
    candidates = seeding.oversample_candidates(points, id_column, max(k_values), seed)
    if candidates is None:
        return {}

    def has_converged(fit: Fit) -> bool:
        return fit.largest_shift() <= tolerance

    inits = {
        k: seeding.initialize_centroids(points, candidates, k, seed)
        for k in sorted(k_values)
    }
    inits = {k: init for k, init in inits.items() if len(init.numbers) == k}
    with cached_blocks(points, len(candidates) - 1) as blocks:
        fits = dict(
            zip(
                inits,
                _fit_without_empty_clusters(
                    points, blocks, list(inits.values()), has_converged
                ),
            )
        )
        for previous_k, k in zip(inits, list(inits)[1:]):
            if sum(fits[k].costs) > sum(fits[previous_k].costs):
                warm_start = seeding.add_farthest_centroids(
                    points, fits[previous_k].previous.positions, k
                )
                [fits[k]] = _fit_without_empty_clusters(
                    points, blocks, [warm_start], has_converged
                )
    return fits


def fit_coreset_kmeans(
    points: DataFrame,
    id_column: str,
    init: Centroids,
    coreset_size: int = 50_000,
    seed: int = 0,
    tolerance: float = 0.001,
) -> Centroids:
    """Approximate the centroids of a full k-means fit in a few passes, using a coreset.

    The first pass computes the cluster statistics for importance sampling, and the second samples the
    coreset, which is cached on the executors and fitted to convergence. The centroids are then refined on
    the full dataset until the relative cost improvement is within ``tolerance``, usually after one pass.
    """
    full_blocks = VectorBlocks(points.select("features"), init.width)
    initial_fits = run_iteration(full_blocks, [Fit(init)])
    if initial_fits is None:
        return init
    with temporary_tables():
        coreset = materialize(
            seeding.sample_coreset(
                points, id_column, initial_fits[0], coreset_size, seed
            )
        )
        with cached_blocks(coreset, init.width + 1) as blocks:
            [coreset_fit] = run_lloyd(blocks, [Fit(initial_fits[0].centroids)])

    def has_cost_converged(fit: Fit) -> bool:
        squared_shifts = np.square(
            fit.centroids.positions - fit.previous.positions
        ).sum(axis=1)
        return (
            np.dot(fit.sizes, squared_shifts) <= tolerance * sum(fit.costs)
            or fit.has_converged()
        )

    return _fit_until_converged(
        full_blocks, [coreset_fit.centroids], has_cost_converged
    )[0].centroids


def _fit_until_converged(
    blocks: VectorBlocks, inits: Sequence[Centroids], should_stop: Callable[[Fit], bool]
) -> list[Fit]:
    """Fit each initialization until ``should_stop`` is true. Raise if ``MAX_ITERATIONS`` is reached first."""
    fits = run_lloyd(blocks, [Fit(init) for init in inits], MAX_ITERATIONS, should_stop)
    if not all(map(should_stop, fits)):
        raise RuntimeError(f"k-means did not settle in {MAX_ITERATIONS} iterations")
    return fits


def _fit_without_empty_clusters(
    points: DataFrame,
    blocks: VectorBlocks,
    inits: Sequence[Centroids],
    has_converged: Callable[[Fit], bool],
) -> list[Fit]:
    """Fit each initialization, reseeding any cluster that becomes empty at the farthest point."""

    def should_stop(fit: Fit) -> bool:
        return 0 in fit.sizes or has_converged(fit)

    def reseed_empty_clusters(fit: Fit) -> Fit:
        while 0 in fit.sizes:
            nonempty_positions = fit.centroids.positions[np.array(fit.sizes) > 0]
            [fit] = _fit_until_converged(
                blocks,
                [
                    seeding.add_farthest_centroids(
                        points, nonempty_positions, len(fit.sizes)
                    )
                ],
                should_stop,
            )
        return fit

    return [
        reseed_empty_clusters(fit)
        for fit in _fit_until_converged(blocks, inits, should_stop)
    ]
