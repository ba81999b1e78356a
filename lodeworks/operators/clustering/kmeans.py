"""Lloyd's k-means algorithm with caller-supplied initial centroids.

Each iteration is a single pass over cached vector blocks that returns per-cluster totals. Multiple fits
can share a pass. Assignments are never stored, since they can be recomputed from the previous centroids.
This keeps the state of a fit small enough to checkpoint after every iteration.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from lodeworks.functions import kernels
from lodeworks.operators.clustering.blocks import VectorBlocks, cached_blocks
from lodeworks.operators.clustering.centroids import Centroids
from lodeworks.sources.filesystem import (
    exists,
    max_numeric_suffix,
    read_json,
    write_json,
)
from lodeworks.sources.stored import compute_fingerprint

DEFAULT_CLUSTERS = 5
MAX_ITERATIONS = 500

_ITERATION_PREFIX = "iteration-"


class IterationStats(NamedTuple):
    """The total ``cost`` and the number of ``reassigned`` points for one iteration."""

    cost: float
    reassigned: int


@dataclass(frozen=True, eq=False)
class Fit:
    """The state of a k-means fit after ``len(history)`` iterations.

    The last iteration assigned points to the ``previous`` centroids, producing per-cluster ``sizes`` and
    ``costs`` and the updated ``centroids``. The iteration before it assigned them to ``before_previous``.
    """

    centroids: Centroids
    previous: Centroids | None = None
    sizes: tuple[int, ...] = ()
    costs: tuple[float, ...] = ()
    history: tuple[IterationStats, ...] = ()
    before_previous: Centroids | None = None

    @classmethod
    def from_document(cls, document: dict) -> "Fit":
        """Deserialize a fit from the output of :meth:`to_document`."""
        return cls(
            Centroids.from_document(document["centroids"]),
            Centroids.from_document(document["previous"]),
            tuple(document["sizes"]),
            tuple(document["costs"]),
            tuple(IterationStats(*iteration) for iteration in document["history"]),
        )

    def to_document(self) -> dict:
        """Serialize to a JSON-compatible dict without losing precision. Requires at least one iteration."""
        return {
            "centroids": self.centroids.to_document(),
            "previous": self.previous.to_document(),
            "sizes": self.sizes,
            "costs": self.costs,
            "history": self.history,
        }

    def has_converged(self) -> bool:
        """Return True if the last iteration reassigned no points."""
        return self.history[-1].reassigned == 0

    def largest_shift(self) -> float:
        """Return the maximum distance any centroid moved in the last iteration."""
        return float(
            np.linalg.norm(
                self.centroids.positions - self.previous.positions, axis=1
            ).max()
        )

    def advanced(self, totals: np.ndarray) -> "Fit":
        """Return the next state given an iteration's cluster totals. Empty clusters keep their centroids."""
        sizes, costs, reassigned = totals[:, :3].T
        positions = self.centroids.positions.copy()
        has_points = sizes > 0
        positions[has_points] = totals[has_points, 3:] / sizes[has_points, None]
        return Fit(
            centroids=self.centroids.moved_to(positions),
            previous=self.centroids,
            sizes=tuple(map(int, sizes)),
            costs=tuple(map(float, costs)),
            history=(
                *self.history,
                IterationStats(float(costs.sum()), int(reassigned.sum())),
            ),
            before_previous=self.previous,
        )


def run_iteration(blocks: VectorBlocks, fits: Sequence[Fit]) -> list[Fit] | None:
    """Run one iteration for all fits in a single pass. Return None if there are no points."""
    models = [
        (fit.centroids.positions, fit.previous.positions if fit.previous else None)
        for fit in fits
    ]
    totals = blocks.summarise(partial(kernels.totals_for_models, models), np.add)
    if totals is None:
        return None
    end_offsets = np.cumsum([len(fit.centroids.numbers) for fit in fits])
    return [
        fit.advanced(fit_totals)
        for fit, fit_totals in zip(
            fits, np.split(totals.reshape(end_offsets[-1], -1), end_offsets)
        )
    ]


def run_lloyd(
    blocks: VectorBlocks,
    fits: Sequence[Fit],
    max_iterations: int = MAX_ITERATIONS,
    should_stop: Callable[[Fit], bool] = Fit.has_converged,
) -> list[Fit]:
    """Iterate each fit until ``should_stop`` is true or it reaches ``max_iterations`` in total."""
    fits = list(fits)
    while active_indices := [
        i
        for i, fit in enumerate(fits)
        if _should_continue(fit, max_iterations, should_stop)
    ]:
        updated = run_iteration(blocks, [fits[i] for i in active_indices])
        if updated is None:
            break
        for i, fit in zip(active_indices, updated):
            fits[i] = fit
    return fits


def fit_kmeans(
    points: DataFrame, init: Centroids, max_iterations: int = MAX_ITERATIONS
) -> Fit:
    """Fit k-means from the ``init`` centroids until no assignment changes, up to ``max_iterations``."""
    with cached_blocks(points, init.width) as blocks:
        return run_lloyd(blocks, [Fit(init)], max_iterations)[0]


def fit_resumable_kmeans(
    points: DataFrame,
    init: Centroids,
    checkpoint_dir: str,
    max_iterations: int = MAX_ITERATIONS,
) -> Fit:
    """Like :func:`fit_kmeans`, but checkpoint after every iteration and resume from the latest checkpoint.

    Raise ValueError if ``checkpoint_dir`` was created with different points or initial centroids.
    """
    spark = points.sparkSession

    def load_checkpoint(iteration: int) -> Fit:
        return Fit.from_document(
            read_json(spark, f"{checkpoint_dir}/{_ITERATION_PREFIX}{iteration}")
        )

    input_metadata = {
        "starting centroids": init.to_document(),
        "points": compute_fingerprint(points.select("features")),
    }
    if not exists(spark, f"{checkpoint_dir}/input"):
        write_json(spark, f"{checkpoint_dir}/input", input_metadata)
    for name, saved_value in read_json(spark, f"{checkpoint_dir}/input").items():
        if input_metadata[name] != saved_value:
            raise ValueError(f"{checkpoint_dir} holds a fit from other {name}")
    last_iteration = max_numeric_suffix(spark, checkpoint_dir, _ITERATION_PREFIX)
    fit = (
        load_checkpoint(min(last_iteration, max_iterations))
        if last_iteration
        else Fit(init)
    )
    with cached_blocks(points, init.width) as blocks:
        while _should_continue(fit, max_iterations, Fit.has_converged) and (
            updated := run_iteration(blocks, [fit])
        ):
            fit = updated[0]
            write_json(
                spark,
                f"{checkpoint_dir}/{_ITERATION_PREFIX}{len(fit.history)}",
                fit.to_document(),
            )
    return fit


class FitSummary(NamedTuple):
    """The final centroids, iteration count, cost and number of empty clusters of a completed fit."""

    centroids: Centroids
    iterations: int
    cost: float
    empty_clusters: int


def compare_initializations(
    points: DataFrame, inits: dict[str, Centroids], max_iterations: int = MAX_ITERATIONS
) -> dict[str, FitSummary]:
    """Fit every initialization in shared passes, using only as many scans as the slowest fit needs."""
    if not inits:
        return {}
    with cached_blocks(points, next(iter(inits.values())).width) as blocks:
        fits = run_lloyd(blocks, [Fit(init) for init in inits.values()], max_iterations)
        evaluations = run_iteration(blocks, [Fit(fit.centroids) for fit in fits]) or []
    return {
        name: FitSummary(
            fit.centroids,
            len(fit.history),
            sum(evaluation.costs),
            evaluation.sizes.count(0),
        )
        for name, fit, evaluation in zip(inits, fits, evaluations)
    }


def _should_continue(
    fit: Fit, max_iterations: int, should_stop: Callable[[Fit], bool]
) -> bool:
    return len(fit.history) < max_iterations and not (fit.history and should_stop(fit))
