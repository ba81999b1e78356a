"""NumPy kernels that run on executors over blocks of dense vectors.

A block has one row per feature and one column per point. A summary is a flat array whose size does not
depend on the number of points. This module is pickled by value, so executors do not need the package installed.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROUNDING_TOLERANCE = 1e-9


def squared_distances(positions: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances, with one row per position and one column per point."""
    return np.array([_squared_distance(block, position) for position in positions])


def centred_dots(
    centre: np.ndarray, directions: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Project the centred points onto ``directions``, with one row per direction and one column per point."""
    return directions @ (block - centre[:, None])


def find_nearest_centroids(
    block: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's nearest centroid index (lowest on ties) and its two smallest squared distances."""
    labels = np.zeros(block.shape[1], dtype=np.intp)
    min_sq_dist, second_sq_dist = np.full((2, block.shape[1]), np.inf)
    for label, centroid in enumerate(positions):
        sq_dist = _squared_distance(block, centroid)
        # Labels only increase, so np.maximum can replace a much slower masked assignment.
        np.maximum(labels, label * (sq_dist < min_sq_dist), out=labels)
        np.minimum(second_sq_dist, np.maximum(min_sq_dist, sq_dist), out=second_sq_dist)
        np.minimum(min_sq_dist, sq_dist, out=min_sq_dist)
    return labels, min_sq_dist, second_sq_dist


def cluster_totals(
    block: np.ndarray, positions: np.ndarray, prev_positions: np.ndarray | None = None
) -> np.ndarray:
    """Return one row per centroid: point count, cost, number of reassigned points and per-feature sums.

    A point cannot have changed cluster if the margin between its two nearest centroids exceeds twice the
    largest centroid shift, so only the remaining points are checked against ``prev_positions``. If the block
    has an extra row after the features, it holds weights: the number of points each column represents.
    """
    block, weights = np.split(block, [positions.shape[1]])
    labels, min_sq_dist, second_sq_dist = find_nearest_centroids(block, positions)
    reassigned = np.ones(len(labels), dtype=bool)
    if prev_positions is not None:
        max_shift = np.linalg.norm(positions - prev_positions, axis=1).max()
        reassigned = (
            np.sqrt(second_sq_dist) * (1 - _ROUNDING_TOLERANCE)
            <= np.sqrt(min_sq_dist) + 2 * max_shift
        )
        candidates = np.flatnonzero(reassigned)
        reassigned[candidates] = (
            find_nearest_centroids(block.take(candidates, axis=1), prev_positions)[0]
            != labels[candidates]
        )
    terms = [None, min_sq_dist, reassigned, *block]
    if len(weights):
        terms = [weights[0], min_sq_dist * weights[0], reassigned, *block * weights]
    return np.stack(
        [np.bincount(labels, values, len(positions)) for values in terms], axis=1
    )


def totals_for_models(models: Sequence[tuple], block: np.ndarray) -> np.ndarray:
    """Concatenate the :func:`cluster_totals` of several ``(positions, prev_positions)`` models into a flat array."""
    return np.concatenate([cluster_totals(block, *model) for model in models]).ravel()


def gram_matrix(block: np.ndarray) -> np.ndarray:
    """Compute the flattened Gram matrix of the features."""
    return (block @ block.T).ravel()


def moments(block: np.ndarray) -> np.ndarray:
    """Return the point count, mean and scatter matrix about the mean as a flat array."""
    # Shifting by the first point keeps a constant feature's scatter at exactly 0.
    offsets = block - block[:, :1]
    mean_offset = offsets.mean(axis=1)
    return np.concatenate(
        [
            [block.shape[1]],
            block[:, 0] + mean_offset,
            gram_matrix(offsets - mean_offset[:, None]),
        ]
    )


def unpack_moments(
    width: int, summary: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Split a summary from :func:`moments` into its count, mean and scatter matrix."""
    return (
        summary[0],
        summary[1 : width + 1],
        summary[width + 1 :].reshape(width, width),
    )


def merge_moments(width: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge two :func:`moments` summaries (Chan, Golub and LeVeque); numerically stable under large offsets."""
    count, mean, scatter = unpack_moments(width, first)
    other_count, other_mean, other_scatter = unpack_moments(width, second)
    total = count + other_count
    delta = other_mean - mean
    scatter = (
        scatter + other_scatter + np.outer(delta, delta) * (count * other_count / total)
    )
    return np.concatenate(
        [[total], mean + delta * (other_count / total), scatter.ravel()]
    )


def make_arrow_kernel(
    width: int, measure: Callable[[np.ndarray], np.ndarray]
) -> Callable[[pa.Array], pa.Array]:
    """Wrap a NumPy kernel that returns one result column per point so it accepts and returns Arrow list arrays."""

    def apply_kernel(vectors: pa.Array) -> pa.Array:
        results = measure(_to_block(vectors, width))
        offsets = np.arange(0, results.size + 1, len(results), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, results.T.ravel())

    return apply_kernel


def pack(width: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize vectors into one binary row per block."""
    return (_to_packed_batch(block) for block in _blocks(batches, width))


def summarise(
    width: int, measure: Callable, merge: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply ``measure`` to each block in a partition and merge the results into one binary row (none if empty)."""
    summary = None
    for block in _blocks(batches, width):
        summary = measure(block) if summary is None else merge(summary, measure(block))
    if summary is not None:
        yield _to_packed_batch(summary)


def _squared_distance(block: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Sum squared differences in feature order. Expanding the square would lose exact ties to rounding error."""
    total, diffs = np.zeros((2, block.shape[1]))
    for values, coordinate in zip(block, position):
        total += np.square(np.subtract(values, coordinate, out=diffs), out=diffs)
    return total


def _blocks(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """Yield blocks from Arrow batches whose first column holds either vectors or serialized blocks."""
    for batch in batches:
        column = batch.column(0)
        if not pa.types.is_list(column.type):
            yield from (
                np.frombuffer(packed.as_buffer()).reshape(width, -1)
                for packed in column
            )
        elif len(column):
            yield _to_block(column, width)


def _to_block(vectors: pa.Array, width: int) -> np.ndarray:
    return np.ascontiguousarray(
        vectors.flatten().to_numpy().reshape(len(vectors), width).T
    )


def _to_packed_batch(values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array([values.tobytes()], pa.binary())], ["packed"])
