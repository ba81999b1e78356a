"""NumPy kernels for multiplying blocks of long dense vectors by a sparse matrix and its transpose.

A vector block has one row per vector and one column per index, in ascending order. Summation order is fixed, so
recomputing a lost block gives bit-identical results. This module is pickled by value, so executors do not need
the package installed.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HALF_EDGE_SCHEMA = "on_rows boolean, block bigint, partner bigint, ids binary, slots binary, weights binary"

# (destination block, (source block, one column of values per slot))
_BlockMessages = Iterator[tuple[int, tuple[int, np.ndarray]]]


class BlockEdges(NamedTuple):
    """Weighted edges between a block's ``ids`` and the slots of the messages it exchanges with partner blocks."""

    block: int
    ids: np.ndarray
    partners: list[int]
    first_slots: np.ndarray
    places: np.ndarray
    slots: np.ndarray
    weights: np.ndarray


def make_range_partitioner(bounds: Sequence[int]) -> Callable[[pa.Array], pa.Array]:
    """Return a function that maps each id to its partition: the number of sorted ``bounds`` less than the id."""

    def assign_partitions(ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(np.array(bounds, np.int64), ids.to_numpy()), pa.int64()
        )

    return assign_partitions


def split_tile(tile: pa.Table) -> pa.Table:
    """Factor a matrix tile into two sets of half-edges, one for its row block and one for its column block.

    The factors share one slot per row or per column, whichever are fewer. Long rows and columns are therefore
    pre-aggregated before the shuffle, and no block has to hold one in full.
    """
    endpoints = [tile[name].to_numpy().astype(np.int64) for name in ("i", "j")]
    blocks = [tile[name][0].as_py() for name in ("row_block", "column_block")]
    distinct = [np.unique(ids, return_inverse=True) for ids in endpoints]
    smaller_side = int(len(distinct[1][0]) < len(distinct[0][0]))
    shared_ids, cell_slots = distinct[smaller_side]
    half_edges = {
        smaller_side: (
            shared_ids,
            np.arange(len(shared_ids)),
            np.ones(len(shared_ids)),
        ),
        1
        - smaller_side: (
            endpoints[1 - smaller_side],
            cell_slots,
            tile["weight"].to_numpy().astype(float),
        ),
    }
    return pa.Table.from_pylist(
        [
            {
                "on_rows": side == 0,
                "block": blocks[side],
                "partner": blocks[1 - side],
                "ids": ids.tobytes(),
                "slots": slots.astype(np.int32).tobytes(),
                "weights": weights.tobytes(),
            }
            for side, (ids, slots, weights) in half_edges.items()
        ]
    )


def join_halves(block: int, keyed_halves: Iterable[tuple]) -> Iterator[BlockEdges]:
    """Merge a block's half-edges from all tiles into a single :class:`BlockEdges`."""
    half_edges = sorted((row for _, row in keyed_halves), key=lambda row: row.partner)
    ids, indices = np.unique(
        np.frombuffer(b"".join(row.ids for row in half_edges), np.int64),
        return_inverse=True,
    )
    message_slots = [np.frombuffer(row.slots, np.int32) for row in half_edges]
    offsets = np.cumsum(
        [0, *[slots.max() + 1 for slots in message_slots]], dtype=np.int32
    )
    slots = np.concatenate([offsets[:0], *map(np.add, message_slots, offsets)])
    weights = np.frombuffer(b"".join(row.weights for row in half_edges))
    yield BlockEdges(
        block,
        ids,
        [row.partner for row in half_edges],
        offsets,
        indices.astype(np.int32),
        slots,
        weights,
    )


def pack_vectors(rows: pa.Table) -> pa.Table:
    """Serialize one block's vector columns (all but ``block`` and ``j``) into a single ``block, values`` row."""
    vectors = rows.sort_by("j").drop_columns(["block", "j"])
    values = np.array([vector.to_numpy() for vector in vectors.columns], float)
    return pa.table({"block": rows["block"][:1], "values": [values.tobytes()]})


def open_vectors(
    width: int, arrived: tuple[BlockEdges, list]
) -> tuple[BlockEdges, np.ndarray]:
    """Return a block's edges and the vectors deserialized from its ``block, values`` row, which empty blocks lack."""
    edges, packed = arrived
    return edges, np.frombuffer(b"".join(values for _, values in packed)).reshape(
        width, len(edges.ids)
    )


def pack_mixtures(
    mixtures: np.ndarray, held: tuple[BlockEdges, np.ndarray]
) -> tuple[int, bytes, bytes]:
    """Serialize linear combinations of a block's vectors as ``block, ids, values``."""
    edges, vectors = held
    return (
        edges.block,
        edges.ids.tobytes(),
        _linear_combination(mixtures, vectors).tobytes(),
    )


def unpack_vectors(
    names: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deserialize the output of :func:`pack_mixtures` into ``j`` and one named column per vector."""
    for batch in batches:
        for ids, values in zip(batch["ids"], batch["values"]):
            vectors = np.frombuffer(values.as_py()).reshape(len(names), -1)
            yield pa.record_batch(
                [np.frombuffer(ids.as_py(), np.int64), *vectors], ["j", *names]
            )


def send_to_rows(
    mixtures: np.ndarray, held: tuple[BlockEdges, np.ndarray]
) -> _BlockMessages:
    """Emit a column block's contributions to the rows' dot products with linear combinations of the vectors."""
    edges, vectors = held
    return _build_messages(edges, _linear_combination(mixtures, vectors))


def send_to_columns(arrived: tuple[BlockEdges, list]) -> _BlockMessages:
    """Sum a row block's partial dot products and send the results back along the same edges."""
    edges, messages = arrived
    return (
        _build_messages(edges, _aggregate_messages(edges, messages))
        if messages
        else iter(())
    )


def append_images(
    kept: np.ndarray, count: int, arrived: tuple[tuple, list]
) -> tuple[BlockEdges, np.ndarray]:
    """Return a block's edges and its ``kept`` linear combinations, followed by ``count`` matrix-vector products."""
    (edges, vectors), messages = arrived
    return edges, np.vstack(
        [
            _linear_combination(kept, vectors),
            _aggregate_messages(edges, messages) if messages else np.zeros((count, 0)),
        ]
    )


def gram(held: tuple[BlockEdges, np.ndarray]) -> np.ndarray:
    """Compute a block's contribution to the Gram matrix of the vectors."""
    _, vectors = held
    return vectors @ vectors.T


def _linear_combination(mixtures: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute ``mixtures.T @ vectors`` with deterministic rounding, so a vector and its image match exactly."""
    result = np.zeros((mixtures.shape[1], vectors.shape[1]))
    for target, source in zip(*np.nonzero(mixtures.T)):
        result[target] += mixtures[source, target] * vectors[source]
    return result


def _build_messages(edges: BlockEdges, vectors: np.ndarray) -> _BlockMessages:
    slot_values = _weighted_sums(vectors, edges.places, edges.slots, edges.weights)
    for partner, values in zip(
        edges.partners, np.split(slot_values, edges.first_slots[1:], axis=1)
    ):
        yield partner, (edges.block, values)


def _aggregate_messages(edges: BlockEdges, messages: list) -> np.ndarray:
    values_by_sender = dict(message for _, message in messages)
    slot_values = np.hstack([values_by_sender[partner] for partner in edges.partners])
    return _weighted_sums(slot_values, edges.slots, edges.places, edges.weights)


def _weighted_sums(
    vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    sources, targets = sources.astype(np.intp), targets.astype(np.intp)
    return np.array(
        [np.bincount(targets, vector[sources] * weights) for vector in vectors]
    )
