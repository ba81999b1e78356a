"""NumPy kernels for summing sparse columns and finding nearest-neighbour rows within a matrix tile.

This module is pickled by value, so executors do not need the package installed.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Products per batch, sized so the arrays fit in the CPU cache.
_PRODUCT_BATCH_SIZE = 1 << 15
# At or above this density, dense multiplication is faster than sparse.
_DENSITY_THRESHOLD = 1 / 16

# Batches of (query row, target row, dot product, shared column count), in that order. A query never spans batches.
_DotProducts = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def top_k_cosine_in_tile(tile: pa.Table, k: int, decimals: int) -> pa.Table:
    """Return ``i, j, cosine, shared`` for each query row's top ``k`` targets with a positive cosine >= its ``floor``.

    The tile holds ``i, j, v, squares, floor`` cells for both query and target rows; targets have a null ``floor``.
    Cosines are ranked at ``decimals`` decimal places, with ties broken by smallest target id. Dot products are exact.
    """
    row_ids = pc.unique(tile["i"]).sort()
    column_ids = pc.unique(tile["j"])
    rows = pc.index_in(tile["i"], row_ids).to_numpy().astype(np.int64)
    columns = pc.index_in(tile["j"], column_ids).to_numpy()
    is_query = tile["floor"].is_valid().to_numpy()
    squared_norms, thresholds = np.zeros((2, len(row_ids)))
    squared_norms[rows], thresholds[rows[is_query]] = (
        tile["squares"].to_numpy(),
        tile["floor"].to_numpy()[is_query],
    )
    values = (
        tile["v"].to_numpy().astype(_select_exact_dtype(squared_norms.max(initial=0)))
    )
    is_dense = values.dtype == float and len(tile) >= _DENSITY_THRESHOLD * len(
        row_ids
    ) * len(column_ids)

    matches = []
    for queries, targets, dots, shared_counts in (
        _dense_dot_products if is_dense else _sparse_dot_products
    )(rows, columns, values, is_query):
        cosines = dots.astype(float) / np.sqrt(
            squared_norms[queries] * squared_norms[targets]
        )
        selected = np.flatnonzero((cosines > 0) & (cosines >= thresholds[queries]))
        selected = selected[
            _top_k_indices_per_group(
                queries[selected], np.floor(cosines[selected] * 10**decimals + 0.5), k
            )
        ]
        matches.append(
            (
                queries[selected],
                targets[selected],
                cosines[selected],
                shared_counts[selected].astype(np.int64),
            )
        )
    queries, targets, cosines, shared_counts = map(np.concatenate, zip(*matches))
    return pa.table(
        {
            "i": row_ids.take(queries),
            "j": row_ids.take(targets),
            "cosine": cosines,
            "shared": shared_counts,
        }
    )


def add_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum column segments ``j, band, factor, rows, values``, each scaled by its factor, into exact ``i, j, v`` cells.

    Input must be sorted by ``j`` and ``band``, with each row in only one band. Only a batch's last band can then be
    incomplete, so its sums carry over to the next batch as an extra segment. Raises if a term or sum exceeds 64 bits.
    """
    carryover: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        segments = (
            pa.Table.from_batches([*carryover, batch]).combine_chunks().to_batches()[0]
        )
        cells, num_complete = _merge_partial_sums(segments)
        yield cells[:num_complete]
        pending = cells[num_complete:]
        rows, values = (
            pa.ListArray.from_arrays([0, len(pending)], pending[name])
            for name in ("i", "v")
        )
        carryover = [
            pa.record_batch(
                [batch["j"][-1:], batch["band"][-1:], [1], rows, values],
                schema=batch.schema,
            )
        ]
    if carryover:
        yield pending


def _merge_partial_sums(segments: pa.RecordBatch) -> tuple[pa.RecordBatch, int]:
    """Sum sorted segments by column and band. Return the cells and the offset at which the last band starts."""
    columns, bands, factors = (
        segments[name].to_numpy() for name in ("j", "band", "factor")
    )
    is_group_start = np.append(
        True, (columns[1:] != columns[:-1]) | (bands[1:] != bands[:-1])
    )
    groups = np.cumsum(is_group_start) - 1
    lengths = segments["rows"].value_lengths().to_numpy()
    rows = segments["rows"].flatten().dictionary_encode()
    try:
        terms = pc.multiply_checked(
            segments["values"].flatten(), np.repeat(factors, lengths)
        ).to_numpy()
        if np.abs(terms, dtype=float).sum() >= 2.0**62:
            terms = terms.astype(object)
        keys, sums, _ = _sums_by_key(
            np.repeat(groups << 32, lengths) | rows.indices.to_numpy(), terms
        )
        sums = sums.astype(np.int64)
    except (pa.ArrowInvalid, OverflowError) as error:
        raise OverflowError("matrix arithmetic exceeds 64 bits") from error
    cells = [
        rows.dictionary.take(keys & 0xFFFFFFFF),
        columns[is_group_start][keys >> 32],
        sums,
    ]
    return pa.record_batch(cells, ["i", "j", "v"]), int(
        np.searchsorted(keys, groups[-1] << 32)
    )


def _select_exact_dtype(max_squared_norm: float) -> type:
    """Return the fastest dtype that keeps sums exact. No partial dot product exceeds the maximum squared norm."""
    if max_squared_norm < 2.0**52:
        return float
    return np.int64 if max_squared_norm < 2.0**62 else object


def _dense_dot_products(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, is_seeker: np.ndarray
) -> _DotProducts:
    """Compute dot products for all query-target pairs using dense matrix multiplication."""

    def to_dense(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row_ids, row_indices = np.unique(rows[mask], return_inverse=True)
        matrices = np.zeros((2, len(row_ids), columns.max(initial=0) + 1))
        (
            matrices[0, row_indices, columns[mask]],
            matrices[1, row_indices, columns[mask]],
        ) = (values[mask], 1)
        return row_ids, matrices

    (queries, left), (targets, right) = to_dense(is_seeker), to_dense(~is_seeker)
    for batch in np.array_split(
        np.arange(len(queries)), len(queries) * len(targets) // _PRODUCT_BATCH_SIZE + 1
    ):
        dots, shared_counts = left[:, batch] @ right.swapaxes(1, 2)
        yield np.repeat(queries[batch], len(targets)), np.tile(
            targets, len(batch)
        ), dots.ravel(), shared_counts.ravel()


def _sparse_dot_products(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, is_seeker: np.ndarray
) -> _DotProducts:
    """Compute dot products for query-target pairs that share a column by joining their cells on the column index."""
    row_order = np.argsort(rows)
    column_order = np.lexsort((rows, columns))
    query_cells = row_order[is_seeker[row_order]]
    target_cells = column_order[~is_seeker[column_order]]
    starts = np.searchsorted(columns[target_cells], columns[query_cells])
    counts = (
        np.searchsorted(columns[target_cells], columns[query_cells], "right") - starts
    )
    products_before_row = (np.cumsum(counts) - counts)[
        np.searchsorted(rows[query_cells], rows[query_cells])
    ]
    split_points = (
        np.flatnonzero(np.diff(products_before_row // _PRODUCT_BATCH_SIZE)) + 1
    )
    for batch_cells, batch_starts, batch_counts in zip(
        *[np.split(array, split_points) for array in (query_cells, starts, counts)]
    ):
        left = np.repeat(batch_cells, batch_counts)
        right = target_cells[
            np.repeat(
                batch_starts - (np.cumsum(batch_counts) - batch_counts), batch_counts
            )
            + np.arange(len(left))
        ]
        pair_keys, dots, shared_counts = _sums_by_key(
            rows[left] << 32 | rows[right], values[left] * values[right]
        )
        yield pair_keys >> 32, pair_keys & 0xFFFFFFFF, dots, shared_counts


def _sums_by_key(
    keys: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, with the sum and count of terms for each."""
    # The keys come in sorted runs, which a stable sort only has to merge.
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return (
        keys[order[starts]],
        np.add.reduceat(terms[order], starts),
        np.diff(starts, append=len(keys)),
    )


def _top_k_indices_per_group(
    group_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the top ``k`` scores per group, earliest first on ties. ``group_ids`` must be sorted."""
    order = np.lexsort((-scores, group_ids))
    return order[np.arange(len(order)) - np.searchsorted(group_ids, group_ids) < k]
