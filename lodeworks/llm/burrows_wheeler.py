"""Find repeated fixed-length substrings in a text shard using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is computed without comparing any text, following Beller, Gog, Ohlebusch
and Schnattinger, "Computing the longest common prefix array based on the Burrows-Wheeler transform" (2013).
"""

import numpy as np

from lodeworks.llm.buffers import run_start_mask, concat_ranges

_SEPARATOR = 256


def find_repeat_positions(
    data: np.ndarray, offsets: np.ndarray, base_positions: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted start positions of all ``length``-byte substrings that also occur at an earlier position.

    Passage ``p`` is ``data[offsets[p] : offsets[p + 1]]`` and its byte positions start at ``base_positions[p]``.
    Substrings never cross passage boundaries. Passages may overlap; a position is not a duplicate of itself.
    """
    sizes = np.diff(offsets) + 1
    symbols = np.insert(data.astype(np.uint16), offsets[1:], _SEPARATOR)
    order = sort_rotations(symbols, length)
    is_group_start = compute_lcp_array(symbols[order - 1], length) < length

    positions = concat_ranges(base_positions, sizes)[order]
    first_positions = np.minimum.reduceat(positions, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]
    fits_passage = (concat_ranges(1 - sizes, sizes) <= -length)[order]
    return np.sort(positions[(positions > first_positions) & fits_passage])


def sort_rotations(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start indices of all rotations, sorted by at least their first ``depth`` symbols.

    Each iteration sorts one 64-bit key per rotation, packing its start index with as many ranks from the
    previous iteration as fit.
    """
    start_bits = len(symbols).bit_length()
    starts = np.arange(len(symbols), dtype=np.uint64)
    ranks = symbols.astype(np.uint64)
    prefix_length = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = (64 - start_bits) // rank_bits
        keys = ranks
        for step in range(1, max(ranks_per_key, 2)):
            keys = keys << rank_bits | np.roll(ranks, -step * prefix_length)
        if ranks_per_key >= 2:
            order = (np.sort(keys << start_bits | starts) & (1 << start_bits) - 1).view(
                np.int64
            )
        else:
            order = np.argsort(keys)
        prefix_length *= max(ranks_per_key, 2)
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(run_start_mask(keys[order])) - 1


def compute_lcp_array(bwt: np.ndarray, max_length: int) -> np.ndarray:
    """Return the LCP length of each sorted rotation and its predecessor, capped at ``max_length``.

    Iteration k extends the intervals of length-k substrings backwards by one symbol. The LCP is k at each right
    endpoint not seen before, and only intervals with such an endpoint continue to the next iteration.
    """
    index = _RunIndex(bwt)
    lcp = np.full(len(bwt) + 1, max_length, np.int32)
    lcp[[0, -1]] = 0
    starts, ends = np.array([0]), np.array([len(bwt)])
    for prefix_length in range(max_length):
        starts, ends = index.extend(starts, ends)
        is_unvisited = lcp[ends] == max_length
        starts = starts[is_unvisited]
        ends = ends[is_unvisited]
        lcp[ends] = prefix_length
        if not len(starts):
            break
    return lcp[:-1]


class _RunIndex:
    """An index over the runs of equal symbols in a BWT, used for backward search."""

    def __init__(self, bwt: np.ndarray):
        symbol_order = np.argsort(bwt, kind="stable")
        self._preceding = np.empty_like(symbol_order)
        self._preceding[symbol_order] = np.arange(len(bwt))

        is_run_start = run_start_mask(bwt)
        self._run_at = np.cumsum(is_run_start) - 1
        self._starts = np.flatnonzero(is_run_start)
        self._ends = np.append(self._starts[1:], len(bwt))

        run_symbols = bwt[self._starts]
        run_order = np.argsort(run_symbols, kind="stable")
        same_symbol_indices = np.flatnonzero(
            run_symbols[run_order[:-1]] == run_symbols[run_order[1:]]
        )
        prev_runs = run_order[same_symbol_indices]
        next_runs = run_order[same_symbol_indices + 1]
        self._last_seen = np.full(len(run_symbols), -1)
        self._last_seen[next_runs] = self._ends[prev_runs] - 1
        self._next_seen = np.full(len(run_symbols), len(bwt))
        self._next_seen[prev_runs] = self._starts[next_runs]

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend disjoint intervals backwards by each symbol that occurs in them and return the new intervals.

        The first and last occurrences of a symbol in an interval map to the endpoints of a new interval. The new
        intervals are also disjoint, so sorting starts and ends independently keeps them aligned.
        """
        first_runs = self._run_at[starts]
        counts = self._run_at[ends - 1] - first_runs + 1
        runs = concat_ranges(first_runs, counts)
        starts = np.repeat(starts, counts)
        ends = np.repeat(ends, counts)
        first_indices = np.flatnonzero(self._last_seen[runs] < starts)
        last_indices = np.flatnonzero(self._next_seen[runs] >= ends)
        first_positions = np.maximum(
            self._starts[runs[first_indices]], starts[first_indices]
        )
        last_positions = (
            np.minimum(self._ends[runs[last_indices]], ends[last_indices]) - 1
        )
        return (
            np.sort(self._preceding[first_positions]),
            np.sort(self._preceding[last_positions]) + 1,
        )
