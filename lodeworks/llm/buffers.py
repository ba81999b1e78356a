"""Flat NumPy representations of Arrow text batches, for vectorised processing of bytes and words."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their ``len(texts) + 1`` offsets. Nulls are treated as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, byte_buffer = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(byte_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def chunk_slices(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return consecutive slices of about ``chunk_bytes`` bytes that cover all texts without splitting any."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    return run_slices((np.cumsum(lengths) - lengths) // chunk_bytes)


def run_slices(values: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive equal values."""
    bounds = [*np.flatnonzero(run_start_mask(values)).tolist(), len(values)]
    return map(slice, bounds, bounds[1:])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[starts[i], starts[i] + counts[i])`` into one array."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to ``len(counts) + 1`` cumulative offsets, starting at zero."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_col: str, text_col: str
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key_col`` into chunks sized by ``text_col`` bytes, without splitting any group."""
    pending_batches = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending_batches, batch])
        group_starts = np.flatnonzero(run_start_mask(table[key_col].to_numpy()))
        byte_offsets = counts_to_offsets(pc.binary_length(table[text_col]).to_numpy())[
            group_starts[:-1]
        ]
        for group_slice in run_slices(byte_offsets // CHUNK_BYTES):
            yield table[
                group_starts[group_slice.start] : group_starts[group_slice.stop]
            ]
        pending_batches = table[group_starts[-1] :].to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values using the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class RangeHasher:
    """Compute polynomial hashes of array ranges in constant time per range. Reuse one instance per task."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(
        self, values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        if len(values) >= len(self._powers):
            capacity = len(values) + CHUNK_BYTES
            self._powers = np.cumprod(np.full(capacity, _BASE, np.uint64))
            self._inverses = np.cumprod(
                np.full(capacity, pow(_BASE, -1, 1 << 64), np.uint64)
            ) * np.uint64(_BASE)
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            (values + np.uint64(1)) * self._powers[: len(values)], out=prefix_sums[1:]
        )
        return (prefix_sums[ends] - prefix_sums[starts]) * self._inverses[starts]


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored contiguously with A-Z lower-cased.

    Word ``w`` is ``letters[bounds[w] : bounds[w + 1]]``, and text ``t`` contains the words from ``firsts[t]`` to
    ``firsts[t + 1]`` (exclusive).
    """

    letters: np.ndarray
    bounds: np.ndarray
    firsts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array | pa.ChunkedArray, separators: bytes) -> "Words":
        """Tokenize texts into maximal runs of non-separator bytes."""
        data, offsets = text_bytes(texts)
        lookup_table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(data.tobytes().translate(lookup_table), bool)
        is_word_start = run_start_mask(in_word)
        is_word_start[offsets[offsets < len(data)]] = True
        is_word_start &= in_word
        letters = _LOWER_CASE.take(data[in_word])
        bounds = np.append(np.flatnonzero(is_word_start[in_word]), len(letters))
        return cls(
            letters, bounds, np.searchsorted(np.flatnonzero(is_word_start), offsets)
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.firsts)

    def to_arrow(self) -> pa.Array:
        """Return all words as a single Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.letters)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)
