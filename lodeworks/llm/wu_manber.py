"""Wu-Manber multi-pattern search over word sequences ("A Fast Algorithm for Multi-Pattern Searching", 1994).

Each symbol is a word. A cursor hashes only the block of words ending at its position, then skips the positions
where no pattern can end. The scan is vectorized across many cursors, each covering its own segment of the text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lodeworks.llm.buffers import Words, counts_to_offsets, concat_ranges, mix64

_WORDS_PER_CURSOR = 128
_FEWEST_TABLE_BITS, _MOST_TABLE_BITS = 16, 26
_LEADING_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class _BlockHasher:
    """Hashes blocks of words on demand, from the length and the first eight bytes of each word."""

    def __init__(self, words: Words):
        padded = np.append(words.letters, np.zeros(8, np.uint8))
        self._eight_from = np.ndarray(len(words.letters), "<u8", padded, strides=1)
        self._bounds = words.bounds

    def __call__(self, last_idx: np.ndarray, size: int) -> np.ndarray:
        hashes = np.zeros(len(last_idx), np.uint64)
        for offset in range(size):
            starts = self._bounds[last_idx - offset]
            lengths = self._bounds[last_idx - offset + 1] - starts
            prefixes = (
                self._eight_from[starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)]
            )
            hashes = mix64(hashes + prefixes + (lengths << 48).astype(np.uint64))
        return hashes


class _SearchTables:
    """The shift table and suffix buckets built from the last ``span`` words of each pattern in a group."""

    def __init__(
        self,
        hasher: _BlockHasher,
        pattern_ids: np.ndarray,
        last_idx: np.ndarray,
        span: int,
    ):
        self.span = span
        self.block = min(span // 3 + 1, 3)
        bits = min(
            max((32 * len(pattern_ids)).bit_length(), _FEWEST_TABLE_BITS),
            _MOST_TABLE_BITS,
        )
        self._bits = np.uint64(bits)
        max_shift = min(span - self.block + 1, np.iinfo(np.uint8).max)
        self._shifts = np.full(1 << bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(hasher, last_idx - shift)] = shift
        keys = self._bucket_keys(hasher, last_idx)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._patterns = pattern_ids[order]

    def candidates(
        self, hasher: _BlockHasher, words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last word position and the pattern id of each candidate match."""
        last_idx = self._stops(hasher, words)
        keys = self._bucket_keys(hasher, last_idx)
        bucket_starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - bucket_starts
        return (
            np.repeat(last_idx, counts),
            self._patterns[concat_ranges(bucket_starts, counts)],
        )

    def _stops(self, hasher: _BlockHasher, words: int) -> np.ndarray:
        """Scan the text and return the visited positions whose shift is zero."""
        cursors = np.arange(self.span - 1, words, _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, words)
        hits = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(hasher, cursors)]
            hits.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(hits)

    def _slots(self, hasher: _BlockHasher, last_idx: np.ndarray) -> np.ndarray:
        return hasher(last_idx, self.block) >> (np.uint64(64) - self._bits)

    def _bucket_keys(self, hasher: _BlockHasher, last_idx: np.ndarray) -> np.ndarray:
        """Combine the suffix block hash (the bucket) with the hash of the preceding words (the order within it)."""
        return (
            self._slots(hasher, last_idx) << 32
            | hasher(last_idx - self.block, self.span - self.block) >> 32
        )


@dataclass(frozen=True)
class Occurrences:
    """Parallel arrays of matches: ``patterns[i]`` matches words ``starts[i]:ends[i]`` of text ``texts[i]``."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    patterns: np.ndarray


class WuManber:
    """A multi-pattern matcher, where pattern ``p`` is the ``lengths[p]`` words starting at ``starts[p]``.

    A shift cannot exceed the shortest pattern, so patterns of very different lengths get separate tables.
    """

    def __init__(self, words: Words, starts: np.ndarray, lengths: np.ndarray):
        self._words = words
        self._starts = starts
        self._lengths = lengths
        hasher = _BlockHasher(words)
        length_buckets = np.log2(lengths).astype(int)
        self._tables = []
        for bucket in np.unique(length_buckets):
            ids = np.flatnonzero(length_buckets == bucket)
            self._tables.append(
                _SearchTables(
                    hasher, ids, starts[ids] + lengths[ids] - 1, int(lengths[ids].min())
                )
            )

    def search(self, words: Words) -> Occurrences:
        """Return all matches, including overlapping ones, that do not cross a text boundary."""
        hasher = _BlockHasher(words)
        all_words = words.to_arrow()
        candidates = [
            tables.candidates(hasher, len(all_words)) for tables in self._tables
        ]
        last_idx, pattern_ids = np.concatenate(
            [np.empty((2, 0), np.int64), *candidates], axis=1
        )
        text_ids = np.searchsorted(words.firsts, last_idx, "right") - 1
        starts = last_idx + 1 - self._lengths[pattern_ids]
        valid = np.flatnonzero(starts >= words.firsts[text_ids])
        valid = valid[self._compare(all_words, starts[valid], pattern_ids[valid])]
        offsets = words.firsts[text_ids[valid]]
        return Occurrences(
            text_ids[valid],
            starts[valid] - offsets,
            last_idx[valid] + 1 - offsets,
            pattern_ids[valid],
        )

    def _compare(
        self, all_words: pa.Array, starts: np.ndarray, pattern_ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates whose words match their pattern byte for byte."""
        lengths = self._lengths[pattern_ids]
        expected = self._words.to_arrow().take(
            concat_ranges(self._starts[pattern_ids], lengths)
        )
        is_equal = pc.equal(
            all_words.take(concat_ranges(starts, lengths)), expected
        ).to_numpy(zero_copy_only=False)
        return np.logical_and.reduceat(is_equal, counts_to_offsets(lengths)[:-1])
