"""Sliding word windows (shingles) and shingle sets for a chunk of texts."""

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from lodeworks.llm.buffers import (
    RangeHasher,
    Words,
    run_start_mask,
    counts_to_offsets,
    concat_ranges,
    mix64,
)

WHITESPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class Windows:
    """Sliding word windows. Window ``w`` spans ``lengths[w]`` words from ``starts[w]`` and is in text ``owners[w]``.

    Two windows have the same id in ``numbers`` if and only if they have the same words; no hashing is involved.
    """

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, words: Words, width: int) -> "Windows":
        """Build all windows of ``width`` words. A shorter text yields one window, or none if it has no words."""
        counts = words.counts()
        padded_counts = np.where(counts > 0, np.maximum(counts, width), 0)
        offsets = counts_to_offsets(padded_counts)[:-1]
        word_ids = np.zeros(padded_counts.sum(), np.int64)
        word_ids[concat_ranges(offsets, counts)] = (
            words.to_arrow().dictionary_encode().indices.to_numpy() + 1
        )

        n_windows = np.maximum(padded_counts - width + 1, 0)
        text_idx = np.repeat(np.arange(len(counts)), n_windows)
        ids = _assign_window_ids(word_ids, width)[concat_ranges(offsets, n_windows)]
        return cls(
            text_idx,
            concat_ranges(words.firsts[:-1], n_windows),
            np.minimum(counts, width)[text_idx],
            ids,
        )


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets in CSR layout. Text ``t`` has the distinct windows ``members[offsets[t] : offsets[t + 1]]``.

    Members are window ids, so sizes and intersections are exact. Ids are only valid within one chunk;
    ``hashes`` maps each id to a value that is stable across chunks.
    """

    members: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, width: int, hasher: RangeHasher
    ) -> "ShingleSets":
        """Build the shingle set of each text, tokenizing on ASCII whitespace."""
        words = Words.split(texts, WHITESPACE)
        windows = Windows.of(words, width)
        word_hashes = mix64(hasher(words.letters, words.bounds[:-1], words.bounds[1:]))
        hashes = np.zeros(windows.numbers.max(initial=0) + 1, np.uint64)
        hashes[windows.numbers] = hasher(
            word_hashes, windows.starts, windows.starts + windows.lengths
        )

        pairs = np.sort(windows.owners << 32 | windows.numbers)
        pairs = pairs[run_start_mask(pairs)]
        return cls(
            pairs & 0xFFFFFFFF,
            np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)),
            hashes,
        )

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each set."""
        return np.diff(self.offsets)

    def elements(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and set index of every shingle in every set."""
        return self.hashes[self.members], np.repeat(
            np.arange(len(self.offsets) - 1), self.sizes()
        )

    def digests(self) -> list[bytes]:
        """Return a fingerprint of each set."""
        hashes = np.split(self.hashes[self.members], self.offsets[1:-1])
        return [
            hashlib.sha256(np.sort(set_hashes)).digest()[:16] for set_hashes in hashes
        ]

    def intersections(self, query_id: int, candidate_ids: np.ndarray) -> np.ndarray:
        """Count the shingles the query set shares with each candidate set. Candidates must be non-empty."""
        is_member = np.zeros(len(self.hashes), bool)
        is_member[self.members[self.offsets[query_id] : self.offsets[query_id + 1]]] = (
            True
        )
        sizes = self.offsets[candidate_ids + 1] - self.offsets[candidate_ids]
        is_shared = is_member[
            self.members[concat_ranges(self.offsets[candidate_ids], sizes)]
        ]
        return np.add.reduceat(is_shared, counts_to_offsets(sizes)[:-1], dtype=np.int64)


def _assign_window_ids(ids: np.ndarray, width: int) -> np.ndarray:
    """Give identical windows the same id by prefix doubling: pairing the ids of windows at least half as wide."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        ids = pd.factorize(ids[:-step] << 32 | ids[step:])[0]
        current_width = current_width + step
    return ids
