"""Detect benchmark contamination in a corpus using map-side Wu-Manber search.

The benchmark is broadcast in size-bounded shards, and the corpus is scanned once per shard. Only matches are stored
between scans. No text is shuffled unless the matches from multiple shards are too large to broadcast.
"""

import math
from collections.abc import Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodeworks.llm import spans
from lodeworks.llm.buffers import Words, run_start_mask, chunk_slices, concat_ranges
from lodeworks.llm.columns import (
    let,
    join_lookup,
    unique_column_name,
    with_struct_fields,
)
from lodeworks.llm.shingles import Windows
from lodeworks.llm.shipping import ship_library
from lodeworks.llm.wu_manber import WuManber
from lodeworks.sources.sizing import repartition_scan
from lodeworks.sources.workspace import materialize, stored_result

WINDOW_WORDS = 13
MIN_PERCENT = 5
PART_BYTES = 4 << 20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_CHUNK_BYTES = 1 << 20
_OVERLAP_SCHEMA = f"n_words bigint, hits {spans.SPANS_SCHEMA}, items array<string>"
_MATCH_FIELDS = ("hits", "items")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: float = MIN_PERCENT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add columns describing the overlap between each ``text`` and a benchmark of ``item_id, text`` rows.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A pattern is any
    ``window`` consecutive words of an item, or the entire item if it is shorter. The new columns are ``n_words``,
    ``hits`` (``start, end`` word spans that match a pattern), ``n_hit`` (number of matched words),
    ``items`` (matched item ids, as sorted strings) and ``contaminated`` (true if at least one word, and at
    least ``min_percent`` percent of all words, matched).

    Null texts in either input have no words. Benchmark rows that share an id count as one item; a row with a null
    id can match but is omitted from ``items``. Document rows are evaluated independently; other columns are preserved.
    """
    docs, overlap_col = _with_overlap(docs, benchmark, window, part_bytes)
    return with_struct_fields(
        docs, _evaluate_contamination(F.col(overlap_col), min_percent)
    ).drop(overlap_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: float = MIN_PERCENT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Filter out rows that :func:`find_contamination` flags as contaminated, leaving the rest unchanged."""
    docs, overlap_col = _with_overlap(docs, benchmark, window, part_bytes)
    return docs.filter(
        ~_evaluate_contamination(F.col(overlap_col), min_percent)["contaminated"]
    ).drop(overlap_col)


class _BenchmarkShard:
    """An index of the distinct patterns in a benchmark shard, mapping each pattern to its source items."""

    def __init__(self, items: pa.Table, window: int):
        words = Words.split(items["text"], _SEPARATORS)
        windows = Windows.of(words, window)
        _, unique_idx = np.unique(
            windows.numbers << 32 | windows.owners, return_index=True
        )
        offsets = np.flatnonzero(run_start_mask(windows.numbers[unique_idx]))
        self._searcher = WuManber(
            words,
            windows.starts[unique_idx[offsets]],
            windows.lengths[unique_idx[offsets]],
        )
        self._owners = windows.owners[unique_idx]
        self._owner_bounds = np.append(offsets, len(unique_idx))
        self._ids = items["item_id"].combine_chunks()

    def overlap(self, texts: pa.Array) -> pa.StructArray:
        """Return ``n_words, hits, items`` for each text, with one unmerged span per match."""
        words = Words.split(texts, _SEPARATORS)
        matches = self._searcher.search(words)
        bounds = [
            pa.array(positions, pa.int32())
            for positions in (matches.starts, matches.ends)
        ]
        hits = _group_into_lists(
            pa.StructArray.from_arrays(bounds, ["start", "end"]),
            matches.texts,
            len(texts),
        )

        text_indices, pattern_ids = np.divmod(
            np.unique(matches.texts << 32 | matches.patterns), 1 << 32
        )
        offsets = self._owner_bounds[pattern_ids]
        counts = self._owner_bounds[pattern_ids + 1] - offsets
        pairs = np.unique(
            np.repeat(text_indices, counts) << 32
            | self._owners[concat_ranges(offsets, counts)]
        )
        items = _group_into_lists(
            self._ids.take(pairs & 0xFFFFFFFF), pairs >> 32, len(texts)
        )
        return pa.StructArray.from_arrays(
            [pa.array(words.counts()), hits, items], ["n_words", "hits", "items"]
        )


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int, part_bytes: int
) -> tuple[DataFrame, str]:
    """Add each document's overlap with all benchmark shards and return the result and the new column's name."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    items_df = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        F.col("text").isNotNull()
    )
    total_bytes = (
        items_df.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
        ).first()[0]
        or 1
    )
    num_shards = math.ceil(total_bytes / part_bytes)
    shard_key = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))

    def match_shard(shard_id: int) -> Column:
        return _find_overlap(
            docs,
            _BenchmarkShard(
                items_df.filter(shard_key == shard_id).distinct().toArrow(), window
            ),
        )

    docs, overlap_col = repartition_scan(docs), unique_column_name(docs, "overlap")
    if num_shards == 1:
        return (
            docs.withColumn(overlap_col, F.explode(F.array(match_shard(0)))),
            overlap_col,
        )
    docs, matches_col = join_lookup(
        docs,
        _text_digest(),
        _aggregate_matches_by_text(docs, map(match_shard, range(1, num_shards))),
    )
    return (
        docs.withColumn(
            overlap_col,
            F.explode(F.array(_merge_overlaps(match_shard(0), F.col(matches_col)))),
        ).drop(matches_col),
        overlap_col,
    )


@stored_result
def _aggregate_matches_by_text(
    docs: DataFrame, overlaps: Iterable[Column]
) -> DataFrame:
    """Return the ``digest`` of each matching text and a struct of its ``hits, items`` across all ``overlaps``."""

    def materialize_matches(overlap: Column) -> DataFrame:
        matches_df = docs.select("text", F.inline(F.array(overlap))).filter(
            F.size("hits") > 0
        )
        return materialize(
            matches_df.select(
                _text_digest(), spans.merge(F.col("hits")).alias("hits"), "items"
            )
        )

    agg_expr = F.struct(
        *[F.flatten(F.collect_set(name)).alias(name) for name in _MATCH_FIELDS]
    )
    return (
        reduce(DataFrame.unionByName, map(materialize_matches, overlaps))
        .groupBy("digest")
        .agg(agg_expr.alias("findings"))
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _find_overlap(docs: DataFrame, shard: _BenchmarkShard) -> Column:
    ship_library(docs.sparkSession)
    shard_bc = docs.sparkSession.sparkContext.broadcast(shard)

    def search(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                shard_bc.value.overlap(texts[chunk])
                for chunk in chunk_slices(texts, _CHUNK_BYTES)
            ]
        )

    return F.arrow_udf(search, _OVERLAP_SCHEMA)("text")


def _merge_overlaps(overlap: Column, other: Column) -> Column:
    merged_fields = [
        F.flatten(F.array_compact(F.array(overlap[name], other[name]))).alias(name)
        for name in _MATCH_FIELDS
    ]
    return F.struct(overlap["n_words"].alias("n_words"), *merged_fields)


def _evaluate_contamination(overlap: Column, min_percent: float) -> Column:
    def build_result(hits: Column) -> Column:
        n_hit = spans.total_length(hits)
        return F.struct(
            overlap["n_words"].alias("n_words"),
            hits.alias("hits"),
            n_hit.alias("n_hit"),
            F.sort_array(F.array_distinct(F.array_compact(overlap["items"]))).alias(
                "items"
            ),
            ((n_hit > 0) & (n_hit * 100 >= overlap["n_words"] * min_percent)).alias(
                "contaminated"
            ),
        )

    return let(spans.merge(overlap["hits"]), build_result)


def _group_into_lists(
    values: pa.Array, group_ids: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Group ``values`` by ``group_ids`` into an Arrow array of ``num_groups`` lists."""
    order = np.argsort(group_ids, kind="stable")
    offsets = np.searchsorted(group_ids[order], np.arange(num_groups + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values.take(order))
