"""Exact substring deduplication using suffix arrays over small shards, keeping only first occurrences.

The corpus is too large to index on one machine, so it is sharded to co-locate identical substrings:

1. A substring's anchor (minimizer) is the smallest hash among its n-grams of a shorter length. Identical
   substrings have the same anchor, and adjacent ones usually do. Text whose anchor occurs once cannot repeat.
2. Each remaining anchor is assigned a bucket (``home``), keyed by one of the text blocks it occurs in. The passages
   around its occurrences are shuffled to that bucket, where a Burrows-Wheeler transform finds the exact repeats.
3. A hot anchor would overload its bucket. Its passages are deduplicated, keeping the first, and the distinct ones
   are reprocessed with longer anchors. In the last pass an anchor spans the whole substring, so its passages are
   all identical.

Hashes are only used for routing, so collisions add work but do not affect the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodeworks.llm import spans
from lodeworks.llm.buffers import (
    RangeHasher,
    run_start_mask,
    chunk_slices,
    concat_ranges,
    text_bytes,
    rebatch_by_group,
)
from lodeworks.llm.burrows_wheeler import find_repeat_positions
from lodeworks.llm.columns import (
    join_document_column,
    document_key,
    let,
    unique_column_name,
)
from lodeworks.llm.shipping import ship_library
from lodeworks.sources.sizing import get_full_parallelism, repartition_scan
from lodeworks.sources.workspace import materialize, stored_result

MIN_BYTES = 100

_CHUNK_KEY = ["doc", "variant", "offset"]


@dataclass(frozen=True)
class ShardingConfig:
    """Size limits that bound the work per task without affecting the result.

    Texts are read in chunks of ``piece_bytes``. A bucket holds the anchors from a block of ``stretch_bytes``,
    each with at most ``crowd`` occurrences.
    """

    piece_bytes: int = 1 << 18
    stretch_bytes: int = 2048
    crowd: int = 256


def annotate_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Add ``removed``, the maximal repeated byte spans of ``text``, and ``kept``, the remaining bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also starts earlier, either
    under a smaller ``doc_id`` or at a lower offset in the same text. Substrings are matched against the original
    input, may overlap and never cross documents. A span may split a character, so ``kept`` is binary.

    Null text is treated as empty, and null ids sort last. Duplicate rows count as one document and get the same
    result; different texts with the same id are ordered deterministically. Other columns are preserved.
    """
    remaining = _remove_spans(
        F.coalesce("text", F.lit("")).cast("binary"), F.col("removed")
    ).cast("binary")
    return _with_spans(docs, min_bytes, sharding, "removed").withColumn(
        "kept", remaining
    )


def strip_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove the spans found by :func:`annotate_repeats` from ``text``, preserving all rows and columns.

    A whole character is removed if any of its bytes is, so the result is valid text. Null text stays null.
    """
    spans_col = unique_column_name(docs, "removed")

    def strip_spans(data: Column) -> Column:
        return let(
            _align_to_char_boundaries(data, F.col(spans_col)),
            lambda aligned: _remove_spans(data, aligned),
        )

    remaining = F.when(
        F.size(spans_col) > 0, let(F.col("text").cast("binary"), strip_spans)
    ).otherwise(F.col("text"))
    return (
        _with_spans(docs, min_bytes, sharding, spans_col)
        .withColumn("text", remaining)
        .drop(spans_col)
    )


def _with_spans(
    docs: DataFrame, length: int, sharding: ShardingConfig, output_col: str
) -> DataFrame:
    if length < 1:
        raise ValueError("a repeat needs at least one byte")
    ship_library(docs.sparkSession)
    repeats = _find_repeated_spans(docs, length, sharding).withColumnRenamed(
        "removed", output_col
    )
    return join_document_column(
        docs, repeats, output_col, F.array().cast(spans.SPANS_SCHEMA)
    )


def _remove_spans(data: Column, byte_spans: Column) -> Column:
    return F.array_join(
        spans.uncovered_segments(data, byte_spans).cast("array<string>"), ""
    )


def _align_to_char_boundaries(data: Column, byte_spans: Column) -> Column:
    """Widen UTF-8 byte spans so that no boundary falls before a continuation byte."""

    def find_boundary(offset: Column, step: int) -> Column:
        candidates = F.sequence(offset, offset + 3 * step)
        char_starts = F.filter(
            candidates,
            lambda pos: ~F.substr(data, pos + 1, F.lit(1)).between(b"\x80", b"\xbf"),
        )
        return F.coalesce(F.get(char_starts, 0), offset)

    def align_span(span: Column) -> Column:
        return F.struct(
            find_boundary(span["start"], -1).alias("start"),
            find_boundary(span["end"], 1).alias("end"),
        )

    return spans.merge(F.transform(byte_spans, align_span))


@stored_result
def _find_repeated_spans(
    docs: DataFrame, length: int, sharding: ShardingConfig
) -> DataFrame:
    """Return ``doc, variant, removed`` for each document that contains a repeat."""
    pieces = _split_into_chunks(docs, length, sharding.piece_bytes)
    span_dfs = []
    for anchor_bytes in sorted({max(length // 3, 1), max(length * 3 // 4, 1), length}):
        passages = _candidate_passages(pieces, length, anchor_bytes, sharding)
        span_dfs.append(
            materialize(
                _find_repeats_in_buckets(passages.filter("home IS NOT NULL"), length)
            )
        )
        hot_passages = passages.filter("home IS NULL")
        if hot_passages.isEmpty():
            break
        first_occurrences = hot_passages.groupBy("text").agg(
            F.min(F.struct(*_CHUNK_KEY)).alias("first")
        )
        pieces = materialize(first_occurrences.select("first.*", "text"))
        duplicates = hot_passages.join(pieces.select(*_CHUNK_KEY), _CHUNK_KEY, "anti")
        span_dfs.append(
            duplicates.selectExpr(
                "doc", "variant", "offset AS start", "offset + length(text) AS end"
            )
        )
    spans_by_doc = reduce(DataFrame.unionByName, span_dfs).groupBy("doc", "variant")
    return spans_by_doc.agg(
        spans.merge(F.collect_set(F.struct("start", "end"))).alias("removed")
    )


def _split_into_chunks(docs: DataFrame, length: int, chunk_bytes: int) -> DataFrame:
    """Return ``doc, variant, offset, text`` chunks, overlapped so each ``length``-byte window is in exactly one."""
    texts = repartition_scan(docs.select("doc_id", "text"), "doc_id")
    eligible_docs = texts.select(*document_key(), F.col("text").cast("binary")).filter(
        F.length("text") >= length
    )
    offsets = F.sequence(F.lit(0), F.length("text") - length, F.lit(chunk_bytes))
    chunk = F.substr("text", F.col("offset") + 1, F.lit(chunk_bytes + length - 1))
    return eligible_docs.withColumn("offset", F.explode(offsets)).select(
        *_CHUNK_KEY, chunk.alias("text")
    )


@stored_result
def _candidate_passages(
    pieces: DataFrame, length: int, anchor_bytes: int, sharding: ShardingConfig
) -> DataFrame:
    """Return ``doc, variant, offset, text, home`` for passages that may repeat; ``home`` is null for hot anchors."""
    assignments = _assign_buckets(pieces, length, anchor_bytes, sharding)
    return (
        pieces.join(assignments.hint("merge"), _CHUNK_KEY)
        .select(*_CHUNK_KEY, "text", F.inline("routes"))
        .withColumn(
            "text", F.substr("text", F.col("start") + 1, F.col("end") - F.col("start"))
        )
        .selectExpr("doc", "variant", "offset + start AS offset", "text", "home")
    )


@stored_result
def _assign_buckets(
    pieces: DataFrame, length: int, anchor_bytes: int, sharding: ShardingConfig
) -> DataFrame:
    """Return ``routes`` for each chunk that may repeat, mapping its ``start, end`` spans to buckets (``home``)."""
    schema = "doc bigint, variant bigint, offset int, start int, end int, anchor bigint"
    segments = materialize(
        pieces.mapInArrow(partial(_anchor_segments, length, anchor_bytes), schema)
    )
    block_id = F.xxhash64(*_CHUNK_KEY, F.floor(F.col("start") / sharding.stretch_bytes))
    anchors = segments.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min(block_id).alias("stretch")
    )
    bucket = F.when(F.col("n") <= sharding.crowd, F.col("stretch"))
    anchor_buckets = materialize(
        anchors.filter("n > 1").select("anchor", bucket.alias("home"))
    )

    segments_by_bucket = segments.join(anchor_buckets.hint("merge"), "anchor").groupBy(
        *_CHUNK_KEY, "home"
    )
    passages = F.when(F.col("home").isNull(), F.col("segments")).otherwise(
        spans.merge(F.col("segments"))
    )
    routes = F.transform(passages, lambda span: span.withField("home", F.col("home")))
    return (
        segments_by_bucket.agg(
            F.collect_set(F.struct("start", "end")).alias("segments")
        )
        .groupBy(*_CHUNK_KEY)
        .agg(F.flatten(F.collect_list(routes)).alias("routes"))
    )


def _find_repeats_in_buckets(passages: DataFrame, length: int) -> DataFrame:
    """Return ``doc, variant, start, end`` for spans that repeat an earlier substring in the same bucket."""
    shards = passages.repartition(
        get_full_parallelism(passages.sparkSession), "home"
    ).sortWithinPartitions("home")
    return shards.mapInArrow(
        partial(_find_repeats_in_shards, length),
        "doc bigint, variant bigint, start int, end int",
    )


def _anchor_segments(
    length: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the segments covered by consecutive windows that share an anchor, each shorter than ``2 * length``.

    A segment that contains its anchor more than once may repeat within itself, so it is emitted twice.
    """
    hasher = RangeHasher()
    ngrams_per_window = length - anchor_bytes + 1
    for batch in batches:
        for rows in chunk_slices(batch["text"]):
            data, offsets = text_bytes(batch["text"][rows])
            hashes = hasher(
                data, slice(len(data) - anchor_bytes + 1), slice(anchor_bytes, None)
            ).view(np.int64)
            window_counts = np.diff(offsets) - length + 1
            starts = concat_ranges(offsets[:-1], window_counts)
            anchor_positions = _sliding_argmin(hashes, ngrams_per_window)[starts]
            is_run_start = run_start_mask(hashes[anchor_positions])
            is_run_start[np.cumsum(window_counts) - window_counts] = True
            first_idx, last_idx = _bounded_runs(is_run_start, ngrams_per_window)
            emit_counts = 1 + (
                anchor_positions[first_idx] != anchor_positions[last_idx]
            )
            first_idx = np.repeat(first_idx, emit_counts)
            last_idx = np.repeat(last_idx, emit_counts)

            row_idx = np.searchsorted(offsets, starts[first_idx], "right") - 1
            bounds = _span_columns(
                starts[first_idx] - offsets[row_idx],
                starts[last_idx] + length - offsets[row_idx],
            )
            keys = {name: batch[name][rows].take(row_idx) for name in _CHUNK_KEY}
            yield pa.record_batch(
                keys | bounds | {"anchor": hashes[anchor_positions[first_idx]]}
            )


def _find_repeats_in_shards(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's repeated spans. Positions pack the document's rank in the shard above a 32-bit offset."""
    for shard in rebatch_by_group(batches, "home", "text"):
        keys = np.rec.fromarrays(
            [shard["doc"].to_numpy(), shard["variant"].to_numpy()], names="doc,variant"
        )
        documents, ranks = np.unique(keys, return_inverse=True)
        base_positions = ranks << 32 | shard["offset"].to_numpy()
        positions = find_repeat_positions(
            *text_bytes(shard["text"]), base_positions, length
        )
        if len(positions):
            breaks = np.flatnonzero(np.diff(positions) > length)
            doc_idx, starts = np.divmod(positions[np.append(0, breaks + 1)], 1 << 32)
            ends = positions[np.append(breaks, -1)] % (1 << 32) + length
            doc_keys = {name: documents[name][doc_idx] for name in ("doc", "variant")}
            yield pa.record_batch(doc_keys | _span_columns(starts, ends))


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of each window's minimum hash, comparing the top 32 bits and taking the first on ties."""
    keys = hashes >> 32 << 32 | np.arange(len(hashes))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width = current_width + step
    return keys & 0xFFFFFFFF


def _bounded_runs(
    is_run_start: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run.

    Runs longer than ``max_length`` are split, because periodic text can keep the same anchor indefinitely.
    """
    starts = np.flatnonzero(is_run_start)
    part_counts = -(-np.diff(starts, append=len(is_run_start)) // max_length)
    starts = (
        np.repeat(starts, part_counts)
        + concat_ranges(np.zeros_like(part_counts), part_counts) * max_length
    )
    return starts, np.append(starts[1:], len(is_run_start)) - 1


def _span_columns(starts: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    return {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
