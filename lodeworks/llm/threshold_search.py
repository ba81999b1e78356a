"""Exact top-k search by inner product, with the threshold algorithm of Fagin, Lotem and Naor (2003).

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. A task searches one shard
for one block and returns only ``k`` rows per query, so vector pairs are never shuffled. Each vector is replicated
once per block, so blocks are as large as shards, and a task processes its block in batches.

Early termination is most effective with few or unevenly weighted dimensions. With many equally weighted
dimensions the upper bound stays loose, and a search scans nearly all rows.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodeworks.functions.vectors import is_finite
from lodeworks.llm.buffers import concat_ranges
from lodeworks.llm.shipping import ship_library
from lodeworks.operators.ranking import top_k_per_group
from lodeworks.sources.sizing import get_full_parallelism

_QUERY_BATCH_SIZE = 1024
_SCORING_BATCH_SIZE = 1024
_NO_SCORE = np.iinfo(np.int64).min


class Neighbours(NamedTuple):
    """The top ``scores`` and their ``rows`` as (query, rank) arrays, plus the number of scores computed."""

    scores: np.ndarray
    rows: np.ndarray
    scored: int


def quantize(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null unless all components are finite."""
    all_finite = F.forall(vector, lambda x: is_finite(x.cast("double")))
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_rows: int = 16_384,
    shard_rows: int = 16_384,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. A query never matches
    its own id, and ties go to the smaller id. Rows with a null id, vector or component are dropped, and shorter
    vectors are zero-padded. Duplicate vectors are ranked separately; queries with the same id share one
    ranking. Scores are exact: an error is raised if an inner product could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(vectors.sparkSession)
    queries = _filter_valid_vectors(queries).distinct()
    vectors = _filter_valid_vectors(vectors)
    num_blocks = _num_groups(queries, block_rows)
    num_shards = _num_groups(vectors, shard_rows)
    tiles = _replicate_to_tiles(
        queries, "block", num_blocks, "shard", num_shards
    ).withColumn("is_query", F.lit(True))
    tiles = tiles.unionByName(
        _replicate_to_tiles(
            vectors, "shard", num_shards, "block", num_blocks
        ).withColumn("is_query", F.lit(False))
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k)

    num_tasks = min(num_blocks * num_shards, get_full_parallelism(tiles.sparkSession))
    task_id = (F.col("block").cast("bigint") * num_shards + F.col("shard")) % num_tasks
    candidates = (
        tiles.withColumn("task", task_id.cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "block", "shard")
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    top_k = top_k_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def threshold_algorithm(
    queries: np.ndarray,
    query_ids: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> Neighbours:
    """Return the top ``k`` rows of ``vectors`` per query, excluding its own id. Ties go to the first row.

    Each dimension is a sorted list, scanned in descending order for a positive weight and in ascending order for a
    negative one. Rows are scored when first seen in a list. The weighted sum of the values at the cursors is an
    upper bound for all unseen rows, so a query terminates once its k-th score exceeds that bound.
    """
    queries, vectors = _cast_to_exact_dtype(queries, vectors)
    index = _SortedLists(vectors, ids)
    batches = np.array_split(
        np.arange(len(queries)), len(queries) // _QUERY_BATCH_SIZE + 1
    )
    scores, rows, scored_counts = zip(
        *[index.search(queries[batch], query_ids[batch], k) for batch in batches]
    )
    return Neighbours(np.vstack(scores), np.vstack(rows), sum(scored_counts))


class _SortedLists:
    """An index of vector rows, sorted separately by each dimension."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self._vectors, self._ids = vectors, ids
        self._ascending = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._ascending, axis=0)

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> Neighbours:
        """Find the top ``k`` rows per query. Active queries share cursors, whose depth doubles between bound checks."""
        scores = np.full((len(queries), k), _NO_SCORE)
        rows = np.zeros((len(queries), k), np.int64)
        is_seen = np.zeros(len(self._ids), bool)
        active = np.arange(len(queries))
        depth = 0
        num_scored = 0
        while len(active) and not is_seen.all():
            weights = queries[active]
            next_depth = min(2 * depth + 1, len(is_seen))
            new_rows = self._shown(weights, slice(depth, next_depth))
            new_rows = new_rows[~is_seen[new_rows]]
            is_seen[new_rows], depth, num_scored = (
                True,
                next_depth,
                num_scored + len(new_rows) * len(active),
            )
            for start in range(0, len(new_rows), _SCORING_BATCH_SIZE):
                batch = new_rows[start : start + _SCORING_BATCH_SIZE]
                products = (weights @ self._vectors[batch].T).astype(np.int64)
                products[query_ids[active, None] == self._ids[batch]] = _NO_SCORE
                scores[active], rows[active] = _merge_top_k(
                    scores[active], rows[active], products, batch
                )
            active = active[scores[active, -1] <= self._bounds(weights, depth)]
        return Neighbours(scores, rows, num_scored)

    def _shown(self, weights: np.ndarray, depths: slice) -> np.ndarray:
        """Return the distinct rows at ``depths`` in the scanned lists. A zero query scans every list from the top."""
        from_top = (weights > 0).any(axis=0) | (~weights.any(axis=1)).any()
        from_bottom = (weights < 0).any(axis=0)
        scanned_rows = (
            self._ascending[::-1][depths, from_top],
            self._ascending[depths, from_bottom],
        )
        return np.unique(np.concatenate(scanned_rows, axis=None))

    def _bounds(self, weights: np.ndarray, depth: int) -> np.ndarray:
        """Return each query's upper bound on the score of any row still unseen at ``depth``."""
        highest = self._values[-depth]
        lowest = self._values[depth - 1]
        return (weights.clip(min=0) @ highest + weights.clip(max=0) @ lowest).astype(
            np.int64
        )


def _merge_top_k(
    scores: np.ndarray, rows: np.ndarray, new_scores: np.ndarray, new_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge newly scored rows into each query's top k. Only candidates at or above the k-th score are sorted."""
    num_queries, k = scores.shape
    all_scores = np.hstack([scores, new_scores])
    query_idx, col_idx = np.nonzero(
        all_scores >= np.partition(all_scores, -k, axis=1)[:, [-k]]
    )
    candidates = np.where(
        col_idx < k,
        rows[query_idx, col_idx.clip(max=k - 1)],
        new_rows[(col_idx - k).clip(min=0)],
    )
    order = np.lexsort((candidates, ~all_scores[query_idx, col_idx], query_idx))
    top_idx = order[
        np.searchsorted(query_idx, np.arange(num_queries))[:, None] + np.arange(k)
    ]
    return all_scores[query_idx[top_idx], col_idx[top_idx]], candidates[top_idx]


def _cast_to_exact_dtype(
    queries: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast to float64 when safe: it multiplies much faster and is exact while all sums stay below 2 ** 53."""
    as_doubles = queries.astype(np.float64), vectors.astype(np.float64)
    score_bound = (
        np.abs(as_doubles[0]) @ np.abs(as_doubles[1]).max(axis=0, initial=0)
    ).max(initial=0)
    if score_bound >= 2.0**63:
        raise OverflowError(
            "the inner products may exceed 64 bits; quantise with a smaller scale"
        )
    return as_doubles if score_bound < 2.0**52 else (queries, vectors)


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.sort_by("vec_id")
    lengths = pc.list_value_length(tile["vector"]).to_numpy()
    matrix = np.zeros((len(tile), lengths.max(initial=1)), np.int64)
    matrix.flat[concat_ranges(np.arange(len(tile)) * matrix.shape[1], lengths)] = (
        pc.list_flatten(tile["vector"]).to_numpy()
    )
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    top_k = threshold_algorithm(
        matrix[is_query], ids[is_query], matrix[~is_query], ids[~is_query], k
    )
    has_score = top_k.scores != _NO_SCORE
    return pa.table(
        {
            "query_id": ids[is_query][np.nonzero(has_score)[0]],
            "vec_id": ids[~is_query][top_k.rows[has_score]],
            "score": top_k.scores[has_score],
        }
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return typed_df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull)
    )


def _num_groups(df: DataFrame, rows_per_group: int) -> int:
    return max(math.ceil(df.count() / rows_per_group), 1)


def _replicate_to_tiles(
    df: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash each row into a bucket in ``bucket_col``, and replicate it once per value of ``replica_col``."""
    bucketed_df = df.withColumn(
        bucket_col, F.pmod(F.hash("vec_id"), F.lit(num_buckets))
    )
    return bucketed_df.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )
