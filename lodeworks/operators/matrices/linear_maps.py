"""Repeated multiplication of one sparse matrix by a few dense vectors that are too large to broadcast.

The vectors are stored in one DataFrame, with one row per ``idx`` and one column per vector.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodeworks.operators.joins import TILES_PER_TASK, find_hot_keys
from lodeworks.sources.sizing import (
    MIN_ROWS_PER_TASK,
    get_shuffle_partitions,
    estimate_num_tasks,
)
from lodeworks.sources.tables import create_local_table


class SparseMap:
    """A sparse linear map from ``source_col`` indexes to ``target_col`` indexes, with cells as weighted edges.

    The cells are partitioned, sorted and cached once, so a multiplication shuffles only the vectors and the
    partial sums. Hot source keys are salted into slices, and their vector values are replicated to each slice.
    Use as a context manager to release the cache. Pass materialised cells, as lost partitions are rebuilt from them.
    """

    def __init__(
        self,
        cells: DataFrame,
        source_col: str,
        target_col: str,
        smallest_slice: int = MIN_ROWS_PER_TASK,
    ):
        spark = cells.sparkSession
        edges = cells.select(
            F.col(source_col).alias("idx"), F.col(target_col).alias("target"), "weight"
        )
        hot_keys, num_edges = find_hot_keys(
            edges.groupBy("idx").agg(F.count("*").alias("work"))
        )
        # At the session's shuffle partition count, one product's sums are already partitioned for the next.
        desired_tasks = max(
            estimate_num_tasks(spark, num_edges), spark.sparkContext.defaultParallelism
        )
        self._tasks = min(desired_tasks, get_shuffle_partitions(spark))

        slice_size = max(smallest_slice, num_edges / (self._tasks * TILES_PER_TASK))
        self._slices = [
            (row.idx, math.ceil(row.work / slice_size))
            for row in hot_keys
            if row.work > slice_size
        ]
        self._keys = ["idx", "slice"] if self._slices else ["idx"]
        if self._slices:
            edges = self._with_slice(edges, F.pmod(F.hash("target"), "slices"))
        self._edges = edges.repartition(self._tasks, *self._keys).sortWithinPartitions(
            *self._keys
        )

    def __enter__(self) -> "SparseMap":
        # Later query plans can reuse the cache's partitioning and sort order only once it is materialised.
        self._edges.persist().count()
        return self

    def __exit__(self, *error: object) -> None:
        self._edges.unpersist()

    def deliver(self, vectors: DataFrame) -> DataFrame:
        """Join cells to vectors, returning each cell's target as ``idx``, its ``weight`` and its source's values."""
        vector_cols = vectors.drop("idx").columns
        if self._slices:
            vectors = self._with_slice(
                vectors, F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
            )
        joined = self._edges.join(
            vectors.repartition(self._tasks, *self._keys).hint("merge"), self._keys
        )
        return joined.select(F.col("target").alias("idx"), "weight", *vector_cols)

    def apply(self, vectors: DataFrame, beside: DataFrame | None = None) -> DataFrame:
        """Multiply the matrix by each vector. Numeric columns of ``beside`` are merged in by the same shuffle."""
        weighted_exprs = [
            f"`{name}` * weight AS `{name}`" for name in vectors.drop("idx").columns
        ]
        terms = self.deliver(vectors).selectExpr("idx", *weighted_exprs)
        if beside is not None:
            terms = terms.unionByName(beside, allowMissingColumns=True)
        sum_exprs = [
            F.expr(f"coalesce(sum(`{name}`), 0) AS `{name}`")
            for name in terms.columns[1:]
        ]
        return terms.groupBy("idx").agg(*sum_exprs)

    def _with_slice(self, df: DataFrame, salt_expr: Column) -> DataFrame:
        """Add the salt column ``slice``. ``salt_expr`` can reference ``slices``, the slice count for the row's ``idx``."""
        slice_counts = create_local_table(
            df.sparkSession, self._slices, "idx bigint, slices int"
        )
        joined = df.join(F.broadcast(slice_counts), "idx", "left").fillna({"slices": 1})
        return joined.withColumn("slice", salt_expr).drop("slices")
