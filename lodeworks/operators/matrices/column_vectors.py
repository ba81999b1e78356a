"""Dense vectors indexed by sparse matrix column, for iterative multiplication by the matrix and its transpose.

Rows and columns are range-partitioned into blocks with similar cell counts, one partition per block. Cells and
vectors stay in their partitions. A multiplication shuffles one message of raw values in each direction between blocks
that share cells, with at most one value per cell and vector. The blocks are RDDs because a DataFrame that has passed
through NumPy would be fully reshuffled for its next join.
"""

import math
from collections.abc import Sequence
from functools import partial
from operator import attrgetter

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodeworks.functions import block_kernels
from lodeworks.sources.sizing import estimate_num_tasks
from lodeworks.sources.workspace import IterationState, materialize

_CELLS_PER_BLOCK = 500_000
_QUANTILES_PER_BLOCK = 100


class ColumnVectors:
    """A small set of vectors with one value per non-empty column of a matrix ``A`` with cells ``i, j, weight``.

    New vectors are linear combinations, given as coefficient arrays with one row per current vector and one column
    per new vector. Use as a context manager to release the caches. ``cells`` is read three times, so materialise it.
    """

    def __init__(self, cells: DataFrame, cells_per_block: int = _CELLS_PER_BLOCK):
        self._spark = spark = cells.sparkSession
        num_cells = cells.count()
        min_blocks = min(
            estimate_num_tasks(spark, num_cells), spark.sparkContext.defaultParallelism
        )
        self._blocks = max(min_blocks, math.ceil(num_cells / cells_per_block))
        row_block, self._column_block = _quantile_buckets(
            cells, ["i", "j"], self._blocks
        )
        tiles = cells.select(
            "i",
            "j",
            "weight",
            row_block.alias("row_block"),
            self._column_block.alias("column_block"),
        )
        half_edges = materialize(
            tiles.repartition(self._blocks, "row_block", "column_block")
            .groupBy("row_block", "column_block")
            .applyInArrow(block_kernels.split_tile, block_kernels.HALF_EDGE_SCHEMA)
        )
        self._rows, self._columns = (
            self._links(half_edges.filter(F.col("on_rows") == side))
            for side in (True, False)
        )
        self._stored = IterationState()
        self._held: RDD = spark.sparkContext.emptyRDD()

    def __enter__(self) -> "ColumnVectors":
        self._rows.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *error: object) -> None:
        self._rows.unpersist()
        self._held.unpersist()

    def load(self, vectors: DataFrame) -> None:
        """Load initial vectors from a DataFrame with one row per non-empty column ``j`` and one column per vector."""
        by_block = vectors.withColumn("block", self._column_block).groupBy("block")
        packed = by_block.applyInArrow(
            block_kernels.pack_vectors, "block bigint, values binary"
        )
        self._open(packed, len(vectors.columns) - 1)

    def advance(
        self, carry_coeffs: np.ndarray, multiply_coeffs: np.ndarray
    ) -> np.ndarray:
        """Update the vectors ``V`` to ``[V @ carry_coeffs, A.T @ A @ V @ multiply_coeffs]``; return their Gram matrix."""
        row_blocks = self._deliver(
            self._held.flatMap(partial(block_kernels.send_to_rows, multiply_coeffs)),
            self._rows,
        )
        column_blocks = self._deliver(
            row_blocks.flatMap(block_kernels.send_to_columns), self._held
        )
        updated = column_blocks.map(
            partial(block_kernels.append_images, carry_coeffs, multiply_coeffs.shape[1])
        )
        previous, self._held = self._held, updated.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return updated.map(block_kernels.gram).treeReduce(np.add)
        finally:
            previous.unpersist()

    def checkpoint(self, coeffs: np.ndarray) -> None:
        """Replace the vectors with their materialised linear combinations, so lost blocks are recomputed from here."""
        self._open(
            self._stored.advance(self._packed(coeffs).drop("ids")), coeffs.shape[1]
        )

    def table(self, coeffs: np.ndarray, output_cols: Sequence[str]) -> DataFrame:
        """Return ``j`` and one column per linear combination. The result stays readable after caches are released."""
        schema = ", ".join(["j bigint", *[f"`{name}` double" for name in output_cols]])
        return materialize(
            self._packed(coeffs).mapInArrow(
                partial(block_kernels.unpack_vectors, output_cols), schema
            )
        )

    def _links(self, half_edges: DataFrame) -> RDD:
        by_block = half_edges.rdd.keyBy(attrgetter("block")).partitionBy(
            self._blocks, int
        )
        return by_block.mapPartitionsWithIndex(block_kernels.join_halves)

    def _deliver(self, messages: RDD, blocks: RDD) -> RDD:
        """Pair each block with the list of messages keyed by its block ID."""
        return blocks.zip(messages.partitionBy(self._blocks, int).glom())

    def _open(self, packed: DataFrame, num_vectors: int) -> None:
        self._held.unpersist()
        self._held = self._deliver(packed.rdd, self._columns).map(
            partial(block_kernels.open_vectors, num_vectors)
        )

    def _packed(self, coeffs: np.ndarray) -> DataFrame:
        packed = self._held.map(partial(block_kernels.pack_mixtures, coeffs))
        return self._spark.createDataFrame(
            packed, "block bigint, ids binary, values binary"
        )


def _quantile_buckets(
    df: DataFrame, columns: Sequence[str], num_buckets: int
) -> list[Column]:
    """Return a bucket ID expression for each column, using ``num_buckets`` ranges with similar row counts."""
    percentiles = [(bucket + 1) / num_buckets for bucket in range(num_buckets)]
    upper_bounds = df.agg(
        *[
            F.percentile_approx(name, percentiles, _QUANTILES_PER_BLOCK * num_buckets)
            for name in columns
        ]
    ).first()
    return [
        F.arrow_udf(
            block_kernels.make_range_partitioner((bounds or [])[:-1]), "bigint"
        )(name)
        for name, bounds in zip(columns, upper_bounds)
    ]
