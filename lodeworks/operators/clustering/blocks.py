"""Block-wise aggregation of dense vectors, using NumPy on the executors to produce one small summary."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from lodeworks.functions import kernels

_PACKED_SCHEMA = StructType([StructField("packed", BinaryType())])
_MAX_COLLECTED_SUMMARIES = 64

SummaryFn = Callable[[np.ndarray], np.ndarray]
MergeFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


class VectorBlocks:
    """A single-column DataFrame of vectors that supports block-wise aggregation."""

    def __init__(self, vectors: DataFrame, width: int):
        self.width = width
        self._vectors = vectors
        self._tasks = vectors.rdd.getNumPartitions()

    def summarise(self, summary_fn: SummaryFn, merge_fn: MergeFn) -> np.ndarray | None:
        """Apply ``summary_fn`` to each block and reduce with ``merge_fn``. Return None for empty input.

        Each task emits one partial summary. With many partitions, a second stage reduces the ``n`` summaries
        to ``sqrt(n)`` before they are collected to the driver, as in a tree aggregation.
        """
        summaries = self._vectors.mapInArrow(
            partial(kernels.summarise, self.width, summary_fn, merge_fn), _PACKED_SCHEMA
        )
        if self._tasks > _MAX_COLLECTED_SUMMARIES:
            merge_summaries = partial(kernels.summarise, 1, np.ravel, merge_fn)
            summaries = summaries.repartition(math.isqrt(self._tasks)).mapInArrow(
                merge_summaries, _PACKED_SCHEMA
            )
        collected = [np.frombuffer(row.packed) for row in summaries.collect()]
        return reduce(merge_fn, collected) if collected else None


@contextmanager
def cached_blocks(points: DataFrame, width: int) -> Iterator[VectorBlocks]:
    """Cache ``features`` on the executors as packed blocks for reuse across passes.

    Each pass sends whole binary blocks to Python, avoiding per-row conversion. Blocks can spill to disk
    and are recomputed from ``points`` if an executor is lost.
    """
    packed = (
        points.select("features")
        .mapInArrow(partial(kernels.pack, width), _PACKED_SCHEMA)
        .persist()
    )
    try:
        yield VectorBlocks(packed, width)
    finally:
        packed.unpersist()
