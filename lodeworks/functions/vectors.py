"""Arithmetic between an ``array<double>`` column and the vectors of a small model.

Models with few parameters are inlined as SQL expressions so they benefit from code generation. Larger ones
would exceed the JVM's compilation limits, and Spark's array functions are interpreted, so these models are
evaluated with NumPy on Arrow batches.
"""

import sys
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from lodeworks.functions import kernels

_MAX_INLINE_TERMS = 48


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def squared_distances(column: str, positions: np.ndarray) -> Column:
    """Return an array of the squared Euclidean distances from the vector in ``column`` to each position."""
    if positions.size > _MAX_INLINE_TERMS:
        return _apply_numpy_kernel(
            column, positions.shape[1], partial(kernels.squared_distances, positions)
        )
    return _array_of_sums(
        [
            [f"{diff} * {diff}" for diff in _difference_exprs(column, position)]
            for position in positions
        ]
    )


def centred_dot_products(
    column: str, centre: np.ndarray, directions: np.ndarray
) -> Column:
    """Return an array of the dot products of each direction with the vector in ``column`` minus ``centre``."""
    if directions.size > _MAX_INLINE_TERMS:
        return _apply_numpy_kernel(
            column, len(centre), partial(kernels.centred_dots, centre, directions)
        )
    diffs = _difference_exprs(column, centre)
    return _array_of_sums(
        [_weighted_exprs(diffs, direction) for direction in directions]
    )


def weighted_sum(columns: Sequence[str], weights: Sequence[float]) -> Column:
    """Return the weighted sum of scalar columns, using constant weights."""
    return F.expr(
        " + ".join(_weighted_exprs([f"`{name}`" for name in columns], weights))
    )


def _apply_numpy_kernel(
    column: str, width: int, kernel: Callable[[np.ndarray], np.ndarray]
) -> Column:
    return F.arrow_udf(kernels.make_arrow_kernel(width, kernel), "array<double>")(
        column
    )


def _array_of_sums(terms: Sequence[Sequence[str]]) -> Column:
    return F.array(*[F.expr(" + ".join(row)) for row in terms])


def _difference_exprs(column: str, position: Sequence[float]) -> list[str]:
    return [
        f"(`{column}`[{index}] - {_double_literal(value)})"
        for index, value in enumerate(position)
    ]


def _weighted_exprs(terms: Sequence[str], weights: Sequence[float]) -> list[str]:
    return [
        f"{term} * {_double_literal(weight)}" for term, weight in zip(terms, weights)
    ]


def _double_literal(value: float) -> str:
    return f"double('{float(value)!r}')"
