"""All-pairs cosine similarity. The output covers every pair that shares a column, so no pruning is possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodeworks.functions.integers import ExactDot
from lodeworks.operators.matrices.algebra import transpose
from lodeworks.operators.matrices.rows import Rows
from lodeworks.operators.similarity.dots import (
    symmetrize_pairs,
    compute_cosines,
    compute_shared_column_dots,
)


def row_cosine(cells: DataFrame) -> DataFrame:
    """Return ``i, j, cosine`` for all ordered row pairs with a non-zero dot product.

    Only the upper triangle is aggregated and shuffled; the lower triangle follows by symmetry.
    """
    rows = Rows.of(cells)
    dot = ExactDot.for_vectors(rows.largest_squares)
    upper_triangle = compute_shared_column_dots(
        rows.cells, rows.cells, dot, F.col("i") <= F.col("other")
    )
    return symmetrize_pairs(compute_cosines(upper_triangle, dot).drop("shared"))


def row_column_cosine(cells: DataFrame) -> DataFrame:
    """Return ``i, j, cosine`` for each row ``i`` and column ``j`` with a non-zero dot product."""
    rows = Rows.of(cells)
    columns = Rows.of(transpose(cells))
    dot = ExactDot.for_vectors(max(rows.largest_squares, columns.largest_squares))
    return compute_cosines(
        compute_shared_column_dots(rows.cells, columns.cells, dot, F.lit(True)), dot
    ).drop("shared")
