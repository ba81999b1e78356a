"""Queries over the sparse matrices."""

from pyspark.sql import DataFrame, SparkSession

from lodeworks.operators import similarity
from lodeworks.operators.matrices import algebra, triples
from lodeworks.operators.matrices.random_walk import compute_random_walk_rank
from lodeworks.operators.matrices.row_clusters import cluster_rows
from lodeworks.operators.matrices.row_projection import (
    project_rows,
    strongest_directions,
)
from lodeworks.operators.matrices.rows import Rows
from lodeworks.operators.similarity.pruning import PAIRS_PER_CELL
from lodeworks.plans import inputs
from lodeworks.sources.filesystem import publishing
from lodeworks.sources.stored import publish_table
from lodeworks.sources.text import read_written_matrix, write_matrix
from lodeworks.sources.workspace import new_output_path

DECLARED_SIZE = 68746


def matrix_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned ``cells`` sorted by index, and malformed lines with their reasons to ``quarantine``."""
    lines = inputs.read_raw_lines(spark, data_dir, "matrix_lines")
    path = output or new_output_path(spark, "matrix")
    with publishing(spark, path) as staging_dir:
        write_matrix(
            triples.parse_matrix_cells(lines), f"{staging_dir}/cells", ordered=True
        )
        publish_table(triples.find_malformed_lines(lines), f"{staging_dir}/quarantine")
    return read_written_matrix(spark, f"{path}/cells")


def matrix_validation_report(
    spark: SparkSession, data_dir: str, size: int = DECLARED_SIZE
) -> DataFrame:
    """Report data quality issues in the input lines and whether the matrix fits its declared size."""
    return triples.validate_matrix(
        inputs.read_raw_lines(spark, data_dir, "matrix_lines"), size
    )


def matrix_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the norm and nonzero cell count of each row and column."""
    return algebra.compute_matrix_norms(
        triples.parse_matrix_cells(
            inputs.read_raw_lines(spark, data_dir, "matrix_lines")
        )
    )


def matrix_product(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Multiply the two matrices and export the product in the input format."""
    path = output or new_output_path(spark, "matrix-product")
    left = inputs.cells(spark, data_dir)
    right = inputs.cells(spark, data_dir, "matrix_b_lines")
    write_matrix(algebra.multiply(left, right), path)
    return read_written_matrix(spark, path)


def matrix_power(
    spark: SparkSession, data_dir: str, output: str | None = None, exponent: int = 3
) -> DataFrame:
    """Raise the matrix to the power ``exponent``. An interrupted run resumes if given the same ``output``."""
    cells = triples.parse_matrix_cells(
        inputs.read_raw_lines(spark, data_dir, "matrix_lines")
    )
    return algebra.matrix_power(
        cells, exponent, output or new_output_path(spark, "matrix-powers")
    )


def matrix_row_column_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity between rows (outgoing weights) and columns (incoming weights)."""
    return similarity.row_column_cosine(inputs.cells(spark, data_dir))


def matrix_top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each row's ten nearest neighbors by cosine similarity, excluding the row itself."""
    return similarity.nearest_rows(inputs.cells(spark, data_dir)).drop("shared")


def matrix_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all row pairs with a cosine similarity of at least 0.8."""
    return similarity.similar_pairs(inputs.cells(spark, data_dir))


def approx_similar_pairs(
    spark: SparkSession, data_dir: str, pairs_per_cell: float = PAIRS_PER_CELL
) -> DataFrame:
    """Find row pairs with a cosine similarity of at least 0.8, given a budget for direct pair generation.

    Columns beyond that budget use prefix filtering, which needs no seed and has no false negatives.
    """
    return similarity.similar_pairs(
        inputs.cells(spark, data_dir), pairs_per_cell=pairs_per_cell
    )


def matrix_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of rows linked by a cosine similarity of at least 0.8."""
    return similarity.similarity_groups(inputs.cells(spark, data_dir))


def matrix_random_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random walk rank of each index after 20 iterations."""
    return compute_random_walk_rank(inputs.cells(spark, data_dir))


def matrix_row_clusters(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Group the row vectors into five clusters by direction."""
    return cluster_rows(inputs.cells(spark, data_dir), seed=seed)


def matrix_row_projection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the top three principal directions of the L2-normalized rows and project each row onto them."""
    normalized_cells = Rows.of(inputs.cells(spark, data_dir)).unit_cells()
    directions = publish_table(
        strongest_directions(normalized_cells),
        output or new_output_path(spark, "matrix-directions"),
    )
    return project_rows(normalized_cells, directions)
