"""Matrix jobs that read and write tab-separated triples."""

from pyspark.sql import DataFrame, SparkSession

from lodeworks.operators import similarity
from lodeworks.operators.matrices import algebra, triples
from lodeworks.sources.filesystem import require_path_available
from lodeworks.sources.text import read_lines, write_matrix
from lodeworks.sources.workspace import materialize


def read_matrix(spark: SparkSession, path: str, size: int | None = None) -> DataFrame:
    """Parse and materialize matrix cells from text files. If ``size`` is set, out-of-bounds indices are an error."""
    return materialize(triples.parse_matrix_cells(read_lines(spark, path), size))


def check_matrix(spark: SparkSession, input_path: str, size: int) -> DataFrame:
    """Count a matrix's malformed lines, conflicting values and out-of-bounds cells before an expensive job."""
    return triples.validate_matrix(read_lines(spark, input_path), size)


def square_matrix(
    spark: SparkSession, input_path: str, output: str, size: int | None = None
) -> None:
    """Multiply a matrix by itself and write the result in the input format."""
    require_path_available(spark, output)
    write_matrix(algebra.matrix_square(read_matrix(spark, input_path, size)), output)


def multiply_matrices(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    output: str,
    size: int | None = None,
) -> None:
    """Multiply two matrices and write the result in the input format."""
    require_path_available(spark, output)
    left_df = read_matrix(spark, left_path, size)
    right_df = read_matrix(spark, right_path, size)
    write_matrix(algebra.multiply(left_df, right_df), output)


def compare_rows(
    spark: SparkSession,
    input_path: str,
    output: str,
    size: int | None = None,
    with_columns: bool = False,
) -> None:
    """Write pairwise cosine similarities between rows, or between rows and columns if ``with_columns`` is set."""
    require_path_available(spark, output)
    similarity_fn = (
        similarity.row_column_cosine if with_columns else similarity.row_cosine
    )
    write_matrix(
        similarity_fn(read_matrix(spark, input_path, size)), output, value="cosine"
    )
