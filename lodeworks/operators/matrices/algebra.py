"""Exact products and powers of sparse matrices, and their norms."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodeworks.functions.aggregates import sum_or_zero
from lodeworks.functions.sparse_kernels import add_columns
from lodeworks.operators.columns import unpivot_values
from lodeworks.operators.joins import TILES_PER_TASK, skew_aware_join, tiled_join
from lodeworks.sources.filesystem import max_numeric_suffix
from lodeworks.sources.sizing import estimate_num_tasks
from lodeworks.sources.stored import compute_fingerprint, publish_table
from lodeworks.sources.workspace import materialize, temporary_tables

CELL_SCHEMA = "i bigint, j bigint, v bigint"

_POWER_PREFIX = "power-"
_TERMS_PER_TASK = 2_000_000
_CELLS_PER_CHUNK = 256


def drop_zero_cells(matrix: DataFrame) -> DataFrame:
    """Drop cells whose value is 0, such as sums that cancel out."""
    return matrix.filter(F.col("v") != 0)


def transpose(matrix: DataFrame) -> DataFrame:
    """Swap rows and columns."""
    return matrix.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def multiply(
    left: DataFrame, right: DataFrame, terms_per_task: int = _TERMS_PER_TASK
) -> DataFrame:
    """Compute the exact product of two matrices. A 64-bit overflow fails the job.

    Each output column is a weighted sum of columns of ``left``. These are shuffled as arrays and summed one output
    column at a time, so individual terms are never shuffled or buffered for long. The product of a dense column and
    a dense row is split across many tasks. Both matrices are read several times, so pass stored or materialised tables.
    """
    left = left.selectExpr("bigint(i) AS i", "j AS k", "bigint(v) AS v")
    right = right.selectExpr("i AS k", "bigint(j) AS j", "bigint(v) AS factor")
    num_tasks, num_bands = _choose_task_and_band_counts(left, right, terms_per_task)
    chunks = (
        tiled_join(_chunk_columns(left, num_bands), right, ["k"], count_left_in=left)
        .select("j", "band", "factor", "rows", "values")
        .repartition(num_tasks, "j", "band")
        .sortWithinPartitions("j", "band")
    )
    return drop_zero_cells(chunks.mapInArrow(add_columns, CELL_SCHEMA))


def matrix_square(matrix: DataFrame) -> DataFrame:
    """Multiply a matrix by itself."""
    return multiply(matrix, matrix)


def matrix_power(matrix: DataFrame, exponent: int, checkpoint_dir: str) -> DataFrame:
    """Raise a matrix to a power, writing each power to ``checkpoint_dir`` and resuming from any found there.

    Each step multiplies by the original matrix. Repeated squaring would take fewer steps, but fill-in makes
    the powers dense, and one product of two dense matrices costs more than all the sparse steps it saves.
    """
    if exponent < 1:
        raise ValueError("the exponent must be at least 1")
    spark = matrix.sparkSession

    def read_power(power: int) -> DataFrame:
        return spark.read.schema(CELL_SCHEMA).parquet(
            f"{checkpoint_dir}/{_POWER_PREFIX}{power}"
        )

    latest_power = max_numeric_suffix(spark, checkpoint_dir, _POWER_PREFIX)
    if latest_power is None:
        publish_table(matrix, f"{checkpoint_dir}/{_POWER_PREFIX}1")
    elif compute_fingerprint(read_power(1)) != compute_fingerprint(matrix):
        raise ValueError(f"{checkpoint_dir} holds the powers of another matrix")
    for power in range((latest_power or 1) + 1, exponent + 1):
        publish_table(
            multiply(read_power(power - 1), read_power(1)),
            f"{checkpoint_dir}/{_POWER_PREFIX}{power}",
        )
    return read_power(exponent)


def compute_matrix_norms(matrix: DataFrame) -> DataFrame:
    """Compute the L2 norm of every non-empty row and column, returning ``axis, idx, cells, norm``."""
    axis_and_index = unpivot_values({"row": F.col("i"), "column": F.col("j")}).alias(
        "axis", "idx"
    )
    value = F.col("v").cast("double")
    return (
        matrix.select(axis_and_index, "v")
        .groupBy("axis", "idx")
        .agg(F.count("*").alias("cells"), F.sqrt(F.sum(value * value)).alias("norm"))
    )


def _choose_task_and_band_counts(
    left: DataFrame, right: DataFrame, terms_per_task: int
) -> tuple[int, int]:
    """Choose the number of tasks and bands (row hash buckets) for a product so no column causes a straggler."""
    with temporary_tables():
        column_nnz = materialize(left.groupBy("k").agg(F.count("*").alias("length")))
        term_counts = (
            skew_aware_join(right.select("k", "j"), column_nnz, ["k"])
            .groupBy("j")
            .agg(F.sum("length").alias("terms"))
        )
        total_terms, max_terms = term_counts.agg(
            sum_or_zero("terms"), F.max("terms")
        ).first()
        (max_nnz,) = column_nnz.agg(F.max("length")).first()
    num_bands = math.ceil(
        max(max_terms or 1, max_nnz or 1) * TILES_PER_TASK / terms_per_task
    )
    return estimate_num_tasks(left.sparkSession, total_terms, terms_per_task), num_bands


def _chunk_columns(left: DataFrame, num_bands: int) -> DataFrame:
    """Chunk the cells of each column and band into short parallel arrays, returning ``k, band, rows, values``."""
    columns = left.groupBy(
        "k", F.pmod(F.xxhash64("i"), F.lit(num_bands)).alias("band")
    ).agg(F.collect_list(F.struct("i", "v")).alias("cells"))
    chunk_starts = F.sequence(F.lit(1), F.size("cells"), F.lit(_CELLS_PER_CHUNK))
    chunks = F.explode(
        F.transform(
            chunk_starts, lambda start: F.slice("cells", start, _CELLS_PER_CHUNK)
        )
    )
    return columns.select("k", "band", chunks.alias("piece")).select(
        "k", "band", F.col("piece.i").alias("rows"), F.col("piece.v").alias("values")
    )
