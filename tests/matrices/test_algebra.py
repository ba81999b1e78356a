"""Tests for sparse matrix parsing, multiplication and powers."""

import numpy as np
import pytest

from lodeworks.operators.matrices import algebra, triples
from lodeworks.operators.matrices.algebra import CELL_SCHEMA
from lodeworks.plans import matrices
from lodeworks.sources.tables import create_local_table
from tests.support import lines_table, rows, track_shuffle_metrics

CELLS = [(0, 0, 1), (0, 1, 2), (1, 1, 3), (1, 2, 4), (2, 0, 5)]
GOOD_LINES = [
    "0\t0\t1",
    "+00\t-0\t7\textra",
    "1\t2\t-3",
    "1\t2\t-3",
    "2\t2\t0",
    "2\t2\t-1",
    f"9\t0\t{2**63 - 1}",
]
# Synthetic malformed lines, mapped to their expected rejection reasons.
BAD_LINES = {
    "i\tj\tv": "not_an_integer",
    "1\t2": "too_few_fields",
    " ": "too_few_fields",
    "1\t2\t 3": "not_an_integer",
    "1\t2\t3.0": "not_an_integer",
    "1\t2\t٣": "not_an_integer",
    f"1\t2\t{2**63}": "beyond_64_bits",
    "-1\t2\t3": "negative_index",
}


@pytest.fixture
def lines(spark):
    return lines_table(spark, [*GOOD_LINES, *BAD_LINES, "", None])


def to_dense(cells, size=3):
    matrix = np.zeros((size, size), dtype=np.int64)
    for i, j, value in cells:
        matrix[i, j] = value
    return matrix


def test_deduplicates_cells_by_max_value_and_reports_malformed_lines(lines):
    assert rows(triples.parse_matrix_cells(lines)) == [
        (0, 0, 7),
        (1, 2, -3),
        (9, 0, 2**63 - 1),
    ]
    assert dict(rows(triples.find_malformed_lines(lines))) == BAD_LINES


def test_validation_reports_errors_without_raising(spark, lines):
    assert rows(triples.validate_matrix(lines, size=9)) == [
        (17, 2, 7, 8, 3, 2, 1, 3, 1, 9)
    ]
    assert rows(triples.validate_matrix(lines_table(spark, []), size=9)) == [
        (0,) * 9 + (None,)
    ]


def test_out_of_bounds_index_raises(lines):
    assert triples.parse_matrix_cells(lines, size=10).count() == 3
    with pytest.raises(Exception, match=r"position \(9, 0\) is outside"):
        triples.parse_matrix_cells(lines, size=9).collect()


@pytest.mark.parametrize(
    ("cells", "square"),
    [
        (
            CELLS,
            [
                (0, 0, 1),
                (0, 1, 8),
                (0, 2, 8),
                (1, 0, 20),
                (1, 1, 9),
                (1, 2, 12),
                (2, 0, 5),
                (2, 1, 10),
            ],
        ),
        ([(0, 0, 1), (0, 1, 1), (1, 0, 1), (1, 1, -1)], [(0, 0, 2), (1, 1, 2)]),
        ([(0, 0, 3_000_000_001)], [(0, 0, 3_000_000_001**2)]),
        ([], []),
    ],
)
def test_matrix_square(spark, cells, square):
    assert (
        rows(algebra.matrix_square(create_local_table(spark, cells, CELL_SCHEMA)))
        == square
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "cells", [[(0, 0, 2**32)], [(i, j, 3_000_000_000) for i in (0, 1) for j in (0, 1)]]
)
def test_int64_overflow_in_product_or_sum_raises(spark, setting, ansi, cells):
    setting("spark.sql.ansi.enabled", ansi)
    with pytest.raises(Exception, match="exceeds 64 bits"):
        algebra.matrix_square(create_local_table(spark, cells, CELL_SCHEMA)).collect()


def to_cells(matrix):
    return [(int(i), int(j), int(matrix[i, j])) for i, j in np.argwhere(matrix)]


def test_multiply_shuffles_far_fewer_rows_than_output_cells(spark):
    rng = np.random.default_rng(0)
    left, right = (
        rng.integers(-3, 4, (500, 500)) * (rng.random((500, 500)) < 0.04)
        for _ in range(2)
    )
    with track_shuffle_metrics(spark) as shuffle_metrics:
        product = rows(
            algebra.multiply(
                *[
                    create_local_table(spark, to_cells(matrix), CELL_SCHEMA)
                    for matrix in (left, right)
                ]
            )
        )
    assert product == to_cells(left @ right)
    assert 0 < shuffle_metrics["rows"] < len(product) / 2


@pytest.mark.parametrize("terms_per_task", [500, 100_000])
def test_multiply_sums_correctly_when_long_columns_span_tasks_and_arrow_batches(
    spark, setting, terms_per_task
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rng = np.random.default_rng(0)
    left = rng.integers(-2, 3, (700, 5))
    right = rng.integers(-2, 3, (5, 4))
    operand_dfs = [
        create_local_table(spark, to_cells(matrix), CELL_SCHEMA)
        for matrix in (left, right)
    ]
    assert rows(algebra.multiply(*operand_dfs, terms_per_task)) == to_cells(
        left @ right
    )


def test_sums_and_indexes_are_exact_at_int64_limits(spark):
    int64_max = 2**63 - 1
    left_df = create_local_table(
        spark,
        [
            (int64_max, 0, 2**62),
            (int64_max, 1, 2**62 - 1),
            (0, 0, -int64_max),
            (0, 1, -1),
        ],
        CELL_SCHEMA,
    )
    right_df = create_local_table(
        spark, [(0, int64_max, 1), (1, int64_max, 1)], CELL_SCHEMA
    )
    assert rows(algebra.multiply(left_df, right_df)) == [
        (0, int64_max, -int64_max - 1),
        (int64_max, int64_max, int64_max),
    ]


def test_matrix_power_resumes_from_last_checkpoint(spark, tmp_path):
    cells_df = create_local_table(spark, CELLS, CELL_SCHEMA)
    checkpoint_dir = f"{tmp_path}/powers"
    algebra.matrix_power(cells_df, 2, checkpoint_dir)
    checkpoint_files = sorted(tmp_path.glob("powers/*/*"))
    fourth_power = to_dense(rows(algebra.matrix_power(cells_df, 4, checkpoint_dir)))
    assert (fourth_power == np.linalg.matrix_power(to_dense(CELLS), 4)).all()
    assert sorted(tmp_path.glob("powers/power-[12]/*")) == checkpoint_files
    with pytest.raises(ValueError, match="another matrix"):
        algebra.matrix_power(algebra.transpose(cells_df), 5, checkpoint_dir)


def test_export_is_sorted_numerically_across_part_files(
    spark, setting, data_dir, tmp_path
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    cells_df = matrices.matrix_ingest(spark, data_dir, f"{tmp_path}/matrix")
    part_files = sorted(tmp_path.glob("matrix/cells/part-*"))
    exported = [
        tuple(map(int, line.split("\t")))
        for file in part_files
        for line in file.read_text().splitlines()
    ]
    assert len(part_files) > 1 and exported == rows(cells_df)
    assert spark.read.parquet(f"{tmp_path}/matrix/quarantine").columns == [
        "line",
        "reason",
    ]
