"""Tests for per-tile top-k search against exact integer arithmetic, on dense and sparse tiles of any magnitude."""

import math
import random

import pyarrow as pa
import pytest

from lodeworks.functions.sparse_kernels import top_k_cosine_in_tile

TILE_SCHEMA = pa.schema(
    {
        "i": pa.string(),
        "j": pa.int64(),
        "v": pa.int64(),
        "squares": pa.float64(),
        "floor": pa.float64(),
    }
)


def squared_norm(row):
    return float(sum(value * value for value in row.values()))


def make_tile(matrix, thresholds):
    """Build a tile in which every row is a target and rows with a threshold are also queries."""
    row_thresholds = [*dict.fromkeys(matrix).items(), *thresholds.items()]
    cells = [
        (i, j, value, squared_norm(matrix[i]), threshold)
        for i, threshold in row_thresholds
        for j, value in matrix[i].items()
    ]
    return pa.Table.from_pylist(
        [dict(zip(TILE_SCHEMA.names, cell)) for cell in cells], TILE_SCHEMA
    )


def brute_force_neighbours(matrix, i, threshold, k):
    neighbours = []
    for j, target in matrix.items():
        shared_cols = matrix[i].keys() & target.keys()
        cosine = sum(matrix[i][col] * target[col] for col in shared_cols) / math.sqrt(
            squared_norm(matrix[i]) * squared_norm(target)
        )
        if cosine > 0 and cosine >= threshold:
            neighbours.append(
                {"i": i, "j": j, "cosine": cosine, "shared": len(shared_cols)}
            )
    return sorted(neighbours, key=lambda pair: (-round(pair["cosine"], 9), pair["j"]))[
        :k
    ]


@pytest.mark.parametrize("width", [5, 200])
@pytest.mark.parametrize("largest", [3, 2**29, 2**63 - 1])
def test_returns_top_k_neighbours_meeting_each_query_threshold(width, largest):
    rng = random.Random(width)
    values = [largest, largest - 1, -largest, 1]
    columns_by_row = [[0, *rng.sample(range(width), 2)] for _ in range(250)]
    matrix = {
        f"é{i}": {j: rng.choice(values) for j in columns}
        for i, columns in enumerate(columns_by_row)
    }
    thresholds = {i: rng.choice([0.0, 0.9]) for i in sorted(matrix)[:200]}
    expected = [
        pair
        for i, threshold in thresholds.items()
        for pair in brute_force_neighbours(matrix, i, threshold, 4)
    ]
    assert (
        top_k_cosine_in_tile(make_tile(matrix, thresholds), 4, 9).to_pylist()
        == expected
    )


@pytest.mark.parametrize("size", [1, 100])
def test_returns_empty_result_without_query_rows(size):
    assert not top_k_cosine_in_tile(
        make_tile({str(i): {i: 1} for i in range(size)}, {}), 4, 9
    )
