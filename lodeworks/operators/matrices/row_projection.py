"""Top right singular vectors of a sparse matrix of any width, by block conjugate gradients (Knyazev's LOBPCG).

Each vector has one entry per matrix column, so the vectors stay on the executors, partitioned into column
blocks. Only their small Gram matrices are collected to the driver.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodeworks.operators.joins import skew_aware_join
from lodeworks.operators.matrices.column_vectors import ColumnVectors
from lodeworks.sources.workspace import stored_result

_EXTRA_DIRECTIONS = 1
_RESIDUAL_TOLERANCE = 1e-7
_NEGLIGIBLE_SHARE = 1e-10
_ITERATIONS_PER_CHECKPOINT = 16


@stored_result
def strongest_directions(
    unit_cells: DataFrame,
    count: int = 3,
    seed: int = 0,
    tolerance: float = 0.01,
    max_iterations: int = 200,
) -> DataFrame:
    """Approximate the top ``count`` right singular vectors, returning orthonormal components as ``j, c1, c2, ...``.

    ``unit_cells`` has columns ``i, j, weight``. The initial basis is random and favours no column, so a dominant
    component starts with a share of about 1 / columns and needs log(columns) iterations to grow. After those, the fit
    converges once every requested residual norm is at most ``tolerance`` times the top eigenvalue. Raises
    ``RuntimeError`` if it does not converge. If the matrix rank is below ``count``, the remaining components are 0.
    """
    block_size = count + _EXTRA_DIRECTIONS
    basis_size = 3 * block_size
    initial_basis = _init_random_basis(unit_cells, basis_size, seed)
    min_iterations = initial_basis.count().bit_length()
    with ColumnVectors(unit_cells) as vectors:
        vectors.load(initial_basis)
        carry_coeffs = multiply_coeffs = np.eye(basis_size)
        for iteration in range(1, max_iterations + 1):
            gram = vectors.advance(carry_coeffs, multiply_coeffs)
            ritz_values, ritz_coeffs = _solve_rayleigh_ritz(
                gram[:basis_size, :basis_size], gram[:basis_size, basis_size:]
            )
            residuals = np.vstack([-ritz_coeffs * ritz_values, ritz_coeffs])[
                :, :block_size
            ]
            max_residual = np.sqrt(
                np.diag(residuals.T @ gram @ residuals)[:count].max(initial=0)
            )
            if max_residual <= ritz_values[0] * (
                tolerance if iteration >= min_iterations else _RESIDUAL_TOLERANCE
            ):
                component_cols = [f"c{index + 1}" for index in range(count)]
                return vectors.table(
                    _pad_basis_coefficients(ritz_coeffs[:, :count]), component_cols
                )
            carry_coeffs, multiply_coeffs = (
                _compute_next_basis_coefficients(
                    ritz_coeffs[:, :block_size], residuals
                ),
                residuals,
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                # Re-multiply the full basis to clear the rounding error accumulated by recombining its images.
                vectors.checkpoint(carry_coeffs[:, :basis_size])
                carry_coeffs = multiply_coeffs = np.eye(basis_size)
    raise RuntimeError(f"the directions did not settle in {max_iterations} iterations")


def project_rows(unit_cells: DataFrame, components: DataFrame) -> DataFrame:
    """Project each row onto the materialised components."""
    coordinates = [
        F.sum(F.col("weight") * F.col(name)).alias(name)
        for name in components.drop("j").columns
    ]
    return (
        skew_aware_join(unit_cells, components, ["j"], "left")
        .groupBy("i")
        .agg(*coordinates)
        .fillna(0.0)
    )


def _init_random_basis(unit_cells: DataFrame, basis_size: int, seed: int) -> DataFrame:
    basis_exprs = [
        f"xxhash64({seed}, {index}, j) / {2.0**63} AS basis_{index}"
        for index in range(basis_size)
    ]
    return unit_cells.select("j").distinct().selectExpr("j", *basis_exprs)


def _compute_next_basis_coefficients(
    ritz_coeffs: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Express the next basis and its already known images in terms of the current basis and its images.

    The next basis holds the Ritz vectors, their search directions and their residuals. By linearity, the images
    of the first two under ``A.T @ A`` follow from the current images, so only the residuals need multiplying.
    """
    search_directions = ritz_coeffs.copy()
    search_directions[: ritz_coeffs.shape[1]] = 0
    known_coeffs = np.hstack([ritz_coeffs, search_directions])
    return np.hstack(
        [
            _pad_basis_coefficients(known_coeffs),
            residuals,
            np.vstack([np.zeros_like(known_coeffs), known_coeffs]),
        ]
    )


def _pad_basis_coefficients(coeffs: np.ndarray) -> np.ndarray:
    """Zero-pad basis coefficients so that they apply to the basis followed by its images."""
    return np.vstack([coeffs, np.zeros_like(coeffs)])


def _compute_orthonormal_coefficients(gram: np.ndarray) -> np.ndarray:
    """Return coefficients that orthonormalise vectors with this Gram matrix. Linearly dependent directions become 0."""
    norms = np.sqrt(np.diag(gram))
    scale = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
    eigenvalues, eigenvectors = np.linalg.eigh(gram * np.outer(scale, scale))
    is_independent = eigenvalues > eigenvalues.max() * _NEGLIGIBLE_SHARE
    coeffs = np.zeros_like(gram)
    coeffs[:, is_independent] = eigenvectors[:, is_independent] / np.sqrt(
        eigenvalues[is_independent]
    )
    return scale[:, None] * coeffs


def _solve_rayleigh_ritz(
    gram: np.ndarray, projected_operator: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Ritz values in descending order and the coefficients of their orthonormal Ritz vectors."""
    orthonormal_coeffs = _compute_orthonormal_coefficients(gram)
    ritz_values, rotation = np.linalg.eigh(
        orthonormal_coeffs.T @ projected_operator @ orthonormal_coeffs
    )
    return ritz_values[::-1], (orthonormal_coeffs @ rotation)[:, ::-1]
