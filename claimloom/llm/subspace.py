"""Matrix-free solver for the top eigenvectors of a covariance matrix, using only products with a block of vectors.

Implements Zhou, Saad, Tiago and Chelikowsky, "Self-consistent-field calculations using
Chebyshev-filtered subspace iteration" (2006). A Chebyshev polynomial stays within [-1, 1] over the unwanted
eigenvalues and grows faster than any other polynomial above them. Each degree costs one matrix product. After each
filter, the block is orthonormalised by QR, and Rayleigh-Ritz extracts the best approximations within its span.
"""

from collections.abc import Callable
from math import acosh, ceil, log
from typing import NamedTuple

import numpy as np

# A vector has converged once its residual is at most this fraction of the largest eigenvalue.
EIGEN_TOLERANCE = 1e-13
MAX_PRODUCTS = 500

# Each product costs one pass over the data regardless of block width, and oversampling reduces the number of passes.
OVERSAMPLING_RATIO = 0.75
MIN_OVERSAMPLING = 8

# Maximum amplification of the first requested vector relative to the last, so that QR can still separate them.
_MAX_AMPLIFICATION_RATIO = 1e10
_INITIAL_DEGREE = 4

# Widen the block if over this many products are still needed after the first filters: a cluster extends beyond it.
_PATIENCE = 32


class Eigenpairs(NamedTuple):
    """Descending ``values``, their unit ``vectors`` as columns, the largest residual norm, and the product count."""

    values: np.ndarray
    vectors: np.ndarray
    residual: float
    products: int


def compute_top_eigenpairs(
    multiply: Callable[[np.ndarray], np.ndarray],
    dimensions: int,
    k: int,
    tolerance: float = EIGEN_TOLERANCE,
    max_products: int = MAX_PRODUCTS,
) -> Eigenpairs:
    """Compute the top ``k`` eigenpairs of the positive semi-definite matrix that ``multiply`` applies to a block.

    Each value is within the returned residual of a true eigenvalue. Raises ``ArithmeticError`` if the vectors
    do not converge within ``max_products`` matrix products.
    """
    rng = np.random.default_rng(0)
    oversampling = max(ceil(OVERSAMPLING_RATIO * k), MIN_OVERSAMPLING)
    matrix = _LanczosOperator(multiply, rng.standard_normal(dimensions))
    block = rng.standard_normal((dimensions, k + oversampling))
    max_degree = _INITIAL_DEGREE
    while True:
        block = np.linalg.qr(block[:, :dimensions]).Q
        product = matrix.times(block)
        values, rotation = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        values, block, product = (
            values[::-1],
            block @ rotation[:, ::-1],
            product @ rotation[:, ::-1],
        )
        residual = np.linalg.norm((product - block * values)[:, :k], axis=0).max()
        if residual <= tolerance * values[0]:
            return Eigenpairs(
                values[:k], block[:, :k], float(residual), matrix.products
            )
        if matrix.products >= max_products:
            raise ArithmeticError(
                f"the residual is still {residual:.3g} after {matrix.products} products"
            )

        high = max(values[-1], tolerance * values[0])
        low = bound if 0 < (bound := matrix.lower_bound()) < high else 0.0
        centre, radius = (high + low) / 2, (high - low) / 2
        max_growth, min_growth = (
            acosh(max((value - centre) / radius, 1 + 1e-9))
            for value in values[[0, k - 1]]
        )
        required_degree = ceil(log(4 * residual / (tolerance * values[0])) / min_growth)
        stable_degree = int(
            log(_MAX_AMPLIFICATION_RATIO) / max(max_growth - min_growth, 1e-9)
        )
        degree = max(
            min(
                required_degree,
                stable_degree,
                max_degree,
                max_products - matrix.products,
            ),
            1,
        )
        if required_degree > _PATIENCE and max_degree > 2 * _INITIAL_DEGREE:
            block = np.hstack([block, rng.standard_normal(block.shape)])
            max_degree = _INITIAL_DEGREE
        else:
            block = chebyshev_filter(
                matrix.times, block, product, degree, centre, radius
            )
            max_degree = 2 * max_degree


def chebyshev_filter(
    multiply: Callable[[np.ndarray], np.ndarray],
    block: np.ndarray,
    product: np.ndarray,
    degree: int,
    centre: float,
    radius: float,
) -> np.ndarray:
    """Filter ``block`` with the Chebyshev polynomial of ``degree`` that damps ``centre`` +/- ``radius``.

    The output columns have arbitrary scale. ``product`` is ``multiply(block)``, reused from the Rayleigh-Ritz step.
    """
    previous = block
    current = (product - centre * block) / radius
    for _ in range(degree - 1):
        scale = np.maximum(np.linalg.norm(current, axis=0), 1)
        previous = previous / scale
        current = current / scale
        previous, current = (
            current,
            2 * (multiply(current) - centre * current) / radius - previous,
        )
    return current


class _LanczosOperator:
    """Linear operator that appends a Lanczos vector to every product to estimate the lower end of the spectrum."""

    def __init__(self, multiply: Callable[[np.ndarray], np.ndarray], probe: np.ndarray):
        self._multiply, self.products = multiply, 0
        self._probes = probe[:, None] / np.linalg.norm(probe)
        self._images = np.zeros((len(probe), 0))

    def times(self, block: np.ndarray) -> np.ndarray:
        self.products += 1
        product = self._multiply(np.column_stack([block, self._probes[:, -1]]))
        if self.products <= len(block):
            self._images = np.column_stack([self._images, product[:, -1]])
            next_probe = np.linalg.qr(
                np.column_stack([self._probes, product[:, -1]])
            ).Q[:, self.products :]
            self._probes = np.column_stack([self._probes, next_probe])
        return product[:, :-1]

    def lower_bound(self) -> float:
        """Return the smallest Ritz value minus its residual norm. An eigenvalue below this only slows convergence."""
        probes = self._probes[:, : self._images.shape[1]]
        values, rotation = np.linalg.eigh(probes.T @ self._images)
        return values[0] - np.linalg.norm(
            (self._images - values[0] * probes) @ rotation[:, 0]
        )
