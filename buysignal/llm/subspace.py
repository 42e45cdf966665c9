"""Leading eigenpairs of a covariance matrix via Chebyshev-filtered subspace iteration (Zhou and Saad, 2007).

The solver is matrix-free: it only needs products with a thin block of vectors, each costing one pass over the data.
A Chebyshev polynomial is bounded by 1 on the unwanted part of the spectrum and grows faster outside it than any other
such polynomial of its degree, so the number of passes is roughly the square root of what power iteration needs.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

Multiply = Callable[[np.ndarray], np.ndarray]

# Rounding error floor for sums over the data, relative to the largest eigenvalue.
ROUNDING_TOLERANCE = 1e-12

_TOLERANCE = 1e-13
_FIRST_DEGREE, _HIGHEST_DEGREE = 3, 24
# Amplifying the dominant direction by more than this would lose all precision in the others.
_MAX_GROWTH = 1e12
# Minimum residual reduction factor per pass that counts as progress.
_MIN_PROGRESS = 1.2


class Eigenpairs(NamedTuple):
    """Descending ``values`` with unit ``vectors`` as columns. A true eigenvalue lies within ``residuals`` of each."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def leading_eigenpairs(
    multiply: Multiply, n_dims: int, n_pairs: int, n_oversamples: int
) -> Eigenpairs:
    """Compute the ``n_pairs`` largest eigenpairs of the positive semidefinite matrix that ``multiply`` applies.

    The block holds ``n_oversamples`` extra vectors. It is filtered, orthonormalised and rotated to its Ritz vectors
    until the residuals converge to double precision. Eigenvalues clustered around the block boundary stall convergence,
    in which case the block size is doubled. A full-dimension block is exact, which bounds the work for any spectrum.
    """
    rng = np.random.default_rng(0)
    block = rng.standard_normal((n_dims, min(n_dims, n_pairs + n_oversamples)))
    low = math.inf
    high = 0.0
    max_degree = _FIRST_DEGREE
    expected_error = math.inf
    while True:
        basis = np.linalg.qr(block)[0]
        pairs, products = _rayleigh_ritz(basis, multiply(basis))
        leading = Eigenpairs(*(field[..., :n_pairs] for field in pairs))
        error = leading.residuals.max()
        noise_floor = ROUNDING_TOLERANCE * pairs.values[0]
        block_size = basis.shape[1]
        is_zero = leading.values + leading.residuals <= noise_floor
        converged = is_zero | (leading.residuals <= _TOLERANCE * leading.values)
        stalled = error > expected_error
        if (
            converged.all()
            or (stalled and error <= noise_floor)
            or block_size == n_dims
        ):
            return leading

        # Ritz values are lower bounds on their eigenvalues, so no requested eigenpair is damped. ``low`` is only an
        # estimate: any eigenvalue below it is amplified, appears among the Ritz values, and corrects the bound.
        low = max(0.0, min(low, pairs.values[-1] - 2 * pairs.residuals[-1]))
        high = max(high, pairs.values[-1], low + noise_floor)
        n_locked = int(converged.argmin())
        required_degree = 1 + _degree_for_growth(
            error / (_TOLERANCE * max(leading.values[-1], noise_floor)),
            leading.values[-1],
            low,
            high,
        )
        degree = max(
            1,
            int(
                min(
                    max_degree,
                    required_degree,
                    _degree_for_growth(_MAX_GROWTH, pairs.values[n_locked], low, high),
                )
            ),
        )
        locked, active = np.hsplit(pairs.vectors, [n_locked])
        filtered = chebyshev_filter(
            _deflate(multiply, locked, high),
            active,
            products[:, n_locked:],
            degree,
            low,
            high,
        )
        block = np.hstack([locked, filtered])
        expected_error = error / _MIN_PROGRESS**degree
        if stalled and max_degree == _HIGHEST_DEGREE:
            block = np.hstack(
                [
                    block,
                    rng.standard_normal((n_dims, min(block_size, n_dims - block_size))),
                ]
            )
            high, expected_error = 0.0, math.inf
        max_degree = min(2 * max_degree, _HIGHEST_DEGREE)


def chebyshev_filter(
    multiply: Multiply,
    block: np.ndarray,
    products: np.ndarray,
    degree: int,
    low: float,
    high: float,
) -> np.ndarray:
    """Apply a Chebyshev filter that damps ``[low, high]``. ``products`` is the precomputed ``multiply(block)``."""
    centre = (high + low) / 2
    radius = (high - low) / 2
    previous = block
    current = (products - centre * block) / radius
    for _ in range(degree - 1):
        previous, current = (
            current,
            2 * (multiply(current) - centre * current) / radius - previous,
        )
    return current


def _deflate(multiply: Multiply, vectors: np.ndarray, eigenvalue: float) -> Multiply:
    """Return an operator with converged ``vectors`` shifted to a damped ``eigenvalue`` so they don't cap the degree."""

    def multiply_deflated(block: np.ndarray) -> np.ndarray:
        products = multiply(block)
        return products - vectors @ (vectors.T @ (products - eigenvalue * block))

    return multiply_deflated


def _degree_for_growth(
    growth: float, eigenvalue: float, low: float, high: float
) -> float:
    """Return the filter degree that amplifies ``eigenvalue`` by ``growth``, or infinity within the damped interval."""
    scaled_value = (2 * eigenvalue - high - low) / (high - low)
    return (
        math.acosh(max(growth, 1.0)) / math.acosh(scaled_value)
        if scaled_value > 1
        else math.inf
    )


def _rayleigh_ritz(
    basis: np.ndarray, products: np.ndarray
) -> tuple[Eigenpairs, np.ndarray]:
    """Return the Ritz pairs for an orthonormal basis, and the products of the matrix with the Ritz vectors."""
    projected = basis.T @ products
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    values = values[::-1]
    vectors = basis @ rotation[:, ::-1]
    products = products @ rotation[:, ::-1]
    return (
        Eigenpairs(
            values, vectors, np.linalg.norm(products - vectors * values, axis=0)
        ),
        products,
    )
