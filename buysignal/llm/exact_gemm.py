"""Exact integer dot products and nearest-centroid search using fast floating-point matrix multiplication.

A float64 represents every integer up to 2**53 exactly, so integers are split into limbs narrow enough that a full
dot product of limbs stays below that bound. BLAS then introduces no rounding error regardless of summation order,
and the same input produces the same codes on every machine.
"""

import numpy as np

# Sentinel for a squared distance that overflows int64.
OVERFLOW_DISTANCE = np.iinfo(np.int64).max

_EXACT_BITS = 53
_CACHED_DISTANCES = 2**16


def limb_bits(n_terms: int) -> int:
    """Return the maximum limb width for which a sum of ``n_terms`` products stays below 2**53."""
    return (_EXACT_BITS - (n_terms - 1).bit_length()) // 2


def split_limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Split integers into base ``2 ** bits`` limbs, least significant first, as float64 with the original sign."""
    magnitudes = np.abs(values)
    max_bit_length = int(magnitudes.max(initial=1)).bit_length()
    return [
        np.copysign(magnitudes >> shift & (1 << bits) - 1, values)
        for shift in range(0, max_bit_length, bits)
    ]


def exact_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T`` for int64 inputs, modulo 2**64, with one matrix multiplication per pair of limbs."""
    bits = limb_bits(left.shape[1])
    dot_products = np.zeros((len(left), len(right)), np.int64)
    right_limbs = split_limbs(right, bits)
    for limb_idx, left_limb in enumerate(split_limbs(left, bits)):
        for shift, right_limb in zip(range(limb_idx * bits, 64, bits), right_limbs):
            dot_products += (left_limb @ right_limb.T).astype(np.int64) << shift
    return dot_products


def nearest_entries(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centroid and the squared Euclidean distance to it.

    Ties resolve to the lowest index. A distance that overflows int64 is returned as ``OVERFLOW_DISTANCE``.
    """
    nearest, min_distances = np.zeros((2, len(points)), np.int64)
    batch_size = max(1, _CACHED_DISTANCES // len(centroids))
    for start in range(0, len(points), batch_size):
        batch = slice(start, start + batch_size)
        distances = _squared_distances(points[batch], centroids)
        nearest[batch] = distances.argmin(axis=1)
        min_distances[batch] = distances[np.arange(len(distances)), nearest[batch]]
    for overflow_idx in np.flatnonzero(min_distances == OVERFLOW_DISTANCE):
        nearest[overflow_idx] = (
            ((centroids - points[overflow_idx]).astype(object) ** 2)
            .sum(axis=1)
            .argmin()
        )
    return nearest, min_distances


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances, replacing any that overflow with ``OVERFLOW_DISTANCE``.

    Each of the three terms may wrap around, but their sum is exact whenever it fits in int64. A float64 estimate is
    accurate enough to detect when it does not.
    """
    distances = exact_dot_products(points, -2 * centroids)
    distances += _squared_norms(points)[:, None]
    distances += _squared_norms(centroids)
    max_abs_diff = int(np.abs(points).max()) + int(np.abs(centroids).max())
    if points.shape[1] * max_abs_diff**2 >= OVERFLOW_DISTANCE:
        points = points.astype(np.float64)
        centroids = centroids.astype(np.float64)
        estimate = (
            _squared_norms(points)[:, None]
            - 2 * points @ centroids.T
            + _squared_norms(centroids)
        )
        distances[has_overflowed(distances, estimate)] = OVERFLOW_DISTANCE
    return distances


def has_overflowed(total: np.ndarray, estimate: np.ndarray) -> np.ndarray:
    """Return whether a sum of squares overflows int64, given its ``total`` modulo 2**64 and a float64 ``estimate``."""
    return (total < 0) | (estimate > 1.5 * OVERFLOW_DISTANCE)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return (vectors * vectors).sum(axis=1)
