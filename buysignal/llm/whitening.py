"""PCA whitening: project embeddings onto their leading principal components and scale each to unit variance.

Vectors are quantised to an integer grid and deduplicated before fitting, so duplicates cannot bias the components.
The covariance matrix is never materialised. Each pass computes ``X.T @ (X @ block)`` for the centred rows ``X`` and
a thin block, so per-task memory scales with ``dimensions`` times the block width rather than ``dimensions ** 2``.

Null vectors and vectors with null or non-finite components are excluded from fitting and output. Shorter vectors are
zero-padded to the maximum length.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from buysignal.llm.exact_gemm import has_overflowed
from buysignal.llm.frames import column, materialize, with_struct_fields
from buysignal.llm.subspace import ROUNDING_TOLERANCE, leading_eigenpairs
from buysignal.llm.vectors import Grid, make_arrow_udf, is_finite_vector
from buysignal.sources.scratch import scratch_scope


class ExactMean(NamedTuple):
    """The exact mean of ``count`` integer points: ``whole + remainder / count``."""

    count: int
    whole: np.ndarray
    remainder: np.ndarray

    def centred(self, points: np.ndarray) -> np.ndarray:
        """Mean-centre the points, subtracting the integer part first to avoid precision loss with large offsets."""
        return (points - self.whole) - self.remainder / max(self.count, 1)

    def deviations(self, points: np.ndarray) -> pa.Array:
        """Return each point's squared distance from the mean times ``count ** 2``, or null if it overflows a long."""
        distances = ((self.count * (points - self.whole) - self.remainder) ** 2).sum(
            axis=1
        )
        return pa.array(
            distances,
            mask=has_overflowed(
                distances, ((self.count * self.centred(points)) ** 2).sum(axis=1)
            ),
        )


class Whitening(NamedTuple):
    """A fitted whitening model. The columns of ``components`` are unit vectors, ordered by descending variance.

    ``identity_error`` is measured on the training data: the maximum absolute difference between the covariance of
    the distinct whitened vectors and the identity matrix.
    """

    grid: Grid
    mean: ExactMean
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return (self.variances / self.total_variance).tolist()


def fit_whitening(
    df: DataFrame,
    num_components: int = 4,
    *,
    scale: float = 256,
    guard: int = 20,
    vector: str = "embedding"
) -> Whitening:
    """Fit up to ``num_components`` components on all distinct vectors, oversampling the block by ``guard`` vectors.

    Zero-variance directions cannot be whitened, so low-rank data yields fewer components and a single vector yields
    none. Signs are normalised so that each component's largest-magnitude entry is positive. Components with equal
    variance form an arbitrary orthonormal basis of their eigenspace.
    """
    if num_components < 1 or guard < 1:
        raise ValueError("whitening needs at least one component and one guard vector")
    vectors = df.select(column(vector).alias("vector")).filter(
        is_finite_vector(col("vector"))
    )
    grid = Grid.covering(vectors, scale)
    with scratch_scope():
        points = materialize(vectors.select(grid.packed(col("vector"))).distinct())
        totals = grid.add_up(
            points, lambda batch: np.append(batch.sum(axis=0), len(batch)), exact=True
        )
        divisor = max(totals[-1], 1)
        mean = ExactMean(
            totals[-1],
            (totals[:-1] // divisor).astype(np.int64),
            (totals[:-1] % divisor).astype(np.int64),
        )

        def multiply_by_covariance(block: np.ndarray) -> np.ndarray:
            def compute_partial_product(batch: np.ndarray) -> np.ndarray:
                centred = mean.centred(batch)
                return centred.T @ (centred @ block)

            return grid.add_up(points, compute_partial_product) / divisor

        variances, axes, _ = leading_eigenpairs(
            multiply_by_covariance, grid.dimensions, num_components, guard
        )
        has_variance = variances > ROUNDING_TOLERANCE * variances[0]
        variances, axes = variances[has_variance], axes[:, has_variance]
        axes = axes * np.sign(
            axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))]
        )
        return Whitening(
            grid,
            mean,
            axes,
            variances,
            *_compute_whitening_metrics(points, grid, mean, axes / np.sqrt(variances))
        )


def whiten(
    df: DataFrame, whitening: Whitening, *, vector: str = "embedding"
) -> DataFrame:
    """Filter to finite vectors and add ``whitened`` (one value per component) and ``deviation``.

    ``deviation`` is an exact score for ranking outliers; see ``ExactMean.deviations``. Duplicate rows get identical
    values.
    """
    # Memory layout determines summation order, so fix it to get identical results from fitted and loaded models.
    projection = np.asfortranarray(whitening.components / np.sqrt(whitening.variances))

    def transform(vectors: pa.Array) -> pa.Array:
        points = whitening.grid.integers(vectors)
        offsets = np.arange(len(points) + 1, dtype=np.int32) * projection.shape[1]
        # Unlike BLAS, einsum uses the same summation order for every row, regardless of its position in the batch.
        values = np.einsum("rd,dc->rc", whitening.mean.centred(points), projection)
        fields = [
            pa.ListArray.from_arrays(offsets, values.ravel()),
            whitening.mean.deviations(points),
        ]
        return pa.StructArray.from_arrays(fields, ["whitened", "deviation"])

    valid_df = df.filter(is_finite_vector(column(vector)))
    return with_struct_fields(
        valid_df,
        make_arrow_udf(transform, "whitened array<double>, deviation long")(
            column(vector)
        ),
    )


def _compute_whitening_metrics(
    points: DataFrame, grid: Grid, mean: ExactMean, projection: np.ndarray
) -> tuple[float, float]:
    """Return the total variance and the maximum absolute deviation of the projected covariance from the identity."""

    def compute_moment_sums(batch: np.ndarray) -> np.ndarray:
        centred = mean.centred(batch)
        whitened = centred @ projection
        return np.append(whitened.T @ whitened, (centred * centred).sum())

    moments = grid.add_up(points, compute_moment_sums) / max(mean.count, 1)
    return float(moments[-1]), float(
        np.abs(moments[:-1] - np.eye(projection.shape[1]).ravel()).max(initial=0)
    )
