"""Product quantisation in exact integer arithmetic, compressing each embedding to a few bytes.

Each vector is quantised to an integer grid and split into equal-length subvectors. Each subvector is encoded as the
index of the nearest centroid in its subspace's codebook, and the codebooks are trained on all rows with Lloyd's
algorithm (k-means). Distances and sums are exact, so codes do not depend on partitioning or hardware. Vectors are
never shuffled: each iteration is a single scan in which every task returns per-centroid partial sums.

Null vectors and vectors with null or non-finite components are excluded from training and output. Vectors are
zero-padded to the maximum length, rounded up to a multiple of the number of subspaces. Rows are not deduplicated.
"""

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from buysignal.llm.exact_gemm import OVERFLOW_DISTANCE, has_overflowed, nearest_entries
from buysignal.llm.frames import column, materialize, with_struct_fields
from buysignal.llm.vectors import (
    Grid,
    make_arrow_udf,
    is_finite_vector,
    pack_vectors,
    unpack_vectors,
)
from buysignal.sources.scratch import scratch_scope


class Codebooks(NamedTuple):
    """Product quantisation codebooks, where ``entries[subspace, code]`` is the integer centroid for a code byte."""

    grid: Grid
    entries: np.ndarray

    @property
    def sha256(self) -> str:
        """Digest of the comma-joined centroid values, identifying the codebooks that a stored code belongs to."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def assign(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each subvector's nearest centroid index and squared distance, breaking ties by lowest index."""
        assignments = [
            nearest_entries(*pair)
            for pair in zip(np.hsplit(points, len(self.entries)), self.entries)
        ]
        centroid_ids, distances = map(np.column_stack, zip(*assignments))
        return centroid_ids, distances


def train_codebooks(
    df: DataFrame,
    *,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: float = 1024,
    key: str = "vec_id",
    vector: str = "embedding",
) -> Codebooks:
    """Train codebooks, initialised from the vectors with the ``entries`` smallest ids, or all vectors if fewer.

    Null ids sort last, and ties on id are broken by vector. Each iteration updates a centroid to the mean of its
    assigned subvectors, rounded down. Centroids of empty clusters are left unchanged.
    """
    if parts < 1 or not 1 <= entries <= 256:
        raise ValueError(
            "a code needs at least one part, and a part has from 1 to 256 entries"
        )
    vectors = df.select(column(key).alias("id"), column(vector).alias("vector"))
    vectors = vectors.filter(is_finite_vector(col("vector")))
    grid = Grid.covering(vectors, scale, parts)
    seeds = (
        vectors.orderBy(asc_nulls_last("id"), "vector")
        .limit(entries)
        .toArrow()["vector"]
        .combine_chunks()
    )
    codebooks = Codebooks(grid, np.stack(np.hsplit(grid.integers(seeds), parts)))
    if len(seeds) == 0:
        return codebooks
    with scratch_scope():
        points = materialize(vectors.select(grid.packed(col("vector"))))
        for _ in range(rounds):
            codebooks = _refine_codebooks(codebooks, points)
    return codebooks


def encode_vectors(
    df: DataFrame, codebooks: Codebooks, *, vector: str = "embedding"
) -> DataFrame:
    """Filter to finite vectors and add ``code`` (one byte per subspace) and the squared reconstruction ``error``.

    The error is measured in grid units and is null if it overflows a long. The code is still the nearest one.
    """

    def encode(vectors: pa.Array) -> pa.Array:
        centroid_ids, distances = codebooks.assign(codebooks.grid.integers(vectors))
        error = distances.sum(axis=1)
        overflowed = (distances == OVERFLOW_DISTANCE).any(axis=1) | has_overflowed(
            error, distances.sum(axis=1, dtype=float)
        )
        fields = [
            pack_vectors(centroid_ids.astype(np.uint8)),
            pa.array(error, mask=overflowed),
        ]
        return pa.StructArray.from_arrays(fields, ["code", "error"])

    valid_df = df.filter(is_finite_vector(column(vector)))
    return with_struct_fields(
        valid_df, make_arrow_udf(encode, "code binary, error long")(column(vector))
    )


def decoded(code: Column, codebooks: Codebooks) -> Column:
    """Decode each code to a vector of doubles, using the midpoint of each quantisation bin. Nulls are preserved."""
    num_subspaces = len(codebooks.entries)
    grid = codebooks.grid

    def decode(codes: pa.Array) -> pa.Array:
        centroid_ids = unpack_vectors(
            codes.fill_null(bytes(num_subspaces)), np.uint8, num_subspaces
        )
        values = (
            codebooks.entries[np.arange(num_subspaces), centroid_ids].ravel() + 0.5
        ) / grid.scale
        offsets = np.arange(len(codes) + 1, dtype=np.int32) * grid.dimensions
        return pa.ListArray.from_arrays(offsets, values, mask=codes.is_null())

    return make_arrow_udf(decode, "array<double>")(code)


def _refine_codebooks(codebooks: Codebooks, points: DataFrame) -> Codebooks:
    num_subspaces, num_centroids, sub_dim = codebooks.entries.shape

    def compute_cluster_stats(batch: np.ndarray) -> np.ndarray:
        centroid_ids = (
            codebooks.assign(batch)[0] + np.arange(num_subspaces) * num_centroids
        ).ravel()
        sums = np.zeros(num_subspaces * num_centroids * sub_dim, np.int64)
        np.add.at(
            sums,
            (centroid_ids[:, None] * sub_dim + np.arange(sub_dim)).ravel(),
            batch.ravel(),
        )
        counts = np.bincount(centroid_ids, minlength=num_subspaces * num_centroids)
        return np.column_stack([sums.reshape(-1, sub_dim), counts]).reshape(
            num_subspaces, num_centroids, sub_dim + 1
        )

    sums, counts = np.split(
        codebooks.grid.add_up(points, compute_cluster_stats, exact=True),
        [sub_dim],
        axis=2,
    )
    means = (sums // np.maximum(counts, 1)).astype(np.int64)
    return codebooks._replace(entries=np.where(counts > 0, means, codebooks.entries))
