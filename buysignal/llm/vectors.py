"""Convert vector columns to NumPy matrices for use within a task, and to compact binary for transfer between tasks."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    lit,
    size,
)

from buysignal.llm.texts import expand_segments

# Bound quantised values so that summing a slice of rows cannot overflow int64.
MAX_QUANTISED_VALUE = 2**44
_SLICE_ROWS = 2**16


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components. Never returns null."""
    # array_contains returns null if there is no match and the array has a null, so no separate null check is needed.
    has_nan, has_inf, has_neg_inf = (
        array_contains(vector, lit(float(name)).cast("float"))
        for name in ("nan", "inf", "-inf")
    )
    return (has_nan | has_inf | has_neg_inf).eqNullSafe(False)


def to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert finite vectors to a float64 matrix, zero-padded to ``dimensions``. Longer vectors raise ValueError."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    if (lengths == dimensions).all():
        return values.reshape(len(vectors), dimensions)
    if lengths.max() > dimensions:
        raise ValueError(
            f"a vector has {lengths.max()} components, but the model was made for {dimensions}"
        )
    matrix = np.zeros((len(vectors), dimensions))
    matrix[expand_segments(lengths)] = values
    return matrix


def pack_vectors(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialise each matrix row to binary, which Spark transfers and compares much faster than arrays."""
    arrow_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        arrow_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def unpack_vectors(
    packed: pa.Array | pa.ChunkedArray, dtype: np.dtype, dimensions: int
) -> np.ndarray:
    """Deserialise the output of ``pack_vectors`` back into a matrix."""
    fixed_width = packed.cast(pa.binary(dimensions * np.dtype(dtype).itemsize))
    fixed_width = (
        fixed_width.combine_chunks()
        if isinstance(fixed_width, pa.ChunkedArray)
        else fixed_width
    )
    values = np.frombuffer(
        fixed_width.buffers()[1],
        dtype,
        (fixed_width.offset + len(fixed_width)) * dimensions,
    )
    return values.reshape(-1, dimensions)[fixed_width.offset :]


def make_arrow_udf(
    batch_fn: Callable[[pa.Array], pa.Array], schema: str
) -> Callable[[Column], Column]:
    """Create a UDF that applies ``batch_fn`` to each Arrow batch."""

    def process_batch(values: pa.Array) -> pa.Array:
        return batch_fn(values)

    # Marked nondeterministic only to stop Catalyst from duplicating the UDF or evaluating it before an upstream filter.
    return arrow_udf(process_batch, schema).asNondeterministic()


class Grid(NamedTuple):
    """Scalar quantisation grid that maps each component ``x`` to ``floor(scale * x)``, stored as ``dtype``."""

    scale: float
    dimensions: int
    dtype: np.dtype

    @classmethod
    def covering(
        cls, vectors: DataFrame, scale: float, num_subspaces: int = 1
    ) -> "Grid":
        """Fit a grid to a finite ``vector`` column, rounding the dimensions up to a multiple of ``num_subspaces``."""
        agg_exprs = (
            F.max(size("vector")),
            F.min(array_min("vector")),
            F.max(array_max("vector")),
        )
        max_length, min_value, max_value = (
            value or 0 for value in vectors.agg(*agg_exprs).first()
        )
        max_abs = _validate_magnitude(max(-min_value, max_value) * scale)
        return cls(
            scale,
            max(1, -(-max_length // num_subspaces)) * num_subspaces,
            np.min_scalar_type(-int(max_abs) - 1),
        )

    def integers(self, vectors: pa.Array) -> np.ndarray:
        """Quantise the vectors to an int64 matrix."""
        scaled = np.floor(to_matrix(vectors, self.dimensions) * self.scale)
        _validate_magnitude(np.abs(scaled).max(initial=0))
        return scaled.astype(np.int64)

    def packed(self, vector: Column) -> Column:
        """Quantise vectors into a binary ``point`` column whose values are equal iff the quantised vectors are."""
        to_bytes = make_arrow_udf(
            lambda vectors: pack_vectors(self.integers(vectors).astype(self.dtype)),
            "binary",
        )
        return to_bytes(vector).alias("point")

    def add_up(
        self,
        points: DataFrame,
        aggregate_fn: Callable[[np.ndarray], np.ndarray],
        *,
        exact: bool = False,
    ) -> np.ndarray:
        """Apply ``aggregate_fn`` to slices of the ``point`` column and sum the resulting arrays in a single pass.

        Each task computes a partial sum and Spark combines them element-wise, so the driver receives one array
        regardless of the task count. With ``exact``, the arrays hold integers and the sum may exceed 64 bits.
        """
        arrow_type, sql_type = (
            (pa.decimal128(38, 0), "decimal(38, 0)")
            if exact
            else (pa.float64(), "double")
        )
        shape = aggregate_fn(np.zeros((0, self.dimensions), np.int64)).shape
        dtype = object if exact else float

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape, dtype)
            for batch in batches:
                matrix = unpack_vectors(batch["point"], self.dtype, self.dimensions)
                for start in range(0, len(matrix), _SLICE_ROWS):
                    total += aggregate_fn(
                        matrix[start : start + _SLICE_ROWS].astype(np.int64)
                    ).astype(dtype)
            indices = np.flatnonzero(total)
            yield pa.record_batch(
                {"cell": indices, "part": pa.array(total.flat[indices], arrow_type)}
            )

        partial_sums = points.select("point").mapInArrow(
            aggregate_partition, f"cell long, part {sql_type}"
        )
        indices, sums = (
            partial_sums.groupBy("cell").agg(F.sum("part")).toArrow().columns
        )
        result = np.zeros(shape, dtype)
        result.flat[indices.to_numpy()] = (
            np.array([*map(int, sums.to_pylist())], object)
            if exact
            else sums.to_numpy()
        )
        return result


def _validate_magnitude(max_abs: float) -> float:
    if max_abs >= MAX_QUANTISED_VALUE:
        raise ValueError(
            f"a scaled component has the size {max_abs:.3g}, beyond 2**44; choose a smaller scale"
        )
    return max_abs
