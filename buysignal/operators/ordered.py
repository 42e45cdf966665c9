"""Running aggregates over ordered rows that stay parallel under data skew.

A standard window sends all rows of a key to one task, and one stuck client can generate a third of the traffic.
This module uses a small sample to detect hot keys and choose boundaries that split them into chunks.
The window runs per chunk, and its results are merged with the aggregates of the preceding chunks. Sampling only
affects the chunk boundaries; the result is identical to that of a standard window.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from buysignal.functions.barriers import pushdown_barrier, constant_join_key
from buysignal.session import get_chunk_rows
from buysignal.sources.scratch import cached, materialize

# Beyond this many chunks the chunk size grows instead, which bounds the size of the broadcast boundary table.
_MAX_CHUNKS = 65_536
_SAMPLES_PER_CHUNK = 16


class RunningAggregate(NamedTuple):
    """An input expression, its aggregate function, and a function that merges two partial aggregates."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Define a running sum, which is 0 when there are no values."""
    return RunningAggregate(
        value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def lowest(value: Column) -> RunningAggregate:
    """Define a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min, least)


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum that ignores nulls. For structs starting with the order columns, this is the latest."""
    return RunningAggregate(value, F.max, greatest)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    *,
    inclusive: bool,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows with the same key.

    Rows are sorted by ``order_cols`` ascending, nulls first; tied rows cannot be split across chunks. Null keys
    form one group, as do all rows if ``keys`` is empty. ``inclusive`` adds the current row to the window frame.
    The input is read up to three times, so materialize it first unless it is a simple scan.
    """
    chunked = with_hot_key_chunks(df, keys, order_cols)
    frame_end = Window.currentRow if inclusive else -1

    def build_window_exprs(*partition_cols: str) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return {
            name: agg.aggregate(agg.value).over(window)
            for name, agg in aggregates.items()
        }

    if chunked is None:
        windowed, preceding = df.withColumns(build_window_exprs(*keys)), dict.fromkeys(
            aggregates, lit(None)
        )
    else:
        # Materialize so that Spark knows the size: it broadcasts the aggregates if small, or else joins per chunk.
        preceding_df = materialize(
            _aggregate_preceding_chunks(chunked.filter("_is_hot"), keys, aggregates)
        )
        join_condition = [
            col(key).eqNullSafe(col(f"_of_{key}")) for key in (*keys, "_chunk")
        ]
        windowed = chunked.withColumns(build_window_exprs(*keys, "_chunk")).join(
            preceding_df, join_condition, "left"
        )
        preceding = {name: col(f"_before_{name}") for name in aggregates}
    merged = windowed.withColumns(
        {
            name: agg.merge(col(name), preceding[name])
            for name, agg in aggregates.items()
        }
    )
    return merged.select(*dict.fromkeys([*df.columns, *aggregates]))


def with_hot_key_chunks(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame | None:
    """Add ``_is_hot`` and a ``_chunk`` index that range-partitions each hot key. Return None if no key is hot."""
    hashed = _with_key_hash(df, keys)
    sort_key = struct(*order_cols)
    boundaries = _compute_chunk_boundaries(
        hashed.select("_key_hash", sort_key.alias("_cut"))
    )
    if boundaries is None:
        return None
    boundaries_df, max_length = boundaries
    indexed = with_bucket_index(
        hashed.join(broadcast(boundaries_df), "_key_hash", "left"),
        "_cuts",
        sort_key,
        max_length,
        "_chunk",
    )
    return indexed.select(
        *df.columns, "_chunk", col("_cuts").isNotNull().alias("_is_hot")
    )


def with_bucket_index(
    df: DataFrame, array_col: str, value: Column, max_length: int, output_col: str
) -> DataFrame:
    """Add the number of elements in a sorted array that are at most ``value``, using binary search.

    Arrays must not exceed ``max_length`` elements. The search is unrolled into one projection per bit, so it
    shares a codegen stage with the join that supplied the array, and the array is never copied.
    """
    df = df.withColumns({"_sought": value, output_col: lit(0)})
    for bit in reversed(range(max_length.bit_length())):
        step = 1 << bit
        df = df.withColumn(
            output_col,
            expr(
                f"{output_col} + IF(get({array_col}, {output_col} + {step - 1}) <= _sought, {step}, 0)"
            ),
        )
    return df.withColumn(output_col, pushdown_barrier(col(output_col))).drop("_sought")


def _with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the hash used to look up chunk boundaries. Colliding keys share boundaries, which is harmless."""
    return df.withColumn("_key_hash", xxhash64(*keys) if keys else constant_join_key(0))


def _compute_chunk_boundaries(sort_keys_df: DataFrame) -> tuple[DataFrame, int] | None:
    """Return each hot key's sorted boundaries (``_cuts``) and the maximum array length, or None if no key is hot."""
    spark = sort_keys_df.sparkSession
    chunk_size = get_chunk_rows(spark)
    samples_per_chunk = min(_SAMPLES_PER_CHUNK, chunk_size)
    with cached(sort_keys_df.sample(samples_per_chunk / chunk_size, seed=0)) as sample:
        n_sampled, max_per_key = (
            sample.groupBy("_key_hash")
            .count()
            .agg(F.sum("count"), F.max("count"))
            .first()
        )
        if not n_sampled or max_per_key < samples_per_chunk:
            return None
        rank = row_number().over(Window.partitionBy("_key_hash").orderBy("_cut"))
        boundaries_df = (
            sample.sample(min(1.0, _MAX_CHUNKS * samples_per_chunk / n_sampled), seed=1)
            .withColumn("_rank", rank)
            .filter(col("_rank") % samples_per_chunk == 0)
            .groupBy("_key_hash")
            .agg(sort_array(collect_list("_cut")).alias("_cuts"))
        )
        # Collect the boundaries to the driver so that retried tasks split at the same points.
        arrow_table = boundaries_df.toArrow()
    if arrow_table.num_rows == 0:
        return None
    return spark.createDataFrame(arrow_table, boundaries_df.schema), max(
        map(len, arrow_table["_cuts"])
    )


def _aggregate_preceding_chunks(
    hot_rows: DataFrame, keys: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Return one row per chunk of a hot key, with the aggregates of that key's preceding chunks."""
    chunk_aggregates = (
        agg.aggregate(agg.value).alias(f"_in_{name}")
        for name, agg in aggregates.items()
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_aggregates = (
        agg.aggregate(col(f"_in_{name}"))
        .over(preceding_window)
        .alias(f"_before_{name}")
        for name, agg in aggregates.items()
    )
    chunks = hot_rows.groupBy(*keys, "_chunk").agg(*chunk_aggregates)
    return chunks.select(
        *(col(key).alias(f"_of_{key}") for key in (*keys, "_chunk")),
        *preceding_aggregates,
    )
