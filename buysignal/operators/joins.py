"""Skew-tolerant lookup joins that preserve all left rows and check a table's size before broadcasting it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from buysignal.operators.ordered import (
    RunningAggregate,
    running_max,
    with_running_aggregates,
    with_bucket_index,
)
from buysignal.session import get_broadcast_rows
from buysignal.sources.scratch import materialize

# Client-supplied IDs can be very long, so broadcasts are limited by total string size as well as row count.
_MAX_BROADCAST_TEXT_BYTES = 32 * 2**20
_BITMAP_WORDS = 2**20


def lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], into: str
) -> DataFrame:
    """Left join a table with unique keys, adding the match as a struct that is null for unmatched or null keys."""
    right_df = table.select(*on, struct(*table.drop(*on).columns).alias(into)).dropna(
        subset=on
    )
    if _count_if_broadcastable(table) is None:
        return _forward_fill_aggregates(
            df,
            right_df.withColumn("_time", lit(0)),
            on,
            lit(0),
            {into: running_max(col(into))},
        )
    return df.join(broadcast(right_df), list(on), "left").select(*df.columns, into)


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    *,
    on: Sequence[str],
    at: Column,
    since: Column,
    value: Column,
    into: str
) -> DataFrame:
    """Add to each row the maximum ``value`` among history rows with the same join key and ``since <= at``.

    ``at`` is an integer column of ``df``; ``since`` and ``value`` are columns of ``history``. Null keys never
    match. To avoid join fan-out, a small history is broadcast and binary searched without shuffling ``df``,
    and a large one is unioned and sorted with ``df``.
    """
    right_df = history.select(*on, since.alias("_time"), value.alias(into)).dropna(
        subset=[*on, "_time"]
    )
    n_history_rows = _count_if_broadcastable(right_df)
    if n_history_rows is None:
        return _forward_fill_aggregates(
            df, right_df, on, at, {into: running_max(col(into))}
        )

    cumulative_max = F.max(into).over(Window.partitionBy(*on).orderBy("_time"))
    timeline = sort_array(collect_list("_entry"))
    timelines = (
        right_df.select(
            *on, struct("_time", cumulative_max.alias("best")).alias("_entry")
        )
        .groupBy(*on)
        .agg(timeline["_time"].alias("_times"), timeline["best"].alias("_best"))
    )
    indexed = with_bucket_index(
        df.join(broadcast(timelines), list(on), "left"),
        "_times",
        at,
        n_history_rows,
        "_passed",
    )
    return indexed.select(*df.columns, get("_best", col("_passed") - 1).alias(into))


def aggregate_as_of(
    df: DataFrame,
    history: DataFrame,
    *,
    on: Sequence[str],
    at: Column,
    since: Column,
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per aggregate, computed over history rows with the same join key and ``since <= at``.

    Keys and times work as in ``as_of_join``. Both sides are unioned and sorted, and hot keys are split into chunks.
    """
    values = (agg.value.alias(name) for name, agg in aggregates.items())
    right_df = history.select(*on, since.alias("_time"), *values).dropna(
        subset=[*on, "_time"]
    )
    projected_aggregates = {
        name: agg._replace(value=col(name)) for name, agg in aggregates.items()
    }
    return _forward_fill_aggregates(df, right_df, on, at, projected_aggregates)


def bloom_filter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` using a fixed-size Bloom filter, without shuffling ``df``.

    Matching is null-safe. The false positive rate is about 1 in 70 per million keys in ``keys_df``.
    """
    key_hash = xxhash64(*on)
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(broadcast(bitmap), is_set, "left_semi")


def _count_if_broadcastable(table: DataFrame) -> int | None:
    """Return the table's row count, or None if it is too large to broadcast."""
    max_rows = get_broadcast_rows(table.sparkSession)
    lengths = (
        coalesce(octet_length(name), lit(0))
        for name, dtype in table.dtypes
        if dtype == "string"
    )
    sizes = table.select(sum(lengths, lit(0)).alias("bytes")).limit(max_rows + 1)
    n_rows, n_bytes = sizes.agg(count("*"), F.sum("bytes")).first()
    return (
        n_rows
        if n_rows <= max_rows and (n_bytes or 0) <= _MAX_BROADCAST_TEXT_BYTES
        else None
    )


def _forward_fill_aggregates(
    df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    at: Column,
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Union both sides, sort by time within each key and forward-fill the aggregates of ``right_df`` onto ``df``."""
    # Right rows sort first at equal times. The tie-breaker only lets rows with the same time be split across chunks.
    left_df = df.withColumns({"_time": at, "_is_row": lit(True)})
    combined = left_df.unionByName(
        right_df.withColumn("_is_row", lit(False)), allowMissingColumns=True
    )
    timeline = materialize(
        combined.withColumn("_tie_break", monotonically_increasing_id())
    )
    filled = with_running_aggregates(
        timeline, on, ["_time", "_is_row", "_tie_break"], inclusive=True, **aggregates
    )
    return filled.filter("_is_row").select(*df.columns, *aggregates)
