"""Exact ranks and order statistics within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, when

from buysignal.functions.numbers import floor_divide
from buysignal.operators.joins import lookup_join
from buysignal.operators.ordered import with_running_aggregates, total
from buysignal.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their one-based rank in ``place``.

    For ``n`` up to 1,000, Spark applies the per-group limit within each task before the shuffle, so a
    large group is never sent to a single task in full.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def with_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Add exact percentile columns to a histogram that has one row per key and value, with counts in ``n_rows``.

    Each name in ``percentiles`` becomes a column that holds the value on the one row per key that covers rank
    ``ceil(n * percentile / 100)``, and null elsewhere; aggregate with ``max`` to extract it. Null values are not ranked.
    """
    histogram = materialize(histogram)
    non_null_count = when(col(value_column).isNotNull(), col("n_rows"))
    group_sizes = histogram.groupBy(*keys).agg(F.sum(non_null_count).alias("n"))
    cumulative_counts = with_running_aggregates(
        histogram, keys, [value_column], inclusive=False, _below=total(non_null_count)
    )
    n_below, n = col("_below"), col("_group.n")
    percentile_columns = {}
    for name, percentile in percentiles.items():
        rank = floor_divide(n * percentile + 99, 100)
        percentile_columns[name] = when(
            (n_below < rank) & (rank <= n_below + non_null_count), col(value_column)
        )
    return (
        lookup_join(cumulative_counts, group_sizes, keys, "_group")
        .withColumns(percentile_columns)
        .drop("_below", "_group")
    )
