"""Approximate aggregations using sketches whose size is bounded regardless of data volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from buysignal.functions.clock import WINDOW_SECONDS, hour_start
from buysignal.operators.features import unpivot_features, assign_windows

# 2 ** 14 HyperLogLog registers give a standard error of 0.8% in at most 16 kB.
_REGISTER_BITS = 14

# The rank error of a quantile is at most the group's size divided by this.
_QUANTILE_ACCURACY = 2000

# With this many counters, the frequent-items sketch has a count error below 0.1% of all events.
_MISRA_GRIES_COUNTERS = 4000

# Pre-merge sketches into this many groups, so the final merge does not receive one from every upstream task.
_MERGE_GROUPS = 256

REACH_SUMMARY_SCHEMA = (
    "window_start BIGINT, n_events BIGINT, users BINARY, sessions BINARY"
)


def reach_summaries(
    events: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return the event count and HyperLogLog sketches of ``users`` and ``sessions`` for each window."""
    # Hash the id first, because the sketch ignores empty strings.
    session_hash = when(col("session_id").isNotNull(), xxhash64("session_id"))
    return (
        assign_windows(events, window_seconds)
        .groupBy("window_start")
        .agg(
            count("*").alias("n_events"),
            hll_sketch_agg("user_id", _REGISTER_BITS).alias("users"),
            hll_sketch_agg(session_hash, _REGISTER_BITS).alias("sessions"),
        )
    )


def reach(summaries: DataFrame) -> DataFrame:
    """Estimate distinct users and sessions at the ``window``, ``hour`` and ``all`` grains by merging the sketches."""
    start = col("window_start")
    periods = create_map(
        lit("window"), start, lit("hour"), hour_start(start), lit("all"), lit(None)
    )
    return (
        summaries.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_events").alias("n_events"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
            hll_sketch_estimate(hll_union_agg("sessions")).alias("approx_sessions"),
        )
    )


def feature_quantiles(features: DataFrame) -> DataFrame:
    """Return the row count and approximate ``p50``, ``p90`` and ``p99`` per UTC hour, label and feature."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("value", list(quantiles.values()), _QUANTILE_ACCURACY)
    return (
        features.select(hour_start(col("window_start")), "label", unpivot_features())
        .groupBy("hour_start", "label", "feature")
        .agg(
            count("*").alias("n_rows"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def heavy_hitters(events: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return the sessions, users and URLs estimated to account for at least ``min_share`` of all events.

    The error bound of the Misra-Gries sketch holds for any row order. All three dimensions are computed in one pass.
    """
    dimensions = ("session_id", "user_id", "url")
    # Request one more item than can reach min_share, because null also occupies a slot.
    top_k = int(1 / min_share) + 2
    sketches = (
        expr(
            f"approx_top_k_accumulate(STRING({name}), {_MISRA_GRIES_COUNTERS}) AS {name}"
        )
        for name in dimensions
    )
    estimates = (
        expr(
            f"approx_top_k_estimate(approx_top_k_combine({name}, {_MISRA_GRIES_COUNTERS}), {top_k}) AS {name}"
        )
        for name in dimensions
    )
    partials = events.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        count("*").alias("n_total"), *sketches
    )
    # Group by a constant, because combining sketches in a global aggregate fails on empty input.
    merged = partials.groupBy(lit("all")).agg(
        F.sum("n_total").alias("n_total"), *estimates
    )
    top_items = merged.unpivot("n_total", list(dimensions), "kind", "top").select(
        "kind", inline("top"), "n_total"
    )
    frequent_items = top_items.filter(
        col("item").isNotNull() & (col("count") >= col("n_total") * min_share)
    )
    return frequent_items.select(
        "kind", "item", col("count").alias("approx_events"), "n_total"
    )
