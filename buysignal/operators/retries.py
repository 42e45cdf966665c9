"""Detect and deduplicate client retries.

Events have no id, so a retry is identified as a *duplicate* of an event that arrived shortly before it: all
client-supplied fields match, with null equal to null and NaN equal to NaN. Each duplicate restarts the retry horizon,
so a chain of retries counts once however long it lasts. Events without a session or event time are never deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from buysignal.functions.clock import MICROS_PER_SECOND, micros_between
from buysignal.functions.events import has, is_action
from buysignal.functions.numbers import finite_or_null, sum_or_zero
from buysignal.operators.joins import bloom_filter_by_keys
from buysignal.operators.ordered import running_max, with_running_aggregates
from buysignal.schemas import ACTIONS
from buysignal.sources.scratch import materialize

# Maximum time since the previous duplicate for an event to count as a retry.
RETRY_HORIZON_SECONDS = 600
# Default horizons compared by horizon_sweep.
CANDIDATE_HORIZON_SECONDS = (0, 1, 5, 15, 60, 300, 600, 1800, 7200)

DEDUP_STATE_SCHEMA = """
    user_id BIGINT, url STRING, action STRING, session_id STRING, event_time TIMESTAMP, amount DOUBLE,
    arrived_at TIMESTAMP, record_id BIGINT"""

_DEDUP_KEYS = ("user_id", "url", "action", "session_id", "event_time", "amount")
_ARRIVAL_ORDER = ("arrived_at", "record_id")


def link_retries(
    events: DataFrame,
    dedup_state: DataFrame | None = None,
    horizon: int = RETRY_HORIZON_SECONDS,
) -> DataFrame:
    """Add ``previous_record_id``: the nearest preceding duplicate for a retry, and null for every other event.

    Duplicates are ordered by arrival time, then record id. A gap of exactly ``horizon`` seconds still counts as a retry.
    ``dedup_state`` holds the ``last_copies`` of previously processed events. The latest of those counts as preceding
    even if it arrived slightly later, because it cannot be retracted. A Bloom filter limits the shuffle to state rows
    that are likely to match, and a hot key from a client stuck in a retry loop is split across many tasks.
    """
    is_eligible = _is_dedup_eligible()
    is_new = col("_is_new").isNotNull()
    arrival_key = struct(*_ARRIVAL_ORDER)
    timeline = events.filter(is_eligible).withColumn("_is_new", lit(True))
    if dedup_state is not None:
        timeline = timeline.unionByName(
            materialize(bloom_filter_by_keys(dedup_state, timeline, _DEDUP_KEYS)),
            allowMissingColumns=True,
        )
    previous_duplicates = {
        "_new_copy": running_max(when(is_new, arrival_key)),
        "_old_copy": running_max(when(~is_new, arrival_key)),
    }
    linked = with_running_aggregates(
        timeline,
        _DEDUP_KEYS,
        ("_is_new", *_ARRIVAL_ORDER),
        inclusive=False,
        **previous_duplicates,
    )

    def keep_if_within_horizon(name: str) -> Column:
        gap_micros = F.abs(micros_between(f"{name}.arrived_at", "arrived_at"))
        return when(gap_micros <= horizon * MICROS_PER_SECOND, col(name))

    previous_record_id = greatest(*map(keep_if_within_horizon, previous_duplicates))[
        "record_id"
    ].alias("previous_record_id")
    classified = linked.filter(is_new).select(*events.columns, previous_record_id)
    return classified.unionByName(events.filter(~is_eligible), allowMissingColumns=True)


def is_retry() -> Column:
    """Return whether a row from ``link_retries`` is a retry."""
    return col("previous_record_id").isNotNull()


def first_attempts(
    events: DataFrame,
    horizon: int = RETRY_HORIZON_SECONDS,
    predicate: Column | None = None,
) -> DataFrame:
    """Remove retries from archived events, leaving the columns unchanged.

    If ``predicate`` is given, only matching events are returned. They are still deduplicated against non-matching
    events, but the lookback is limited to ``horizon`` seconds before the earliest matching arrival.
    """
    predicate = lit(True) if predicate is None else predicate
    first_arrival_micros = (
        events.filter(predicate).agg(F.min(unix_micros("arrived_at"))).first()[0]
    )
    if first_arrival_micros is None:
        return events.filter(predicate)
    within_lookback = col("arrived_at") >= timestamp_micros(
        lit(first_arrival_micros - horizon * MICROS_PER_SECOND)
    )
    classified = link_retries(
        events.filter(within_lookback | predicate), horizon=horizon
    )
    return materialize(
        classified.filter(predicate & ~is_retry()).drop("previous_record_id")
    )


def horizon_sweep(
    events: DataFrame, horizons: Sequence[int] = CANDIDATE_HORIZON_SECONDS
) -> DataFrame:
    """Report the events and revenue that would be dropped as retries, per horizon and action.

    ``n_added`` counts the retries that the next shorter horizon misses; choose a horizon beyond which it is negligible.
    Events are shuffled once for all horizons, and aggregated by their shortest matching horizon before the horizons
    are exploded. Unknown actions are grouped as ``other``.
    """
    sorted_horizons = sorted(set(horizons))
    if not sorted_horizons or sorted_horizons[0] < 0:
        raise ValueError("a sweep needs at least one horizon, and none may be negative")
    projected = events.select(*_DEDUP_KEYS, *_ARRIVAL_ORDER)
    linked = with_running_aggregates(
        projected.filter(_is_dedup_eligible()),
        _DEDUP_KEYS,
        _ARRIVAL_ORDER,
        inclusive=False,
        copy_at=running_max(col("arrived_at")),
    )
    all_events = linked.unionByName(
        projected.filter(~_is_dedup_eligible()), allowMissingColumns=True
    )
    gap_micros = micros_between("copy_at", "arrived_at")
    shortest_horizon = coalesce(
        *(
            when(gap_micros <= seconds * MICROS_PER_SECOND, seconds)
            for seconds in sorted_horizons
        )
    )
    action = when(col("action").isin(*ACTIONS), col("action")).otherwise("other")
    buckets = all_events.groupBy(
        action.alias("action"), shortest_horizon.alias("shortest")
    ).agg(
        count("*").alias("n"),
        F.sum(when(is_action("purchase"), finite_or_null(col("amount")))).alias(
            "revenue"
        ),
    )
    exploded = buckets.withColumn(
        "horizon_seconds", explode(lit(sorted_horizons).cast("array<bigint>"))
    )
    within_horizon = col("shortest") <= col("horizon_seconds")
    n = col("n")
    return exploded.groupBy("horizon_seconds", "action").agg(
        F.sum(n).alias("n_events"),
        sum_or_zero(when(within_horizon, n)).alias("n_retries"),
        sum_or_zero(when(col("shortest") == col("horizon_seconds"), n)).alias(
            "n_added"
        ),
        sum_or_zero(when(within_horizon, col("revenue"))).alias("retried_revenue"),
    )


def last_copies(events: DataFrame, since_micros: int) -> DataFrame:
    """Return the deduplication state: the latest record per dedup key that arrived at or after ``since_micros``."""
    is_recent = col("arrived_at") >= timestamp_micros(lit(since_micros))
    grouped = events.filter(_is_dedup_eligible() & is_recent).groupBy(*_DEDUP_KEYS)
    return grouped.agg(F.max(struct(*_ARRIVAL_ORDER)).alias("last")).select(
        *_DEDUP_KEYS, "last.*"
    )


def _is_dedup_eligible() -> Column:
    return has("session_id", "event_time")
