"""Gap-based sessionisation: split each session into spells, periods of activity separated by a gap in arrivals.

A spell stores only totals and the features of its latest window, so partial aggregates can be merged without the
underlying events. Events without a session or event time are excluded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, unix_micros, when

from buysignal.functions.clock import MICROS_PER_SECOND, micros_between
from buysignal.functions.events import has, is_action
from buysignal.functions.numbers import floor_divide
from buysignal.operators.features import assign_windows

# A session times out when no events have arrived for this long.
INACTIVITY_GAP_SECONDS = 1800

SPELL_SCHEMA = """
    session_id STRING, first_arrival TIMESTAMP, first_record_id BIGINT, last_arrival TIMESTAMP, n_events BIGINT,
    purchased BOOLEAN, window_start BIGINT, clicks_in_session BIGINT, first_second BIGINT, last_second BIGINT,
    time_on_page BIGINT"""

_FIRST_EVENT_COLUMNS = ("first_arrival", "first_record_id")
_WINDOW_AGGREGATES = {
    "clicks_in_session": F.sum,
    "first_second": F.min,
    "last_second": F.max,
}


def sessionise_spells(
    events: DataFrame,
    previous_spells: DataFrame | None = None,
    gap_seconds: int = INACTIVITY_GAP_SECONDS,
) -> DataFrame:
    """Aggregate events into one row per spell, extending ``previous_spells``. ``gap_seconds`` of inactivity ends a spell.

    A time bucket of ``gap_seconds`` cannot contain a gap that long, so events are first pre-aggregated per session and
    bucket. Only these partial aggregates are sorted, and a session has few of them regardless of its event count.
    """
    event_second = col("second")
    arrived_at = col("arrived_at")
    event_partials = assign_windows(events.filter(has("session_id"))).withColumns(
        {
            "slot": floor_divide(
                unix_micros(arrived_at), gap_seconds * MICROS_PER_SECOND
            ),
            "first_arrival": arrived_at,
            "first_record_id": col("record_id"),
            "last_arrival": arrived_at,
            "n_events": lit(1),
            "purchased": is_action("purchase"),
            "clicks_in_session": is_action("click").cast("int"),
            "first_second": event_second,
            "last_second": event_second,
        }
    )
    window_aggs = (
        agg_func(name).alias(name) for name, agg_func in _WINDOW_AGGREGATES.items()
    )
    window_partials = _aggregate_partials(
        event_partials, ["slot", "window_start"], *window_aggs
    )
    latest_window = F.max(struct("window_start", *_WINDOW_AGGREGATES))
    partials = _aggregate_partials(
        window_partials,
        ["slot"],
        *(
            latest_window[name].alias(name)
            for name in ("window_start", *_WINDOW_AGGREGATES)
        ),
    )
    partials = partials.drop("slot")
    return _merge_adjacent_spells(
        (
            partials
            if previous_spells is None
            else partials.union(previous_spells.select(*partials.columns))
        ),
        gap_seconds,
    )


def is_closed(
    now_micros: int | None, gap_seconds: int = INACTIVITY_GAP_SECONDS
) -> Column:
    """Return whether a spell has timed out, so that no event arriving at or after ``now_micros`` can extend it."""
    return (
        lit(now_micros).cast("bigint") - unix_micros("last_arrival")
        >= gap_seconds * MICROS_PER_SECOND
    )


def _merge_adjacent_spells(partials: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each session's partial spells that are less than ``gap_seconds`` apart."""
    arrival_window = Window.partitionBy("session_id").orderBy(*_FIRST_EVENT_COLUMNS)
    previous_arrival = F.max("last_arrival").over(
        arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_after_gap = (
        micros_between(previous_arrival, "first_arrival")
        >= gap_seconds * MICROS_PER_SECOND
    )
    latest_window_start = F.max("window_start").over(
        Window.partitionBy("session_id", "spell")
    )
    numbered = (
        partials.withColumn("after_gap", is_after_gap)
        .withColumn("spell", count_if("after_gap").over(arrival_window))
        .withColumn("is_latest", col("window_start") == latest_window_start)
    )
    latest_window_aggs = (
        agg_func(when(col("is_latest"), col(name))).alias(name)
        for name, agg_func in _WINDOW_AGGREGATES.items()
    )
    spells = _aggregate_partials(
        numbered,
        ["spell"],
        F.max("window_start").alias("window_start"),
        *latest_window_aggs,
    )
    return spells.drop("spell").withColumn(
        "time_on_page", col("last_second") - col("first_second")
    )


def _aggregate_partials(
    partials: DataFrame, group_keys: list[str], *window_features: Column
) -> DataFrame:
    first_event = F.min(struct(*_FIRST_EVENT_COLUMNS))
    return partials.groupBy("session_id", *group_keys).agg(
        *(first_event[name].alias(name) for name in _FIRST_EVENT_COLUMNS),
        F.max("last_arrival").alias("last_arrival"),
        F.sum("n_events").alias("n_events"),
        F.max("purchased").alias("purchased"),
        *window_features,
    )
