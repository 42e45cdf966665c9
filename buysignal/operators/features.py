"""Session and user features over tumbling event-time windows.

Only events without a timestamp are dropped: events are not deduplicated, and null session ids form one group.
The core features are plain aggregates, so partial aggregation reduces a hot session to one row per task before any shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    weekday,
    when,
)

from buysignal.functions.clock import (
    WINDOW_SECONDS,
    event_second,
    utc_date,
    window_start,
)
from buysignal.functions.events import is_action, section
from buysignal.operators.joins import as_of_join
from buysignal.operators.ordered import with_running_aggregates, total
from buysignal.schemas import FEATURES
from buysignal.sources.scratch import materialize

SESSION_WINDOW_KEYS = ("window_start", "session_id")
USER_WINDOW_KEYS = ("window_start", "user_id")

# Chronological sort key for events. The archive's record number breaks ties.
EVENT_ORDER = ("event_time", "record_id")


def assign_windows(
    events: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Drop events without a timestamp, and add ``second`` (event time in whole seconds) and ``window_start``."""
    second = event_second(events)
    timestamped_events = events.filter(second.isNotNull())
    return timestamped_events.withColumns(
        {"second": second, "window_start": window_start(second, window_seconds)}
    )


def session_aggregates(second: Column) -> list[Column]:
    """Return the ``clicks_in_session``, ``time_on_page`` and ``label`` aggregates for a group of events.

    ``time_on_page`` spans all events, including the purchase, so it partly leaks the label. Accuracy on these
    features therefore overstates predictive performance; ``pre_purchase_features`` avoids this leakage.
    """
    return [
        count_if(is_action("click")).alias("clicks_in_session"),
        (F.max(second) - F.min(second)).alias("time_on_page"),
        F.max(is_action("purchase").cast("int")).alias("label"),
    ]


def session_features(
    events: DataFrame,
    group_cols: Sequence[str] = (),
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Build one feature row per session, window and ``group_cols``.

    With ``group_cols=["batch_id"]`` these are the rows used by online learning: sessions are also split at
    micro-batch boundaries, and a partial session without the purchase has label 0.
    """
    grouped = assign_windows(events, window_seconds).groupBy(
        *group_cols, *SESSION_WINDOW_KEYS
    )
    return grouped.agg(*session_aggregates(col("second")))


def feature_points(
    features: DataFrame, group_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Aggregate feature rows into points: distinct combinations of features and label, weighted by ``n_rows``.

    Points are sufficient for fitting and evaluation, and their cardinality is low: the duration is bounded by
    the window length in seconds, and it takes about k * k / 2 clicks to produce k distinct click counts. The
    number of points therefore grows at most with the square root of the event volume.
    """
    return features.groupBy(*group_cols, *FEATURES, "label").agg(
        count("*").alias("n_rows")
    )


def unpivot_features(
    clicks_col: str = FEATURES[0], seconds_col: str = FEATURES[1]
) -> Column:
    """Return a ``select`` expression that unpivots the two feature columns into (``feature``, ``value``) rows."""
    return explode(
        map_from_arrays(lit(list(FEATURES)), array(clicks_col, seconds_col))
    ).alias("feature", "value")


def session_partials(
    events: DataFrame,
    group_cols: Sequence[str] = (),
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Compute mergeable partial session aggregates, storing the duration as ``first_second`` and ``last_second``."""
    return (
        assign_windows(events, window_seconds)
        .groupBy(*group_cols, *SESSION_WINDOW_KEYS)
        .agg(
            count_if(is_action("click")).alias("clicks_in_session"),
            F.min("second").alias("first_second"),
            F.max("second").alias("last_second"),
            F.max(is_action("purchase").cast("int")).alias("label"),
        )
    )


def merge_session_partials(partials: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial aggregates per session window, adding ``time_on_page`` and any extra aggregates."""
    merged = partials.groupBy(*SESSION_WINDOW_KEYS).agg(
        F.sum("clicks_in_session").alias("clicks_in_session"),
        F.min("first_second").alias("first_second"),
        F.max("last_second").alias("last_second"),
        F.max("label").alias("label"),
        *extra_aggs,
    )
    return merged.withColumn("time_on_page", col("last_second") - col("first_second"))


def user_activity(events: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Compute ``n_events``, ``mean_gap_seconds`` between events, and the first and last second per user and window."""
    second = col("second")
    event_partials = assign_windows(events, window_seconds).withColumns(
        {"n_events": lit(1), "first_second": second, "last_second": second}
    )
    return merge_user_activity(event_partials)


def merge_user_activity(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates per user and window. The mean gap is null for a single event."""
    merged = partials.groupBy(*USER_WINDOW_KEYS).agg(
        F.sum("n_events").alias("n_events"),
        F.min("first_second").alias("first_second"),
        F.max("last_second").alias("last_second"),
    )
    span = col("last_second") - col("first_second")
    return merged.withColumn("mean_gap_seconds", try_divide(span, col("n_events") - 1))


def with_prior_flag(
    events: DataFrame,
    group_cols: Sequence[str] = (),
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Apply ``assign_windows`` and flag events before their session window's first purchase as ``is_prior``.

    Messages have no record number to break ties, so for them a purchase sorts first within its second.
    """
    windowed_events = assign_windows(events, window_seconds).withColumn(
        "is_other", ~is_action("purchase")
    )
    order_cols = (
        EVENT_ORDER
        if set(EVENT_ORDER) <= set(events.columns)
        else ("second", "is_other")
    )
    purchase_count = total(is_action("purchase").cast("int"))
    events_with_counts = with_running_aggregates(
        windowed_events,
        [*group_cols, *SESSION_WINDOW_KEYS],
        order_cols,
        inclusive=True,
        purchases_so_far=purchase_count,
    )
    return events_with_counts.withColumn("is_prior", col("purchases_so_far") == 0).drop(
        "is_other", "purchases_so_far"
    )


def prior_span_seconds(is_prior: Column) -> Column:
    """Return the seconds between a group's first and last ``is_prior`` events, or 0 if there are none."""
    second = when(is_prior, col("second"))
    return coalesce(F.max(second) - F.min(second), lit(0))


def pre_purchase_features(
    events: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute session features from only the ``n_prior`` events before a window's first purchase.

    ``leaked_seconds`` is how much longer the standard ``time_on_page`` is. Rows are also grouped by ``group_cols``.
    """
    is_prior = col("is_prior")
    grouped = with_prior_flag(events, group_cols, window_seconds).groupBy(
        *group_cols, *SESSION_WINDOW_KEYS
    )
    return grouped.agg(
        count_if(is_prior).alias("n_prior"),
        count_if(is_prior & is_action("click")).alias("clicks_in_session"),
        prior_span_seconds(is_prior).alias("time_on_page"),
        (F.max("second") - F.min("second") - prior_span_seconds(is_prior)).alias(
            "leaked_seconds"
        ),
        F.max(is_action("purchase").cast("int")).alias("label"),
    )


def context_features(
    events: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return the first event's user and site ``section``, the weekday and the recency for each session window.

    ``recency_seconds`` is the time from that user's last event before the window, in any session, to the first event.
    """
    event_struct = struct(
        *EVENT_ORDER, "second", "user_id", section(col("url")).alias("section")
    )
    partials = materialize(
        assign_windows(events, window_seconds)
        .groupBy(*SESSION_WINDOW_KEYS, "user_id")
        .agg(
            F.min(event_struct).alias("first"),
            F.max("second").alias("last_second"),
            count("*").alias("n_events"),
        )
    )
    session_windows = (
        partials.groupBy(*SESSION_WINDOW_KEYS)
        .agg(F.min("first").alias("first"), F.sum("n_events").alias("n_events"))
        .select(
            *SESSION_WINDOW_KEYS,
            "first.user_id",
            "first.section",
            "first.second",
            "n_events",
        )
    )
    last_second = col("last_second")
    with_last_seen = as_of_join(
        session_windows,
        partials,
        on=["user_id"],
        at=col("window_start") - 1,
        since=last_second,
        value=last_second,
        into="seen",
    )
    return with_last_seen.select(
        *SESSION_WINDOW_KEYS,
        "user_id",
        "section",
        (weekday(utc_date(col("window_start"))) + 1).alias("day_of_week"),
        (col("second") - col("seen")).alias("recency_seconds"),
        "n_events",
    )
