"""Data quality reports: rejected posts, late and duplicate events, and sessions split across batches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    min_by,
    substring_index,
    unix_seconds,
    when,
)

from buysignal.functions.clock import WINDOW_SECONDS, hour_start, window_start
from buysignal.functions.events import LATENESS_SECONDS, has, is_action, revenue
from buysignal.functions.numbers import sum_or_zero
from buysignal.operators.features import SESSION_WINDOW_KEYS, session_features
from buysignal.operators.ranking import with_percentiles
from buysignal.operators.validation import validate_posts

# Events have no id, so two events are duplicates when they match on all of these columns.
_DEDUP_KEYS = ("user_id", "url", "action", "session_id", "event_time", "amount")


def rejection_report(posts: DataFrame) -> DataFrame:
    """Report the request count, share and an example per UTC hour and ``outcome`` (``accepted`` or the first error)."""
    outcome = when(col("accepted"), "accepted").otherwise(
        substring_index("errors", ",", 1)
    )
    counts = (
        validate_posts(posts)
        .select(
            "request_id",
            hour_start(unix_seconds("received_at")),
            outcome.alias("outcome"),
        )
        .distinct()
        .groupBy("hour_start", "outcome")
        .agg(
            count("*").alias("n_requests"),
            F.min("request_id").alias("example_request_id"),
        )
    )
    share = col("n_requests") / F.sum("n_requests").over(
        Window.partitionBy("hour_start")
    )
    return counts.select(
        "hour_start",
        "outcome",
        "n_requests",
        share.alias("share"),
        "example_request_id",
    )


def lateness_report(
    events: DataFrame,
    lateness_seconds: int = LATENESS_SECONDS,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Report exact delay percentiles and counts of untimestamped, future-dated, late and post-window events per batch."""
    event_second = unix_seconds("event_time")
    arrival_second = unix_seconds("arrived_at")
    histogram = events.groupBy(
        "batch_id", (arrival_second - event_second).alias("delay")
    ).agg(
        count("*").alias("n_rows"),
        count_if(
            arrival_second
            >= window_start(event_second, window_seconds) + window_seconds
        ).alias("n_after_window"),
    )
    with_delay_percentiles = with_percentiles(
        histogram, ["batch_id"], "delay", {"median_delay": 50, "p99_delay": 99}
    )
    delay = col("delay")
    return with_delay_percentiles.groupBy("batch_id").agg(
        F.sum("n_rows").alias("n_events"),
        _sum_if(delay.isNull(), "n_rows").alias("n_no_time"),
        _sum_if(delay < 0, "n_rows").alias("n_ahead"),
        _sum_if(delay > lateness_seconds, "n_rows").alias("n_late"),
        F.sum("n_after_window").alias("n_after_window"),
        F.max("median_delay").alias("median_delay"),
        F.max("p99_delay").alias("p99_delay"),
        F.max(delay).alias("max_delay"),
    )


def duplicate_report(
    events: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Report duplicate events per window and how much they inflate the totals. The lowest record id is the original.

    Uses only aggregations, so any number of duplicates of an event is reduced to one row per task and batch.
    """
    batch_counts = (
        events.filter(has("event_time"))
        .groupBy(*_DEDUP_KEYS, "batch_id")
        .agg(count("*").alias("n"), F.min("record_id").alias("first_record"))
    )
    duplicate_counts = batch_counts.groupBy(*_DEDUP_KEYS).agg(
        (F.sum("n") - 1).alias("n_repeats"),
        (F.sum("n") - min_by("n", "first_record")).alias("n_cross_batch"),
    )
    return duplicate_counts.groupBy(
        window_start(unix_seconds("event_time"), window_seconds)
    ).agg(
        F.sum(col("n_repeats") + 1).alias("n_events"),
        F.sum("n_repeats").alias("n_repeats"),
        _sum_if(is_action("click"), "n_repeats").alias("repeated_clicks"),
        _sum_if(is_action("purchase"), "n_repeats").alias("repeated_purchases"),
        F.sum("n_cross_batch").alias("n_cross_batch"),
        sum_or_zero(revenue() * col("n_repeats")).alias("repeated_amount"),
    )


def fragmentation_report(
    events: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count, per batch, the feature rows whose session window spans several batches and those mislabelled as a result.

    The window functions process one row per batch and session window, regardless of the session's event count.
    """
    batch_features = session_features(events, ["batch_id"], window_seconds)
    session_window = Window.partitionBy(*SESSION_WINDOW_KEYS)
    flagged = batch_features.select(
        "batch_id",
        (count("*").over(session_window) > 1).alias("is_split"),
        (col("label") < F.max("label").over(session_window)).alias("is_mislabelled"),
        (
            F.sum("clicks_in_session").over(session_window) - col("clicks_in_session")
        ).alias("clicks_elsewhere"),
    )
    return flagged.groupBy("batch_id").agg(
        count("*").alias("n_rows"),
        count_if("is_split").alias("n_split"),
        count_if("is_mislabelled").alias("n_mislabelled"),
        F.sum("clicks_elsewhere").alias("clicks_elsewhere"),
    )


def _sum_if(condition: Column, column: str) -> Column:
    return sum_or_zero(when(condition, col(column)))
