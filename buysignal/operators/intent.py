"""Detect the first event at which an active session's purchase probability exceeds 0.5."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, min_by, struct, when

from buysignal.functions.events import has, is_action
from buysignal.functions.logistic import margin, sigmoid
from buysignal.model import Model
from buysignal.operators.features import SESSION_WINDOW_KEYS, assign_windows
from buysignal.operators.ordered import (
    running_max,
    lowest,
    with_running_aggregates,
    total,
)
from buysignal.schemas import FEATURES
from buysignal.sources.scratch import materialize

ALERT_SCHEMA = "record_id BIGINT, clicks_in_session BIGINT, time_on_page BIGINT, purchase_probability DOUBLE"

# A session window is marked as settled after a purchase or an alert, which suppresses further alerts.
INTENT_STATE_SCHEMA = f"""
    window_start BIGINT, session_id STRING, clicks BIGINT, first_second BIGINT, last_second BIGINT,
    settled BOOLEAN, alert STRUCT<{ALERT_SCHEMA}>"""

_ARRIVAL_ORDER = ("arrived_at", "record_id")


def to_intent_updates(events: DataFrame) -> DataFrame:
    """Convert each event with a session ID and an event time into a state update for its session window."""
    return assign_windows(events.filter(has("session_id"))).select(
        *SESSION_WINDOW_KEYS,
        *_ARRIVAL_ORDER,
        is_action("click").cast("bigint").alias("clicks"),
        col("second").alias("first_second"),
        col("second").alias("last_second"),
        is_action("purchase").alias("settled"),
    )


def update_intent_state(
    updates: DataFrame, previous_state: DataFrame, model: Model | None
) -> DataFrame:
    """Apply updates from ``to_intent_updates`` and return each window's new state, with any new ``alert``.

    ``previous_state`` holds the state of previously seen windows. No alerts are raised if ``model`` is None.
    """
    # Previous state rows have a null arrival time, so they sort before the updates and seed the running aggregates.
    timeline = materialize(
        updates.unionByName(previous_state.drop("alert"), allowMissingColumns=True)
    )
    running_state = with_running_aggregates(
        timeline,
        SESSION_WINDOW_KEYS,
        _ARRIVAL_ORDER,
        inclusive=True,
        clicks_in_session=total(col("clicks")),
        earliest=lowest(col("first_second")),
        latest=running_max(col("last_second")),
        is_settled=running_max(col("settled")),
    ).withColumn("time_on_page", col("latest") - col("earliest"))

    z = margin(model or Model())
    should_alert = has("record_id") & ~col("is_settled") & (z > 0)
    alert = struct("record_id", *FEATURES, sigmoid(z).alias("purchase_probability"))
    return running_state.groupBy(*SESSION_WINDOW_KEYS).agg(
        F.sum("clicks").alias("clicks"),
        F.min("first_second").alias("first_second"),
        F.max("last_second").alias("last_second"),
        bool_or(col("settled") | should_alert).alias("settled"),
        min_by(alert, when(should_alert, struct(*_ARRIVAL_ORDER))).alias("alert"),
    )
