"""Incrementally merged tables that include every event, however late it arrives.

With unbounded lateness, no watermark can evict state, so Spark's state store would grow indefinitely. Instead, the
output table holds the state: each micro-batch is aggregated separately and merged with the matching stored rows.
Every table is keyed by window first, so a merge reads only the hours present in its batch.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from buysignal.functions.events import has
from buysignal.operators.features import (
    SESSION_WINDOW_KEYS,
    USER_WINDOW_KEYS,
    merge_session_partials,
    merge_user_activity,
    session_partials,
    user_activity,
)
from buysignal.operators.intent import (
    ALERT_SCHEMA,
    INTENT_STATE_SCHEMA,
    update_intent_state,
    to_intent_updates,
)
from buysignal.operators.scoring import score_features
from buysignal.operators.snapshots import last_usable_model
from buysignal.operators.wire import FEATURE_KEYS, decode_events
from buysignal.schemas import FEATURES, LIVE_MODEL, SESSION_FEATURES
from buysignal.sources.commit_table import COMPACT_EVERY, CommitTable
from buysignal.sources.keyed_table import KeyedTable
from buysignal.sources.model_store import ModelStore
from buysignal.sources.scratch import materialize
from buysignal.streaming.control import DEFAULT_TRIGGER, for_each_batch

_SPAN_SCHEMA = "first_second BIGINT, last_second BIGINT"
_USER_ACTIVITY_SCHEMA = f"window_start BIGINT, user_id BIGINT, n_events BIGINT, mean_gap_seconds DOUBLE, {_SPAN_SCHEMA}"
_SESSION_SCORES_SCHEMA = f"{SESSION_FEATURES}, {_SPAN_SCHEMA}, model_ready BOOLEAN, purchase_probability DOUBLE"
_ALERTS_SCHEMA = f"window_start BIGINT, session_id STRING, {ALERT_SCHEMA}"


class MergedTable(ABC):
    """Base class for merging a stream into a keyed table. Micro-batch ``n`` is written as commit ``n``."""

    table: KeyedTable

    def start(
        self, stream_df: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> list[StreamingQuery]:
        """Start the streaming query that keeps the table up to date."""
        return [
            for_each_batch(
                self.prepare(stream_df),
                self.apply,
                f"{self.table.path}/_checkpoint",
                trigger,
            )
        ]

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a prepared micro-batch, skipping it if it is already committed."""
        if not self.table.has(batch_id):
            self.table.write(self.changed_rows(batch_df), batch_id)

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Select the rows and columns of the stream needed for the merge."""

    @abstractmethod
    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        """Return the updated state for every key in the batch."""


class LiveUserActivity(MergedTable):
    """Tracks the event count and mean time between events per user and window, from a message stream."""

    def __init__(self, spark: SparkSession, output: str):
        self.table = KeyedTable(spark, output, _USER_ACTIVITY_SCHEMA, USER_WINDOW_KEYS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            decode_events(stream_df, ("user_id", "timestamp"))
            .select("user_id", "event_seconds")
            .dropna()
        )

    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        partials_df = materialize(user_activity(batch_df))
        return merge_user_activity(
            partials_df.unionByName(self.table.matching(partials_df))
        )

    def read(self) -> DataFrame:
        """Return one row per user and window."""
        return self.table.current().drop("first_second", "last_second")


class LiveSessionScores(MergedTable):
    """Tracks the purchase probability of each session's latest window, from a message stream.

    A window is rescored whenever it changes, using the latest usable model version at that time.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: ModelStore,
        output: str,
        model_id: str = LIVE_MODEL,
        compact_every: int = COMPACT_EVERY,
    ):
        self.table = KeyedTable(
            spark,
            output,
            _SESSION_SCORES_SCHEMA,
            SESSION_WINDOW_KEYS,
            compact_every,
            summarise=_get_latest_windows,
        )
        self._store, self._model_id = store, model_id

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        events_df = decode_events(stream_df, FEATURE_KEYS).select(
            "action", "session_id", "event_seconds"
        )
        return events_df.filter(has("session_id", "event_seconds"))

    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        partials_df = materialize(session_partials(batch_df))
        windows = merge_session_partials(
            partials_df.unionByName(
                self.table.matching(partials_df), allowMissingColumns=True
            )
        )
        return score_features(
            windows, last_usable_model(self._store.snapshots(), self._model_id)
        )

    def read(self) -> DataFrame:
        """Return one row per session whose latest window has been scored by a model."""
        purchased = (col("label") == 1).alias("purchased")
        scores_df = self.table.summary().filter("model_ready")
        return scores_df.select(
            "session_id", "window_start", *FEATURES, purchased, "purchase_probability"
        )


def _get_latest_windows(windows: DataFrame, *by: str) -> DataFrame:
    latest = max_by(struct(*windows.columns), struct("window_start", "commit"))
    return (
        windows.groupBy("session_id", *by)
        .agg(latest.alias("latest"))
        .select("latest.*")
    )


class IntentAlerts(MergedTable):
    """Emits one alert per session window, on the first event that raises the purchase probability above 0.5.

    Events must be processed in arrival order. Alerts are appended to ``<output>/alerts``, and running totals
    are stored in ``<output>/state``.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: ModelStore,
        output: str,
        model_id: str = LIVE_MODEL,
    ):
        self.table = KeyedTable(
            spark, f"{output}/state", INTENT_STATE_SCHEMA, SESSION_WINDOW_KEYS
        )
        self.alerts = CommitTable(
            spark, f"{output}/alerts", _ALERTS_SCHEMA, COMPACT_EVERY
        )
        self._store, self._model_id = store, model_id

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return to_intent_updates(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Alerts are recorded in the same commit as the state, so a failure between the two writes cannot lose any.
        super().apply(batch_df, batch_id)
        alerts_df = self.table.read_commit(batch_id).filter(has("alert"))
        self.alerts.write(alerts_df.select(*SESSION_WINDOW_KEYS, "alert.*"), batch_id)

    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        previous_state_df = self.table.matching(
            materialize(batch_df.select(*SESSION_WINDOW_KEYS).distinct())
        )
        return update_intent_state(
            batch_df,
            previous_state_df,
            last_usable_model(self._store.snapshots(), self._model_id),
        )

    def read(self) -> DataFrame:
        """Return all alerts so far, each with its triggering event and the feature values at that time."""
        return self.alerts.read().drop("commit")
