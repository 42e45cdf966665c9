"""Streaming sessionization, with a live table of active sessions and a history of those closed by inactivity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from buysignal.operators.scoring import score_features
from buysignal.operators.spells import (
    INACTIVITY_GAP_SECONDS,
    SPELL_SCHEMA,
    is_closed,
    sessionise_spells,
)
from buysignal.schemas import FEATURES, LIVE_MODEL
from buysignal.sources.commit_table import CommitTable
from buysignal.sources.model_store import ModelStore
from buysignal.sources.scratch import materialize
from buysignal.sources.state_table import StateTable
from buysignal.streaming.control import DEFAULT_TRIGGER, for_each_batch

EVENT_COLUMNS = ("record_id", "arrived_at", "action", "session_id", "event_time")

_SCORED_PERIODS_SCHEMA = (
    f"{SPELL_SCHEMA}, model_ready BOOLEAN, purchase_probability DOUBLE"
)


class LiveSessions:
    """Maintains open activity periods in the ``live`` table and appends each one to ``history`` when it closes.

    A period closes once an event from any session arrives ``quiet`` seconds after the period's last event.
    Micro-batches must be in arrival order. Each one rewrites all open periods, scored with the current model, without
    reading or rewriting the history. Its cost therefore scales with current traffic rather than history size.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: ModelStore,
        live: str,
        history_path: str,
        quiet: int = INACTIVITY_GAP_SECONDS,
        model_id: str = LIVE_MODEL,
    ):
        if quiet < 1:
            raise ValueError("the quiet time must be at least a second")
        self.live = StateTable(spark, live, _SCORED_PERIODS_SCHEMA)
        self.history = CommitTable(spark, history_path, _SCORED_PERIODS_SCHEMA)
        self._store = store
        self._head = store.head(model_id)
        self._quiet = quiet

    def start(
        self, events: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> list[StreamingQuery]:
        """Start sessionizing a stream of decoded events."""
        return [
            for_each_batch(
                events.select(*EVENT_COLUMNS),
                self.apply,
                f"{self.live.path}/_checkpoint",
                trigger,
            )
        ]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. The live table is committed last, so a retried batch closes the same periods."""
        if self.live.covers(batch_id):
            return
        self._head = self._store.refresh(self._head)
        periods = materialize(
            score_features(
                sessionise_spells(batch, self.live.read(), self._quiet),
                self._head.model,
            )
        )
        # The most recently active period is always open, so the live table retains the latest arrival time.
        closed = is_closed(
            periods.agg(F.max(unix_micros("last_arrival"))).first()[0], self._quiet
        )
        self.history.write(periods.filter(closed), batch_id)
        self.live.replace(periods.filter(~closed), batch_id)

    def read(self) -> DataFrame:
        """Return all open and closed activity periods, each with the features and score of its latest window."""
        window_columns = ("window_start", *FEATURES, "purchase_probability")
        history, live = (
            df.select(
                "session_id",
                "first_record_id",
                "n_events",
                "purchased",
                lit(closed).alias("closed"),
                *window_columns,
            )
            for df, closed in ((self.history.read(), True), (self.live.read(), False))
        )
        return history.union(live)
