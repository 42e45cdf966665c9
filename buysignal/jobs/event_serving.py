"""Serve predictions from server-side events, using any stored model regardless of the features it was trained on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds

from buysignal.functions.clock import WINDOW_SECONDS, period_start
from buysignal.operators.feature_lists import PRIOR_FEATURES
from buysignal.operators.request_features import (
    score_request_features,
    with_point_in_time_features,
)
from buysignal.sources.commit_table import (
    COMPACT_EVERY,
    CommitTable,
    filter_new_records,
)
from buysignal.sources.model_store import ModelStore
from buysignal.sources.scratch import materialize, scratch_scope

_RESPONSE_SCHEMA = "request_id BIGINT, model_ready BOOLEAN, version BIGINT, purchase_probability DOUBLE"
_FEATURE_SCHEMA = ", ".join(f"{name} DOUBLE" for name in PRIOR_FEATURES)


class EventServing:
    """Scores requests and writes the responses to ``output``, along with their input features for auditing.

    Client-supplied parameters are ignored, so no request is invalid. ``window_seconds`` should match the
    trainer's. See ``score_request_features`` for ``point_in_time``.
    """

    def __init__(
        self,
        store: ModelStore,
        output: str,
        point_in_time: bool = False,
        window_seconds: int = WINDOW_SECONDS,
    ):
        if window_seconds < 1:
            raise ValueError("the window must last at least a second")
        self.answers = CommitTable(
            store.table.spark,
            output,
            f"{_RESPONSE_SCHEMA}, {_FEATURE_SCHEMA}",
            COMPACT_EVERY,
            "request_id",
        )
        self._store = store
        self._point_in_time = point_in_time
        self._window_seconds = window_seconds

    def append(self, requests: DataFrame, events: DataFrame) -> None:
        """Score requests with an unseen ``request_id`` and append the responses in a single commit.

        Responses are never updated, so the events should be complete up to the latest request. A pushed-down filter
        limits the event scan to the windows from the earliest new request to the latest.
        """
        request_keys = requests.select(
            "request_id", "requested_at", "model_id", "session_id"
        )
        with scratch_scope():
            new_requests = materialize(
                filter_new_records(request_keys, "request_id", self.answers)
            )
            window_start = period_start(
                unix_seconds("requested_at"), self._window_seconds
            )
            min_start, max_start = new_requests.agg(
                F.min(window_start), F.max(window_start)
            ).first()
            if min_start is None:
                return
            start, end = (
                timestamp_seconds(lit(second))
                for second in (min_start, max_start + self._window_seconds)
            )
            events_in_range = events.filter(
                (col("event_time") >= start) & (col("event_time") < end)
            )
            request_features = with_point_in_time_features(
                new_requests, events_in_range, self._window_seconds
            )
            self.answers.append(
                score_request_features(
                    request_features, self._store.snapshots(), self._point_in_time
                )
            )

    def read(self) -> DataFrame:
        """Return all stored responses."""
        return self.answers.read().drop("commit")
