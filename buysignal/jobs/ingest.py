"""Ingest posted events, routing valid ones to the event log and invalid ones to quarantine."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from buysignal.jobs.outbox import Outbox
from buysignal.operators.validation import validate_posts
from buysignal.operators.wire import decode_events, event_message
from buysignal.schemas import ACTIONS
from buysignal.sources.commit_table import (
    COMPACT_EVERY,
    CommitTable,
    append_by_condition,
    filter_new_records,
)
from buysignal.sources.topic import publish_messages, read_lines

_EVENT_LOG_SCHEMA = "request_id BIGINT, appended_at TIMESTAMP, value STRING"
_QUARANTINE_SCHEMA = (
    "request_id BIGINT, received_at TIMESTAMP, body STRING, reason STRING"
)
_EVENT_COLUMNS = ("user_id", "url", "action", "session_id", "event_seconds", "amount")


class Ingest:
    """Manages the event log at ``<output>/events`` and the quarantine table at ``<output>/quarantine``.

    A trainer can stream directly from the log directory. If ``topic`` is given, an ``Outbox`` forwards each log
    commit to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        topic: str | None = None,
        actions: Sequence[str] = ACTIONS,
        purchase_needs_amount: bool = False,
    ):
        self.output = output
        self.log = event_log(spark, f"{output}/events")
        self.quarantine = CommitTable(
            spark,
            f"{output}/quarantine",
            _QUARANTINE_SCHEMA,
            COMPACT_EVERY,
            "request_id",
        )
        self.outbox = Outbox(self.log, topic) if topic else None
        self._rules = {
            "actions": actions,
            "purchase_needs_amount": purchase_needs_amount,
        }

    def append(self, posts: DataFrame) -> None:
        """Validate and route posts, deduplicating by ``request_id`` within and across calls."""
        validated = validate_posts(
            filter_new_records(posts, "request_id", self.log, self.quarantine),
            **self._rules,
        )
        output_cols = {
            "appended_at": col("received_at"),
            "value": event_message(validated),
            "reason": col("errors"),
        }
        append_by_condition(
            validated.withColumns(output_cols),
            col("accepted"),
            self.log,
            self.quarantine,
        )
        if self.outbox:
            self.outbox.forward()

    def events(self) -> DataFrame:
        """Read the log and return the ``request_id`` and decoded fields of each accepted request."""
        return decode_events(self.log.read()).select("request_id", *_EVENT_COLUMNS)

    def outcomes(self) -> DataFrame:
        """Return all requests from both tables, with an ``accepted`` flag and the event fields of accepted ones."""
        accepted = self.events().select(
            "request_id", lit(True).alias("accepted"), *_EVENT_COLUMNS
        )
        rejected = self.quarantine.read().select(
            "request_id", lit(False).alias("accepted")
        )
        return accepted.unionByName(rejected, allowMissingColumns=True)


def event_log(spark: SparkSession, path: str) -> CommitTable:
    """Return the table of accepted requests and their messages."""
    return CommitTable(spark, path, _EVENT_LOG_SCHEMA, COMPACT_EVERY, "request_id")


def republish(events: DataFrame, topic: str) -> None:
    """Publish archived events to a topic or a directory of line-delimited files, without validation."""
    publish_messages(events.select(event_message(events).alias("value")), topic)


def republish_with_receipts(events: DataFrame, topic: str) -> DataFrame:
    """Call ``republish`` and return each ``record_id`` with its ``message``, which is cheaper to re-encode than to cache."""
    republish(events, topic)
    return events.select("record_id", event_message(events).alias("message"))


def read_delivered_events(spark: SparkSession, topic_dir: str) -> DataFrame:
    """Return each distinct event in a line-delimited file topic, with its message count as ``n_messages``."""
    return (
        decode_events(read_lines(spark, topic_dir))
        .groupBy(*_EVENT_COLUMNS)
        .agg(count("*").alias("n_messages"))
    )
