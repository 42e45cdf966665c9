"""Deduplicate client retries in the event stream so they do not inflate click and purchase counts in training."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from buysignal.functions.clock import MICROS_PER_SECOND
from buysignal.operators.retries import (
    DEDUP_STATE_SCHEMA,
    RETRY_HORIZON_SECONDS,
    is_retry,
    last_copies,
    link_retries,
)
from buysignal.schemas import WEB_EVENTS
from buysignal.sources.commit_table import (
    COMPACT_EVERY,
    CommitTable,
    append_by_condition,
)
from buysignal.sources.scratch import materialize
from buysignal.sources.state_table import StateTable
from buysignal.streaming.control import DEFAULT_TRIGGER, for_each_batch

_RETRIES_SCHEMA = f"{WEB_EVENTS}, previous_record_id BIGINT"


@dataclass(frozen=True)
class RetryRule:
    """An event is a retry if a previously seen duplicate arrived within ``horizon`` seconds of it.

    Topic partitions are consumed at different rates, especially while catching up on a backlog. ``lag`` is how many
    seconds an event may trail the latest arrival in earlier micro-batches with duplicate detection still guaranteed.
    Beyond that a retry may go undetected, but an event that is not a retry is never dropped.
    """

    horizon: int = RETRY_HORIZON_SECONDS
    lag: int = 0

    def __post_init__(self):
        if self.horizon < 0:
            raise ValueError(
                "the time within which a copy is a retry cannot be negative"
            )
        if not 0 <= self.lag <= self.horizon:
            raise ValueError(
                "the lag must lie between 0 and the time within which a copy is a retry"
            )


class RetryState:
    """Stores the latest occurrence of each recent event for deduplication across micro-batches.

    An entry expires once it trails the latest arrival by more than horizon plus lag. Expiry uses server time only,
    so no event is dropped for being late or having a bad timestamp, and client clock skew cannot evict the state.
    The state directory holds arrivals for about twice that retention period.
    """

    def __init__(self, spark: SparkSession, path: str, rule: RetryRule):
        self.state = StateTable(spark, path, DEDUP_STATE_SCHEMA)
        self._horizon = rule.horizon
        self._wait = (rule.horizon + rule.lag) * MICROS_PER_SECOND

    def judge(
        self, batch: DataFrame, batch_id: int, handler: Callable[[DataFrame], None]
    ) -> None:
        """Add ``previous_record_id`` to the batch and pass it to ``handler``, unless it was already fully processed.

        State is updated only after the handler returns, so replaying a failed batch gives the same result.
        """
        if self.state.covers(batch_id):
            return
        seen_events = None
        max_arrivals = [batch.agg(F.max(unix_micros("arrived_at"))).first()[0]]
        if (expires_at := self.state.lasts_until()) is not None:
            max_arrivals.append(expires_at - self._wait)
            seen_events = self.state.read().filter(
                col("arrived_at") >= timestamp_micros(lit(expires_at - 2 * self._wait))
            )
        handler(link_retries(batch, seen_events, self._horizon))
        if max_arrivals[0] is not None:
            now = max(max_arrivals)
            self.state.add(
                last_copies(batch, now - self._wait),
                batch_id,
                now=now,
                until=now + self._wait,
            )


class RetryFilter:
    """Routes each event, unchanged and without buffering, to ``<output>/events`` or, if a retry, ``<output>/retries``.

    If micro-batches are in arrival order, the result is independent of batch boundaries. If they overlap by up to
    ``lag`` seconds, the first occurrence processed is kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        horizon: int = RETRY_HORIZON_SECONDS,
        lag: int = 0,
    ):
        self._memory = RetryState(spark, f"{output}/state", RetryRule(horizon, lag))
        self.kept = CommitTable(spark, f"{output}/events", WEB_EVENTS)
        self.retries, self.state = retry_table(spark, output), self._memory.state
        self._checkpoint = f"{output}/_checkpoint"

    def start(
        self, events: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> list[StreamingQuery]:
        """Start deduplicating a stream of decoded events."""
        return [for_each_batch(events, self.apply, self._checkpoint, trigger)]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Detect retries in a micro-batch and append to both tables in a single write."""

        def route_events(flagged_events: DataFrame) -> None:
            append_by_condition(
                flagged_events, ~is_retry(), self.kept, self.retries, batch_id
            )

        self._memory.judge(batch, batch_id, route_events)

    def outcomes(self) -> DataFrame:
        """Return the ``record_id``, ``kept`` flag and ``previous_record_id`` of every event in both tables."""
        deduplicated = self.kept.read().select("record_id", lit(True).alias("kept"))
        retries = self.retries.read().select(
            "record_id", lit(False).alias("kept"), "previous_record_id"
        )
        return deduplicated.unionByName(retries, allowMissingColumns=True)


class InlineRetryFilter:
    """Filters out retries inside another job and records them in ``<base_dir>/retries``.

    Unlike an upstream ``RetryFilter``, it stores no second copy of the events and adds no trigger interval of latency.
    """

    def __init__(self, spark: SparkSession, base_dir: str, rule: RetryRule):
        self._memory = RetryState(spark, f"{base_dir}/last_copies", rule)
        self._retries = retry_table(spark, base_dir)

    def has_begun(self, batch_id: int) -> bool:
        """Return whether the batch's retries are committed, in which case a replay must contain the same rows."""
        return batch_id < self._retries.next_commit()

    def apply(
        self, batch: DataFrame, batch_id: int, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``handler`` with the deduplicated micro-batch. After a failure it may receive the same rows again."""

        def route_events(linked_events: DataFrame) -> None:
            flagged_events = materialize(linked_events)
            self._retries.write(
                flagged_events.filter(is_retry()).withColumn("batch_id", lit(batch_id)),
                batch_id,
            )
            handler(
                flagged_events.filter(~is_retry()).drop("previous_record_id"), batch_id
            )

        # Retry detection scans the batch several times, so materialize it to avoid repeating any message decoding.
        self._memory.judge(materialize(batch), batch_id, route_events)


def retry_table(spark: SparkSession, base_dir: str) -> CommitTable:
    """Return the table of retries under a filter's output directory or a trainer's checkpoint directory."""
    return CommitTable(
        spark, f"{base_dir}/retries", _RETRIES_SCHEMA, COMPACT_EVERY, may_free=True
    )
