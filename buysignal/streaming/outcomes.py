"""Attribute delayed purchase outcomes to scoring requests by matching the request and event streams.

A stream-stream join would pair every request in a high-volume session with each of its purchases, and would delay
unmatched requests until the watermark passes. Instead, each request is written immediately and upserted if a
purchase arrives later. The table is correct for all input processed so far, regardless of which stream is ahead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, unix_micros
from pyspark.sql.streaming import StreamingQuery

from buysignal.functions.clock import MICROS_PER_SECOND
from buysignal.functions.events import has
from buysignal.operators.joins import lookup_join
from buysignal.operators.outcomes import (
    HORIZON_SECONDS,
    session_purchases,
    with_next_purchase,
)
from buysignal.operators.validation import validate_requests
from buysignal.sources.commit_table import COMPACT_EVERY, CommitTable
from buysignal.sources.keyed_table import KeyedTable
from buysignal.sources.scratch import cached
from buysignal.streaming.control import DEFAULT_TRIGGER, for_each_batch

_REQUEST_COLUMNS = ("request_id", "session_id", "requested_micros")
_OUTCOMES_SCHEMA = """
    request_id BIGINT, session_id STRING, requested_micros BIGINT, converted BOOLEAN, purchase_record_id BIGINT,
    ms_to_purchase BIGINT"""
_PURCHASES_SCHEMA = "session_id STRING, record_id BIGINT, arrived_micros BIGINT"


class RequestOutcomes:
    """Maintains request outcomes in ``<output>/outcomes`` and the purchase history in ``<output>/purchases``."""

    def __init__(
        self, spark: SparkSession, output: str, horizon: int = HORIZON_SECONDS
    ):
        self.table = KeyedTable(
            spark,
            f"{output}/outcomes",
            _OUTCOMES_SCHEMA,
            ["request_id"],
            time="requested_micros",
            time_unit=MICROS_PER_SECOND,
        )
        self.purchases = CommitTable(
            spark, f"{output}/purchases", _PURCHASES_SCHEMA, COMPACT_EVERY
        )
        self._checkpoint = f"{output}/_checkpoint"
        self._horizon = horizon

    def start(
        self, requests: DataFrame, events: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> list[StreamingQuery]:
        """Start a streaming query over purchases and valid requests that have a session id."""
        valid_requests = validate_requests(requests).filter(
            col("valid") & has("session_id")
        )
        valid_requests = valid_requests.withColumn(
            "requested_micros", unix_micros("requested_at")
        ).select(*_REQUEST_COLUMNS)
        combined = valid_requests.unionByName(
            session_purchases(events), allowMissingColumns=True
        )
        return [for_each_batch(combined, self._apply, self._checkpoint, trigger)]

    def read(self) -> DataFrame:
        """Return one row per request with its current ``converted`` flag, matched purchase and time to purchase."""
        return self.table.current().drop("session_id", "requested_micros")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            return
        horizon_micros = self._horizon * MICROS_PER_SECOND
        with cached(batch):
            self.purchases.write(batch.filter(has("record_id")), batch_id)
            time_micros = coalesce("requested_micros", "arrived_micros")
            min_time, max_time = batch.agg(
                F.min(time_micros), F.max(time_micros)
            ).first()
            if min_time is None:
                return
            # Only rows within this batch's horizon can match. These filters are pushed down to the Parquet scans.
            recent_outcomes = self.table.during(min_time - horizon_micros, max_time)
            purchases = self.purchases.read().filter(
                col("arrived_micros").between(
                    min_time - horizon_micros, max_time + horizon_micros
                )
            )
            to_rematch = _get_requests_to_rematch(
                recent_outcomes, self.purchases.read_commit(batch_id)
            )
            pending_requests = (
                batch.filter(has("request_id"))
                .select(*_REQUEST_COLUMNS)
                .union(to_rematch)
                .distinct()
            )
            self.table.write(
                with_next_purchase(pending_requests, purchases, self._horizon), batch_id
            )


def _get_requests_to_rematch(
    outcomes: DataFrame, new_purchases: DataFrame
) -> DataFrame:
    """Return stored requests whose session has a new purchase, excluding those matched to an earlier purchase."""
    first_purchases = new_purchases.groupBy("session_id").agg(
        F.min("arrived_micros").alias("arrived_micros")
    )
    # A match is only ever replaced by an earlier purchase, so a request's minimum ms_to_purchase is its current value.
    requests = (
        lookup_join(outcomes, first_purchases, ["session_id"], "buyer")
        .filter(has("buyer"))
        .groupBy(*_REQUEST_COLUMNS, "buyer.arrived_micros")
        .agg(F.min("ms_to_purchase").alias("wait_ms"))
    )
    has_earlier_match = col("requested_micros") + (col("wait_ms") + 1) * 1000 <= col(
        "arrived_micros"
    )
    return requests.filter(~has_earlier_match.eqNullSafe(True)).select(
        *_REQUEST_COLUMNS
    )
