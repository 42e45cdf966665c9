"""A persisted training set of scoring requests, updated incrementally as logs grow and labels mature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from buysignal.functions.clock import MICROS_PER_SECOND, hour_start
from buysignal.operators.outcomes import HORIZON_SECONDS
from buysignal.operators.point_in_time import EXAMPLE_SCHEMA, build_request_examples
from buysignal.sources.commit_table import CommitTable
from buysignal.sources.scratch import scratch_scope


class TrainingSet:
    """``build_request_examples`` output, partitioned by UTC request hour. Each commit overwrites whole partitions.

    ``is_final`` is true if the event log extended past the row's horizon when it was written. Until then, a label of 0
    may only mean that the purchase has not happened yet, so non-final rows should be excluded from training.
    """

    def __init__(self, spark: SparkSession, path: str, horizon: int = HORIZON_SECONDS):
        self.table = CommitTable(
            spark, path, f"{EXAMPLE_SCHEMA}, is_final BOOLEAN, hour_start BIGINT"
        )
        self.horizon = horizon

    def update(
        self, requests: DataFrame, events: DataFrame, rebuild: bool = False
    ) -> None:
        """Reprocess the logs from the earliest non-final hour, or from the latest stored hour if all are final.

        Assumes both logs are appended in server-time order. Use ``rebuild`` after a backfill.
        """
        if not rebuild and (resume_hour := self._first_open_hour()) is not None:
            start = timestamp_seconds(lit(resume_hour))
            requests = requests.filter(col("requested_at") >= start)
            events = events.filter(
                (col("arrived_at") >= start) | (col("event_time") >= start)
            )
        high_watermark = lit(
            events.agg(F.max(unix_micros("arrived_at"))).first()[0]
        ).cast("bigint")
        is_final = (
            high_watermark - unix_micros("requested_at")
            > self.horizon * MICROS_PER_SECOND
        ).eqNullSafe(True)
        with scratch_scope():
            examples = build_request_examples(requests, events, self.horizon)
            hourly = examples.select(
                "*",
                is_final.alias("is_final"),
                hour_start(unix_seconds("requested_at")),
            )
            self.table.append(
                hourly.hint("rebalance", "hour_start"), partition_by=["hour_start"]
            )

    def read(self) -> DataFrame:
        """Return the latest version of each hourly partition, including ``is_final`` and ``hour_start``."""
        return self.table.read_newest_partitions("hour_start")

    def _first_open_hour(self) -> int | None:
        hour = col("hour_start")
        return (
            self.read()
            .agg(coalesce(F.min(when(~col("is_final"), hour)), F.max(hour)))
            .first()[0]
        )
