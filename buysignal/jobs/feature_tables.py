"""Session feature tables, updated incrementally as new batches and late events arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from buysignal.functions.clock import HOUR_SECONDS, hour_start
from buysignal.functions.events import LATENESS_SECONDS, is_late
from buysignal.functions.ranges import covering_ranges, in_ranges
from buysignal.operators.features import (
    SESSION_WINDOW_KEYS,
    merge_session_partials,
    session_features,
    session_partials,
)
from buysignal.operators.sketches import REACH_SUMMARY_SCHEMA, reach, reach_summaries
from buysignal.schemas import SESSION_FEATURES
from buysignal.sources.commit_table import CommitTable
from buysignal.sources.keyed_table import KeyedTable
from buysignal.sources.scratch import materialize, scratch_scope, split_by

_MERGED_SCHEMA = f"{SESSION_FEATURES}, first_second BIGINT, last_second BIGINT, first_batch_id BIGINT, last_batch_id BIGINT"
_OLD_NAMES = {
    "clicks_in_session": "old_clicks",
    "time_on_page": "old_time",
    "label": "old_label",
}


class MergedFeatures:
    """Session window features merged across micro-batches by upsert. The batch id is the commit number."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _MERGED_SCHEMA, SESSION_WINDOW_KEYS)

    def merge_archive(self, events: DataFrame) -> None:
        """Merge the event batches newer than the last committed batch, in order."""
        if (last_batch_id := self.table.last_commit()) is not None:
            events = events.filter(col("batch_id") > last_batch_id)
        with scratch_scope():
            for batch_id, partials in split_by(
                session_partials(events, ["batch_id"]), "batch_id"
            ):
                self.merge(partials, batch_id)

    def merge(self, partials: DataFrame, batch_id: int) -> None:
        """Upsert the rows affected by one batch's ``session_partials``, regardless of their age."""
        if self.table.has(batch_id):
            return
        if (merged := self.table.last_commit()) is not None and batch_id < merged:
            raise ValueError(
                f"batch {batch_id} comes before a batch that is already merged"
            )
        batch_id_col = lit(batch_id).cast("bigint")
        incoming = partials.withColumns(
            {"first_batch_id": batch_id_col, "last_batch_id": batch_id_col}
        )
        merged = merge_session_partials(
            incoming.unionByName(
                self.table.matching(partials), allowMissingColumns=True
            ),
            F.min("first_batch_id").alias("first_batch_id"),
            F.max("last_batch_id").alias("last_batch_id"),
        )
        self.table.write(merged, batch_id)

    def read(self) -> DataFrame:
        """Return the current feature rows, each with the first and last batch id that contributed to it."""
        return self.table.current().drop("first_second", "last_second")


class HourlyFeatures:
    """Session features partitioned by UTC hour. Each commit fully overwrites the partitions it contains."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = CommitTable(spark, path, f"{SESSION_FEATURES}, hour_start BIGINT")

    def write(self, features: DataFrame) -> None:
        """Write the feature rows, overwriting their hourly partitions."""
        hourly = features.withColumn("hour_start", hour_start(col("window_start")))
        self.table.append(
            hourly.hint("rebalance", "hour_start"), partition_by=["hour_start"]
        )

    def read(self) -> DataFrame:
        """Return the current feature rows, including ``hour_start``."""
        return self.table.read_newest_partitions("hour_start")

    def correct(self, events: DataFrame, lateness: int = LATENESS_SECONDS) -> DataFrame:
        """Recompute the partitions affected by late events, overwrite those that differ, and return the changed rows.

        ``change_kind`` is ``insert`` or ``update``, and updates include the old values. After one scan of the
        two time columns, only the affected hours are read from the events and the stored table.
        """
        events = events.withColumn("hour_start", hour_start(unix_seconds("event_time")))
        affected_hours = _collect_hours(events.filter(is_late(lateness)))
        recomputed = materialize(
            session_features(
                _filter_events_by_hours(events, affected_hours), ["hour_start"]
            )
        )
        existing = self.table.read_newest_partitions(
            "hour_start", affected_hours
        ).select(
            *(col(key).alias(f"old_{key}") for key in SESSION_WINDOW_KEYS),
            *(col(name).alias(old_name) for name, old_name in _OLD_NAMES.items()),
        )
        join_condition = [
            col(key).eqNullSafe(col(f"old_{key}")) for key in SESSION_WINDOW_KEYS
        ]
        joined = recomputed.join(existing, join_condition, "left")
        changes = materialize(
            joined.filter(~struct(*_OLD_NAMES).eqNullSafe(struct(*_OLD_NAMES.values())))
        )
        if changed_hours := _collect_hours(changes):
            self.write(recomputed.filter(col("hour_start").isin(*changed_hours)))
        change_kind = when(col("old_label").isNull(), "insert").otherwise("update")
        return changes.select(
            *SESSION_WINDOW_KEYS,
            change_kind.alias("change_kind"),
            *_OLD_NAMES.values(),
            *_OLD_NAMES,
        )


def update_reach_table(events: DataFrame, path: str) -> DataFrame:
    """Append the events' per-window summaries to the table at ``path``, and return the reach over the whole table.

    Summaries of the same window are mergeable, so each call can pass any events that have not already been added.
    """
    table = CommitTable(events.sparkSession, path, REACH_SUMMARY_SCHEMA)
    table.append(reach_summaries(events))
    return reach(table.read())


def _collect_hours(df: DataFrame) -> set[int]:
    """Collect the distinct hours to the driver. There is one per partition directory, and those are listed anyway."""
    return {row.hour_start for row in df.select("hour_start").distinct().collect()}


def _filter_events_by_hours(events: DataFrame, hours: set[int]) -> DataFrame:
    """Filter events to the given hours, using an ``event_time`` predicate that is pushed down to the scan."""
    epoch_ranges = covering_ranges((hour, hour + HOUR_SECONDS - 1) for hour in hours)
    timestamp_ranges = [
        (timestamp_seconds(lit(low)), timestamp_seconds(lit(high + 1)))
        for low, high in epoch_ranges
    ]
    return events.filter(
        in_ranges(col("event_time"), timestamp_ranges) & col("hour_start").isin(*hours)
    )
