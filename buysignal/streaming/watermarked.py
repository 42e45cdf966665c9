"""Streaming aggregations over events within the allowed lateness, using a watermark to evict state.

Whether an event is included depends only on its event time and arrival time, never on micro-batch boundaries.
For an included event the two differ by at most the allowed lateness, so as long as events are processed in arrival
order, a watermark delay of twice that limit closes windows without dropping any of them. Rows are upserted as they
change, so the tables also contain windows that are still open.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds
from pyspark.sql.streaming import StreamingQuery

from buysignal.functions.clock import WINDOW_SECONDS
from buysignal.functions.events import LATENESS_SECONDS, is_timely
from buysignal.operators.features import SESSION_WINDOW_KEYS, session_aggregates
from buysignal.operators.traffic import sliding_conversion
from buysignal.schemas import SESSION_FEATURES, WEB_EVENTS
from buysignal.sources.keyed_table import KeyedTable
from buysignal.sources.tables import read_parquet
from buysignal.streaming.control import DEFAULT_TRIGGER, append_to_folder, upsert_into

_CONVERSION_SCHEMA = """
    window_start BIGINT, n_events BIGINT, n_clicks BIGINT, n_purchases BIGINT, purchases_per_click DOUBLE,
    revenue DOUBLE"""


class LiveSessionFeatures:
    """Maintains session features in ``<output>/features`` and writes excluded events to ``<output>/set_aside``."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lateness: int = LATENESS_SECONDS,
        window_seconds: int = WINDOW_SECONDS,
    ):
        self.table = KeyedTable(
            spark, f"{output}/features", SESSION_FEATURES, SESSION_WINDOW_KEYS
        )
        self._set_aside = f"{output}/set_aside"
        self._lateness = lateness
        self._window_seconds = window_seconds

    def start(
        self, events: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> list[StreamingQuery]:
        """Start aggregating on-time decoded events into features, routing the rest to the side output."""
        window = F.window("event_time", f"{self._window_seconds} seconds")
        features = (
            _filter_and_watermark(events, self._lateness)
            .groupBy(window, "session_id")
            .agg(*session_aggregates(unix_seconds("event_time")))
            .withColumn("window_start", unix_seconds("window.start"))
        )
        return [
            upsert_into(features, self.table, trigger),
            append_to_folder(
                events.filter(~is_timely(self._lateness)), self._set_aside, trigger
            ),
        ]

    def read(self) -> DataFrame:
        """Return the current feature rows."""
        return self.table.current()

    def set_aside(self) -> DataFrame:
        """Return the events whose event time is null or too far from their arrival time."""
        return read_parquet(self.table.spark, self._set_aside, WEB_EVENTS)


class LiveConversion:
    """Maintains clicks, purchases and revenue in the ``output`` table, per five-minute window sliding every minute."""

    def __init__(
        self, spark: SparkSession, output: str, lateness: int = LATENESS_SECONDS
    ):
        self.table = KeyedTable(spark, output, _CONVERSION_SCHEMA, ["window_start"])
        self._lateness = lateness

    def start(
        self, events: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> list[StreamingQuery]:
        """Start upserting conversion metrics computed from a stream of decoded events."""
        return [
            upsert_into(
                sliding_conversion(_filter_and_watermark(events, self._lateness)),
                self.table,
                trigger,
            )
        ]

    def read(self) -> DataFrame:
        """Return one row per non-empty window."""
        return self.table.current()


def _filter_and_watermark(events: DataFrame, lateness: int) -> DataFrame:
    return events.filter(is_timely(lateness)).withWatermark(
        "event_time", f"{2 * lateness} seconds"
    )
