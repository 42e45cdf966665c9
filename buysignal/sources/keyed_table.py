"""Upsert tables whose stored state is read and compacted in hourly buckets."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, max_by

from buysignal.functions.clock import HOUR_SECONDS
from buysignal.functions.numbers import floor_divide
from buysignal.functions.ranges import covering_ranges, in_ranges
from buysignal.sources.commit_table import COMPACT_EVERY, CommitTable
from buysignal.sources.high_water import Extent
from buysignal.sources.tables import create_local_df, read_parquet

# Each hour from 2020 to 2059 is a bucket. Out-of-range times from faulty clocks go to an underflow or overflow bucket.
_UNDERFLOW_HOUR = 1_577_836_800 // HOUR_SECONDS - 1
_OVERFLOW_HOUR = 2_840_140_800 // HOUR_SECONDS


class KeyedTable(CommitTable):
    """A merge-on-read table with one current row per key. Each commit contains only the rows it upserts.

    Writing only changed rows matters because a few late events per batch touch nearly every hour. Compaction then
    merges the recent commits into the affected buckets and replaces those buckets. A merge therefore reads the
    recent commits plus one row per key in the affected hours, regardless of the table's history length.

    ``time`` names an integer column that is immutable per key, with ``time_unit`` ticks per second. ``summarise``
    is an optional aggregation that must preserve the schema, be safe to reapply to its own output, and group by any
    extra columns passed to it. If it is set, a summary is stored for each bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = COMPACT_EVERY,
        *,
        time: str = "window_start",
        time_unit: int = 1,
        summarise: Callable[..., DataFrame] | None = None,
    ):
        super().__init__(spark, path, schema, compact_every, may_free=True)
        self.keys, self._summarise = list(keys), summarise
        self._time = time
        self._hour = HOUR_SECONDS * time_unit
        self._compacted = f"{self.path}/_buckets"

    def read(self) -> DataFrame:
        """Return the stored rows with their ``commit``: the latest per key, and possibly superseded versions."""
        return self._read_buckets(self._mark.extent())

    def during(self, start_time: int, end_time: int) -> DataFrame:
        """Like ``read``, but filtered to an inclusive time range."""
        min_bucket, max_bucket = (
            min(max(time // self._hour, _UNDERFLOW_HOUR), _OVERFLOW_HOUR)
            for time in (start_time, end_time)
        )
        stored_df = self._read_buckets(
            self._mark.extent(), range(min_bucket, max_bucket + 1)
        )
        return stored_df.filter(col(self._time).between(start_time, end_time))

    def current(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self.read()).drop("commit")

    def summary(self) -> DataFrame:
        """Summarise the whole table by applying ``summarise`` to the bucket summaries and uncompacted commits."""
        return self._summarise(self._read_buckets(self._mark.extent(), part="summary"))

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows for the keys in ``keys_df``, which should be distinct. The join is null-safe."""
        extent = self._mark.extent()
        if extent.last_commit is None:
            return create_local_df(self.spark, self.schema, [])
        time_col = col(self._time)
        bucket_bounds = (
            keys_df.groupBy(self._bucket())
            .agg(F.min(time_col), F.max(time_col))
            .collect()
        )
        time_ranges = covering_ranges(
            (low, high) for _, low, high in bucket_bounds if low is not None
        )
        buckets = [row.bucket for row in bucket_bounds]
        stored_df = self._read_buckets(extent, buckets).filter(
            in_ranges(time_col, time_ranges) | time_col.isNull()
        )
        join_condition = [
            col(f"stored.{key}").eqNullSafe(col(f"wanted.{key}")) for key in self.keys
        ]
        versions_df = stored_df.alias("stored").join(
            keys_df.select(*self.keys).alias("wanted"), join_condition, "left_semi"
        )
        return self._newest(versions_df).drop("commit")

    def _write_compaction(self, extent: Extent, folder: str) -> None:
        """Rewrite the buckets affected by the uncompacted commits, deduplicated by key, and their summaries."""
        affected_buckets = [
            row.bucket
            for row in self._recent(extent).select(self._bucket()).distinct().collect()
        ]
        latest_df = self._newest(self._read_buckets(extent, affected_buckets)).select(
            "*", self._bucket()
        )
        sorted_df = latest_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", self._time, *self.keys
        )
        sorted_df.write.partitionBy("bucket").parquet(f"{folder}/rows")
        if self._summarise:
            summary_df = self._summarise(
                read_parquet(self.spark, f"{folder}/rows", latest_df.schema), "bucket"
            )
            summary_df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
                f"{folder}/summary"
            )
        manifest = self._places(extent) | dict.fromkeys(
            affected_buckets, extent.last_commit
        )
        self._fs.write_bytes(
            f"{folder}/places.json", json.dumps(sorted(manifest.items())).encode()
        )

    def _bucket(self) -> Column:
        # A null time goes to the underflow bucket because ``greatest`` skips nulls.
        clamped_time = least(
            greatest(self._time, lit(_UNDERFLOW_HOUR * self._hour)),
            lit(_OVERFLOW_HOUR * self._hour),
        )
        return floor_divide(clamped_time, self._hour).alias("bucket")

    def _places(self, extent: Extent) -> dict[int, int]:
        """Read the manifest that maps each bucket to the compaction that last wrote it."""
        if extent.through is None:
            return {}
        return dict(
            json.loads(
                self._fs.read_bytes(
                    f"{self._compaction(extent, extent.through)}/places.json"
                )
            )
        )

    def _read_buckets(
        self, extent: Extent, buckets: Iterable[int] | None = None, part: str = "rows"
    ) -> DataFrame:
        """Read the compacted rows or summaries of ``buckets`` (all by default), plus all uncompacted commits."""
        return self._with_recent(self._bucket_folders(extent, buckets, part), extent)

    def _bucket_folders(
        self, extent: Extent, buckets: Iterable[int] | None, part: str
    ) -> list[str]:
        manifest = self._places(extent)
        selected_buckets = (
            manifest
            if buckets is None
            else [bucket for bucket in buckets if bucket in manifest]
        )
        return [
            f"{self._compaction(extent, manifest[bucket])}/{part}/bucket={bucket}"
            for bucket in selected_buckets
        ]

    def _replaceable(self, extent: Extent) -> set[str]:
        parts = ("rows", "summary") if self._summarise else ("rows",)
        return (
            super()
            ._replaceable(extent)
            .union(*(self._bucket_folders(extent, None, part) for part in parts))
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_values = (
            max_by(column, "commit").alias(column)
            for column in df.columns
            if column not in self.keys
        )
        return (
            df.groupBy(*self.keys)
            .agg(*latest_values)
            .select(*self.schema.names, "commit")
        )

    def _in_file_order(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self.keys)
