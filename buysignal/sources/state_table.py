"""Table-backed streaming state for jobs whose keys expire.

Spark's built-in state is accessed one key at a time, by a single task. State stored in a table can be joined and
windowed like any other DataFrame, so a hot key can be split just as it is in a batch job.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from buysignal.sources.filesystem import FileSystem, OwnFolder
from buysignal.sources.tables import create_local_df


class StateTable:
    """A state table in which each micro-batch commits one segment of rows and a manifest of the live segments.

    Segments are immutable and expire as a unit. An expired segment is excluded from new reads and deleted one commit
    later, so in-flight readers can finish. Only the run that wrote a segment deletes it, so the few segments left
    over at each restart are left to the directory's retention policy.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self._fs = FileSystem(spark, self.path)
        self._written: dict[int, OwnFolder] = {}

    def covers(self, batch_id: int) -> bool:
        """Return whether this micro-batch, or a later one, has been committed."""
        return batch_id <= max(self._commits(), default=-1)

    def lasts_until(self) -> int | None:
        """Return the latest segment expiry time, or None before the first commit."""
        return max(self._live().values(), default=None)

    def read(self) -> DataFrame:
        """Read the rows of all live segments."""
        if segments := self._live():
            return self.spark.read.schema(self.schema).parquet(
                *map(self._folder, segments)
            )
        return create_local_df(self.spark, self.schema, [])

    def add(self, df: DataFrame, batch_id: int, *, now: int, until: int) -> None:
        """Commit a segment that is live through ``until``, inclusive, and expire those that ended before ``now``."""
        previous_segments = self._live()
        live_segments = {
            segment: expiry
            for segment, expiry in previous_segments.items()
            if expiry >= now
        } | {batch_id: until}

        def write_segment(segment_path: str) -> None:
            df.select(*self.schema.names).to(self.schema).write.parquet(segment_path)
            self._fs.write_bytes(
                f"{segment_path}/_live.json",
                json.dumps(sorted(live_segments.items())).encode(),
            )

        if created_dir := self._fs.create_own(self._folder(batch_id), write_segment):
            self._written[batch_id] = created_dir
            for segment in (
                self._written.keys() - live_segments.keys() - previous_segments.keys()
            ):
                self._written.pop(segment).discard()

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Commit a full replacement of the state."""
        self.add(df, batch_id, now=batch_id, until=batch_id)

    def _commits(self) -> list[int]:
        return self._fs.partition_values(self.path, "commit")

    def _live(self) -> dict[int, int]:
        commits = self._commits()
        return (
            dict(
                json.loads(
                    self._fs.read_bytes(f"{self._folder(commits[-1])}/_live.json")
                )
            )
            if commits
            else {}
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/commit={batch_id}"
