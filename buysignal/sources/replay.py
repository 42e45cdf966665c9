"""Replay a stored table as a stream, for backfills and for testing jobs against historical traffic."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, unix_micros, when

from buysignal.sources.filesystem import FileSystem
from buysignal.sources.tables import read_parquet_stream

# Target rows per time slice when replaying a table that has no recorded micro-batch boundaries.
_SLICE_ROWS = 100_000_000
_MIN_SLICES = 4

# Each file is read by a single task, so target this many files per core unless that would produce tiny files.
_FILES_PER_CORE = 32
_MIN_FILE_ROWS = 10_000


class Replay:
    """Replays a table partitioned by its integer ``delivery`` column, with exactly one micro-batch per partition.

    The table is written in parallel to one staging directory per delivery. Delivering moves that directory
    under the stream's input path, so its files appear atomically. Recreating a replay with the same
    ``base_dir`` resumes from the pending deliveries.
    """

    def __init__(self, df: DataFrame, base_dir: str):
        self._spark = df.sparkSession
        self._schema = df.drop("delivery").schema
        self._waiting = f"{base_dir}/waiting"
        self._arrived = f"{base_dir}/arrived"
        self._fs = FileSystem(self._spark, base_dir)
        self._fs.create_once(self._waiting, lambda path: _write_deliveries(df, path))
        self._fs.make_folder(self._arrived)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the delivered rows."""
        return read_parquet_stream(self._spark, self._arrived, self._schema)

    def waiting(self) -> list[int]:
        """Return the pending delivery IDs in ascending order."""
        return self._fs.partition_values(self._waiting, "delivery")

    def delivered(self) -> list[int]:
        """Return the completed delivery IDs. The entry at zero-based index n corresponds to micro-batch n."""
        return self._fs.partition_values(self._arrived, "delivery")

    def deliver(self, delivery_id: int) -> None:
        """Move a delivery into the stream's input path if it is still pending."""
        partition_name = f"delivery={delivery_id}"
        if self._fs.exists(f"{self._waiting}/{partition_name}"):
            self._fs.move(
                f"{self._waiting}/{partition_name}", f"{self._arrived}/{partition_name}"
            )


def write_backlog(messages_df: DataFrame, topic_dir: str) -> int:
    """Write all messages as the backlog of a file-based topic and return its size in bytes.

    Each value of the integer ``portion`` column becomes one file, with modification times in the same order.
    """
    filesystem = FileSystem(messages_df.sparkSession, topic_dir)

    def write_portions(path: str) -> None:
        messages_df.repartition("portion").write.partitionBy("portion").parquet(path)
        portions = filesystem.partition_values(path, "portion")
        now = int(datetime.now().timestamp())
        for age_seconds, portion in enumerate(reversed(portions)):
            filesystem.date_files(
                f"{path}/portion={portion}", 1000 * (now - age_seconds)
            )

    filesystem.create_once(topic_dir, write_portions)
    return filesystem.size(topic_dir)


def compute_time_boundaries(
    df: DataFrame, time_col: str, rows_per_slice: int = _SLICE_ROWS
) -> list[int]:
    """Return the boundaries, in epoch microseconds, that split the rows into roughly equal-sized slices."""
    n_slices = max(df.count() // rows_per_slice, _MIN_SLICES)
    quantiles = percentile_approx(
        unix_micros(time_col),
        lit([i / n_slices for i in range(1, n_slices)]),
        100 * n_slices,
    )
    return sorted(set(df.agg(quantiles).first()[0] or []))


def replay_in_time_order(
    df: DataFrame, time_col: str, base_dir: str, boundaries: list[int] | None = None
) -> Replay:
    """Create a replay ordered by a non-null timestamp. Delivery ``n`` ends at ``boundaries[n]``, inclusive."""
    boundaries = (
        compute_time_boundaries(df, time_col) if boundaries is None else boundaries
    )
    return Replay(
        df.withColumn("delivery", time_slice_index(time_col, boundaries)), base_dir
    )


def time_slice_index(time_col: str, boundaries: list[int]) -> Column:
    """Count the boundaries before each timestamp using binary search. ``boundaries`` must be sorted ascending."""

    def binary_search(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        mid = (low + high) // 2
        return when(
            unix_micros(time_col) > boundaries[mid], binary_search(mid + 1, high)
        ).otherwise(binary_search(low, mid))

    return binary_search(0, len(boundaries))


def _write_deliveries(df: DataFrame, path: str) -> None:
    n_files = _FILES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    rows_per_file = max(_MIN_FILE_ROWS, df.count() // n_files)
    df.write.option("maxRecordsPerFile", rows_per_file).partitionBy("delivery").parquet(
        path
    )
