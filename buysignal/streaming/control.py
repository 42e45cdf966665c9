"""Helpers for starting streaming queries and running them against a replay."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from buysignal.sources.keyed_table import KeyedTable
from buysignal.sources.replay import Replay
from buysignal.sources.scratch import scratch_scope

# A trigger is either a processing-time interval or AVAILABLE_NOW, which processes all available data and stops.
DEFAULT_TRIGGER = "10 seconds"
IMMEDIATE_TRIGGER = "0 seconds"
AVAILABLE_NOW = "available-now"


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. The last batch may be reprocessed after a failure."""

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    return (
        _build_stream_writer(stream_df, checkpoint_dir, trigger)
        .outputMode(output_mode)
        .foreachBatch(process_in_scratch_scope)
        .start()
    )


def append_to_folder(
    stream_df: DataFrame, path: str, trigger: str, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append a stream to a Parquet directory using Spark's built-in exactly-once file sink."""
    return (
        _build_stream_writer(stream_df, f"{path}/_checkpoint", trigger)
        .format("parquet")
        .partitionBy(*partition_by)
        .start(path)
    )


def upsert_into(
    aggregate_df: DataFrame, table: KeyedTable, trigger: str
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregate by upserting the rows changed in each micro-batch."""

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if not table.write(updates_df, batch_id):
            # The rows were committed before a failure, but Spark only saves its state if the batch is executed.
            updates_df.write.format("noop").mode("append").save()

    return for_each_batch(
        aggregate_df, upsert_batch, f"{table.path}/_checkpoint", trigger, "update"
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all of a job's queries to terminate. If one fails, stop the others and raise its error."""
    with _manage_queries(queries):
        while not all([query.awaitTermination(1) for query in queries]):
            continue


def run_replay(
    start_queries: Callable[[], Sequence[StreamingQuery]],
    *replays: Replay,
    before_delivery: Callable[[int], None] | None = None,
    restart_midway: bool = True,
) -> None:
    """Run a job over all pending deliveries, one per micro-batch, then stop it.

    With ``restart_midway``, the job is restarted after half of the deliveries, so every replay also
    exercises checkpoint recovery.
    """
    delivery_ids = sorted(
        {delivery_id for replay in replays for delivery_id in replay.waiting()}
    )
    midpoint = (len(delivery_ids) + 1) // 2
    for run_delivery_ids in (
        (delivery_ids[:midpoint], delivery_ids[midpoint:])
        if restart_midway
        else (delivery_ids,)
    ):
        with _manage_queries(start_queries()) as process_all_available:
            process_all_available()
            for delivery_id in run_delivery_ids:
                if before_delivery:
                    before_delivery(delivery_id)
                for replay in replays:
                    replay.deliver(delivery_id)
                process_all_available()


def drain_backlog(start_queries: Callable[[str], Sequence[StreamingQuery]]) -> None:
    """Process the entire backlog, restarting after the first micro-batch. ``start_queries`` takes the trigger."""
    queries = start_queries("1 day")
    with _manage_queries(queries):
        while not all(
            [query.awaitTermination(0.05) or query.lastProgress for query in queries]
        ):
            continue
    await_all(start_queries(AVAILABLE_NOW))


@contextmanager
def _manage_queries(queries: Sequence[StreamingQuery]) -> Iterator[Callable[[], None]]:
    def process_all_available() -> None:
        for query in queries:
            query.processAllAvailable()

    try:
        yield process_all_available
    finally:
        for query in queries:
            query.stop()


def _build_stream_writer(
    stream_df: DataFrame, checkpoint_dir: str, trigger: str
) -> DataStreamWriter:
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(availableNow=True)
        if trigger == AVAILABLE_NOW
        else writer.trigger(processingTime=trigger)
    )
