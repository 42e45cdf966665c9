"""Limit micro-batch size so that a backlog produces many gradient steps rather than one.

Source rate limits stop Spark from reading an entire backlog at once, but they are approximate: file sources read
whole files, and Kafka rounds per partition. This module splits any trigger that still exceeds the limit.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from buysignal.operators.portions import assign_portions
from buysignal.sources.commit_table import COMPACT_EVERY, CommitTable
from buysignal.sources.scratch import materialize, split_by

_POSITION_COLUMNS = ("msg_partition", "msg_offset")


class _TriggerSplit(NamedTuple):
    """A trigger split into micro-batches of up to ``size`` messages, with IDs from ``first`` to ``end``, exclusive."""

    trigger: int = -1
    first: int = -1
    end: int = 0
    size: int = 0


class BoundedBatches:
    """Splits the triggers of a checkpointed query into consecutively numbered micro-batches.

    Each split is persisted before any of its batches is processed. After a restart, the trigger is split the same
    way and batch IDs continue from there, even if ``max_messages`` has been changed or unset.
    """

    def __init__(
        self, spark: SparkSession, checkpoint_dir: str, max_messages: int | None
    ):
        if max_messages is not None and max_messages < 1:
            raise ValueError("a micro-batch must be allowed at least one message")
        self._limit = max_messages
        self._consumed = _consumed_table(spark, checkpoint_dir)
        self._cuts = CommitTable(
            spark,
            f"{checkpoint_dir}/cuts",
            ", ".join(f"`{name}` BIGINT" for name in _TriggerSplit._fields),
        )
        next_commit = self._cuts.next_commit()
        self._cut = (
            _TriggerSplit(*self._cuts.read_commit(next_commit - 1).first())
            if next_commit
            else _TriggerSplit()
        )

    def of(
        self, df: DataFrame, trigger: int, is_processed: Callable[[int], bool]
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield the ID and rows of each micro-batch in a trigger. A trigger already processed whole is not split."""
        batch_id = self._cut.end + trigger - self._cut.trigger - 1
        if trigger > self._cut.trigger and self._limit and not is_processed(batch_id):
            df = materialize(df)
            if (n_rows := df.count()) > self._limit:
                n_batches = -(-n_rows // self._limit)
                self._cut = _TriggerSplit(
                    trigger, batch_id, batch_id + n_batches, -(-n_rows // n_batches)
                )
                self._cuts.write_record(self._cut._asdict(), self._cuts.next_commit())
        batches = [(batch_id, df)]
        if trigger == self._cut.trigger:
            assigned_df = assign_portions(
                df, self._cut.size, df.drop(*_POSITION_COLUMNS).columns
            )
            batches = (
                (self._cut.first + index, partition_df)
                for index, partition_df in split_by(assigned_df, "portion")
            )
        for batch_id, batch_df in batches:
            if self._limit or trigger == self._cut.trigger:
                self._consumed.write(
                    batch_df.withColumn("batch_id", lit(batch_id)), batch_id
                )
            yield batch_id, batch_df


def message_positions(stream_df: DataFrame) -> dict[str, Column]:
    """Return ``msg_partition`` and ``msg_offset`` columns. Archived events use partition 0 and their IDs as offsets."""
    if "msg_offset" in stream_df.columns:
        return {name: col(name) for name in _POSITION_COLUMNS}
    offset = col("record_id") if "record_id" in stream_df.columns else lit(None)
    return {
        name: value.cast("bigint")
        for name, value in zip(_POSITION_COLUMNS, (lit(0), offset))
    }


def read_consumed_messages(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Return the ``batch_id`` that consumed each message, for micro-batches that ran with a size limit."""
    return _consumed_table(spark, checkpoint_dir).read().drop("commit")


def _consumed_table(spark: SparkSession, checkpoint_dir: str) -> CommitTable:
    schema = "msg_partition BIGINT, msg_offset BIGINT, batch_id BIGINT"
    return CommitTable(
        spark, f"{checkpoint_dir}/consumed", schema, COMPACT_EVERY, may_free=True
    )
