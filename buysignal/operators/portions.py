"""Split messages into fixed-size batches that can be consumed sequentially."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from buysignal.functions.numbers import floor_divide
from buysignal.operators.joins import lookup_join
from buysignal.operators.ordered import with_running_aggregates, total
from buysignal.sources.scratch import materialize


def assign_portions(
    messages: DataFrame, batch_size: int, tiebreak_columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``portion``, a deterministic zero-based batch index. Every batch but the last has ``batch_size`` messages.

    Topic partitions are read in offset order and interleaved by relative position in their offset ranges, so a
    session's messages mostly stay together even though they span all partitions. Messages without offsets come
    first, ordered by ``tiebreak_columns``. The input is scanned several times, but never sorted in a single task.
    """
    offset = col("msg_offset").cast("double")
    offset_ranges = messages.groupBy("msg_partition").agg(
        F.min(offset).alias("first"), F.max(offset).alias("last")
    )
    relative_offset = (offset - col("_ends.first")) / (
        col("_ends.last") - col("_ends.first") + 1
    )
    with_relative_offset = lookup_join(
        messages, materialize(offset_ranges), ["msg_partition"], "_ends"
    ).withColumn("_share", relative_offset)
    sort_columns = ["_share", "msg_offset", "msg_partition", *tiebreak_columns]
    numbered = with_running_aggregates(
        with_relative_offset, [], sort_columns, inclusive=False, _place=total(lit(1))
    )
    return numbered.select(
        *messages.columns, floor_divide(col("_place"), batch_size).alias("portion")
    )
