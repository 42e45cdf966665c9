"""DataFrame utilities shared by the corpus operators."""

import string
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat_ws,
    count,
    crc32,
    octet_length,
    shiftright,
    struct,
    translate,
    xxhash64,
)

from buysignal.llm.texts import Texts, iter_chunks
from buysignal.session import get_broadcast_rows
from buysignal.sources.scratch import new_temporary_folder, scratch_scope
from buysignal.sources.tables import read_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Corpus jobs should enable this at session startup. Otherwise it is enabled only while a table is being materialized.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_BROADCAST_TEXT_BYTES = 32 * 2**20

_active_materializations: Counter[SparkSession] = Counter()
_materialization_lock = threading.Lock()


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to a temporary Parquet table in shared storage, clean up its shuffle files and read it back."""
    spark = df.sparkSession
    path = f"{folder or new_temporary_folder(spark)}/rows"
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path)
    return read_parquet(spark, path, df.schema)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup until the last concurrent caller exits. No-op if the session was configured with it."""
    with _materialization_lock:
        if (
            is_overridden := spark in _active_materializations
            or spark.conf.get(SHUFFLE_CLEANUP_CONF).lower() != "true"
        ):
            _active_materializations[spark] += 1
            spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _materialization_lock:
            if is_overridden:
                _active_materializations[spark] -= 1
                if not _active_materializations[spark]:
                    del _active_materializations[spark]
                    spark.conf.set(SHUFFLE_CLEANUP_CONF, "false")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the tables materialized in the block, except the single result passed to the yielded function."""
    result_folder = new_temporary_folder(spark)
    with scratch_scope():
        yield lambda df: materialize(df, result_folder)


def materialize_steps(
    df: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply and materialize each step in order, deleting a step's tables once the next step is materialized."""
    if not steps:
        return df
    with workspace(df.sparkSession) as save_result:
        return save_result(steps[-1](materialize_steps(df, steps[:-1])))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_small(table: DataFrame) -> bool:
    """Return whether the table's measured row count and total string bytes are within the broadcast limits."""
    string_cols = [table[name] for name, dtype in table.dtypes if dtype == "string"]
    n_rows, text_bytes = table.agg(
        count("*"), F.sum(octet_length(concat_ws("", *string_cols)))
    ).first()
    return (
        n_rows <= get_broadcast_rows(table.sparkSession)
        and (text_bytes or 0) <= _BROADCAST_TEXT_BYTES
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table passes ``is_small``; otherwise Spark uses a shuffle join."""
    return broadcast(table) if is_small(table) else table


def column(name: str) -> Column:
    """Return the top-level column with this exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing any existing columns with the same names."""
    name = unique_column_name(df, "result")
    struct_df = df.withColumn(name, struct_col)
    fields = struct_df.schema[name].dataType.names
    return struct_df.withColumns(
        {field: struct_df[name][field] for field in fields}
    ).drop(name)


def make_text_udf(
    func: Callable[[Texts], dict[str, pa.Array]], schema: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that applies ``func`` to a text column in chunks and returns its arrays as a struct."""

    def process_batch(texts: pa.Array) -> pa.Array:
        results = map(func, iter_chunks(texts))
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(list(chunk.values()), list(chunk))
                for chunk in results
            ]
        )

    # Marked nondeterministic only to stop Catalyst from re-evaluating the UDF for a filter on its result.
    text_udf = arrow_udf(process_batch, schema).asNondeterministic()
    return lambda text: text_udf(text.cast("string"))


def text_digest(text: Column) -> Column:
    """Return a compact fingerprint to shuffle in place of the full text."""
    return struct(
        xxhash64(text).alias("hash"),
        crc32(text).alias("crc"),
        octet_length(text).alias("size"),
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_held_out(key: Column) -> Column:
    """Return whether an id is in the 25% holdout split excluded from all model training; false for a null id."""
    return (crc32(key.cast("string")) % 4).eqNullSafe(2)


def hash_bucket(hash_col: Column, bits: int) -> Column:
    """Bucket a 64-bit hash by its leading ``bits`` bits, preserving hash order."""
    return shiftright(hash_col, 64 - bits)


def with_offsets(
    df: DataFrame,
    group_col: str,
    bucket_col: str,
    order_cols: Sequence[str],
    amount: Column,
    *,
    few_buckets: bool = False,
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``amount`` per group, ordered by bucket and then ``order_cols``.

    To avoid processing a whole group in one task, each bucket is summed independently and shifted by the total of
    the preceding buckets. Set ``few_buckets`` only if groups times buckets is small enough to broadcast. The input
    is scanned twice.
    """
    bucket_totals = df.groupBy(group_col, bucket_col).agg(F.sum(amount).alias("total"))
    preceding_total = F.sum("total").over(
        Window.partitionBy(group_col).orderBy(bucket_col)
    ) - col("total")
    bucket_offsets = bucket_totals.select(
        group_col, bucket_col, preceding_total.alias("base")
    )
    bucket_window = (
        Window.partitionBy(group_col, bucket_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn("offset", F.sum(amount).over(bucket_window) - amount)
        .join(
            broadcast(bucket_offsets) if few_buckets else bucket_offsets,
            [group_col, bucket_col],
        )
        .withColumn("offset", col("offset") + col("base"))
        .drop("base")
    )
