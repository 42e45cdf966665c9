"""Shard assignment using jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no lookup table is needed. Scaling from ``n`` to
``n + 1`` shards moves about ``1 / (n + 1)`` of the rows, all of them to the new shard.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from buysignal.llm.frames import column, hash_bucket, unique_column_name, with_offsets
from buysignal.llm.mixing import permute_index
from buysignal.session import get_broadcast_rows

# A key needs about ln(n_shards) jumps. The probability of exceeding this cap is below 1e-50 for any 32-bit shard count.
_MAX_JUMPS = 128


def jump_hash(key: Column, n_shards: int) -> Column:
    """Map a 64-bit key, interpreted as unsigned, to a shard from 0 to ``n_shards - 1``."""
    if not 0 < n_shards < 2**31:
        raise ValueError("the number of shards must be between 1 and 2**31 - 1")
    # The algorithm's PRNG works modulo 2**64. Use decimals because its products would overflow a long.
    modulus = expr("18446744073709551616BD")
    multiplier = expr("2862933555777941757BD")

    def make_accumulator(state: Column, shard: Column, target: Column) -> Column:
        return struct(
            state.cast("decimal(20,0)").alias("state"),
            shard.alias("shard"),
            target.alias("target"),
        )

    def jump(acc: Column, _: Column) -> Column:
        state = pmod(acc["state"] * multiplier + 1, modulus)
        random_value = call_function("div", state, lit(2**33)) + 1
        target = ((acc["target"] + 1) * (float(2**31) / random_value)).cast("long")
        return when(
            acc["target"] < n_shards, make_accumulator(state, acc["target"], target)
        ).otherwise(acc)

    zero = lit(0).cast("long")
    initial = make_accumulator(pmod(key.cast("decimal(20,0)"), modulus), zero, zero)
    return aggregate(sequence(lit(1), lit(min(n_shards, _MAX_JUMPS))), initial, jump)[
        "shard"
    ].cast("int")


def shard_for_key(key: Column, n_shards: int) -> Column:
    """Return the shard for a key of any type. All null keys map to the same shard."""
    return jump_hash(xxhash64(key), n_shards)


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    key: str = "doc_id",
    content: Sequence[str] = (),
    scatter_copies: bool = False,
    bucket_bits: int = 12,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous 0-based index within the shard in deterministic pseudorandom order.

    Rows with the same key, including null, go to the same shard. The ``content`` columns order and distribute them
    within it; rows that also match on those columns get consecutive slots. With ``scatter_copies``, each shard's slots
    are then permuted so that duplicates are adjacent only by chance. No other column affects the assignment. Slots are
    computed in ``2 ** bucket_bits`` independent buckets per shard; the bucket count does not affect the result.
    """
    payload_df = df.drop("shard", "slot")
    broadcast_limit = get_broadcast_rows(df.sparkSession)
    keyed_df = df.select(
        struct(*map(column, payload_df.columns)).alias("row"),
        shard_for_key(column(key), n_shards).alias("shard"),
        xxhash64(column(key), *map(column, content), lit("slot")).alias("order"),
    ).withColumn("bucket", hash_bucket(col("order"), bucket_bits))
    indexed_df = with_offsets(
        keyed_df,
        "shard",
        "bucket",
        ["order"],
        lit(1),
        few_buckets=n_shards * 2**bucket_bits <= broadcast_limit,
    )
    if scatter_copies:
        sizes_df = keyed_df.groupBy("shard").count()
        indexed_df = indexed_df.join(
            broadcast(sizes_df) if n_shards <= broadcast_limit else sizes_df, "shard"
        )
        indexed_df = indexed_df.withColumn(
            "offset", permute_index(col("offset"), col("count"), col("shard"))
        )
    return indexed_df.select("row.*", "shard", col("offset").alias("slot"))


def find_moved_rows(
    df: DataFrame, n_shards: int, new_n_shards: int, *, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding to ``new_n_shards``, with ``from_shard`` and their new ``shard``."""
    assignments_df = df.withColumns(
        {
            "from_shard": shard_for_key(column(key), n_shards),
            "shard": shard_for_key(column(key), new_n_shards),
        }
    )
    return assignments_df.filter(col("from_shard") != col("shard"))


def write_shards(
    sharded_df: DataFrame, path: str, *, rows_per_file: int = 100_000
) -> None:
    """Write ``assign_shards`` output to a new directory, partitioned as ``shard=<n>/part=<m>`` and sorted by slot.

    If the input already has a ``part`` column, it is preserved and the partition directories are named ``part_=<m>``.
    """
    part_col = unique_column_name(sharded_df, "part")
    parts_df = sharded_df.withColumn(part_col, expr(f"slot div {int(rows_per_file)}"))
    sorted_df = parts_df.repartition("shard", part_col).sortWithinPartitions(
        "shard", part_col, "slot"
    )
    sorted_df.write.partitionBy("shard", part_col).parquet(path)
