"""Stratified sampling with an exact sample size per group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log2,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from buysignal.operators.joins import lookup_join
from buysignal.sources.scratch import materialize


def sample_per_group(
    df: DataFrame, key: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``sample_size`` rows per group, uniformly without replacement. Smaller groups are kept in full.

    Rows must be distinct and the key must not be null. The rows with the lowest seeded hashes are selected
    (bottom-k sampling), so a seed gives the same sample regardless of input order or partitioning.

    To avoid sorting entire groups, hashes are assigned to buckets that double in width, and cumulative counts
    identify the bucket that completes the sample. Only rows up to that bucket, at most about twice ``sample_size``,
    are ranked. The input is read twice, so materialize it first if it is more than a simple scan.
    """
    row_hash = shiftrightunsigned(xxhash64(lit(seed), *df.columns), 1)
    bucketed = df.withColumns(
        {"_ticket": row_hash, "_tier": floor(log2(row_hash + 1.0))}
    )

    preceding_buckets = (
        Window.partitionBy(key)
        .orderBy("_tier")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cutoff_buckets = materialize(
        bucketed.groupBy(key, "_tier")
        .count()
        .withColumn("_taken", coalesce(F.sum("count").over(preceding_buckets), lit(0)))
        .filter(col("_taken") < sample_size)
        .groupBy(key)
        .agg(F.max("_tier").alias("tier"))
    )
    candidates = lookup_join(bucketed, cutoff_buckets, [key], "_last").filter(
        col("_tier") <= col("_last.tier")
    )
    rank = row_number().over(Window.partitionBy(key).orderBy("_ticket", *df.columns))
    return (
        candidates.withColumn("_rank", rank)
        .filter(col("_rank") <= sample_size)
        .select(*df.columns)
    )
