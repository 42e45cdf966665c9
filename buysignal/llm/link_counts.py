"""Count each document's near-duplicates without materializing the matching pairs."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    md5,
    octet_length,
    pmod,
    sequence,
    signum,
    xxhash64,
)

from buysignal.llm.divide_skip import count_similar
from buysignal.llm.frames import column, materialize, shuffle_partitions, workspace
from buysignal.llm.jaccard_join import SimilarityConfig, similarity_classes
from buysignal.llm.shingles import build_shingle_sets


def count_links(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Return each input row's id, ``component_id`` and ``n_links``, the number of other rows it matches.

    Duplicate rows match each other; a row with a null id or no words has no matches. Matches only occur within a
    component, so each component is partitioned and compared using one tile per pair of partitions. Identical texts
    are deduplicated, but the cost is quadratic in a component's distinct texts. Use ``similarity_classes`` to avoid
    that cost when only the components are needed.
    """
    clustered_df = similarity_classes(docs, similarity, key=key, text=text).toDF(
        "id", "n_shingles", "component"
    )
    df = docs.select(
        column(key).cast("long").alias("id"), column(text).cast("string").alias("text")
    )
    width = similarity.words
    threshold = similarity.fraction

    def count_tile_matches(tile: pa.Table) -> pa.Table:
        sets = build_shingle_sets(tile["text"], width)
        row_counts = tile["count"].to_numpy()
        sides = tile["side"].to_numpy()
        return tile.select(["component", "digest"]).append_column(
            "n_links", pa.array(count_similar(sets, row_counts, sides, threshold))
        )

    with workspace(docs.sparkSession) as save_result:
        components = materialize(clustered_df.select("id", "component").distinct())
        df = df.join(components, "id", "left").withColumn("digest", md5("text"))
        multi_row_components = materialize(
            clustered_df.groupBy("component").count().filter("count > 1").drop("count")
        )
        texts = materialize(
            df.join(multi_row_components, "component")
            .dropna()
            .groupBy("component", "digest", "text")
            .count()
        )
        tiles = (
            _build_tiles(texts, similarity)
            .repartition(shuffle_partitions(docs.sparkSession), "tile")
            .groupBy("tile")
        )
        partial_counts = tiles.applyInArrow(
            count_tile_matches, "component long, digest string, n_links long"
        )
        totals = materialize(
            partial_counts.groupBy("component", "digest").agg(
                F.sum("n_links").alias("n_links")
            )
        )
        n_links = coalesce("n_links", lit(0)).alias("n_links")
        joined_df = df.drop("text").join(totals, ["component", "digest"], "left")
        return save_result(
            joined_df.select(
                col("id").alias(key), col("component").alias("component_id"), n_links
            )
        )


def _build_tiles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replicate each text to one tile per partition of its component, using side 0 for its own partition."""
    # Use half the byte length as an upper bound on the word count.
    weight = greatest(
        octet_length("text") / 2, lit(similarity.tile_words / similarity.tile_documents)
    )
    partition_counts = materialize(
        texts.groupBy("component").agg(
            ceil(2 * F.sum(weight) / similarity.tile_words).alias("parts")
        )
    )
    partition_id = pmod(xxhash64("digest"), col("parts"))
    other_partition_id = col("other")
    tile_key = array(
        "component",
        least(partition_id, other_partition_id),
        greatest(partition_id, other_partition_id),
    )
    replicated_df = texts.join(partition_counts, "component").withColumn(
        "other", explode(sequence(lit(0), col("parts") - 1))
    )
    return replicated_df.select(
        *texts.columns,
        tile_key.alias("tile"),
        signum(partition_id - other_partition_id).cast("int").alias("side")
    )
