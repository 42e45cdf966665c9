"""Cluster documents by exact Jaccard similarity of their word shingles, without enumerating all pairs in a cluster.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Apply prefix filtering: similar sets share several of their rarest tokens. The short posting list of each such
   token is assigned to the *block* of its smallest document id, so every similar pair shares a block and each
   document is in only a few blocks.
3. Pack or split blocks into *tiles* of bounded size. A task indexes each tile and runs DivideSkip on it.
4. For each split block, compare the documents outside its largest component against all its other partitions.
5. Compute connected components over the resulting edges.

The smaller document of a similar pair shares even its very rarest tokens, and is called a *leader* of their block
(the ``leads`` column). Templated pages with a few unique words each do not share theirs, so they are never compared
with each other across tiles.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    first,
    get,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from buysignal.llm import shingles
from buysignal.llm.components import connected_components
from buysignal.llm.divide_skip import link_similar
from buysignal.llm.frames import column, materialize, shuffle_partitions, workspace
from buysignal.operators.joins import bloom_filter_by_keys

_DIGEST_COLUMNS = ["n_shingles", "digest_a", "digest_b"]
_PACKS_PER_TILE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Match documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    ``tile_words`` and ``tile_documents`` limit how much a task indexes at once and do not affect the result.
    """

    words: int = 5
    threshold: float = 0.8
    tile_words: int = 1_000_000
    tile_documents: int = 256

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each input row's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is treated as a single
    shingle; a text that is null or has no words matches nothing. The threshold is inclusive. Shingles are compared
    by hashes of at least 54 bits.

    Ids must be integers. Rows that share an id are treated as one document, which can match on any of its texts. A
    row with a null id matches nothing and gets a null component.
    """
    texts = docs.select(
        column(key).cast("long").alias("id"), column(text).cast("string").alias("text")
    )
    with workspace(docs.sparkSession) as save_result:
        sketches = materialize(_compute_sketches(texts, similarity))
        valid_df = sketches.filter("id IS NOT NULL AND n_shingles > 0")
        weight = greatest(
            F.max("n_words"), lit(similarity.tile_words // similarity.tile_documents)
        )
        distinct_sets = valid_df.groupBy(*_DIGEST_COLUMNS, "need").agg(
            F.min("id"), weight, first("prefix"), first("depths")
        )
        distinct_sets = materialize(
            distinct_sets.toDF(
                *_DIGEST_COLUMNS, "need", "id", "weight", "prefix", "depths"
            )
        )
        duplicates = valid_df.select(*_DIGEST_COLUMNS, col("id").alias("copy")).join(
            distinct_sets.select(*_DIGEST_COLUMNS, "id"), _DIGEST_COLUMNS
        )
        edges = _find_links(texts, _assign_blocks(distinct_sets), similarity).union(
            duplicates.select("copy", "id")
        )
        labelled_df = sketches.select("id", "n_shingles").join(
            connected_components(edges), "id", "left"
        )
        component_id = coalesce("component", "id").alias("component_id")
        return save_result(
            labelled_df.select(col("id").alias(key), "n_shingles", component_id)
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one unmodified row per component: the one with the smallest id, breaking ties by the smallest text.

    Rows with a null id and texts without words are not clustered and are retained.
    """
    components = similarity_classes(docs, similarity, key=key, text=text).toDF(
        "id", "n_shingles", "component_id"
    )
    keyed_df = docs.select(
        column(key).cast("long").alias("id"),
        struct(*map(column, docs.columns)).alias("row"),
    )
    row_number = F.row_number().over(Window.partitionBy("id").orderBy(col("row")[text]))
    deduplicated_df = (
        keyed_df.dropna(subset="id").withColumn("place", row_number).filter("place = 1")
    )
    representatives = deduplicated_df.join(
        components.filter("id != component_id"), "id", "left_anti"
    )
    return representatives.select("row.*").union(
        keyed_df.filter("id IS NULL").select("row.*")
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    count_fn = partial(shingles.count_cells, width=similarity.words)
    partial_counts = texts.select("text").mapInArrow(count_fn, "cell int, count long")
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    rarity = shingles.Rarity.from_counts(
        cell_counts["cell"].to_numpy(), cell_counts["count"].to_numpy()
    )
    sketch_fn = partial(
        shingles.sketch,
        width=similarity.words,
        threshold=similarity.fraction,
        rarity=rarity,
    )
    return texts.mapInArrow(sketch_fn, shingles.SKETCH_SCHEMA)


def _assign_blocks(distinct_sets: DataFrame) -> DataFrame:
    """Assign documents to blocks, returning ``block``, ``id``, ``weight`` and the ``leads`` flag for each membership.

    A similar pair shares at least ``need`` posting lists, so a document in fewer shared lists cannot have a match.
    Any other document can be pruned from blocks that together account for less than half of ``need``, since the
    pair still shares a remaining block. This keeps texts out of the many blocks they overlap only by chance.
    """
    prefix_tokens = distinct_sets.select(
        "id", "depths", posexplode("prefix").alias("place", "token")
    )
    postings = prefix_tokens.select(
        "token", "id", get("depths", "place").alias("depth")
    )
    min_depth = F.min("depth").alias("depth")
    token_stats = postings.groupBy("token").agg(
        F.min("id").alias("block"), F.max("id").alias("last"), min_depth
    )
    token_blocks = materialize(
        token_stats.filter(f"block < last AND depth < {shingles.BACK}").select(
            "token", "block"
        )
    )
    block_postings = postings.join(token_blocks.hint("shuffle_hash"), "token")
    candidate_blocks = block_postings.groupBy("id", "block").agg(
        count("*").alias("count"), min_depth
    )
    doc_stats = distinct_sets.groupBy("id").agg(
        F.min("need").alias("need"), F.sum("weight").alias("weight")
    )
    doc_window = Window.partitionBy("id")
    running_count = F.sum("count").over(doc_window.orderBy("count", desc("block")))
    is_retained = (F.sum("count").over(doc_window) >= col("need")) & (
        2 * running_count >= col("need")
    )
    is_leader = (F.min("depth").over(doc_window) == shingles.FRONT) & (
        col("depth") < shingles.BACK
    )
    members = (
        candidate_blocks.join(doc_stats, "id")
        .withColumns({"stays": is_retained, "leads": is_leader})
        .filter("stays")
    )
    return materialize(members.select("block", "id", "weight", "leads"))


def _find_links(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough edges to produce the same connected components as the full similarity graph."""
    has_candidates = ((count("*") > 1) & F.max("leads")).alias("may_link")
    blocks = members.groupBy("block").agg(F.sum("weight").alias("load"), has_candidates)
    blocks = materialize(blocks.filter("may_link").drop("may_link"))
    members = members.join(blocks, "block").withColumn(
        "parts", ceil(col("load") / similarity.tile_words)
    )
    total_load, max_load = blocks.agg(F.sum("load"), F.max("load")).first()
    pack_words = max(1, similarity.tile_words // _PACKS_PER_TILE)
    n_packs = max(
        shuffle_partitions(texts.sparkSession), (total_load or 0) // pack_words
    )

    # Small blocks share a tile, which can only add true matches. For a split block, the document whose id is the
    # block key is replicated to every partition.
    is_small_block = col("load") <= pack_words
    partition_id = _hash_partition_id(col("parts"))
    partition_ids = when(
        col("id") == col("block"), _all_partition_ids(col("parts"))
    ).otherwise(array(partition_id))
    assignments = members.withColumn("part", explode(partition_ids))
    pack_key = _tile_key(lit(-1), pmod(xxhash64("block"), lit(n_packs)), lit(-1))
    tile_key = when(is_small_block, pack_key).otherwise(
        _tile_key(col("block"), col("part"), lit(0))
    )
    first_pass_edges = _search(
        texts, assignments.select("id", tile_key, col("id"), lit(0)), similarity
    )
    if (max_load or 0) <= similarity.tile_words:
        return first_pass_edges

    components = connected_components(first_pass_edges)
    labelled_df = (
        members.filter("parts > 1")
        .join(components, "id", "left")
        .withColumn("label", coalesce("component", "id"))
    )
    assignments = _build_residual_tiles(
        materialize(labelled_df.select("block", "id", "weight", "leads", "label")),
        similarity.tile_words,
    )
    return (
        components
        if assignments is None
        else components.union(_search(texts, assignments, similarity))
    )


def _build_residual_tiles(labelled_df: DataFrame, tile_words: int) -> DataFrame | None:
    """Build tiles for the pairs in each block that include a leader and a residual document, or None if none exist.

    A residual document is one outside its block's largest component. Two cross joins, identified by the ``meeting``
    column, pair every partition of one side with every partition of the other: residual leaders against all
    documents, and residual non-leaders against the leaders of the largest component.
    """
    component_weights = labelled_df.groupBy("block", "label").agg(
        F.sum("weight").alias("weight")
    )
    largest_components = component_weights.groupBy("block").agg(
        F.max(struct("weight", "label"))["label"].alias("main")
    )
    is_residual = col("label") != col("main")
    is_leader = col("leads")
    side = col("side")
    side_filters = {
        (0, -1): is_residual & is_leader,
        (0, 1): lit(True),
        (1, -1): is_residual & ~is_leader,
        (1, 1): ~is_residual & is_leader,
    }
    side_tags = (
        when(
            condition,
            struct(lit(join_id).alias("meeting"), lit(side_value).alias("side")),
        )
        for (join_id, side_value), condition in side_filters.items()
    )
    tagged_df = labelled_df.join(materialize(largest_components), "block").select(
        "*", inline(array_compact(array(*side_tags)))
    )
    n_left, n_right = (
        ceil(F.sum(when(side == side_value, col("weight"))) / tile_words)
        for side_value in (-1, 1)
    )
    partition_counts = materialize(
        tagged_df.groupBy("block", "meeting")
        .agg(n_left.alias("left"), n_right.alias("right"))
        .dropna()
    )
    if partition_counts.isEmpty():
        return None
    partition_id = _hash_partition_id(
        when(side < 0, col("left")).otherwise(col("right"))
    )
    other_partition_ids = _all_partition_ids(
        when(side < 0, col("right")).otherwise(col("left"))
    )
    replicated_df = tagged_df.join(partition_counts, ["block", "meeting"]).withColumn(
        "other", explode(other_partition_ids)
    )
    block = col("block")
    join_id = col("meeting")
    other_partition_id = col("other")
    tile_key = when(
        side < 0, _tile_key(block, join_id, partition_id, other_partition_id)
    ).otherwise(_tile_key(block, join_id, other_partition_id, partition_id))
    return replicated_df.select("id", tile_key, "label", "side")


def _hash_partition_id(parts: Column) -> Column:
    return pmod(xxhash64("id", lit(0)), parts)


def _all_partition_ids(parts: Column) -> Column:
    return sequence(lit(0).cast("long"), parts - 1)


def _tile_key(*key_cols: Column) -> Column:
    return array(*key_cols).cast("array<long>")


def _search(
    texts: DataFrame, placed: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Shuffle texts to the tiles assigned in ``placed`` (id, tile, label, side) and return edges between labels."""
    assignments = placed.toDF("id", "tile", "label", "side").groupBy("id")
    assignments = materialize(
        assignments.agg(collect_set(struct("tile", "label", "side")).alias("seats"))
    )
    # Deduplicate first, since identical rows would all be sent to the same tiles.
    assigned_texts = (
        bloom_filter_by_keys(texts, assignments, ["id"])
        .join(assignments, "id")
        .dropDuplicates(["id", "text"])
    )
    # Tiles are small but CPU-intensive, so set the partition count explicitly to stop AQE from coalescing by size.
    tiles = assigned_texts.select("text", inline("seats")).repartition(
        shuffle_partitions(texts.sparkSession), "tile"
    )
    width = similarity.words
    threshold = similarity.fraction

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        old_labels = tile["label"].to_numpy()
        new_labels = link_similar(
            shingles.build_shingle_sets(tile["text"], width),
            old_labels,
            tile["side"].to_numpy(),
            threshold,
        )
        return pa.table(
            {
                "one": old_labels[old_labels != new_labels],
                "other": new_labels[old_labels != new_labels],
            }
        )

    return materialize(
        tiles.groupBy("tile").applyInArrow(find_tile_edges, "one long, other long")
    )
