"""Mix data sources to target weights, in fixed-length blocks of words.

The words of each source are packed contiguously into blocks. Each output shard samples how many blocks it takes from
each source. A source's draws map to blocks through a pseudorandom permutation of its block indices, with a new
permutation for each epoch, and the blocks are then joined in by index. Documents are never sorted by source, and
only the per-source totals are collected to the driver.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from buysignal.llm.frames import (
    WORD_PATTERN,
    broadcast_if_small,
    column,
    hash_bucket,
    materialize,
    with_offsets,
)
from buysignal.sources.tables import create_local_df

Weights = Callable[[Sequence[str | None]], Sequence[float]]

_SOURCE_SCHEMA = "source string, source_no int, source_size long, target double, quota long, quota_blocks long"
_SHARDS_PER_BUCKET = 256


def repeating_weights(*pattern: float) -> Weights:
    """Return a weight function that cycles ``pattern`` over the sources, ordered by code point with null last."""
    return lambda sources: list(islice(cycle(pattern), len(sources)))


def named_weights(weights: dict[str | None, float], default: float = 0.0) -> Weights:
    """Return a weight function that looks up each source by name, falling back to ``default``."""
    return lambda sources: [weights.get(source, default) for source in sources]


@dataclass(frozen=True)
class Recipe:
    """Mixing configuration. Exceeding ``max_sources`` is an error, to avoid collecting a high-cardinality column."""

    weights: Weights
    volume: float = 1.0
    max_epochs: float = 2.0
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 0
    max_sources: int = 1_000_000


@dataclass(frozen=True)
class Mix:
    """A mix plan. It holds only metadata; the functions in this module join the text back in.

    ``sources`` has each source's size and target. ``packed`` has one row per document with its ``size`` and its
    ``offset`` in the source. ``slots`` has one row per sampled block: ``shard``, ``slot``, ``epoch`` and ``block``.
    """

    recipe: Recipe
    columns: tuple[str, str, str]
    sources: DataFrame
    packed: DataFrame
    slots: DataFrame


def allocate_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_epochs: float
) -> list[float]:
    """Allocate ``volume * sum(sizes)`` by weight, redistributing any excess over a source's ``max_epochs * size``."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    targets = [0.0] * len(sizes)
    budget = volume * sum(sizes)
    remaining_weight = float(sum(weights))
    for source in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: sizes[i] / weights[i],
    ):
        targets[source] = min(
            float(max_epochs * sizes[source]),
            budget * weights[source] / remaining_weight,
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def plan_mix(
    docs: DataFrame,
    recipe: Recipe,
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> Mix:
    """Select the blocks to sample and assign each to a shard and slot.

    Each source contributes its target, rounded down to whole words; only the last block of an epoch or of the source's
    quota can be partial. Null is treated as a regular source. Documents without words are never sampled. Duplicate
    rows count as separate documents. The result is deterministic for given rows and recipe, regardless of partitioning.
    Sources of equal size and weight get equal targets, and hash ties in the packing order are broken by id.
    """
    size = coalesce(regexp_count(column(text), lit(WORD_PATTERN)), lit(0)).cast("long")
    name = column(source).cast("string")
    doc_sizes = materialize(
        docs.select(
            _row_fingerprint(key, text, source).alias("doc"),
            name.alias("source"),
            size.alias("size"),
        )
    )
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"))
        .limit(recipe.max_sources + 1)
        .collect()
    )
    if len(totals) > recipe.max_sources:
        raise ValueError(
            f"there are more than {recipe.max_sources} sources; raise max_sources if that is meant"
        )
    totals.sort(key=lambda row: (row[0] is None, row[0]))
    names = [row[0] for row in totals]
    sizes = [row[1] for row in totals]
    targets = allocate_targets(
        sizes, recipe.weights(names), recipe.volume, recipe.max_epochs
    )
    quotas = [math.floor(target + 1e-6) for target in targets]
    quota_blocks = [
        _count_quota_blocks(quota, size, recipe.block_words)
        for quota, size in zip(quotas, sizes)
    ]
    rows = zip(names, range(len(names)), sizes, targets, quotas, quota_blocks)
    sources = broadcast_if_small(
        create_local_df(docs.sparkSession, _SOURCE_SCHEMA, rows)
    )

    joined = doc_sizes.join(sources, doc_sizes["source"].eqNullSafe(sources["source"]))
    hashed = joined.select(
        "doc", "size", "source_no", xxhash64("doc", lit(recipe.seed)).alias("order")
    )
    bucketed = hashed.withColumn("bucket", hash_bucket(col("order"), 12))
    packed = with_offsets(
        bucketed, "source_no", "bucket", ["order", "doc"], col("size")
    ).drop("order", "bucket")
    slots = _fill_slots(_draw_counts(sources, quota_blocks, recipe), sources, recipe)
    return Mix(
        recipe, (key, text, source), sources, materialize(packed), materialize(slots)
    )


def get_document_segments(mix: Mix) -> DataFrame:
    """Return one row per document segment in a sampled block, with its word offset ``first`` and length ``words``."""
    length = mix.recipe.block_words
    block_range = sequence(
        expr(f"offset div {length}"), expr(f"(offset + size - 1) div {length}")
    )
    doc_blocks = mix.packed.filter("size > 0").withColumn("block", explode(block_range))
    start = greatest("offset", col("block") * length)
    end = least(col("offset") + col("size"), col("block") * length + col("block_words"))
    return (
        doc_blocks.join(mix.slots, ["source_no", "block"])
        .withColumns({"first": start - col("offset"), "words": end - start})
        .filter("words > 0")
    )


def count_sampled_words(mix: Mix) -> DataFrame:
    """Count the words sampled from each document, including repeats.

    Returns the document id, ``source``, ``size``, ``source_size``, ``target`` and the count, ``taken``.
    """
    word_counts = (
        get_document_segments(mix)
        .groupBy("source_no", "offset", "size")
        .agg(F.sum("words").alias("taken"))
    )
    return (
        mix.packed.join(word_counts, ["source_no", "offset", "size"], "left")
        .join(mix.sources, "source_no")
        .select(
            col("doc.id").alias(mix.columns[0]),
            *("source", "size", "source_size", "target"),
            coalesce("taken", lit(0)).alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return the sampled documents with their original columns, once per epoch that samples any of their words.

    If an epoch samples only some of a document's blocks, the text is trimmed to the sampled words.
    """
    segments = sort_array(collect_list(struct("first", "words")))
    sampled = (
        get_document_segments(mix)
        .groupBy("doc", "source_no", "offset", "size", "epoch")
        .agg(segments.alias("stretches"))
    )
    sampled = materialize(sampled.select("doc", "size", "stretches"))
    text = col("row")[mix.columns[1]]

    def concat_segments(words: Column) -> Column:
        slices = transform(
            "stretches",
            lambda segment: F.slice(words, segment["first"] + 1, segment["words"]),
        )
        return array_join(flatten(slices), "")

    words_with_whitespace = regexp_extract_all(
        text, lit(WORD_PATTERN + r"[\x20\x09-\x0D]*"), 0
    )
    is_complete = aggregate(
        "stretches", lit(0).cast("long"), lambda acc, x: acc + x["words"]
    ) == col("size")
    sampled_text = when(is_complete, text).otherwise(
        transform(array(words_with_whitespace), concat_segments)[0]
    )
    columns = (
        (
            sampled_text.alias(name)
            if name == mix.columns[1]
            else col("row")[name].alias(name)
        )
        for name in docs.columns
    )
    return _deduplicate_by_fingerprint(docs, mix).join(sampled, "doc").select(*columns)


def mixed_blocks(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return the training sequences: ``shard``, ``slot``, ``source``, ``epoch`` and the block's ``tokens``."""
    segments = collect_list(
        struct("shard", "slot", "source_no", "epoch", "offset", "first", "words")
    )
    words = regexp_extract_all(col("row")[mix.columns[1]], lit(WORD_PATTERN), 0)

    def slice_tokens(all_words: Column) -> Column:
        return transform(
            "uses",
            lambda seg: seg.withField(
                "tokens", F.slice(all_words, seg.first + 1, seg.words)
            ),
        )

    doc_segments = _deduplicate_by_fingerprint(docs, mix).join(
        get_document_segments(mix).groupBy("doc").agg(segments.alias("uses")), "doc"
    )
    tokens = flatten(sort_array(collect_list(struct("offset", "tokens")))["tokens"])
    return (
        doc_segments.select(inline(transform(array(words), slice_tokens)[0]))
        .groupBy("shard", "slot", "source_no", "epoch")
        .agg(tokens.alias("tokens"))
        .join(mix.sources, "source_no")
        .select("shard", "slot", "source", "epoch", "tokens")
    )


def permute_index(index: Column, size: Column, seed: Column) -> Column:
    """Map an index through a pseudorandom permutation of ``0 .. size - 1``, using the swap-or-not shuffle."""

    def swap_or_not(position: Column, step: Column) -> Column:
        partner = pmod(pmod(xxhash64(seed, step), size) - position, size)
        return when(
            xxhash64(seed, step, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), (2 * log2(size) + 12).cast("int")),
        index.cast("long"),
        swap_or_not,
    )


def _row_fingerprint(key: str, text: str, source: str) -> Column:
    """Combine the id with a content hash to distinguish rows with duplicate or null ids."""
    return struct(
        column(key).alias("id"), xxhash64(column(text), column(source)).alias("content")
    )


def _deduplicate_by_fingerprint(docs: DataFrame, mix: Mix) -> DataFrame:
    """Keep one ``row`` per ``doc`` fingerprint. The plan already has an entry for every duplicate."""
    rows = docs.select(
        _row_fingerprint(*mix.columns).alias("doc"),
        struct(*map(column, docs.columns)).alias("row"),
    )
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("doc"))
    return rows.withColumn("copy", row_number).filter("copy = 1").drop("copy")


def _count_quota_blocks(quota: int, size: int, length: int) -> int:
    epochs, remainder = divmod(quota, size or 1)
    return epochs * -(-size // length) + -(-remainder // length)


def _build_alias_table(weights: Sequence[int]) -> list[tuple[int, int, int]]:
    """Build an integer Walker alias table. A draw below a cell's threshold selects the cell, otherwise its alias."""
    total = sum(weights)
    thresholds = [weight * len(weights) for weight in weights]
    underfull = [cell for cell, threshold in enumerate(thresholds) if threshold < total]
    overfull = [cell for cell, threshold in enumerate(thresholds) if threshold >= total]
    aliases = list(range(len(weights)))
    while underfull:
        cell, alias = underfull.pop(), overfull[-1]
        aliases[cell] = alias
        thresholds[alias] -= total - thresholds[cell]
        if thresholds[alias] < total:
            underfull.append(overfull.pop())
    return [(cell, thresholds[cell], aliases[cell]) for cell in range(len(weights))]


def _draw_counts(
    sources: DataFrame, quota_blocks: Sequence[int], recipe: Recipe
) -> DataFrame:
    """Assign each shard a range of each source's draws, from ``offset`` to ``end``.

    Per-shard counts are multinomial. Sampling noise would make the totals miss their targets, so draws beyond a
    source's quota are dropped and one extra shard makes up any shortfall.
    """
    spark = sources.sparkSession
    total = sum(quota_blocks)
    alias_table = broadcast_if_small(
        create_local_df(
            spark, "cell int, bar long, other int", _build_alias_table(quota_blocks)
        )
    )

    def random_int(salt: str, bound: int) -> Column:
        return pmod(xxhash64("id", lit(salt), lit(recipe.seed)), lit(max(bound, 1)))

    draws = (
        spark.range(total)
        .withColumn("cell", random_int("cell", len(quota_blocks)).cast("int"))
        .join(alias_table, "cell")
    )
    source_no = when(random_int("bar", total) < col("bar"), col("cell")).otherwise(
        col("other")
    )
    counts = draws.groupBy(
        expr(f"id div {recipe.shard_blocks}").alias("shard"),
        source_no.alias("source_no"),
    ).count()
    last_shard = lit(-(-total // recipe.shard_blocks)).cast("long").alias("shard")
    top_up = sources.select(last_shard, "source_no", col("quota_blocks").alias("count"))
    bucketed = materialize(
        counts.unionByName(top_up).withColumn(
            "bucket", expr(f"shard div {_SHARDS_PER_BUCKET}")
        )
    )
    return (
        with_offsets(bucketed, "source_no", "bucket", ["shard"], col("count"))
        .join(sources.select("source_no", "quota_blocks"), "source_no")
        .select(
            "shard",
            "source_no",
            "offset",
            least(expr("offset + count"), "quota_blocks").alias("end"),
        )
        .filter("offset < end")
    )


def _fill_slots(
    draw_ranges: DataFrame, sources: DataFrame, recipe: Recipe
) -> DataFrame:
    """Map each draw to an epoch and a block. A source's trailing partial block stays last in every epoch."""
    length = recipe.block_words
    epoch_blocks = expr(f"(source_size + {length - 1}) div {length}")
    full_blocks = expr(f"source_size div {length}")
    epoch = col("epoch")
    index = col("turn")
    size = col("source_size")
    permuted_index = permute_index(
        index, full_blocks, xxhash64("source", "epoch", lit(recipe.seed))
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("source", "draw", lit(recipe.seed)), "source_no"
    )
    return (
        draw_ranges.select(
            "shard",
            "source_no",
            explode(sequence("offset", col("end") - 1)).alias("draw"),
        )
        .join(sources, "source_no")
        .withColumns(
            {
                "epoch": call_function("div", "draw", epoch_blocks),
                "turn": col("draw") % epoch_blocks,
            }
        )
        .select(
            *("shard", "source_no", "epoch"),
            (F.row_number().over(shard_window) - 1).alias("slot"),
            when(index < full_blocks, permuted_index).otherwise(index).alias("block"),
            (
                least(size, col("quota") - epoch * size, (index + 1) * length)
                - index * length
            ).alias("block_words"),
        )
    )
