"""Approximate nearest-neighbour graph for cosine similarity, built with NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour. Every node starts with random neighbours. Each round joins the
edges with the vectors and regroups them so that a node's *neighbourhood* (its forward and reverse neighbours) lands in
one task. The task compares the members pairwise and emits the best candidates that would improve each member's list.
Neighbourhoods are grouped into blocks, and a block receives each half-precision vector once, however many of its
neighbourhoods contain that node. A round therefore shuffles at most ``2 * degree`` vectors per node regardless of graph
size, and fewer when there are few blocks.

Identical vectors are deduplicated into one node, and a node samples at most ``degree`` incoming edges per round, so
neither duplicates nor hub nodes cause task skew.

Nodes are partitioned into *shards* of bounded size, with no links between shards. NN-descent runs on all shards at
once, and a search can then traverse a shard entirely within one task.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_remove,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    inline,
    least,
    lit,
    md5,
    pmod,
    row_number,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import FloatType

from buysignal.llm.frames import (
    column,
    hash_bucket,
    materialize,
    with_offsets,
    workspace,
)
from buysignal.llm.texts import lengths_to_offsets, run_start_mask
from buysignal.llm.vectors import (
    make_arrow_udf,
    is_finite_vector,
    to_matrix,
    pack_vectors,
    unpack_vectors,
)

_NEIGHBOUR_LIST_SCHEMA = (
    "node long, neighbours array<long>, scores array<float>, fresh array<boolean>"
)
# Sentinel scores below any cosine: one for random initial neighbours, one for pairs excluded as candidates.
_UNSCORED, _EXCLUDED = -2.0, -3.0
# Worst-case size of a block, reached when its neighbourhoods share no members.
_BLOCK_BYTES = 64 * 2**20
_NEIGHBOURHOOD_BATCH_SIZE = 64


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent settings. A node keeps ``degree`` neighbours and gets up to ``offers`` candidates per neighbourhood.

    Iteration stops when the fraction of edges replaced in a round falls below ``settled``, or after ``rounds`` rounds.
    ``shard_bytes`` limits the size of a shard's vectors and links; a search task needs about three times that.
    """

    degree: int = 32
    offers: int = 2
    settled: float = 0.3
    rounds: int = 12
    shard_bytes: int = 64 * 2**20

    def __post_init__(self):
        if min(self.degree, self.offers, self.rounds, self.shard_bytes) < 1:
            raise ValueError(
                "the degree, the offers, the rounds and the bytes of a shard must each be at least 1"
            )


class VectorSpace(NamedTuple):
    """Storage format of an index's vectors: zero-padded to ``dimensions``, in their original precision."""

    dimensions: int
    dtype: type

    def packed(self, vector: Column) -> Column:
        """Serialize vectors to bytes that are equal if and only if the vectors are equal."""
        to_bytes = make_arrow_udf(
            lambda rows: pack_vectors(
                (to_matrix(rows, self.dimensions) + 0.0).astype(self.dtype)
            ),
            "binary",
        )
        return to_bytes(vector)

    def measured(
        self, packed: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return float64 vectors and their L2 norms. Each is scaled by a power of two so squaring cannot overflow."""
        matrix = unpack_vectors(packed, self.dtype, self.dimensions).astype(np.float64)
        np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None], out=matrix)
        return matrix, np.sqrt(np.einsum("rd,rd->r", matrix, matrix))


class NeighbourIndex(NamedTuple):
    """A graph index. ``members`` maps each ``id`` to its ``digest``; ``nodes`` has one row per distinct vector.

    Each node has a ``node`` number from 0 to ``size - 1``, its ``digest``, the smallest ``id`` among its members, its
    ``vector``, and up to ``most_links`` ``links``, through which every other node in its shard is reachable. Each
    of the ``shards`` holds ``shard_size`` consecutive nodes, except the last, which holds the remainder.
    """

    members: DataFrame
    nodes: DataFrame
    size: int
    most_links: int
    space: VectorSpace
    shards: int = 1

    @property
    def shard_size(self) -> int:
        return _shard_size(self.size, self.shards)


def build_index(
    df: DataFrame,
    config: NNDescentConfig = NNDescentConfig(),
    *,
    key: str = "vec_id",
    vector: str = "embedding",
) -> NeighbourIndex:
    """Index every row that has an integer id and a finite, non-zero vector; see ``filter_valid_vectors``."""
    vectors = filter_valid_vectors(df, key, vector)
    space = infer_vector_space(
        vectors, vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    )
    packed = with_digests(vectors, space)
    members = materialize(packed.select("id", "digest").distinct())
    with workspace(df.sparkSession) as persist:
        nodes = _with_node_ids(
            materialize(packed.groupBy("digest", "vector").agg(F.min("id").alias("id")))
        )
        num_nodes = nodes.count()
        max_links = 2 * config.degree + 1
        max_shard_size = max(
            1, config.shard_bytes // (8 * (space.dimensions + max_links))
        )
        num_shards = max(1, -(-num_nodes // max_shard_size))
        graph = _run_nn_descent(nodes, num_nodes, num_shards, space, config)
        linked_nodes = persist(
            nodes.join(
                _build_search_links(graph, num_nodes, num_shards, config.degree), "node"
            )
        )
    return NeighbourIndex(
        members, linked_nodes, num_nodes, max_links, space, num_shards
    )


def filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Return ``id`` and ``vector`` for rows with a non-null id and a finite, non-zero vector."""
    vectors = df.select(
        column(key).cast("long").alias("id"), column(vector).alias("vector")
    )
    is_nonzero = (array_max("vector") > 0) | (array_min("vector") < 0)
    return vectors.filter(
        col("id").isNotNull() & is_finite_vector(col("vector")) & is_nonzero
    )


def infer_vector_space(vectors: DataFrame, dimensions: int) -> VectorSpace:
    """Return a ``VectorSpace`` that stores the ``vector`` column without losing precision."""
    is_float32 = vectors.schema["vector"].dataType.elementType == FloatType()
    return VectorSpace(dimensions, np.float32 if is_float32 else np.float64)


def with_digests(vectors: DataFrame, space: VectorSpace) -> DataFrame:
    """Pack ``vector`` into bytes and add its MD5 hash as ``digest``."""
    return vectors.withColumn("vector", space.packed(col("vector"))).withColumn(
        "digest", unhex(md5("vector"))
    )


def _with_node_ids(distinct_vectors: DataFrame) -> DataFrame:
    """Add consecutive ``node`` ids in hash order, which is unrelated to vector similarity."""
    bucketed = distinct_vectors.withColumns(
        {"all": lit(0), "bucket": hash_bucket(xxhash64("digest"), 16)}
    )
    numbered = with_offsets(
        bucketed, "all", "bucket", ["digest"], lit(1), few_buckets=True
    )
    return materialize(
        numbered.select(col("offset").alias("node"), *distinct_vectors.columns)
    )


def _shard_size(num_nodes: int, num_shards: int) -> int:
    return max(1, -(-num_nodes // num_shards))


def _wrap_to_shard(offset: Column, num_nodes: int, num_shards: int) -> Column:
    """Map ``offset``, modulo the shard's size, to a node in the same shard as the row's ``node``."""
    shard_size = _shard_size(num_nodes, num_shards)
    shard_start = col("node") - col("node") % shard_size
    return shard_start + pmod(offset, least(lit(shard_size), num_nodes - shard_start))


def _run_nn_descent(
    nodes: DataFrame,
    num_nodes: int,
    num_shards: int,
    space: VectorSpace,
    config: NNDescentConfig,
) -> DataFrame:
    """Return each node's ``neighbours``, their ``scores``, and ``fresh`` flags for those added in the last round."""

    def normalize_to_float16(packed: pa.Array) -> pa.Array:
        vectors, norms = space.measured(packed)
        return pack_vectors((vectors / norms[:, None]).astype(np.float16))

    unit_vectors = materialize(
        nodes.select(
            "node",
            make_arrow_udf(normalize_to_float16, "binary")("vector").alias("unit"),
        )
    )
    graph = _init_random_neighbours(unit_vectors, num_nodes, num_shards, config.degree)
    neighbourhood_bytes = 2 * config.degree * (2 * space.dimensions + 32)
    cores = nodes.sparkSession.sparkContext.defaultParallelism
    nodes_per_block = max(
        1, min(_BLOCK_BYTES // neighbourhood_bytes, -(-num_nodes // cores))
    )
    for round_no in range(config.rounds):
        with workspace(nodes.sparkSession) as persist:
            graph = persist(
                _refine_neighbours(
                    graph,
                    unit_vectors,
                    round_no,
                    space.dimensions,
                    config,
                    nodes_per_block,
                )
            )
        num_updated, num_edges = graph.agg(
            F.sum(F.size(array_remove("fresh", False))), F.sum(F.size("fresh"))
        ).first()
        if not num_updated or num_updated < config.settled * num_edges:
            break
    return graph


def _init_random_neighbours(
    nodes: DataFrame, num_nodes: int, num_shards: int, degree: int
) -> DataFrame:
    """Sample initial neighbours from each node's own shard, so neighbours of neighbours stay in that shard too."""
    draws = (
        _wrap_to_shard(xxhash64("node", lit(draw)), num_nodes, num_shards)
        for draw in range(degree)
    )
    graph = nodes.select("node", array_distinct(F.array(*draws)).alias("neighbours"))
    unscored, is_new = (
        array_repeat(lit(value), F.size("neighbours"))
        for value in (np.float32(_UNSCORED), True)
    )
    return graph.withColumns({"scores": unscored, "fresh": is_new})


def _explode_edges(graph: DataFrame) -> DataFrame:
    edges = graph.select("node", inline(arrays_zip("neighbours", "scores", "fresh")))
    return edges.toDF("node", "neighbour", "score", "fresh")


def _limit_incoming_edges(edges: DataFrame, limit: int, order: Column) -> DataFrame:
    """Keep at most ``limit`` incoming edges per node. Spark also applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy("neighbour").orderBy(order, "node"))
    return edges.withColumn("place", rank).filter(col("place") <= limit).drop("place")


def _refine_neighbours(
    graph: DataFrame,
    unit_vectors: DataFrame,
    round_no: int,
    dimensions: int,
    config: NNDescentConfig,
    nodes_per_block: int,
) -> DataFrame:
    """Run one NN-descent round: compare each node's neighbours pairwise and merge the candidates into their lists."""

    def with_block_id(df: DataFrame, node_col: str) -> DataFrame:
        return df.withColumn("block", expr(f"{node_col} div {nodes_per_block}"))

    def compare(block: pa.Table) -> pa.Table:
        return _generate_candidates(block, dimensions, config.offers)

    def merge(block: pa.Table) -> pa.Table:
        return _select_top_neighbours(block, config.degree)

    sampled = _limit_incoming_edges(
        _explode_edges(graph).drop("score"),
        config.degree,
        F.hash("node", "neighbour", lit(round_no)),
    )
    neighbourhoods = sampled.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (centre, node)", "fresh"
    )
    # Encode each membership as its centre node, with the fresh flag in the lowest bit. The join reuses this shuffle.
    memberships = collect_list(2 * col("centre") + col("fresh").cast("long")).alias(
        "seats"
    )
    members = (
        with_block_id(neighbourhoods.repartition("node"), "centre")
        .groupBy("node", "block")
        .agg(memberships)
    )
    is_full = F.size("scores") == config.degree
    thresholds = graph.select(
        "node",
        when(is_full, array_min("scores"))
        .otherwise(_UNSCORED)
        .cast("float")
        .alias("bar"),
    )
    member_vectors = members.join(
        unit_vectors.join(thresholds.hint("shuffle_hash"), "node").hint("shuffle_hash"),
        "node",
    )
    candidates = member_vectors.groupBy("block").applyInArrow(
        compare, _NEIGHBOUR_LIST_SCHEMA
    )
    existing = graph.withColumn("fresh", array_repeat(lit(False), F.size("fresh")))
    return (
        with_block_id(existing.unionByName(candidates), "node")
        .groupBy("block")
        .applyInArrow(merge, _NEIGHBOUR_LIST_SCHEMA)
    )


def _generate_candidates(
    block: pa.Table, dimensions: int, max_candidates: int
) -> pa.Table:
    """For each member, list the nearest nodes in each of its neighbourhoods that score above its threshold, ``bar``.

    Pairs of old members are skipped, as they were already compared. Candidates are deduplicated across neighbourhoods.
    """
    nodes = block["node"].to_numpy()
    thresholds = block["bar"].to_numpy()
    members, memberships = _flatten_lists(block, "seats")
    centres = memberships >> 1
    is_new = (memberships & 1).astype(bool)
    unit_vectors = unpack_vectors(block["unit"], np.float16, dimensions).astype(
        np.float32
    )
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    rows = np.lexsort((~is_new, nodes[members], centres))
    rows = rows[run_start_mask(centres[rows]) | run_start_mask(members[rows])]
    neighbourhood_ids, positions = _run_ids_and_positions(centres[rows])
    neighbourhoods = np.full((neighbourhood_ids[-1] + 1, positions.max() + 1), -1)
    neighbourhoods[neighbourhood_ids, positions] = rows

    candidates = []
    off_diagonal = ~np.eye(neighbourhoods.shape[1], dtype=bool)
    for start in range(0, len(neighbourhoods), _NEIGHBOURHOOD_BATCH_SIZE):
        batch = neighbourhoods[start : start + _NEIGHBOURHOOD_BATCH_SIZE]
        batch_members = members[batch]
        is_valid = batch >= 0
        batch_is_new = is_new[batch]
        vectors = unit_vectors[batch_members]
        pair_mask = (
            (batch_is_new[:, :, None] | batch_is_new[:, None, :])
            & is_valid[:, None, :]
            & off_diagonal
        )
        scores = np.where(
            pair_mask, vectors @ vectors.transpose(0, 2, 1), np.float32(_EXCLUDED)
        )
        for _ in range(max_candidates):
            best = scores.argmax(axis=2, keepdims=True)
            score = np.take_along_axis(scores, best, 2)[..., 0]
            np.put_along_axis(scores, best, _EXCLUDED, 2)
            improves = is_valid & (score > thresholds[batch_members])
            candidates.append(
                (
                    batch_members[improves],
                    np.take_along_axis(batch_members, best[..., 0], 1)[improves],
                    score[improves],
                )
            )
    src, dst, score = map(np.concatenate, zip(*candidates))
    unique_idx = np.unique(src * len(nodes) + dst, return_index=True)[1]
    unique_src, counts = np.unique(src[unique_idx], return_counts=True)
    return _build_neighbour_table(
        nodes[unique_src],
        counts,
        nodes[dst[unique_idx]],
        score[unique_idx],
        np.ones(len(unique_idx), bool),
    )


def _select_top_neighbours(block: pa.Table, degree: int) -> pa.Table:
    """Keep each node's top ``degree`` distinct neighbours.

    An existing neighbour that is found again is marked ``fresh`` only if it was previously unscored.
    """
    parent_rows, neighbours, scores, is_new = _flatten_lists(
        block, "neighbours", "scores", "fresh"
    )
    nodes = block["node"].to_numpy()[parent_rows]
    rows = np.lexsort((-scores, is_new | (scores == _UNSCORED), neighbours, nodes))
    rows = rows[run_start_mask(nodes[rows]) | run_start_mask(neighbours[rows])]
    rows = rows[np.lexsort((-scores[rows], nodes[rows]))]
    run_ids, ranks = _run_ids_and_positions(nodes[rows])
    top_idx = rows[ranks < degree]
    counts = np.bincount(run_ids[ranks < degree])
    return _build_neighbour_table(
        nodes[rows[ranks == 0]],
        counts,
        neighbours[top_idx],
        scores[top_idx],
        is_new[top_idx],
    )


def _flatten_lists(block: pa.Table, *names: str) -> tuple[np.ndarray, ...]:
    """Flatten list columns of matching lengths. Returns each element's row index, then each column's values."""
    arrays = [block[name].combine_chunks() for name in names]
    parent_rows = np.repeat(
        np.arange(block.num_rows), arrays[0].value_lengths().to_numpy()
    )
    return parent_rows, *(
        array.flatten().to_numpy(zero_copy_only=False) for array in arrays
    )


def _build_neighbour_table(
    nodes: np.ndarray, counts: np.ndarray, *flat_columns: np.ndarray
) -> pa.Table:
    """Split flat arrays of neighbours, scores and fresh flags into per-node lists with lengths ``counts``."""
    offsets = lengths_to_offsets(counts).astype(np.int32)
    list_columns = (
        pa.ListArray.from_arrays(offsets, values) for values in flat_columns
    )
    return pa.table([nodes, *list_columns], ["node", "neighbours", "scores", "fresh"])


def _run_ids_and_positions(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of a sorted array, return the index of its run of equal values and its position in that run."""
    starts = run_start_mask(values)
    run_ids = np.cumsum(starts) - 1
    return run_ids, np.arange(len(values)) - np.flatnonzero(starts)[run_ids]


def _build_search_links(
    graph: DataFrame, num_nodes: int, num_shards: int, degree: int
) -> DataFrame:
    """Link each node to its neighbours, its nearest reverse neighbours, and the next node in its shard.

    The next-node links form a ring that keeps each shard connected.
    """
    incoming = _limit_incoming_edges(_explode_edges(graph), degree, desc("score"))
    reverse_neighbours = (
        incoming.groupBy("neighbour").agg(collect_list("node")).toDF("node", "back")
    )
    ring = F.array(
        _wrap_to_shard(
            col("node") % _shard_size(num_nodes, num_shards) + 1, num_nodes, num_shards
        )
    )
    links = array_distinct(concat("neighbours", coalesce("back", F.array()), ring))
    return graph.join(reverse_neighbours, "node", "left").select(
        "node", links.alias("links")
    )
