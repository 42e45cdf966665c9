"""Approximate nearest neighbours by cosine similarity, using beam search over a neighbour graph, with measured recall.

Each query keeps a *beam* of the nearest nodes visited so far. Each hop expands the links of the nodes that just entered
the beam, and the search stops when the beam no longer changes. Queries are split into groups, and each (group, shard)
pair forms a *tile*. One task searches a tile's shard for all its queries, and Spark then merges the per-shard results.
Visited nodes are therefore never shuffled or broadcast individually, and the driver plans a single job regardless of
the number of hops.

The required beam width depends on the data, so results are compared with brute force on a sample of the queries, and
the width is doubled on that sample until the target recall is reached. A beam as wide as a shard gives exact results.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    flatten,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from buysignal.llm.frames import materialize, workspace
from buysignal.llm.neighbour_graph import (
    NeighbourIndex,
    VectorSpace,
    filter_valid_vectors,
    infer_vector_space,
    with_digests,
)
from buysignal.llm.texts import lengths_to_offsets
from buysignal.operators.joins import lookup_join

log = logging.getLogger(__name__)

# Distance is the negated cosine similarity, so hits sort nearest first and then by id.
_HIT_SCHEMA = (
    "digest binary, hits array<struct<distance: double, id: long, node: long>>"
)
# Similarities within this tolerance count as ties when computing recall.
_ROUNDING_TOLERANCE = 1e-12
_BYTES_PER_HIT = 48
_ROW_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SearchConfig:
    """Search settings: find ``neighbours`` results per query, doubling the ``beam`` width until ``recall`` is reached.

    Recall is measured on up to ``sample`` distinct queries. The default beam suits unstructured vectors; real
    embeddings usually need a much narrower one. ``task_bytes`` roughly limits the size of a group's queries and hits.
    """

    neighbours: int = 5
    beam: int = 256
    recall: float = 0.95
    sample: int = 256
    task_bytes: int = 128 * 2**20

    def __post_init__(self):
        if not (
            0 < self.neighbours < self.beam
            and 0 <= self.recall <= 1
            and self.sample > 0
        ):
            raise ValueError(
                "the beam must exceed the neighbours sought, and recall needs a sample and lies in [0, 1]"
            )


def nearest_neighbours(
    index: NeighbourIndex,
    queries: DataFrame,
    search: SearchConfig = SearchConfig(),
    *,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's nearest indexed rows as ``query_id``, ``rank`` (1-based), ``neighbour_id`` and ``score``.

    The score is the cosine similarity of the original vectors, with ties broken by id. Each row also includes the
    measured ``recall``. If there are fewer candidates than requested, all are returned. Queries need not be in the
    index; self-matches (same id and vector) are excluded.

    Rows with a null id or a null, zero or non-finite vector are ignored on both sides. Rows are deduplicated by id and
    vector. A query may have fewer dimensions than the indexed vectors, but not more.
    """
    vectors = filter_valid_vectors(queries, key, vector)
    space = infer_vector_space(vectors, index.space.dimensions)
    with workspace(queries.sparkSession) as persist:
        packed_queries = materialize(with_digests(vectors, space))
        distinct_queries = materialize(
            packed_queries.select("digest", "vector").distinct()
        )
        results, recall = _search_to_target_recall(
            index, distinct_queries, space, search
        )
        ranked = _rank_neighbours(
            packed_queries.select("id", "digest").distinct(),
            results,
            index,
            search.neighbours,
        )
        return persist(ranked.withColumn("recall", lit(recall)))


def _search_to_target_recall(
    index: NeighbourIndex, queries: DataFrame, space: VectorSpace, search: SearchConfig
) -> tuple[DataFrame, float]:
    """Return the ``_walk`` results and measured recall for the first beam width that reaches the target recall.

    A query's results do not depend on the other queries, so wider beams are tried on the sample only, and the full
    query set is searched at most twice.
    """

    def take_sample(df: DataFrame) -> DataFrame:
        return df.orderBy("digest").limit(search.sample)

    sample_vectors = take_sample(queries).toArrow()["vector"]
    ground_truth = _exact_scores(
        index, *space.measured(sample_vectors), search.neighbours + 1
    )
    active_queries, beam = queries, search.beam
    while True:
        results = _walk(index, active_queries, space, beam, search)
        recall = _recall(
            take_sample(results).toArrow()["scores"].to_pylist(), ground_truth
        )
        log.info(
            "a beam of %d has recall %.3f on %d queries",
            beam,
            recall,
            len(sample_vectors),
        )
        if recall >= search.recall or beam >= index.shard_size:
            return (
                results
                if active_queries is queries
                else _walk(index, queries, space, beam, search)
            ), recall
        if active_queries is queries and len(sample_vectors) == search.sample:
            active_queries = materialize(take_sample(queries))
        beam *= 2


def _walk(
    index: NeighbourIndex,
    queries: DataFrame,
    space: VectorSpace,
    beam: int,
    search: SearchConfig,
) -> DataFrame:
    """Return the nearest ``nodes`` found and their ``scores`` per ``digest``, with one extra for a self-match."""
    node_space = index.space
    shard_size = index.shard_size
    top_k = search.neighbours + 1
    num_groups = _count_query_groups(index, queries, search)

    def search_tile(group: pa.Table, nodes: pa.Table) -> pa.Table:
        return _search_shard(
            group, space, _Shard.of(nodes, node_space, shard_size), beam, top_k
        )

    def group_by_tile(
        df: DataFrame, first_tile: Column, count: int, step: int
    ) -> GroupedData:
        tiles = sequence(
            first_tile, first_tile + (count - 1) * step, lit(step).cast("long")
        )
        return df.withColumn("tile", explode(tiles)).groupBy("tile")

    # Start at the query's own node if it is indexed, and at the same offset in the other shards.
    start = (
        coalesce(
            "node", pmod(xxhash64("digest", lit("start")), lit(max(index.size, 1)))
        )
        % shard_size
    )
    node_lookup = index.nodes.select("digest", "node")
    entry_points = queries.join(node_lookup, "digest", "left").select(
        "digest", "vector", start.alias("start")
    )
    query_tiles = group_by_tile(
        entry_points,
        pmod(xxhash64("digest"), lit(num_groups)),
        index.shards,
        num_groups,
    )
    node_tiles = group_by_tile(
        index.nodes.drop("digest"),
        expr(f"node div {shard_size}") * num_groups,
        num_groups,
        1,
    )

    top_hits = F.slice(sort_array(flatten(collect_list("hits"))), 1, top_k).alias(
        "hits"
    )
    results = (
        query_tiles.cogroup(node_tiles)
        .applyInArrow(search_tile, _HIT_SCHEMA)
        .groupBy("digest")
        .agg(top_hits)
    )
    scores = transform("hits", lambda hit: -hit["distance"])
    return materialize(
        results.select(
            "digest", col("hits.node").alias("nodes"), scores.alias("scores")
        )
    )


def _count_query_groups(
    index: NeighbourIndex, queries: DataFrame, search: SearchConfig
) -> int:
    """Return the fewest query groups that use all cores and fit in task memory, as each group replicates the index."""
    num_queries = queries.count()
    cores = queries.sparkSession.sparkContext.defaultParallelism
    query_bytes = 24 * index.space.dimensions + _BYTES_PER_HIT * (search.neighbours + 1)
    min_groups = max(
        -(-cores // index.shards), -(-num_queries * query_bytes // search.task_bytes)
    )
    return max(1, min(num_queries, min_groups))


class _Shard(NamedTuple):
    """An in-memory shard, sorted by node. ``links`` holds local row indices, padded with the node's own index."""

    nodes: np.ndarray
    ids: np.ndarray
    links: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    units: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table, space: VectorSpace, shard_size: int) -> "_Shard":
        order = np.argsort(nodes["node"].to_numpy())
        link_lists = nodes["links"].take(order).combine_chunks()
        counts = link_lists.value_lengths().to_numpy()
        links = np.repeat(
            np.arange(len(order), dtype=np.int32)[:, None],
            counts.max(initial=0),
            axis=1,
        )
        links[np.arange(links.shape[1]) < counts[:, None]] = (
            link_lists.flatten().to_numpy() % shard_size
        )
        vectors, norms = space.measured(nodes["vector"].take(order))
        unit_vectors = np.divide(
            vectors, norms[:, None], out=np.empty(vectors.shape, np.float32)
        )
        return cls(
            nodes["node"].to_numpy()[order],
            nodes["id"].to_numpy()[order],
            links,
            vectors,
            norms,
            unit_vectors,
        )

    def walk(
        self, query: np.ndarray, length: float, start: int, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search and return the final beam's row indices and scores, nearest first.

        The initial beam consists of consecutive nodes from ``start``. ``length`` is the query's L2 norm.
        """
        size = len(self.nodes)
        unit_query = (query / length).astype(np.float32)
        beam_rows = np.empty(0, np.int64)
        scores = np.empty(0)
        visited = np.zeros(size, bool)
        frontier = (start + np.arange(min(beam, size))) % size
        while len(frontier):
            visited[frontier] = True
            candidates = frontier[
                _may_enter_beam(
                    self.units.take(frontier, axis=0) @ unit_query,
                    scores,
                    beam,
                    len(query),
                )
            ]
            exact_scores = np.einsum(
                "rd,d->r", self.vectors.take(candidates, axis=0), query
            ) / (self.lengths[candidates] * length)
            beam_rows = np.concatenate([candidates, beam_rows])
            scores = np.concatenate([exact_scores, scores])
            top_idx = np.lexsort((beam_rows, self.ids[beam_rows], -scores))[:beam]
            beam_rows = beam_rows[top_idx]
            scores = scores[top_idx]
            reached = np.zeros(size, bool)
            reached[
                self.links.take(candidates[top_idx[top_idx < len(candidates)]], axis=0)
            ] = True
            frontier = np.flatnonzero(reached & ~visited)
        return beam_rows, scores


def _search_shard(
    group: pa.Table, space: VectorSpace, shard: _Shard, beam: int, top_k: int
) -> pa.Table:
    """Return the ``top_k`` nearest nodes that beam search finds in the shard for each query in the group."""
    shape = group.num_rows, min(top_k, len(shard.nodes))
    rows = np.empty(shape, np.int64)
    scores = np.empty(shape)
    for i, query_args in enumerate(
        zip(*space.measured(group["vector"]), group["start"].to_numpy())
    ):
        rows[i], scores[i] = (
            result[:top_k] for result in shard.walk(*query_args, beam)
        )
    fields = {"distance": -scores, "id": shard.ids[rows], "node": shard.nodes[rows]}
    hits = pa.StructArray.from_arrays(
        [values.ravel() for values in fields.values()], list(fields)
    )
    offsets = lengths_to_offsets(np.full(*shape)).astype(np.int32)
    return pa.table(
        {"digest": group["digest"], "hits": pa.ListArray.from_arrays(offsets, hits)}
    )


def _may_enter_beam(
    approx_scores: np.ndarray, beam_scores: np.ndarray, beam: int, dimensions: int
) -> np.ndarray:
    """Return a mask of the float32 scores that could enter the current beam once computed exactly.

    Most visited nodes are far from the query. A node is pruned only if rounding error cannot account for the gap.
    """
    if len(approx_scores) + len(beam_scores) <= beam:
        return np.ones(len(approx_scores), bool)
    max_error = (dimensions + 2) * float(np.finfo(np.float32).eps)
    return (
        approx_scores
        >= np.partition(np.concatenate([approx_scores, beam_scores]), -beam)[-beam]
        - 2 * max_error
    )


def _exact_scores(
    index: NeighbourIndex, queries: np.ndarray, query_norms: np.ndarray, top_k: int
) -> np.ndarray:
    """Compute each query's ``top_k`` cosine similarities, descending, in one brute-force scan of the index."""
    space = index.space
    num_results = min(top_k, index.size)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_scores = np.full((len(queries), top_k), -np.inf)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
                vectors, norms = space.measured(
                    batch["vector"][start : start + _ROW_BATCH_SIZE]
                )
                scores = np.hstack(
                    [top_scores, queries @ vectors.T / np.outer(query_norms, norms)]
                )
                top_scores = np.partition(scores, -top_k, axis=1)[:, -top_k:]
        yield pa.record_batch(
            {
                "query": np.repeat(np.arange(len(queries)), top_k),
                "score": top_scores.ravel(),
            }
        )

    rank = row_number().over(Window.partitionBy("query").orderBy(desc("score")))
    scores = (
        index.nodes.select("vector")
        .mapInArrow(score_partition, "query long, score double")
        .withColumn("rank", rank)
    )
    top_rows = (
        scores.filter(col("rank") <= num_results)
        .toArrow()
        .sort_by([("query", "ascending"), ("rank", "ascending")])
    )
    return top_rows["score"].to_numpy().reshape(len(queries), num_results)


def _recall(result_scores: list[list[float]], ground_truth: np.ndarray) -> float:
    """Return the fraction of true nearest neighbours found. Self-matches are always found, so they are excluded."""
    hits = expected = 0
    for scores, exact_scores in zip(result_scores, ground_truth, strict=True):
        if len(exact_scores):
            self_match = int(min(scores[0], exact_scores[0]) >= 1 - _ROUNDING_TOLERANCE)
            hits += (
                sum(score >= exact_scores[-1] - _ROUNDING_TOLERANCE for score in scores)
                - self_match
            )
            expected += len(exact_scores) - self_match
    return float(hits / expected) if expected else 1.0


def _rank_neighbours(
    query_ids: DataFrame, results: DataFrame, index: NeighbourIndex, neighbours: int
) -> DataFrame:
    """Expand query digests and result nodes back to row ids, and rank each query's neighbours.

    Only a node's ``neighbours + 1`` smallest member ids are considered, as the rest can never be among the nearest.
    """
    member_rank = row_number().over(Window.partitionBy("digest").orderBy("id"))
    top_members = index.members.withColumn("place", member_rank).filter(
        col("place") <= neighbours + 1
    )
    member_ids = top_members.groupBy("digest").agg(collect_list("id").alias("ids"))
    member_ids = materialize(
        member_ids.join(index.nodes.select("digest", "node"), "digest").drop("digest")
    )

    hits = results.select("digest", inline(arrays_zip("nodes", "scores"))).toDF(
        "digest", "node", "score"
    )
    candidates = lookup_join(hits, member_ids, ["node"], "leaders").withColumn(
        "id", explode("leaders.ids")
    )
    nearest_first = sort_array(
        collect_list(struct((-col("score")).alias("distance"), "id", "score"))
    )
    nearest = materialize(
        candidates.groupBy("digest").agg(
            F.slice(nearest_first, 1, neighbours + 1).alias("rows")
        )
    )

    non_self_hits = F.slice(
        F.filter("nearest.rows", lambda row: row["id"] != col("id")), 1, neighbours
    )
    ranked = lookup_join(query_ids, nearest, ["digest"], "nearest").select(
        "id", posexplode(non_self_hits).alias("place", "row")
    )
    columns = ("id", col("place") + 1, "row.id", "row.score")
    return ranked.select(*columns).toDF("query_id", "rank", "neighbour_id", "score")
