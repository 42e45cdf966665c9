import logging
import re

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from buysignal.llm import neighbour_search
from buysignal.llm.neighbour_graph import NNDescentConfig, build_index
from buysignal.llm.neighbour_search import SearchConfig, nearest_neighbours
from buysignal.llm.queries import embedding_neighbours
from buysignal.llm.vector_files import load_index, save_index
from tests.llm.support import (
    INVALID_VECTORS,
    embeddings,
    write_embeddings_folder,
    sample_folder,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

RESULT_COLUMNS = ("query_id", "rank", "neighbour_id", "score")


def brute_force_neighbours(queries: dict, candidates: dict, k: int = 5) -> list[tuple]:
    ids = list(candidates)
    vectors = np.array(list(candidates.values()))
    rows = []
    for query_id, query in sorted(queries.items()):
        scores = (vectors * query).sum(axis=1) / (
            np.linalg.norm(vectors, axis=1) * np.linalg.norm(query)
        )
        nearest = sorted(
            (-score, neighbour_id)
            for score, neighbour_id in zip(scores.tolist(), ids)
            if neighbour_id != query_id
        )
        rows += [
            (query_id, rank, neighbour_id, -distance)
            for rank, (distance, neighbour_id) in enumerate(nearest[:k], 1)
        ]
    return rows


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


@pytest.fixture(scope="module")
def crowded() -> dict:
    """Return random vectors, exact duplicates and a near-duplicate cluster whose centre is most members' nearest neighbour."""
    rng = np.random.default_rng(3)
    base_vectors = rng.normal(size=(2000, 12))
    cluster = base_vectors[1] + 0.03 * rng.normal(size=(1000, 12))
    return dict(
        enumerate(
            rng.permutation(
                np.vstack([base_vectors, cluster, np.tile(base_vectors[0], (1500, 1))])
            ).tolist()
        )
    )


@pytest.fixture(scope="module")
def crowded_index(spark, crowded):
    return build_index(
        embeddings(spark, list(crowded.values())),
        NNDescentConfig(degree=10, settled=0.1),
    )


def test_embedding_neighbours_matches_brute_force(spark):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_sample_rows("embeddings")
    }
    result_df = embedding_neighbours(spark, sample_folder())
    assert result_df.dtypes[:4] == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    expected = brute_force_neighbours(
        {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 50 == 0},
        vectors,
    )
    assert_same_rows(collect_sorted_rows(result_df), [(*row, 1.0) for row in expected])


def test_nn_descent_links_true_neighbours_and_deduplicates_vectors(
    crowded, crowded_index
):
    assert crowded_index.size == 3000 and crowded_index.members.count() == len(crowded)
    nodes = crowded_index.nodes.orderBy("node").select("node", "id", "links").collect()
    assert [node.node for node in nodes] == list(range(3000))
    assert all(
        (node.node + 1) % 3000 in node.links and len(node.links) <= 21 for node in nodes
    )
    distinct_vectors = {node.id: crowded[node.id] for node in nodes}
    expected = brute_force_neighbours(
        {node.id: crowded[node.id] for node in nodes[::10]}, distinct_vectors
    )
    assert (
        recall(
            [(node.id, 0, nodes[link].id) for node in nodes for link in node.links],
            expected,
        )
        > 0.8
    )


def test_beam_widens_until_target_recall_is_met(spark, crowded, crowded_index, caplog):
    unindexed_queries = dict(
        zip(range(-60, 0), np.random.default_rng(4).normal(size=(60, 12)).tolist())
    )
    queries = {
        vec_id: crowded[vec_id] for vec_id in range(0, len(crowded), 50)
    } | unindexed_queries
    config = SearchConfig(beam=6, recall=0.97, task_bytes=300_000)
    with caplog.at_level(logging.INFO, "buysignal.llm"):
        result_df = nearest_neighbours(
            crowded_index,
            embeddings(spark, list(queries.values()), list(queries)),
            config,
        )
    logged_recalls = [
        record.args[1]
        for record in caplog.records
        if record.name.endswith("neighbour_search")
    ]
    assert logged_recalls[0] < 0.97 <= logged_recalls[-1] == result_df.first().recall
    actual = collect_sorted_rows(result_df, *RESULT_COLUMNS)
    expected = brute_force_neighbours(queries, crowded)
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.95
    duplicate_ids = {row[0] for row in expected if row[1] == 5 and row[3] > 1 - 1e-12}
    assert len(duplicate_ids) > 10
    assert_same_rows(
        [row for row in actual if row[0] in duplicate_ids],
        [row for row in expected if row[0] in duplicate_ids],
    )


def test_beam_width_is_tuned_on_sample_then_applied_to_all_queries(spark, monkeypatch):
    """The vectors are too close together to rank correctly in single precision."""
    vectors = dict(
        enumerate((1 + 1e-4 * np.random.default_rng(5).normal(size=(12, 8))).tolist())
    )
    df = embeddings(spark, list(vectors.values()))
    walk_calls = []
    original_walk = neighbour_search._walk

    def walk_spy(index, queries, space, beam, search):
        walk_calls.append((beam, queries.count()))
        return original_walk(index, queries, space, beam, search)

    monkeypatch.setattr(neighbour_search, "_walk", walk_spy)
    monkeypatch.setattr(
        neighbour_search, "_recall", lambda *_: float(len(walk_calls) > 1)
    )
    result_df = nearest_neighbours(
        build_index(df), df, SearchConfig(neighbours=2, beam=3, sample=4)
    )
    assert walk_calls == [(3, 12), (6, 4), (6, 12)]
    assert_same_rows(
        collect_sorted_rows(result_df, *RESULT_COLUMNS),
        brute_force_neighbours(vectors, vectors, 2),
    )


def test_search_does_not_broadcast_exploded_arrays_or_run_a_job_per_hop(
    spark, crowded, crowded_index, monkeypatch
):
    """Spark estimates an exploded array at the size of one element, and broadcast data is held in driver memory."""
    queries = embeddings(spark, [crowded[0]], [0])
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        plans[-1].append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    for beam in (crowded_index.size, 64):
        plans.append([])
        assert (
            nearest_neighbours(
                crowded_index, queries, SearchConfig(beam=beam, recall=0)
            ).count()
            == 5
        )
    single_hop_plans, multi_hop_plans = plans
    exploded_broadcast_pattern = (
        r"BroadcastExchange.*\n(.*- (Project|Filter) .*\n)*.*- Generate "
    )
    assert not any(
        re.search(exploded_broadcast_pattern, plan)
        for plan in single_hop_plans + multi_hop_plans
    )
    assert len(multi_hop_plans) == len(single_hop_plans)


def test_large_index_links_within_bounded_shards_and_searches_all_shards(
    any_spark, tmp_path
):
    base_vectors = np.random.default_rng(6).normal(size=(601, 6))
    vectors = dict(
        enumerate(
            np.vstack([base_vectors, base_vectors[:40], 2 * base_vectors[:20]]).tolist()
        )
    )
    df = embeddings(any_spark, list(vectors.values()))
    config = NNDescentConfig(degree=8, rounds=3, shard_bytes=160 * 8 * (6 + 17))
    save_index(build_index(df, config), f"{tmp_path}/index")
    index = load_index(any_spark, f"{tmp_path}/index")
    assert (index.size, index.shards, index.shard_size) == (621, 4, 156)
    for node, links in collect_sorted_rows(index.nodes, "node", "links"):
        shard = range(node - node % 156, min(node - node % 156 + 156, 621))
        assert (
            set(links) <= set(shard)
            and shard[(shard.index(node) + 1) % len(shard)] in links
        )

    queries = df.filter("vec_id % 5 = 0")
    expected = brute_force_neighbours(
        {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 5 == 0},
        vectors,
    )
    assert (
        recall(
            collect_sorted_rows(
                nearest_neighbours(index, queries, SearchConfig(beam=16, recall=0)),
                *RESULT_COLUMNS,
            ),
            expected,
        )
        >= 0.95
    )
    assert_same_rows(
        collect_sorted_rows(
            nearest_neighbours(index, queries, SearchConfig(beam=156, task_bytes=9000)),
            *RESULT_COLUMNS,
        ),
        expected,
    )


def test_empty_index_returns_no_neighbours(spark):
    df = embeddings(spark, [[1.0]])
    assert nearest_neighbours(build_index(df.filter("vec_id < 0")), df).isEmpty()


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(strained_spark):
    valid_vectors = {
        9: [1.0, 0.0],
        8: [0.0, 2.0],
        7: [0.0, -1.0],
        6: [1.0, -0.0],
        5: [-3.0, 0.0],
    }
    input_rows = [
        *valid_vectors.items(),
        (4, [1e300]),
        (9, [1.0]),
        (None, [1.0, 0.0]),
        (3, [0.0, 0.0]),
        (2, []),
    ]
    ids, vectors = map(list, zip(*input_rows, *enumerate(INVALID_VECTORS, 10)))
    df = with_conflicting_columns(embeddings(strained_spark, vectors, ids))
    valid_vectors[4] = [1.0, 0.0]
    result_df = nearest_neighbours(build_index(df), df, SearchConfig(neighbours=3))
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_neighbours(
        valid_vectors, valid_vectors, 3
    )


def test_small_index_returns_all_candidates_and_empty_queries_return_no_rows(spark):
    df = embeddings(spark, [[1.0, 0.0], [0.0, 1.0]], kind="float")
    index = build_index(df)
    assert collect_sorted_rows(nearest_neighbours(index, df), *RESULT_COLUMNS) == [
        (0, 1, 1, 0.0),
        (1, 1, 0, 0.0),
    ]
    assert nearest_neighbours(index, df.filter(col("vec_id") > 1)).isEmpty()


@pytest.mark.parametrize("rows", [[], [(0, [1.0], None)]], ids=["empty", "alone"])
def test_returns_no_rows_without_candidates(spark, tmp_path, rows):
    result_df = embedding_neighbours(
        spark, write_embeddings_folder(spark, tmp_path, rows)
    )
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score", "recall"]
        and result_df.isEmpty()
    )
