import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from buysignal.llm.queries import shard_assignment
from buysignal.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    write_shards,
)
from buysignal.sources.tables import create_local_df
from tests.llm import brute_force, support
from tests.llm.support import EDGE_CASE_TEXTS, documents


def assert_contiguous_slots(rows: list) -> None:
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(0)
    shard_counts = [1, 2, 8, 1000, 2**31 - 1]
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(200)),
    ]
    hashed_df = create_local_df(spark, "key long", zip(keys)).select(
        "key", *(jump_hash(col("key"), n) for n in shard_counts)
    )
    assert sorted(hashed_df.collect()) == sorted(
        (key, *(brute_force.jump_hash(key, n) for n in shard_counts)) for key in keys
    )
    with pytest.raises(ValueError):
        jump_hash(lit(1), 0)


def test_adding_shard_moves_rows_only_to_new_shard(spark):
    moved_rows = find_moved_rows(spark.range(9000), 8, 9, key="id").collect()
    assert {row.shard for row in moved_rows} == {8} and 900 < len(moved_rows) < 1100


def test_edge_case_rows_get_contiguous_slots_regardless_of_bucket_bits(any_spark):
    ids = [None] * 20 + [7] * 20 + list(range(200))
    docs = documents(any_spark, (EDGE_CASE_TEXTS * 40)[:239] + ["x" * 2_000_000], ids)
    fine_rows, coarse_rows = (
        assign_shards(docs, 3, bucket_bits=bits).drop("text").collect()
        for bits in (12, 1)
    )
    assert len(fine_rows) == len(ids) and Counter(fine_rows) == Counter(coarse_rows)
    assert len({(row.doc_id, row.shard) for row in fine_rows}) == len(set(ids))
    assert_contiguous_slots(fine_rows)


def test_hot_key_rows_are_distributed_within_shard_by_content(spark):
    docs = documents(
        spark, [str(i) for i in range(200)], [None] * 100 + list(range(100))
    )
    rows = assign_shards(docs, 1, content=["text"]).collect()
    assert set(rows) == set(
        assign_shards(docs.coalesce(1), 1, content=["text"]).collect()
    )
    assert 30 < sum(row.doc_id is None and row.slot < 100 for row in rows) < 70


def test_scatter_copies_separates_duplicates_deterministically(any_spark):
    docs = documents(any_spark, ["text"] * 2000, list(range(1000)) * 2)
    rows, rerun_rows = (
        assign_shards(df, 4, scatter_copies=True).collect()
        for df in (docs, docs.coalesce(1))
    )
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert (
        sum(
            row.doc_id == prev_row.doc_id
            for prev_row, row in zip(sorted_rows, sorted_rows[1:])
        )
        < 14
    )
    assert (
        set(rows) == set(rerun_rows)
        and len({(row.doc_id, row.shard) for row in rows}) == 1000
    )
    assert_contiguous_slots(rows)


def test_preserves_columns_handles_empty_table_and_writes_shards(spark, tmp_path):
    support.assert_preserves_columns(
        assign_shards(support.with_conflicting_columns(documents(spark, ["a"])), 2),
        ("shard",),
    )
    assert assign_shards(documents(spark, []), 2).collect() == []
    sharded_df = assign_shards(documents(spark, list("abcdefghijkl")), 2)
    write_shards(sharded_df, str(tmp_path / "out"), rows_per_file=4)
    loaded_df = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(loaded_df.select(sharded_df.columns).collect()) == sorted(
        sharded_df.collect()
    )
    assert loaded_df.filter("part != slot div 4").isEmpty()


def test_shard_assignment_query_shards_by_key_hash(spark):
    rows = shard_assignment(spark, support.sample_folder()).collect()
    docs = support.read_sample_rows("documents")
    expected = {
        (doc["doc_id"], len(doc["text"].encode()) + 1, zlib.crc32(doc["text"].encode()))
        for doc in docs
    }
    assert {tuple(row[:3]) for row in rows} == expected and {
        row.shard for row in rows
    } == set(range(8))
    hashes = dict(spark.range(len(docs)).select("id", xxhash64("id")).collect())
    assert all(
        row.shard == brute_force.jump_hash(hashes[row.doc_id], 8) for row in rows
    )
    assert all(row.law == "key" and row.grown_shard in (row.shard, 8) for row in rows)
    assert_contiguous_slots(rows)
