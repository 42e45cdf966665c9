"""Tests that skew-aware operators match reference implementations and split hot keys into small chunks."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, when

from buysignal.operators.joins import as_of_join, lookup_join
from buysignal.operators.ordered import (
    running_max,
    lowest,
    with_running_aggregates,
    total,
    with_hot_key_chunks,
)
from buysignal.operators.sampling import sample_per_group
from buysignal.sources.tables import create_local_df
from tests.support import get_physical_plan, collect_sorted_rows


def generate_skewed_rows(n_rows: int = 600) -> list[tuple]:
    """Generate (key, time, id, value) rows. About a third share one hot key, and half of those share a timestamp."""
    rng = random.Random(1)
    keys = ["hot"] * 5 + [None] * 2 + list("abcdefgh")
    times = [50] * 20 + [None, *range(40, 59)]
    return [
        (rng.choice(keys), rng.choice(times), row_id, rng.choice([None, *range(-5, 6)]))
        for row_id in rng.sample(range(10_000), n_rows)
    ]


_ROWS_SCHEMA = "key STRING, time BIGINT, id BIGINT, value BIGINT"


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_match_reference(any_spark, keys, inclusive):
    rows = generate_skewed_rows()
    values_by_key = {}
    expected = []
    for key, _, row_id, value in sorted(
        rows, key=lambda row: (row[1] is not None, row[1], row[2])
    ):
        preceding = values_by_key.setdefault(key if keys else "all", [])
        current = [] if value is None else [value]
        values = preceding + current if inclusive else list(preceding)
        expected.append(
            (row_id, sum(values), min(values, default=None), max(values, default=None))
        )
        preceding += current

    value = col("value")
    aggs = {"sum": total(value), "min": lowest(value), "max": running_max(value)}
    result = with_running_aggregates(
        create_local_df(any_spark, _ROWS_SCHEMA, rows),
        keys,
        ["time", "id"],
        inclusive=inclusive,
        **aggs,
    )
    assert collect_sorted_rows(result, "id", *aggs) == sorted(expected)


def test_chunk_size_is_bounded_with_tied_timestamps(strained_spark):
    chunked = with_hot_key_chunks(
        create_local_df(strained_spark, _ROWS_SCHEMA, generate_skewed_rows(3000)),
        ["key"],
        ["time", "id"],
    )
    chunk_sizes = Counter(collect_sorted_rows(chunked, "key", "_chunk"))
    assert (
        max(chunk_sizes.values()) < 50
        and sum(key == "hot" for key, _ in chunk_sizes) > 30
    )


def test_as_of_join_matches_full_history_scan(any_spark):
    rows = generate_skewed_rows(300)
    history = [
        (key, time, value)
        for key, time, _, value in generate_skewed_rows(400)[300:]
        if key != "a"
    ]

    def get_max_as_of(key, time):
        if key is None or time is None:
            return None
        values = (
            v
            for k, since, v in history
            if k == key and since is not None and since <= time and v is not None
        )
        return max(values, default=None)

    joined = as_of_join(
        create_local_df(any_spark, _ROWS_SCHEMA, rows),
        create_local_df(any_spark, "key STRING, since BIGINT, worth BIGINT", history),
        on=["key"],
        at=col("time"),
        since=col("since"),
        value=col("worth"),
        into="found",
    )
    assert collect_sorted_rows(joined, "id", "found") == sorted(
        (row_id, get_max_as_of(key, time)) for key, time, row_id, _ in rows
    )


def test_lookup_join_preserves_all_left_rows(any_spark):
    rows = generate_skewed_rows(200)
    prices = {"hot": 1, "a": 2, "b": None, "unused": 4, None: 5}
    lookup_df = create_local_df(any_spark, "key STRING, price INT", prices.items())
    joined = lookup_join(
        create_local_df(any_spark, _ROWS_SCHEMA, rows), lookup_df, ["key"], "match"
    )
    expected = [
        (row_id, {"price": prices[key]} if key and key in prices else None)
        for key, _, row_id, _ in rows
    ]
    assert collect_sorted_rows(joined, "id", "match") == sorted(expected)


def test_as_of_join_broadcasts_small_history_without_shuffling_left_side(spark):
    df = spark.range(100).select((col("id") % 3).alias("key"), "id")
    history = create_local_df(spark, "key BIGINT, since BIGINT", [(1, 10), (1, 20)])
    joined = as_of_join(
        df,
        history,
        on=["key"],
        at=col("id"),
        since=col("since"),
        value=col("since"),
        into="found",
    )
    left_plan, _, _ = get_physical_plan(joined.filter("found > 10")).partition(
        "BroadcastExchange"
    )
    assert "BroadcastHashJoin" in left_plan and "Exchange" not in left_plan


def test_sample_per_group_has_exact_size_and_is_uniform(any_spark):
    group = when(col("id") < 30_000, 1).when(col("id") < 30_700, 2).otherwise(3)
    df = any_spark.range(31_700).select("id", group.alias("group"))
    sample = collect_sorted_rows(sample_per_group(df, "group", 1000, seed=3))
    assert Counter(group for _, group in sample) == {1: 1000, 2: 700, 3: 1000} and len(
        set(sample)
    ) == len(sample)
    bucket_counts = Counter(row_id // 10_000 for row_id, group in sample if group == 1)
    assert all(280 < count < 390 for count in bucket_counts.values())

    assert (
        collect_sorted_rows(
            sample_per_group(df.repartition(5).sort(desc("id")), "group", 1000, seed=3)
        )
        == sample
    )
    assert collect_sorted_rows(sample_per_group(df, "group", 1000, seed=4)) != sample
