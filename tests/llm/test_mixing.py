import random
from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from buysignal.llm import mixing
from buysignal.llm.mixing import (
    Recipe,
    mixed_blocks,
    mixed_documents,
    plan_mix,
    count_sampled_words,
)
from buysignal.llm.queries import source_mix
from buysignal.sources.tables import create_local_df
from tests.llm import brute_force, support

SCHEMA = "doc_id long, text string, source string"
RECIPE = Recipe(
    mixing.repeating_weights(3, 1, 2), volume=1.5, block_words=16, shard_blocks=20
)


def corpus() -> list[tuple]:
    """Build rows whose words encode their document ID and position. One source is a hot key, one has no words, one is null."""
    rng = random.Random(0)
    sources = ["hot", "hot", "Z", "é", "😀", "\uffff", None]
    sizes = [*(rng.randint(0, 60) for _ in range(150)), 3000]
    rows = [
        (doc_id, " ".join(f"{doc_id}.{i}" for i in range(size)), rng.choice(sources))
        for doc_id, size in enumerate(sizes)
    ]
    return [*rows, (200, None, "hot"), (201, " \n", "blank")]


def assert_meets_targets(rows: list, source_by_id: dict) -> None:
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        assert 0 <= row.taken <= 2 * row.size
        sizes[source_by_id[row.doc_id]] += row.size
        sampled_words[source_by_id[row.doc_id]] += row.taken
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = [(3, 1, 2)[i % 3] for i in range(len(sources))]
    targets = dict(
        zip(
            sources,
            brute_force.compute_mixing_targets(
                [sizes[source] for source in sources], weights, 1.5, 2
            ),
        )
    )
    for row in rows:
        source = source_by_id[row.doc_id]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sampled_words[source] - row.target) < 1


@pytest.fixture(scope="module")
def docs(spark):
    return create_local_df(spark, SCHEMA, corpus())


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, RECIPE)


def test_sources_meet_their_targets(mix):
    rows = count_sampled_words(mix).collect()
    assert sorted((r.doc_id, r.size) for r in rows) == [
        (doc_id, len(brute_force.words(text))) for doc_id, text, _ in corpus()
    ]
    assert_meets_targets(rows, {doc_id: source for doc_id, _, source in corpus()})


def test_sampled_word_counts_match_document_overlap_with_sampled_blocks(spark):
    long_doc_mix = plan_mix(
        create_local_df(spark, SCHEMA, [*corpus(), (300, "word " * 100_000, "hot")]),
        RECIPE,
    )
    sample_counts = Counter()
    for slot in long_doc_mix.slots.collect():
        sample_counts.update(
            (slot.source_no, slot.block * RECIPE.block_words + pos)
            for pos in range(slot.block_words)
        )
    expected = {
        row.doc.id: sum(
            sample_counts[row.source_no, row.offset + pos] for pos in range(row.size)
        )
        for row in long_doc_mix.packed.collect()
    }
    assert {
        row.doc_id: row.taken for row in count_sampled_words(long_doc_mix).collect()
    } == expected and expected[300] > 100_000


def test_partitioning_and_broadcast_do_not_change_the_mix(strained_spark, mix):
    repartitioned_mix = plan_mix(
        create_local_df(strained_spark, SCHEMA, corpus()[::-1]).repartition(5), RECIPE
    )
    assert sorted(repartitioned_mix.slots.collect()) == sorted(mix.slots.collect())
    assert support.collect_by_id(
        count_sampled_words(repartitioned_mix)
    ) == support.collect_by_id(count_sampled_words(mix))


def test_mixed_blocks_and_documents_contain_sampled_words(docs, mix):
    blocks = mixed_blocks(docs, mix).collect()
    sampled_words = {
        row.doc_id: row.taken for row in count_sampled_words(mix).collect() if row.taken
    }
    token_counts = Counter(token for block in blocks for token in block.tokens)
    assert token_counts == Counter(
        word
        for row in mixed_documents(docs, mix).collect()
        for word in row.text.split()
    )
    assert (
        Counter(int(token.split(".")[0]) for token in token_counts.elements())
        == sampled_words
        and max(token_counts.values()) == 2
    )
    partial_block_counts = Counter(
        (block.source, block.epoch) for block in blocks if len(block.tokens) != 16
    )
    assert max(partial_block_counts.values()) == 1
    for shard, count in Counter(block.shard for block in blocks).items():
        assert sorted(block.slot for block in blocks if block.shard == shard) == list(
            range(count)
        )
    assert len({block.source for block in blocks if block.shard == 0}) > 2


@given(st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 5)), max_size=8))
def test_targets_match_iterative_redistribution(sources):
    sizes = [size for size, _ in sources]
    weights = [weight for _, weight in sources]
    assert mixing.allocate_targets(sizes, weights, 1.5, 2) == pytest.approx(
        brute_force.compute_mixing_targets(sizes, weights, 1.5, 2)
    )


@given(st.lists(st.integers(0, 50), max_size=9))
def test_alias_table_preserves_source_weights_exactly(weights):
    mass = Counter()
    for bucket, threshold, alias in mixing._build_alias_table(weights):
        mass[bucket] += threshold
        mass[alias] += sum(weights) - threshold
    assert [mass[bucket] for bucket in range(len(weights))] == [
        weight * len(weights) for weight in weights
    ]


def test_permute_index_produces_a_permutation(spark):
    df = create_local_df(
        spark,
        "size long, index long",
        [(n, i) for n in (1, 2, 7, 100) for i in range(n)],
    )
    permuted = df.select(
        "size", "index", mixing.permute_index(col("index"), col("size"), lit(5))
    ).collect()
    assert sorted((size, new_index) for size, _, new_index in permuted) == sorted(
        (size, index) for size, index, _ in permuted
    )
    assert sum(index == new_index for _, index, new_index in permuted) < 15


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [
        (1, "a  b", "s"),
        (1, "a  b", "s"),
        (1, "c", "s"),
        (None, " d\ne ", "s"),
        (2, "f", "unwanted"),
    ]
    docs = support.with_conflicting_columns(create_local_df(spark, SCHEMA, rows))
    mixed_df = mixed_documents(
        docs,
        plan_mix(
            docs, replace(RECIPE, weights=mixing.named_weights({"s": 1}), volume=2)
        ),
    )
    support.assert_preserves_columns(mixed_df)
    assert Counter(tuple(row[:3]) for row in mixed_df.collect()) == Counter(
        rows[:4] * 2
    )


def test_handles_empty_input_and_enforces_max_sources(spark, docs):
    empty_df = create_local_df(spark, SCHEMA, [])
    empty_mix = plan_mix(empty_df, RECIPE)
    assert (
        count_sampled_words(empty_mix).collect()
        == mixed_documents(empty_df, empty_mix).collect()
        == []
    )
    with pytest.raises(ValueError, match="more than 3 sources"):
        plan_mix(docs, replace(RECIPE, max_sources=3))


def test_source_mix_meets_targets(spark):
    source_by_id = {
        row["doc_id"]: row["source"] for row in support.read_sample_rows("documents")
    }
    assert_meets_targets(
        source_mix(spark, support.sample_folder()).collect(), source_by_id
    )
