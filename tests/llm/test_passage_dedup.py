import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buysignal.llm import string_merge, suffix_runs
from buysignal.llm.passage_dedup import remove_repeated_passages
from buysignal.llm.queries import repeated_passages
from buysignal.llm.texts import lengths_to_offsets
from tests.llm import brute_force, support
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_prose

NO_HOT_ANCHORS = np.zeros(0, np.uint64)


def batch_of(texts: dict) -> pa.RecordBatch:
    schema = pa.schema({"id": pa.int64(), "variant": pa.int64(), "text": pa.string()})
    return pa.record_batch(
        [list(texts), [0] * len(texts), list(texts.values())], schema=schema
    )


def simulate_shuffle(
    partitions: list[dict],
    length: int,
    n_buckets: int,
    hot: np.ndarray,
    fan_out: int = 64,
) -> tuple[dict, Counter]:
    """Simulate the shuffle without Spark and return the removed spans per document and run bytes per bucket."""

    def read_task_input(task: int) -> list[pa.RecordBatch]:
        assert all(batch.num_rows <= fan_out for batch in shuffle_output)
        return [
            batch.filter(pa.array(batch["task"].to_numpy() == task))
            for batch in shuffle_output
        ]

    (n_buckets, first_size, *relay_sizes), batches = suffix_runs.group_sizes(
        n_buckets, fan_out
    ), map(batch_of, partitions)
    shuffle_output = [
        run
        for batch in batches
        for run in suffix_runs.write_runs([batch], length, n_buckets, hot, first_size)
    ]
    for size in relay_sizes:
        shuffle_output = [
            run
            for task in range(n_buckets)
            for run in suffix_runs.relay_runs(read_task_input(task), length, size)
        ]
    positions_by_id = {
        doc_id: set() for partition in partitions for doc_id in partition
    }
    bucket_bytes = Counter()
    for bucket in range(n_buckets):
        runs = read_task_input(bucket)
        bucket_bytes[bucket] = sum(
            len(tails) for run in runs for tails in run["tails"].to_pylist()
        )
        for span in (
            span
            for batch in suffix_runs.read_repeats(runs, length)
            for span in batch.to_pylist()
        ):
            positions_by_id[span["id"]].update(range(span["start"], span["end"]))
    return {
        doc_id: brute_force.positions_to_spans(positions)
        for doc_id, positions in positions_by_id.items()
    }, bucket_bytes


def expected_spans(texts: dict, length: int) -> dict:
    return {
        doc_id: spans
        for doc_id, (_, spans) in brute_force.without_repeats(texts, length).items()
    }


@pytest.mark.parametrize(
    "n_runs, n_rows", [(1, 1), (1, 500), (2, 3), (5, 400), (37, 60)]
)
def test_loser_tree_merge_matches_sort(n_runs, n_rows):
    rng = np.random.default_rng(n_runs)
    runs = [
        rng.choice(np.uint8([0, 1, 255]), (rng.integers(1, n_rows + 1), 7))
        for _ in range(n_runs)
    ]
    runs = [run[string_merge.sorted_order(run)] for run in runs]
    rows = np.concatenate(runs)
    lcps = np.concatenate([string_merge.adjacent_lcps(run) for run in runs])
    decoded = np.where(np.arange(7) >= lcps[:, None], rows, 0).astype(np.uint8)
    string_merge.restore_prefixes(decoded, lcps)
    order, merged_lcps = string_merge.merge_runs(
        decoded, lcps, lengths_to_offsets([len(run) for run in runs])
    )
    expected = sorted(map(bytes, rows))
    assert (
        sorted(order) == list(range(len(rows)))
        and [bytes(row) for row in rows[order]] == expected
    )
    assert list(merged_lcps[1:]) == [
        len(os.path.commonprefix(pair)) for pair in zip(expected, expected[1:])
    ]


@settings(deadline=None, max_examples=60)
@given(st.data(), st.sampled_from([2, 5, 16, 23, 50]), st.integers(1, 3))
def test_simulated_shuffle_matches_brute_force(data, length, n_tasks):
    fragments = data.draw(
        st.lists(st.text("ab\x00é", min_size=1, max_size=40), min_size=1, max_size=5)
    )
    text_strategy = st.lists(st.sampled_from(fragments), max_size=8).map("".join)
    texts = data.draw(
        st.dictionaries(st.integers(-(2**63), 2**63 - 1), text_strategy, max_size=8)
    )
    partitions = [dict(list(texts.items())[task::n_tasks]) for task in range(n_tasks)]
    assert simulate_shuffle(partitions, length, 2, NO_HOT_ANCHORS)[0] == expected_spans(
        texts, length
    )
    assert simulate_shuffle(partitions, length, 8, NO_HOT_ANCHORS, fan_out=2)[
        0
    ] == expected_spans(texts, length)


def test_group_sizes_minimise_levels_and_balance_fan_out():
    assert suffix_runs.group_sizes(1, 2048) == [1, 1] and suffix_runs.group_sizes(
        2048, 2048
    ) == [2048, 1]
    assert suffix_runs.group_sizes(256_000, 2048) == [506**2, 506, 1]
    assert suffix_runs.group_sizes(25_000_000, 2048) == [293**3, 293**2, 293, 1]


def test_splitting_hot_anchors_reduces_skew_without_changing_result():
    rng = random.Random(0)
    passage = generate_prose(rng, 14)
    texts = {
        doc_id: generate_prose(rng, 3) + passage + generate_prose(rng, 3)
        for doc_id in range(1500)
    }
    (counts,) = suffix_runs.count_anchors([batch_of(texts)], 50)
    hot_anchors = (
        counts["route"].to_numpy()[counts["count"].to_numpy() > 50].view(np.uint64)
    )
    (skewed_spans, skewed_bytes), (balanced_spans, balanced_bytes) = (
        simulate_shuffle([texts], 50, 32, h) for h in (NO_HOT_ANCHORS, hot_anchors)
    )
    assert skewed_spans == balanced_spans == expected_spans(texts, 50)
    assert (
        max(skewed_bytes.values()) > skewed_bytes.total() / 8
        and max(balanced_bytes.values()) < balanced_bytes.total() / 16
    )


@pytest.mark.parametrize("fan_out", [2048, 2])
def test_edge_case_long_and_duplicate_texts_match_brute_force(spark, fan_out):
    rng = random.Random(1)
    long_text = generate_prose(rng, 60_000)
    short_text = generate_prose(rng, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        short_text * 2,
        "<" + short_text[:49] + ">",
        "[" + short_text[5:55] + "]",
        short_text,
    ]
    texts += ["é" * 99, "x" + "é" * 25]
    texts += [
        long_text[2**17 - 30 : 2**17 + 30] + "|" + long_text[-50:],
        "a" * 200_000,
        "b" + "a" * 60,
    ]
    ids = [i * 10**15 - 5 for i in range(len(texts))]
    options = {"bucket_bytes": 100_000, "fan_out": fan_out, "probe_share": 1.0}
    rows_by_id = collect_by_id(
        remove_repeated_passages(documents(spark, texts, ids), **options)
    )
    actual = {
        doc_id: (bytes(row.kept), list(map(tuple, row.removed_spans)))
        for doc_id, row in rows_by_id.items()
    }
    assert actual == brute_force.without_repeats(dict(zip(ids, texts)), 50)


def test_handles_null_and_duplicate_ids_and_preserves_columns(spark):
    text = generate_prose(random.Random(2), 30)
    docs = support.with_conflicting_columns(
        documents(spark, [text, text, text, text, "short"], [1, 1, None, 2, 2])
    )
    deduplicated_df = remove_repeated_passages(docs)
    support.assert_preserves_columns(deduplicated_df, replaced=("kept",))
    actual = Counter(
        (row.doc_id, bytes(row.kept).decode()) for row in deduplicated_df.collect()
    )
    assert actual == {(1, text): 2, (None, text): 1, (2, ""): 1, (2, "short"): 1}


def test_rows_with_same_id_are_deduplicated_independently(any_spark):
    rng = random.Random(3)
    passages = [generate_prose(rng, 14) for _ in range(25)]
    rows = [
        (
            rng.randrange(8),
            generate_prose(rng, rng.randrange(9)) + "".join(rng.sample(passages, 2)),
        )
        for _ in range(40)
    ]
    rows += [rows[0], (rows[1][0], None)]
    ids, texts = zip(*rows)
    deduplicated_rows = remove_repeated_passages(
        documents(any_spark, texts, ids)
    ).collect()
    assert Counter((row.doc_id, row.text) for row in deduplicated_rows) == Counter(rows)
    for row in deduplicated_rows:
        earlier_texts = {
            i: text for i, (doc_id, text) in enumerate(rows) if doc_id < row.doc_id
        }
        expected = brute_force.without_repeats(
            earlier_texts | {len(rows): row.text}, 50
        )[len(rows)]
        assert (bytes(row.kept), list(map(tuple, row.removed_spans))) == expected


def test_handles_empty_table_and_rejects_invalid_length(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="length"):
        remove_repeated_passages(documents(spark, []), length=1)


def test_repeated_passages_query_matches_brute_force(spark):
    texts = {
        row["doc_id"]: row["text"] for row in support.read_sample_rows("documents")
    }
    rows_by_id = collect_by_id(repeated_passages(spark, support.sample_folder()))
    for doc_id, (retained_bytes, spans) in brute_force.without_repeats(
        texts, 50
    ).items():
        n_bytes = len(texts[doc_id].encode())
        assert rows_by_id[doc_id] == (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
