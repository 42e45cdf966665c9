import hashlib
import random
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buysignal.llm.decontamination import (
    _Searcher,
    drop_contaminated,
    find_contamination,
)
from buysignal.llm.queries import benchmark_overlap
from buysignal.sources.tables import create_local_df
from tests.llm import brute_force, support
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose

ITEMS_SCHEMA = "item_id long, text string"
TEXTS = st.none() | st.lists(
    st.sampled_from(["a", "A", "b", "é", "É", "1", ""]), max_size=300
).map(" _".join)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(TEXTS, min_size=1, max_size=4),
    st.lists(TEXTS, max_size=4),
    st.sampled_from([1, 2, 4, 10]),
)
def test_search_finds_every_occurrence(texts, item_texts, window):
    items = [(str(item_id), text) for item_id, text in enumerate(item_texts)]
    table = pa.table(
        [pa.array([item[i] for item in items], pa.string()) for i in (0, 1)],
        ["id", "text"],
    )
    matches = _Searcher(table, window).search(support.make_single_chunk(texts))
    spans = [
        [tuple(span.values()) for span in doc_spans]
        for doc_spans in matches["hit_spans"].to_pylist()
    ]
    actual = list(zip(matches["n_words"], spans, matches["item_ids"].to_pylist()))
    assert actual == brute_force.contamination(texts, items, window)


@pytest.mark.parametrize(
    "ending, copies, n_items",
    [("0 0 0", 1, 0), (" ".join(map(str, range(60))), 50, 4000)],
)
def test_memory_is_bounded_when_many_items_share_a_suffix(ending, copies, n_items):
    item_ids = [f"item{i}" for i in range(4000)]
    searcher = _Searcher(
        pa.table(
            {
                "id": item_ids,
                "text": [f"{item_id} " * 7 + ending for item_id in item_ids],
            }
        ),
        10,
    )
    texts = support.make_single_chunk(["0 " * (10_000 // copies) + ending] * copies)
    tracemalloc.start()
    try:
        matches, (_, peak_bytes) = (
            searcher.search(texts),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert (
        matches["item_ids"].value_lengths().to_pylist() == [n_items] * copies
        and peak_bytes < 64 * 2**20
    )


@pytest.mark.parametrize("pass_bytes", [2**20, 150])
def test_edge_cases_match_brute_force_in_single_and_multiple_passes(spark, pass_bytes):
    rng = random.Random(0)
    item_words = generate_prose(rng, 25).split()
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[5:18])),
        (9, "Short, ITEM"),
    ]
    items += [(None, "no id here"), (3, None), (4, "!")]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(item_words[:9]),
        item_words[9],
        "-".join(item_words).upper(),
        "short item short-item",
        "no id here",
    ]
    texts += [
        generate_prose(rng, 250_000) + " " + " ".join(item_words[-10:]),
        texts[-1],
    ]
    result_df = find_contamination(
        documents(spark, texts),
        create_local_df(spark, ITEMS_SCHEMA, items * 2),
        pass_bytes=pass_bytes,
    )
    expected = brute_force.contamination(texts, items, 10)
    for row, (n_words, spans, ids) in zip(
        result_df.orderBy("doc_id").collect(), expected, strict=True
    ):
        assert (row.n_words, list(map(tuple, row.hit_spans)), row.item_ids) == (
            n_words,
            spans,
            ids,
        )
        assert (row.n_hit, row.contaminated) == (
            sum(end - start for start, end in spans),
            bool(spans),
        )


def test_additional_passes_materialize_hits_without_copying_documents(any_spark):
    benchmark = create_local_df(
        any_spark, ITEMS_SCHEMA, [(i, f"leak {i}") for i in range(12)]
    )
    texts = [" ".join(f"leak {i}" for i in range(12))] * 3 + ["clean", None]
    docs = support.with_conflicting_columns(
        documents(any_spark, texts, [1, 1, None, 2, 3])
    )
    result_df = find_contamination(docs, benchmark, pass_bytes=30)
    support.assert_preserves_columns(result_df)
    assert (
        sorted((row.n_hit, len(row.item_ids)) for row in result_df.collect())
        == [(0, 0)] * 2 + [(24, 12)] * 3
    )
    assert any_spark.read.parquet(*result_df.inputFiles()).count() == 1


def test_handles_empty_inputs_and_preserves_extra_columns(spark):
    benchmark = create_local_df(spark, ITEMS_SCHEMA, [(1, "leak")])
    docs = support.with_conflicting_columns(
        documents(spark, ["a leak", "clean", None], [1, None, 3])
    )
    support.assert_preserves_columns(find_contamination(docs, benchmark))
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and {
        row.doc_id for row in clean_df.collect()
    } == {None, 3}
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 3
    assert find_contamination(documents(spark, []), benchmark).collect() == []


def test_benchmark_overlap_matches_brute_force_without_shuffle(spark):
    docs = support.read_sample_rows("documents")
    items = [tuple(row.values()) for row in support.read_sample_rows("benchmark")]
    result_df = benchmark_overlap(spark, support.sample_folder())
    rows_by_id = support.collect_by_id(result_df)
    for doc, (n_words, spans, ids) in zip(
        docs, brute_force.contamination([doc["text"] for doc in docs], items, 10)
    ):
        n_hit = sum(end - start for start, end in spans)
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        assert rows_by_id[doc["doc_id"]][1:] == (
            n_words,
            n_hit,
            len(ids),
            digest,
            n_hit > 0,
        )
    assert "Exchange" not in support.get_physical_plan(result_df)
