import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from buysignal.llm.queries import repetition_verdicts
from buysignal.llm.repetition import (
    QualityThresholds,
    _compute_metrics,
    apply_quality_rules,
    longest_repeats,
    suffix_array,
)
from tests.llm import brute_force, support
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_prose

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(1, 3), max_size=40))
def test_suffix_array_and_longest_repeats(token_ids):
    symbols = [*token_ids, 0]
    suffixes = [symbols[start:] for start in range(len(symbols))]
    assert [suffixes[start] for start in suffix_array(np.array(symbols))] == sorted(
        suffixes
    )
    lcps = [
        [len(os.path.commonprefix([a, b])) for b in suffixes if b is not a]
        for a in suffixes
    ]
    assert list(longest_repeats(np.array(symbols))) == [
        max(lengths, default=0) for lengths in lcps
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(["a ", "a a a b ", "é#", "\n", "\r"])).map("".join),
        min_size=1,
    )
)
def test_metrics_match_brute_force(texts):
    metrics = _compute_metrics(support.make_single_chunk(texts), QualityThresholds())
    assert list(zip(*(metrics[name] for name in BASE_METRICS))) == list(
        map(brute_force.base_measures, texts)
    )
    spans = [
        [tuple(span.values()) for span in spans]
        for spans in metrics["repeat_spans"].to_pylist()
    ]
    assert spans == [
        brute_force.positions_to_spans(
            brute_force.find_repeated_positions(brute_force.words(text), 4)
        )
        for text in texts
    ]


def test_quality_rules_at_threshold_boundaries(spark):
    def make_text(n_words: int, *repeat_lengths: int) -> str:
        passages = [
            " ".join(f"r{n}.{i}" for i in range(size))
            for n, size in enumerate(repeat_lengths)
        ]
        parts = [f"{passage} s{n} {passage}" for n, passage in enumerate(passages)]
        return " ".join(
            [
                *parts,
                *(
                    f"f{i}"
                    for i in range(
                        n_words - 2 * sum(repeat_lengths) - len(repeat_lengths)
                    )
                ),
            ]
        )

    cases = {make_text(20): (False, True), make_text(19): (True, False)}
    cases |= {make_text(100, 15): (False, True), make_text(99, 15): (True, False)}
    cases |= {make_text(50, 5, 5): (False, True), make_text(49, 5, 5): (False, False)}
    cases |= {make_text(2000, 200): (False, True), make_text(2000, 201): (False, False)}
    rows = apply_quality_rules(documents(spark, list(cases))).collect()
    assert {row.text: (row.base_failed, row.kept) for row in rows} == cases


def test_handles_edge_case_long_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(random.Random(0), 200_000),
        "la " * 400_000,
        EDGE_CASE_TEXTS[-1],
    ]
    rows = (
        apply_quality_rules(documents(spark, texts))
        .drop("text")
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row[name] for name in BASE_METRICS) for row in rows] == list(
        map(brute_force.base_measures, texts)
    )
    assert [row.doc_id for row in rows if row.kept] == [len(EDGE_CASE_TEXTS)] and rows[
        -2
    ].longest_repeat == 399_999


def test_preserves_columns_and_handles_empty_table(spark):
    docs = support.with_conflicting_columns(documents(spark, ["a"], [None]))
    support.assert_preserves_columns(apply_quality_rules(docs), replaced=("kept",))
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_repetition_verdicts_query_matches_brute_force(spark):
    rows_by_id = collect_by_id(repetition_verdicts(spark, support.sample_folder()))
    for doc in support.read_sample_rows("documents"):
        row = rows_by_id[doc["doc_id"]]
        metrics = brute_force.base_measures(doc["text"])
        assert row[1:6] == metrics and row.base_failed == (
            metrics[0] < 20 or 100 * metrics[4] > 30 * metrics[0]
        )
        assert not (row.base_failed and row.kept)
