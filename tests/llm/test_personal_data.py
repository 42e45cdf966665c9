"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from buysignal.llm.personal_data import (
    BASE_KINDS,
    BootstrapConfig,
    _bootstrap,
    find_personal_data,
    redact,
)
from buysignal.llm.queries import personal_data_spans
from buysignal.sources.tables import create_local_df
from tests.llm import brute_force, support
from tests.llm.support import EDGE_CASE_TEXTS, documents

EDGE_CASE_PII_TEXTS = [
    "😀 a@b.c_d@e.f x@y a.b@c-d.e. @a.b é@a.b",
    "1.2.3.4.5.6.7.8 256.1.1.1 1.1.1.2550 0001.02.3.000255 9.9.9",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111  1111 1111 1111, 4111 1111 1111 1111 0000 0",
    "+1 (555) 555-0100. +12345678 +1234567890123456 +10.20.30.155 +4111111111119@a.b",
    "a" * 200_000
    + " @ "
    + "1" * 200_000
    + " +"
    + "1 " * 100_000
    + "x@"
    + "a." * 100_000
    + "b",
    "a@b.c " * 3000,
]


def extract_spans(rows, learned: bool) -> dict:
    return {
        row.text: [tuple(span[:3]) for span in row.spans if span.learned == learned]
        for row in rows
    }


def test_format_based_detection_matches_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "0",
        "1",
        "25",
        "999",
        "4111 1111",
        "1111",
        ".",
        ".",
        "-",
        " ",
        "+",
        "@",
        "(",
        "a",
        "_",
        "😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_PII_TEXTS,
        EDGE_CASE_PII_TEXTS[0],
        *("".join(rng.choices(fragments, k=60)) for _ in range(400)),
    ]
    rows = find_personal_data(
        documents(spark, texts, [None, 1, 1, *range(len(texts) - 3)])
    ).collect()
    # The reference regexes take quadratic time on the long character runs, so hard-code that text's only match.
    expected = {
        text: brute_force.find_pii_spans(text)
        for text in texts
        if text != EDGE_CASE_PII_TEXTS[4]
    }
    assert len(rows) == len(texts)
    assert extract_spans(rows, learned=False) == expected | {
        EDGE_CASE_PII_TEXTS[4]: [("email", 600_005, len(EDGE_CASE_PII_TEXTS[4]))]
    }


def test_bootstrap_iteratively_learns_unseen_identifiers_from_seed_contexts(spark):
    seed_texts = [f"reach host 10.0.0.{n} today" for n in range(60)]
    unseen_texts = [
        f"reach host srv-{n}.lan today; ssh into srv-{n}.lan" for n in range(100, 120)
    ]
    other_texts = [
        "ssh into box-77.lan",
        "order number 12345678",
        "Version 2.0 of the host plan",
        'Token = "c0ffee42"',
    ]
    docs = documents(
        spark, seed_texts + unseen_texts + other_texts + ["order number 10.0.0.1"] * 50
    )
    one_step_spans, two_step_spans = (
        extract_spans(
            find_personal_data(docs, BootstrapConfig(n, 0.6)).collect(), learned=True
        )
        for n in (1, 2)
    )
    assert (
        one_step_spans[unseen_texts[0]] == [("ip", 11, 22), ("ip", 39, 50)]
        and one_step_spans[seed_texts[0]] == []
    )
    assert [one_step_spans[text] for text in other_texts] == [
        [],
        [],
        [],
        [("secret", 9, 17)],
    ]
    assert [two_step_spans[text] for text in other_texts] == [
        [("ip", 9, 19)],
        [],
        [],
        [("secret", 9, 17)],
    ]


def test_cue_matches_across_whitespace_and_only_as_whole_word(spark):
    texts = [
        f"password{' ' * gap}={chr(10) * gap}hunter{gap}00" for gap in (1, 48, 100_000)
    ]
    non_matching_texts = [f"nopassword ={' ' * 38}abcdef1", "password = correcthorse"]
    spans_by_text = extract_spans(
        find_personal_data(documents(spark, texts + non_matching_texts)).collect(),
        learned=True,
    )
    assert [spans_by_text[text] for text in texts] == [
        [("secret", text.index("hunter"), len(text))] for text in texts
    ]
    assert [spans_by_text[text] for text in non_matching_texts] == [[], []]


def test_bootstrap_matches_reference_and_breaks_ties_by_kind_descending(spark):
    rng = random.Random(0)
    config = BootstrapConfig(
        steps=3, min_confidence=0.3, doubt=1.0, cues={"p0": "secret"}
    )
    graph = {(f"p{rng.randrange(40)}", f"v{rng.randrange(90)}") for _ in range(150)}
    graph |= {("tied", value) for value in "abcde"}
    seeds = {f"v{i}": (1.0, rng.choice(["ip", "card"])) for i in range(25)}
    seeds |= {
        "a": (1.0, "ip"),
        "b": (1.0, "ip"),
        "c": (1.0, "card"),
        "d": (1.0, "card"),
    }
    pattern_counts, trusted_values = Counter(pattern for pattern, _ in graph), seeds
    for _ in range(config.steps):
        confidence = Counter()
        for pattern, value in graph:
            if value in trusted_values:
                confidence[pattern, trusted_values[value][1]] += trusted_values[value][
                    0
                ] / (pattern_counts[pattern] + config.doubt)
        confidence["p0", "secret"] = 1.0
        reliable_patterns = [
            (pattern, round(score, 6), kind)
            for (pattern, kind), score in confidence.items()
            if score >= 0.3
        ]
        candidates = sorted(
            (score, kind, value)
            for p, score, kind in reliable_patterns
            for pattern, value in graph
            if pattern == p
        )
        trusted_values = {
            value: (score, kind) for score, kind, value in candidates
        } | seeds
    seeds_df = create_local_df(
        spark,
        "value string, kind string",
        [(value, kind) for value, (_, kind) in seeds.items()],
    )
    rows = _bootstrap(
        create_local_df(spark, "pattern string, value string", graph), seeds_df, config
    ).collect()
    expected = {(value, kind): score for value, (score, kind) in trusted_values.items()}
    assert {(row.value, row.kind): row.trust for row in rows} == pytest.approx(
        expected, abs=1e-5
    )
    assert trusted_values["e"][1] == "ip" and len(trusted_values) > len(seeds) + 10


def test_learns_new_pii_kind_from_custom_seeds(spark):
    seed_rows = [(f"P{n}", "passport") for n in range(10000, 10020)]
    seeds_df = create_local_df(
        spark, "value string, kind string", [*seed_rows, (None, "x")]
    )
    docs = documents(spark, [f"passport no P{n}" for n in range(10000, 10022)])
    spans_by_text = extract_spans(
        find_personal_data(docs, seeds=seeds_df).collect(), learned=True
    )
    assert list(spans_by_text.values()) == [[("passport", 12, 18)]] * 22


def test_redacts_pii_preserves_columns_and_handles_empty_table(spark):
    texts = ["😀 a@b.c, +10.20.30.155!", "clean", None]
    pii_df = find_personal_data(
        support.with_conflicting_columns(documents(spark, texts))
    )
    support.assert_preserves_columns(pii_df, replaced=("spans",))
    redacted_rows = (
        pii_df.orderBy("doc_id").select(redact(col("text"), col("spans"))).collect()
    )
    assert [row[0] for row in redacted_rows] == ["😀 <EMAIL>, <PHONE>!", "clean", None]
    assert find_personal_data(documents(spark, [])).collect() == []


def test_personal_data_spans_query_matches_brute_force_and_ignores_plain_prose(spark):
    rows_by_id = support.collect_by_id(
        personal_data_spans(spark, support.sample_folder())
    )
    for doc in support.read_sample_rows("documents"):
        row, spans = rows_by_id[doc["doc_id"]], brute_force.find_pii_spans(doc["text"])
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert set(serialised_spans) <= set(row.spans.split(","))
        assert row.spans == "" or any(map(str.isdigit, doc["text"]))
