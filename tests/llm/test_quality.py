import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from buysignal.llm.additive_model import BoostingConfig, fit_additive_model
from buysignal.llm.quality import (
    FEATURES,
    describe_terms,
    filter_by_quality,
    score_quality,
    text_features,
    train_quality_model,
)
from buysignal.llm.queries import quality_scores
from buysignal.sources.tables import create_local_df
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_prose

LABELS_SCHEMA = "doc_id long, quality int"


def generate_labelled_texts(count: int, seed: int) -> list[tuple[str, int]]:
    """Generate clean prose (label 1) and prose corrupted in one of three ways (label 0)."""
    rng = random.Random(seed)
    corruptions = [
        lambda text: text.replace(" ", "$$$ "),
        str.upper,
        lambda text: " ".join(text.split()[:3] * 40),
    ]
    texts = (generate_prose(rng, rng.randint(30, 200)) for _ in range(count))
    return [
        (text, 1) if i % 2 else (rng.choice(corruptions)(text), 0)
        for i, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*generate_labelled_texts(300, seed=1))
    edge_case_labels = [(None, 1), (3, None), (5, 1), (9999, 0)]
    return train_quality_model(
        documents(spark, texts),
        create_local_df(spark, LABELS_SCHEMA, [*enumerate(labels), *edge_case_labels]),
    )


def test_classifies_held_out_texts(spark, model):
    texts, labels = zip(*generate_labelled_texts(100, seed=2))
    rows_by_id = collect_by_id(score_quality(documents(spark, texts), model))
    assert (
        sum(
            rows_by_id[doc_id].predicted == label for doc_id, label in enumerate(labels)
        )
        >= 98
    )
    assert len(describe_terms(model)) == len(model.terms)


def test_pairwise_interactions_learn_xor():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)
    interaction_model, main_effects_model = (
        fit_additive_model(features[:3000], labels[:3000], BoostingConfig(pairs=n))
        for n in (1, 0)
    )
    accuracy = [
        np.mean((m.probabilities(features[3000:]) > 0.5) == labels[3000:])
        for m in (interaction_model, main_effects_model)
    ]
    assert (
        (1, 3) in interaction_model.terms and accuracy[0] > 0.95 and accuracy[1] < 0.6
    )


def test_features_match_expected_values_and_are_independent_of_batching():
    texts = ["Go go go!\nGo go go!", *EDGE_CASE_TEXTS, "x y"]
    batch_features = text_features(support.make_single_chunk(texts))
    assert np.array_equal(
        batch_features,
        np.vstack([text_features(support.make_single_chunk([text])) for text in texts]),
    )
    features = dict(zip(FEATURES, batch_features[0]))
    assert (features["words"], features["stutter"], features["top_word"]) == (
        6,
        2 / 6,
        4 / 6,
    )
    assert (
        features["distinct_words"],
        features["distinct_lines"],
        features["upper_case"],
    ) == (2 / 6, 1 / 2, 2 / 19)


def test_scores_edge_case_long_and_duplicate_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_prose(random.Random(3), 300_000), "x"]
    rows_by_id = collect_by_id(
        score_quality(documents(spark, texts, [*range(len(texts) - 1), None]), model)
    )
    assert len(rows_by_id) == len(texts) and all(
        0 <= row.score <= 1 for row in rows_by_id.values()
    )
    assert (
        rows_by_id[0].score == rows_by_id[1].score
        and rows_by_id[3].score == rows_by_id[None].score
    )


@pytest.mark.parametrize(
    "labels, score", [([], 1.0), ([(0, 1)], 1.0), ([(0, 1), (0, 0)], 0.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = documents(spark, ["a b", None])
    constant_model = train_quality_model(
        docs, create_local_df(spark, LABELS_SCHEMA, labels)
    )
    assert [
        row.score for row in score_quality(docs, constant_model).collect()
    ] == pytest.approx([score] * 2)


def test_handles_empty_table_and_preserves_columns(spark, model):
    assert score_quality(documents(spark, []), model).collect() == []
    docs = support.with_conflicting_columns(
        documents(spark, [generate_prose(random.Random(4), 100), "A$$$ B$$$ " * 30])
    )
    support.assert_preserves_columns(score_quality(docs, model), replaced=("score",))
    filtered_df = filter_by_quality(docs, model)
    assert support.get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [0]


def test_quality_scores_query_is_accurate_on_held_out_split(spark):
    rows_by_id = collect_by_id(quality_scores(spark, support.sample_folder()))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in rows_by_id.items()
    )
    held_out = [
        label
        for label in support.read_sample_rows("labels")
        if rows_by_id[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                rows_by_id[label["doc_id"]].predicted == label["quality"]
                for label in held_out
            ]
        )
        > 0.95
    )


def test_scores_are_independent_of_held_out_labels_language_and_source(spark, tmp_path):
    labels = [
        row | {"quality": row["quality"] ^ support.is_held_out(row)}
        for row in support.read_sample_rows("labels")
    ]
    docs = [
        row | {"lang": "xx", "source": "elsewhere"}
        for row in support.read_sample_rows("documents")
    ]
    modified_folder = support.write_tables_folder(
        tmp_path / "changed", documents=docs, labels=labels
    )
    assert collect_by_id(quality_scores(spark, modified_folder)) == collect_by_id(
        quality_scores(spark, support.sample_folder())
    )


def test_max_examples_samples_lowest_hashes_and_scores_match_additive_formula(spark):
    docs, labels = (
        spark.read.parquet(f"{support.sample_folder()}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels, max_examples=150)
    expected_model = train_quality_model(
        docs, labels.orderBy(xxhash64("doc_id")).limit(150)
    )
    assert describe_terms(model) == describe_terms(expected_model)
    rows = score_quality(docs.filter("doc_id < 60"), model).collect()
    for row in rows:
        (features,) = text_features(support.make_single_chunk([row.text]))
        bins = [
            sum(edge < value for edge in edges)
            for value, edges in zip(features, model.edges)
        ]
        log_odds = model.intercept + sum(
            table[tuple(bins[n] for n in term)] for term, table in model.terms.items()
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-log_odds)))
    single_doc_df = documents(spark, [rows[0].text])
    thresholds = (rows[0].score, math.nextafter(rows[0].score, 2))
    assert [
        score_quality(single_doc_df, model, threshold=threshold).first().predicted
        for threshold in thresholds
    ] == [1, 0]
