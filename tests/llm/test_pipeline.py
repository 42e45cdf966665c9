import random
from collections import Counter
from fractions import Fraction
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from buysignal.llm.frames import (
    SHUFFLE_CLEANUP_CONF,
    _shuffle_cleanup_enabled,
    materialize,
    materialize_steps,
)
from buysignal.llm.quality import score_quality, train_quality_model
from buysignal.llm.queries import read_corpus_table
from buysignal.sources.tables import create_local_df
from tests.llm import brute_force, support
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_prose,
    sample_folder,
)


@pytest.fixture(scope="module")
def kept(spark) -> dict[str, list]:
    """Return the input rows and each stage's output rows, keyed by stage name."""
    docs = read_corpus_table(spark, sample_folder(), "documents")
    rows_by_stage = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sample_folder()))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def test_quality_stage_filters_low_quality_documents(kept):
    retained_ids = {row.doc_id for row in kept["quality"]}
    labels = support.read_sample_rows("labels")
    assert set(kept["quality"]) <= set(kept["input"])
    assert sum(
        (label["doc_id"] in retained_ids) == label["quality"] for label in labels
    ) > 0.97 * len(labels)


def test_near_duplicates_stage_keeps_first_document_per_component(kept):
    components = brute_force.find_similarity_components(
        {row.doc_id: row.text for row in kept["quality"]}, 5, Fraction(4, 5)
    )
    assert sorted(kept["near_duplicates"]) == sorted(
        r for r in kept["quality"] if components[r.doc_id][1] == r.doc_id
    )


def test_decontamination_removes_exactly_the_contaminated_documents(kept):
    input_rows = kept["near_duplicates"]
    benchmark_items = [
        tuple(row.values()) for row in support.read_sample_rows("benchmark")
    ]
    overlaps = brute_force.contamination(
        [row.text for row in input_rows], benchmark_items, 10
    )
    assert sorted(kept["decontamination"]) == sorted(
        row for row, (_, spans, _) in zip(input_rows, overlaps) if not spans
    )
    assert len(kept["decontamination"]) < len(input_rows)


def test_mixing_meets_target_word_count_and_sharding_preserves_rows(kept):
    words_before, words_after = (
        sum(len(brute_force.words(r.text)) for r in kept[name])
        for name in ("decontamination", "mixing")
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=25)
    assert all(row.n_chars == len(row.text) for row in kept["mixing"])
    assert Counter(tuple(row[:-2]) for row in kept["sharding"]) == Counter(
        map(tuple, kept["mixing"])
    )
    assert len({(row.shard, row.slot) for row in kept["sharding"]}) == len(
        kept["mixing"]
    )


def test_upsampled_copies_are_rarely_adjacent(kept):
    sorted_rows = sorted(kept["sharding"], key=lambda row: (row.shard, row.slot))
    assert (
        sum(
            row.doc_id == prev_row.doc_id
            for prev_row, row in zip(sorted_rows, sorted_rows[1:])
        )
        < 20
    )


def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark):
    session = spark.newSession()
    first = _shuffle_cleanup_enabled(session)
    second = _shuffle_cleanup_enabled(session)
    first.__enter__(), second.__enter__(), first.__exit__(None, None, None)
    assert session.conf.get(SHUFFLE_CLEANUP_CONF) == "true"
    second.__exit__(None, None, None)
    assert session.conf.get(SHUFFLE_CLEANUP_CONF) == "false"


def test_run_matches_stage_by_stage_output(spark, kept):
    def to_multisets(rows: list) -> tuple[Counter, Counter]:
        return Counter(tuple(row[:-1]) for row in rows), Counter(
            (row.doc_id, row.slot) for row in rows
        )

    assert to_multisets(
        corpus_pipeline.run(spark, sample_folder()).collect()
    ) == to_multisets(kept["sharding"])


def test_materialize_steps_deletes_intermediate_files(spark):
    input_files = []

    def step(df):
        assert not any(file.exists() for file in input_files)
        input_files.extend(Path(urlparse(uri).path) for uri in df.inputFiles())
        return df.union(df)

    assert materialize_steps(spark.range(1), [step] * 4).count() == 16
    assert input_files and not any(file.exists() for file in input_files)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_table(spark, name, stage):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None,) * 5,
        (None, "no id", "en", "s", 5),
        rows[4],
        (99, generate_prose(random.Random(0), 200_000), "en", "s", 0),
    ]
    docs = support.with_conflicting_columns(
        create_local_df(spark, DOCUMENTS_SCHEMA, rows)
    )
    result = materialize(stage(spark, docs, sample_folder()))
    support.assert_preserves_columns(
        result, replaced=("shard",) if name == "sharding" else ()
    )
    assert name == "sharding" or result.dtypes == docs.dtypes
    expected_counts = {
        "near_duplicates": len(rows) - 1,
        "decontamination": len(rows),
        "sharding": len(rows),
    }
    assert name not in expected_counts or result.count() == expected_counts[name]
    if name == "quality":
        tables = (
            read_corpus_table(spark, sample_folder(), table)
            for table in ("documents", "labels")
        )
        expected_df = score_quality(docs, train_quality_model(*tables)).filter(
            "score >= 0.7"
        )
        assert Counter(row[:2] for row in result.collect()) == Counter(
            row[:2] for row in expected_df.collect()
        )
    if name == "mixing":
        texts = (
            " ".join(row.text or "" for row in df.collect()) for df in (docs, result)
        )
        input_words, output_words = (Counter(brute_force.words(text)) for text in texts)
        assert (
            output_words <= input_words + input_words
            and output_words.total() == pytest.approx(1.5 * input_words.total(), abs=2)
        )
    assert (
        stage(
            spark, create_local_df(spark, DOCUMENTS_SCHEMA, []), sample_folder()
        ).collect()
        == []
    )
