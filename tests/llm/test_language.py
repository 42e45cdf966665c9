import math
import random
from collections import Counter

import pytest

from buysignal.llm.language import _word_gains, identify_languages, train_language_model
from buysignal.llm.queries import language_predictions
from buysignal.sources.tables import create_local_df
from tests.llm import support
from tests.llm.support import collect_by_id, documents, generate_prose

SCHEMA = "text string, lang string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ba be ko mi nu ra so ti",
    "bb": "ba be sch ung ä ei ko tz",
    "cc": "да не ко ми 字 𐐨 ра",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_prose(rng, 40, SYLLABLES[lang]), lang)
        for lang in ["aa", *SYLLABLES] * 10
    ]
    return train_language_model(
        create_local_df(
            spark, SCHEMA, [*rows, (None, "dd"), ("123", "dd"), ("qqq", None)]
        )
    )


def test_in_task_and_join_scoring_agree_on_held_out_texts(spark, model):
    rng = random.Random(1)
    languages = list(SYLLABLES) * 15
    docs = documents(
        spark, [generate_prose(rng, 12, SYLLABLES[lang]).upper() for lang in languages]
    )
    in_task_preds, hybrid_preds, join_preds = (
        collect_by_id(identify_languages(docs, model, task_cells=n))
        for n in (10**6, 30, 0)
    )
    assert in_task_preds == hybrid_preds == join_preds
    assert [
        in_task_preds[doc_id].lang_pred for doc_id in range(len(languages))
    ] == languages
    assert all(1 / 3 < row.score <= 1 for row in in_task_preds.values())


def test_known_words_score_directly_and_unknown_words_back_off_to_ngrams(spark):
    small_model = train_language_model(
        create_local_df(spark, SCHEMA, [("ab ab ab cd", "x"), ("cd", "y")]),
        longest_gram=2,
    )
    rows = _word_gains(
        create_local_df(spark, "word string", [("cd",), ("abz",), ("zaz",), ("z",)]),
        small_model,
    ).collect()
    gains = {(row.word, small_model.languages[row.lang]): row.gain for row in rows}
    known_word_gains = {("cd", "x"): math.log(10), ("cd", "y"): math.log(40)}
    backoff_gains = {("abz", "x"): 2 * math.log(30) / 4, ("zaz", "x"): math.log(30) / 3}
    assert gains == pytest.approx(known_word_gains | backoff_gains, abs=1e-4)


def test_handles_edge_case_rows(spark, model):
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 😀 — ½ \u0301", "und"),
        ("qqq", "aa"),
        ("«ДА»", "cc"),
        ("«ДА»", "cc"),
    ]
    cases += [("schung" * 20_000, "bb"), ("ko " * 10 + "ung " * 400_000, "bb")]
    ids = [0, 1, 2, None, 4, 4, 6, 7]
    docs = support.with_conflicting_columns(
        documents(spark, [text for text, _ in cases], ids)
    )
    rows = identify_languages(docs, model).collect()
    assert len(rows) == len(ids) and {r.doc_id: r.lang_pred for r in rows} == {
        k: c[1] for k, c in zip(ids, cases)
    }
    assert all((row.score == 0) == (row.lang_pred == "und") for row in rows)


def test_handles_empty_inputs(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    empty_model = train_language_model(create_local_df(spark, SCHEMA, []))
    assert identify_languages(documents(spark, ["word"]), empty_model).collect() == [
        (0, "und", 0.0)
    ]


def test_language_predictions_are_accurate_on_held_out_split(spark):
    predictions = collect_by_id(language_predictions(spark, support.sample_folder()))
    docs = support.read_sample_rows("documents")
    is_correct = [
        predictions[doc["doc_id"]].lang_pred == doc["lang"]
        for doc in docs
        if predictions[doc["doc_id"]].held_out
    ]
    assert (
        len(predictions) == len(docs) and sum(is_correct) > 0.97 * len(is_correct) > 0
    )


def test_scores_match_reference_backoff_model(spark):
    def extract_ngrams(word: str, size: int) -> list[str]:
        padded = word if size < 2 else f" {word} "
        return (
            [padded[start : start + size] for start in range(len(padded) - size + 1)]
            if size
            else [word]
        )

    rng = random.Random(2)
    backoff_order = (0, 3, 2, 1)
    training_texts = {
        lang: generate_prose(rng, n_words, SYLLABLES[lang])
        for lang, n_words in zip(SYLLABLES, (90, 60, 30))
    }
    counts = {
        size: [
            Counter(
                ngram for word in text.split() for ngram in extract_ngrams(word, size)
            )
            for text in training_texts.values()
        ]
        for size in backoff_order
    }

    def compute_gains(word: str) -> list[float]:
        size = next(
            (
                n
                for n in backoff_order
                if any(
                    ngram in lang_counts
                    for lang_counts in counts[n]
                    for ngram in extract_ngrams(word, n)
                )
            ),
            0,
        )
        floor = 0.1 / max(lang_counts.total() for lang_counts in counts[size])
        ngrams = extract_ngrams(word, size)
        log_ratios = (
            [
                math.log(lang_counts[ngram] / lang_counts.total() / floor)
                for ngram in ngrams
                if lang_counts[ngram]
            ]
            for lang_counts in counts[size]
        )
        return [sum(lang_log_ratios) / len(ngrams) for lang_log_ratios in log_ratios]

    texts = [
        generate_prose(rng, rng.randint(1, 6), "ba ko sch ei ми q iq")
        for _ in range(40)
    ]
    small_model = train_language_model(
        create_local_df(spark, SCHEMA, zip(training_texts.values(), training_texts)),
        longest_gram=3,
    )
    for doc_id, row in collect_by_id(
        identify_languages(documents(spark, texts), small_model)
    ).items():
        words = texts[doc_id].split()
        totals = [sum(lang_gains) for lang_gains in zip(*map(compute_gains, words))]
        score = 1 / sum(
            math.exp((total - max(totals)) / math.sqrt(len(words))) for total in totals
        )
        assert row[1:] == (
            list(training_texts)[totals.index(max(totals))],
            pytest.approx(score, abs=1e-4),
        )


def test_held_out_labels_do_not_leak_and_max_languages_is_enforced(spark, tmp_path):
    docs = support.read_sample_rows("documents")[:80]
    mislabelled_docs = [
        row | {"lang": "xx"} if support.is_held_out(row) else row for row in docs
    ]
    folders = [
        support.write_tables_folder(tmp_path / name, documents=rows)
        for name, rows in (("a", docs), ("b", mislabelled_docs))
    ]
    assert collect_by_id(language_predictions(spark, folders[0])) == collect_by_id(
        language_predictions(spark, folders[1])
    )
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(
            create_local_df(spark, SCHEMA, [("a", "x"), ("b", "y")]), max_languages=1
        )
