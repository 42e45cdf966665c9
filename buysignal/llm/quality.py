"""Interpretable quality classifier: an additive model of lookup tables over surface text features.

Spark extracts features and scores every text in a single pass with no shuffle. The tables are fitted on a bounded
sample of the labelled documents. No feature depends on a vocabulary, so one model works for all languages.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, struct, xxhash64

from buysignal.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from buysignal.llm.frames import column, make_text_udf, with_struct_fields
from buysignal.llm.texts import (
    Texts,
    Words,
    splitmix64,
    run_start_mask,
    segment_maxima,
    segment_sums,
    split_words,
)

_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "symbols": b"#*$%&<>{}[]^~=+@\\/_",
    "bars": b"|",
    "exclamations": b"!?",
    "stops": b".",
    "commas": b",;:",
    "line_breaks": b"\n",
    "non_ascii": bytes(range(0x80, 0x100)),
}
FEATURES = (
    *_BYTE_CLASSES,
    *("words", "word_length", "longest_word", "short_words", "long_words", "stutter"),
    *(
        "distinct_words",
        "top_word",
        "distinct_pairs",
        "distinct_triples",
        "distinct_lines",
        "longest_line",
    ),
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    max_examples: int = 30_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit the model on up to ``max_examples`` labelled documents, sampled by lowest id hash.

    Features come from the text only. Rows with a null id or label are ignored. Multiple labels for an id are resolved
    by majority vote, with ties resolved to 0. Documents that share an id count as one example. If all examples have
    the same label, every text gets that label; with no examples, every text scores 1.
    """
    votes = labels.select(
        column(key).alias("id"),
        (column(label).cast("int") > 0).cast("int").alias("vote"),
    ).dropna()
    majority_labels = votes.groupBy("id").agg(
        (avg("vote") > 0.5).cast("double").alias("label")
    )
    texts = docs.select(column(key).alias("id"), column(text).alias("text"))
    matched_labels = majority_labels.join(texts.select("id"), "id", "left_semi")
    sample = matched_labels.orderBy(xxhash64("id"), "id").limit(max_examples)
    features_udf = make_text_udf(_feature_lists, "features array<double>")
    features_df = texts.join(broadcast(sample), "id").select(
        "id", "label", features_udf(col("text")).alias("measures")
    )
    examples = (
        features_df.groupBy("id", "label")
        .agg(F.min("measures.features").alias("features"))
        .toArrow()
        .sort_by("id")
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(features, examples["label"].to_numpy(), boosting)


def score_quality(
    docs: DataFrame, model: AdditiveModel, *, threshold: float = 0.7, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``: 1 if the score is at least ``threshold``, else 0.

    Null text is scored as empty text, for which all features are zero. Identical texts get identical scores.
    """
    score_udf = make_text_udf(
        lambda texts: {"score": model.probabilities(text_features(texts))},
        "score double",
    )
    return with_struct_fields(docs, score_udf(column(text))).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, *, threshold: float = 0.7, text: str = "text"
) -> DataFrame:
    """Return the documents that score at least ``threshold``, with their original columns."""
    nested_docs = docs.select(
        struct(*map(column, docs.columns)).alias("row"), column(text).alias("text")
    )
    return (
        score_quality(nested_docs, model, threshold=threshold)
        .filter("predicted = 1")
        .select("row.*")
    )


def describe_terms(model: AdditiveModel) -> list[tuple[str, float]]:
    """Return each model term's name and the log-odds range of its lookup table, largest range first."""
    term_ranges = [
        (" x ".join(FEATURES[i] for i in term), float(np.ptp(table)))
        for term, table in model.terms.items()
    ]
    return sorted(term_ranges, key=lambda term: -term[1])


def text_features(texts: Texts) -> np.ndarray:
    """Compute one feature row per text, in ``FEATURES`` order. Most features are normalized by byte or word count."""
    words = split_words(texts, lower=True)
    lines = split_words(texts, b"\n")
    n_bytes = np.maximum(np.diff(texts.offsets), 1)
    n_words = np.maximum(words.counts, 1)
    hashes = words.hashes()
    lengths = words.lengths
    text_indices = words.owners
    has_previous = ~run_start_mask(text_indices)
    previous_hashes = np.roll(hashes, 1) * has_previous
    bigram_hashes = splitmix64(previous_hashes) + hashes
    trigram_hashes = splitmix64(np.roll(bigram_hashes, 1) * has_previous) + hashes
    n_distinct, top_count = _distinct_and_max_counts(hashes, words)
    features = [
        *(texts.tally(byte_class) / n_bytes for byte_class in _BYTE_CLASSES.values()),
        words.counts,
        segment_sums(lengths, words.offsets) / n_words,
        segment_maxima(lengths, words.offsets),
        segment_sums((lengths > 1) & (lengths <= 3), words.offsets) / n_words,
        segment_sums(lengths >= 10, words.offsets) / n_words,
        segment_sums(hashes == previous_hashes, words.offsets) / n_words,
        n_distinct / n_words,
        top_count / n_words,
        _distinct_and_max_counts(bigram_hashes, words)[0] / n_words,
        _distinct_and_max_counts(trigram_hashes, words)[0] / n_words,
        _distinct_and_max_counts(lines.hashes(), lines)[0]
        / np.maximum(lines.counts, 1),
        segment_maxima(lines.lengths, lines.offsets) / n_bytes,
    ]
    return np.stack(features, axis=1)


def _distinct_and_max_counts(
    hashes: np.ndarray, tokens: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct hashes and the count of the most frequent hash for each text."""
    keys = np.sort(
        tokens.owners.view(np.uint64) << np.uint64(40) | hashes >> np.uint64(24)
    )
    run_starts = np.flatnonzero(run_start_mask(keys))
    offsets = np.searchsorted(run_starts, tokens.offsets)
    return np.diff(offsets), segment_maxima(
        np.diff(run_starts, append=len(keys)), offsets
    )


def _feature_lists(texts: Texts) -> dict[str, pa.Array]:
    offsets = np.arange(texts.size + 1, dtype=np.int32) * len(FEATURES)
    return {"features": pa.ListArray.from_arrays(offsets, text_features(texts).ravel())}
