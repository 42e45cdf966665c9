"""Language identification with word-to-n-gram backoff (the HeLI method of Jauhiainen, Lindén and Jauhiainen).

In-vocabulary words are scored by their log frequency in each language. Out-of-vocabulary words back off to character
n-grams, using the largest size for which any of their n-grams was seen in training. The predicted language is the one
with the highest total score. Scores are stored as gains over a floor below the rarest entry, so unseen entries are zero.

The model consists of two tables holding every word and n-gram in the training data. The most frequent words are
scored with a map-side lookup and the rest with a join; both give the same result. The texts are scanned once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    exp,
    explode,
    floor,
    inline,
    length,
    lit,
    log,
    log2,
    make_valid_utf8,
    map_from_entries,
    monotonically_increasing_id,
    regexp_extract_all,
    rint,
    sqrt,
    struct,
    transform,
    when,
)

from buysignal.llm.frames import column, materialize, make_text_udf, workspace
from buysignal.llm.texts import (
    Texts,
    iter_chunks,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    split_words,
)

UNDETERMINED = "und"

_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_CHUNK_BYTES = 4 * 2**20
_LONGEST_FREQUENT_WORD = 64
_PARTIAL_SCORE_SCHEMA = (
    "n_words long, gains array<double>, rare array<struct<word: string, count: long>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Word and n-gram tables with a ``count`` and ``gain`` per entry and language.

    ``languages`` is sorted by training word count, descending.
    """

    languages: list[str]
    longest_gram: int
    words: DataFrame
    grams: DataFrame


def train_language_model(
    docs: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    longest_gram: int = 5,
    max_languages: int = 10_000,
) -> LanguageModel:
    """Train a model by counting the words and character n-grams of all documents with a non-null language.

    Words are lowercased runs of Unicode letters and marks. Duplicate rows are each counted. Raises ``ValueError`` if
    there are more than ``max_languages`` distinct labels, which suggests the column does not contain languages.
    """
    labelled_df = docs.select(
        column(lang).cast("string").alias("lang"), column(text).alias("text")
    ).dropna(subset="lang")
    counts = materialize(_word_counts(labelled_df))
    lang_totals = (
        counts.groupBy("lang")
        .agg(F.sum("count").alias("total"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(lang_totals) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")
    languages = [
        row.lang for row in sorted(lang_totals, key=lambda row: (-row.total, row.lang))
    ]
    lang_idx = (
        array_position(lit(languages).cast("array<string>"), col("lang")).cast("int")
        - 1
    )
    words = counts.select("word", lang_idx.alias("lang"), "count")
    ngram = explode(
        concat(*(_char_ngrams(size) for size in range(1, longest_gram + 1)))
    )
    ngrams = materialize(
        words.select(ngram.alias("gram"), "lang", "count")
        .groupBy("gram", "lang")
        .agg(_sum_column("count"))
    )
    word_gains = _compute_gains(words.withColumn("size", lit(0))).drop("size")
    ngram_gains = _compute_gains(ngrams.withColumn("size", length("gram")))
    return LanguageModel(
        languages, longest_gram, materialize(word_gains), materialize(ngram_gains)
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    key: str = "doc_id",
    text: str = "text",
    task_cells: int = 1_000_000,
) -> DataFrame:
    """Return each input row's id, predicted language ``lang_pred`` and normalized confidence ``score``.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no languages.
    Ties, such as for letters unseen in training, resolve to the language with the most training words. Ids may be
    null or duplicated. ``task_cells`` caps the size (words times languages) of the lookup table sent to each task.
    """
    n_languages = len(model.languages)
    input_df = docs.select(column(key).alias("id"), column(text).alias("text"))
    if not n_languages:
        return input_df.select(
            col("id").alias(key),
            lit(UNDETERMINED).alias("lang_pred"),
            lit(0.0).alias("score"),
        )
    with workspace(docs.sparkSession) as save_result:
        frequent_words, gain_matrix = _collect_frequent_words(
            model, task_cells // n_languages
        )
        score_udf = make_text_udf(
            partial(_score_frequent, frequent=frequent_words, table=gain_matrix),
            _PARTIAL_SCORE_SCHEMA,
        )
        scored_df = input_df.select(
            "id", score_udf(make_valid_utf8("text")).alias("partial")
        ).select("id", "partial.*")
        # Materialize the generated row ids so that task retries cannot change them.
        partial_scores = materialize(
            scored_df.withColumn("row", monotonically_increasing_id())
        )
        rare_word_gains = materialize(
            _word_gains(
                partial_scores.select(explode("rare.word").alias("word")).distinct(),
                model,
            )
        )
        rare_scores = (
            partial_scores.select("row", inline("rare"))
            .join(rare_word_gains, "word")
            .groupBy("row", "lang")
            .agg(F.sum(col("gain") * col("count")).alias("gain"))
            .groupBy("row")
            .agg(
                map_from_entries(collect_list(struct("lang", "gain"))).alias(
                    "rare_gains"
                )
            )
        )
        total_gains = transform(
            "gains",
            lambda gain, lang_idx: gain
            + coalesce(col("rare_gains")[lang_idx], lit(0.0)),
        )
        total_scores = (
            partial_scores.drop("rare")
            .join(rare_scores, "row", "left")
            .select("id", "n_words", total_gains.alias("gains"))
        )
        return save_result(
            _decide(total_scores, model.languages).withColumnRenamed("id", key)
        )


def _decide(total_scores: DataFrame, languages: list[str]) -> DataFrame:
    max_gain = array_max("gains")
    has_words = col("n_words") > 0
    predicted_lang = element_at(
        lit(languages), array_position("gains", max_gain).cast("int")
    )
    # Words in a text are far from independent, so use sqrt(n_words) as the softmax temperature.
    normalizer = aggregate(
        "gains",
        lit(0.0),
        lambda acc, gain: acc + exp((gain - max_gain) / sqrt("n_words")),
    )
    return total_scores.select(
        "id",
        when(has_words, predicted_lang).otherwise(UNDETERMINED).alias("lang_pred"),
        when(has_words, 1 / normalizer).otherwise(0.0).alias("score"),
    )


def _quantize_gain(gain: Column) -> Column:
    """Round to a multiple of 2**-16 so that sums do not depend on aggregation order."""
    return rint(gain * 65536) / 65536


def _sum_column(name: str) -> Column:
    return F.sum(name).alias(name)


def _compute_gains(counts: DataFrame) -> DataFrame:
    """Add ``gain``, the log frequency relative to a floor of 0.1 occurrences in the largest language, per n-gram size."""
    totals = counts.groupBy("lang", "size").agg(F.sum("count").alias("total"))
    scales = totals.withColumn(
        "scale", 10 * F.max("total").over(Window.partitionBy("size")) / col("total")
    )
    joined_df = counts.join(broadcast(scales.drop("total")), ["lang", "size"])
    return joined_df.withColumn(
        "gain", _quantize_gain(log(col("count") * col("scale")))
    ).drop("scale")


def _char_ngrams(size: int) -> Column:
    """Extract the character n-grams of ``word``, padding with spaces to mark word boundaries when ``size`` > 1."""
    padded_word = col("word") if size == 1 else concat(lit(" "), "word", lit(" "))
    # Consume one code point per match so that the search never starts inside a surrogate pair.
    return regexp_extract_all(padded_word, lit(f"(?=(.{{{size}}}))."), 1)


def _word_gains(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Look up each word's gains. Unknown words back off to their mean n-gram gain at the largest size with a match."""
    joined_df = materialize(
        words.join(model.words, "word", "left").select("word", "lang", "gain")
    )
    gains = joined_df.filter("lang IS NOT NULL")
    # Use a surrogate key to avoid copying a long word into each of its n-gram rows.
    unscored_df = joined_df.filter("lang IS NULL").select(
        "word", monotonically_increasing_id().alias("number")
    )
    for size in range(model.longest_gram, 0, -1):
        unscored_df = materialize(unscored_df)
        if unscored_df.isEmpty():
            break
        ngrams = unscored_df.select("number", explode(_char_ngrams(size)).alias("gram"))
        matched_ngrams = ngrams.join(model.grams.filter(col("size") == size), "gram")
        gain_sums = materialize(
            matched_ngrams.groupBy("number", "lang").agg(_sum_column("gain"))
        )
        mean_gain = _quantize_gain(col("gain") / F.size(_char_ngrams(size))).alias(
            "gain"
        )
        gains = gains.unionByName(
            unscored_df.join(gain_sums, "number").select("word", "lang", mean_gain)
        )
        unscored_df = unscored_df.join(gain_sums, "number", "left_anti")
    return gains


def _collect_frequent_words(
    model: LanguageModel, max_words: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect up to ``max_words`` short words that are frequent in some language, with a language-by-word gain matrix."""
    short_words = model.words.filter(length("word") <= _LONGEST_FREQUENT_WORD)
    bucketed_words = short_words.withColumn("band", floor(8 * log2("count")))
    histogram = sorted(bucketed_words.groupBy("band").count().collect(), reverse=True)
    top_buckets = [
        bucket
        for (bucket, _), total in zip(
            histogram, accumulate(size for _, size in histogram)
        )
        if total <= max_words
    ]
    selected_words = broadcast(
        bucketed_words.filter(col("band").isin(top_buckets)).select("word")
    )
    entries = short_words.join(selected_words, "word", "left_semi").toArrow()
    encoded_words = entries["word"].combine_chunks().dictionary_encode()
    gain_matrix = np.zeros((len(model.languages), len(encoded_words.dictionary)))
    gain_matrix[entries["lang"].to_numpy(), encoded_words.indices.to_numpy()] = entries[
        "gain"
    ].to_numpy()
    return encoded_words.dictionary, gain_matrix


def _word_counts(docs: DataFrame) -> DataFrame:
    """Count each ``word`` per ``lang``, pre-aggregating within each task."""
    partial_counts = docs.withColumn("text", make_valid_utf8("text")).mapInArrow(
        _count_words, "lang string, word string, count long"
    )
    return partial_counts.groupBy("lang", "word").agg(_sum_column("count"))


def _tokenize(texts: Texts) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, the word id of each occurrence, and each text's offset into those ids.

    Texts are first split on ASCII delimiters, so the slower Unicode rules run only once per distinct token.
    """
    tokens = split_words(texts, _ASCII_NON_LETTERS, lower=True)
    encoded_tokens = tokens.strings().dictionary_encode()
    subtokens = pc.split_pattern_regex(
        pc.utf8_lower(encoded_tokens.dictionary.cast(pa.string())), r"[^\p{L}\p{M}]+"
    )
    is_word = pc.match_substring_regex(subtokens.flatten(), r"\p{L}")
    words = subtokens.flatten().filter(is_word).dictionary_encode()
    words_per_token = segment_sums(
        is_word.to_numpy(zero_copy_only=False), subtokens.offsets.to_numpy()
    )
    token_ids = encoded_tokens.indices.to_numpy()
    word_ids = words.indices.to_numpy()[
        concat_ranges(
            lengths_to_offsets(words_per_token)[token_ids], words_per_token[token_ids]
        )
    ]
    return (
        words.dictionary,
        word_ids,
        lengths_to_offsets(words_per_token[token_ids])[tokens.offsets],
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_counts = []
        for lang in pc.unique(batch["lang"]):
            for texts in iter_chunks(
                batch["text"].filter(pc.equal(batch["lang"], lang)), _CHUNK_BYTES
            ):
                words, word_ids, _ = _tokenize(texts)
                counts = np.bincount(word_ids, minlength=len(words))
                chunk_counts.append(
                    pa.table(
                        {
                            "lang": pa.repeat(lang, len(words)),
                            "word": words,
                            "count": counts,
                        }
                    )
                )
        batch_counts = (
            pa.concat_tables(chunk_counts)
            .group_by(["lang", "word"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from batch_counts.rename_columns(["lang", "word", "count"]).to_batches()


def _score_frequent(
    texts: Texts, frequent: pa.Array, table: np.ndarray
) -> dict[str, pa.Array]:
    """Return each text's word count, the summed gains of its frequent words, and its remaining words with counts."""
    words, word_ids, offsets = _tokenize(texts)
    text_ids = np.repeat(np.arange(texts.size), np.diff(offsets))
    # Build the hash table on the smaller side (this chunk's words), which changes with every chunk anyway.
    frequent_word_ids = pc.index_in(frequent, words).fill_null(-1).to_numpy()
    word_to_entry = np.full(len(words), -1)
    word_to_entry[frequent_word_ids[frequent_word_ids >= 0]] = np.flatnonzero(
        frequent_word_ids >= 0
    )
    entry_ids = word_to_entry[word_ids]
    is_frequent = entry_ids >= 0
    entry_ids, frequent_text_ids = entry_ids[is_frequent], text_ids[is_frequent]
    gain_sums = np.stack(
        [
            np.bincount(frequent_text_ids, gains[entry_ids], texts.size)
            for gains in table
        ],
        axis=1,
    )
    pair_keys, counts = np.unique(
        text_ids[~is_frequent] * len(words) + word_ids[~is_frequent], return_counts=True
    )
    rare_text_ids, rare_word_ids = np.divmod(pair_keys, max(len(words), 1))
    rare_word_counts = pa.StructArray.from_arrays(
        [words.take(rare_word_ids), counts], ["word", "count"]
    )
    gain_offsets = np.arange(texts.size + 1, dtype=np.int32) * len(table)
    return {
        "n_words": np.diff(offsets),
        "gains": pa.ListArray.from_arrays(
            gain_offsets, gain_sums.ravel().astype(np.float64)
        ),
        "rare": build_list_array(rare_text_ids, rare_word_counts, texts.size),
    }
