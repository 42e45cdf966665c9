"""Named corpus queries: each applies one operator, with production settings, to a whole input table.

Each takes a Spark session and a directory with the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages``
and ``embeddings``, and reports counts and digests. Call the operators directly for the texts, spans, blocks and models.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    get,
    lit,
    lower,
    octet_length,
    posexplode,
    sha2,
    size,
    struct,
    transform,
    try_sum,
    when,
)

from buysignal.llm.decontamination import find_contamination
from buysignal.llm.frames import is_held_out, materialize
from buysignal.llm.jaccard_join import SimilarityConfig, similarity_classes
from buysignal.llm.language import identify_languages, train_language_model
from buysignal.llm.mixing import (
    Recipe,
    plan_mix,
    repeating_weights,
    count_sampled_words,
)
from buysignal.llm.neighbour_graph import build_index
from buysignal.llm.neighbour_search import nearest_neighbours
from buysignal.llm.passage_dedup import remove_repeated_passages
from buysignal.llm.personal_data import BASE_KINDS, find_personal_data
from buysignal.llm.quality import score_quality, train_quality_model
from buysignal.llm.repetition import apply_quality_rules
from buysignal.llm.sharding import assign_shards, shard_for_key
from buysignal.llm.url_filter import RULE_SCHEMA, BLOCKED_HOST_RULES, filter_urls
from buysignal.llm.vector_codes import encode_vectors, train_codebooks
from buysignal.llm.whitening import fit_whitening, whiten
from buysignal.operators.joins import lookup_join
from buysignal.sources.tables import create_local_df

# Site-specific allow/block rules. Their higher priority overrides the generic hostname rules.
SITE_RULES = [
    ("org", "/", "allow", 1),
    ("example.org", "/es/", "block", 1),
    ("example.org", "/en/1", "block", 1),
    ("com", "/fr/", "allow", 1),
    ("com", "/de/", "block", 1),
]
TRAINING_MIX = Recipe(repeating_weights(3, 1, 2), volume=1.5, max_epochs=2)
SHARDS = 8
# Rows whose id is a multiple of this value are used as nearest-neighbour queries.
QUERY_STRIDE = 50


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site ``rule``, falling back to a host ``keyword_rule``."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = filter_urls(
        pages, create_local_df(spark, RULE_SCHEMA, SITE_RULES + BLOCKED_HOST_RULES)
    )
    site_rule, keyword_rule = (
        when(col("rule_priority") == priority, col("rule")) for priority in (1, 0)
    )
    return verdicts.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        keyword_rule.alias("keyword_rule"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the labels of the 25% holdout set."""
    docs = _read_texts(spark, data_dir)
    held_out = is_held_out(col("doc_id"))
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for the training mix."""
    sampled_counts = count_sampled_words(
        plan_mix(read_corpus_table(spark, data_dir, "documents"), TRAINING_MIX)
    )
    return sampled_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the 50-byte substrings that occur in an earlier document."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    return find_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the format matches, plus all detected spans."""
    base_spans = F.filter("spans", lambda span: ~span["learned"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if the shard count were increased by one."""
    text = coalesce("text", lit(""))
    docs = _read_texts(spark, data_dir).select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    shard_after_resize = shard_for_key(col("doc_id"), SHARDS + 1).alias("grown_shard")
    sharded = assign_shards(docs, SHARDS, content=["text_crc32"])
    return sharded.select(
        *docs.columns, lit("key").alias("law"), "shard", "slot", shard_after_resize
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.9 on 3-word shingles."""
    return similarity_classes(
        _read_texts(spark, data_dir), SimilarityConfig(words=3, threshold=0.9)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained without the 25% holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(col("doc_id"))
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the quality rules."""
    return apply_quality_rules(_read_texts(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("n_covered_words", "longest_repeat"),
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's four-byte code, its quantization error, and the total error for its label."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = train_codebooks(embeddings)
    # Wrap the label in a struct to make the join key null-safe.
    codes = materialize(
        encode_vectors(embeddings, codebooks).select(
            "vec_id", "code", "error", struct("label").alias("label")
        )
    )
    total_error = when(count("error") == count("*"), try_sum("error")).alias("error")
    return lookup_join(
        codes, materialize(codes.groupBy("label").agg(total_error)), ["label"], "total"
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        col("total.error").alias("label_error"),
        lit(codebooks.sha256).alias("codebooks_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of every fiftieth one, and report the measured recall."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    neighbours = nearest_neighbours(
        build_index(embeddings), embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    )
    return neighbours.withColumnRenamed("neighbour_id", "vec_id")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each embedding onto the top four principal components, scaled to unit variance, with fit statistics."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    whitening = fit_whitening(embeddings)
    components = whiten(embeddings, whitening).select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    )
    return components.select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(whitening.mean.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(whitening.explained).cast("array<double>"), "place").alias("explained"),
        lit(whitening.identity_error).alias("identity_error"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
