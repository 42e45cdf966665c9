"""Build training shards from raw documents: quality filtering, deduplication, decontamination, mixing and sharding.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve their input columns. Columns other than ``doc_id``, ``text``, ``source`` and ``n_chars`` are passed
through without being inspected, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <input folder> <output folder>
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from buysignal.llm.decontamination import drop_contaminated
from buysignal.llm.frames import SHUFFLE_CLEANUP_CONF, materialize_steps
from buysignal.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from buysignal.llm.mixing import mixed_documents, plan_mix
from buysignal.llm.quality import filter_by_quality, train_quality_model
from buysignal.llm.queries import SHARDS, TRAINING_MIX, read_corpus_table
from buysignal.llm.sharding import assign_shards, write_shards
from buysignal.session import build_session


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null text is scored as empty, long text is not truncated, and duplicate rows get the same result. If there are
    no labels, nothing is dropped.
    """
    examples, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return filter_by_quality(docs, train_quality_model(examples, labels))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each cluster and one row per repeated id.

    Rows with a null id or no words are not clustered and are retained. Long texts are compared without truncation.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts never match and are retained. Long texts are searched without truncation.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. A document appears once per epoch, with only its sampled words.

    A null source is treated as a separate source, duplicate rows count separately, and texts with no words are
    excluded. A long text spans many blocks, and an epoch may sample only some of them.
    """
    mixed = mixed_documents(docs, plan_mix(docs, TRAINING_MIX))
    return (
        mixed.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed
    )


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Rows with the same id, including null, share a shard but get distinct slots.

    A document's epochs are shuffled to independent slots to avoid training on the same text back to back. Each row
    takes one slot regardless of text length.
    """
    return assign_shards(docs, SHARDS, content=["text"], scatter_copies=True)


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next.

    The shared checkpoint directory holds the output of at most two stages at a time.
    """
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return materialize_steps(read_corpus_table(spark, sf_dir, "documents"), steps)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    spark = build_session("corpus pipeline", options={SHUFFLE_CLEANUP_CONF: "true"})
    write_shards(run(spark, args.data), args.output)


if __name__ == "__main__":
    main()
