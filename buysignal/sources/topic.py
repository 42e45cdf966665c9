"""Read and write the event topic: either a Kafka topic (``kafka://host:port/topic``) or a directory of files.

Kafka requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from buysignal.schemas import TOPIC_MESSAGES
from buysignal.sources.filesystem import FileSystem
from buysignal.sources.tables import (
    build_file_stream_reader,
    read_parquet_stream,
    create_local_df,
)

_KAFKA_SCHEME = "kafka://"


def parse_kafka_location(location: str) -> tuple[str, str] | None:
    """Parse a Kafka location into ``(brokers, topic)``. Return None for a directory."""
    if not location.startswith(_KAFKA_SCHEME):
        return None
    brokers, _, topic = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not brokers or not topic:
        raise ValueError(f"expected kafka://host:port/topic, got {location}")
    return brokers, topic


def read_message_stream(
    spark: SparkSession,
    location: str,
    lines: bool = False,
    starting_offsets: str = "latest",
    max_messages: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Read a stream of messages, with each binary payload in ``value``.

    A directory contains Parquet files with a ``value`` column or, if ``lines`` is set, text files with one message
    per line. Event logs use ``request_id`` as ``msg_offset``. Text lines have no offset and use the file's
    modification time as ``appended_at``. ``starting_offsets`` applies only to Kafka, and only until the job has a
    checkpoint. Each trigger consumes all available data unless approximately capped by ``max_messages`` (Kafka)
    or ``max_bytes`` (directory).
    """
    if kafka_address := parse_kafka_location(location):
        brokers, topic = kafka_address
        options = {
            "kafka.bootstrap.servers": brokers,
            "subscribe": topic,
            "startingOffsets": starting_offsets,
            # A topic may have far fewer partitions than the cluster has cores, and decoding is the main cost.
            "minPartitions": spark.sparkContext.defaultParallelism,
        }
        if max_messages:
            options["maxOffsetsPerTrigger"] = max_messages
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )
    if lines:
        text_df = build_file_stream_reader(spark, max_bytes).text(location)
        null_bigint = lit(None).cast("bigint")
        return text_df.select(
            null_bigint.alias("msg_offset"),
            null_bigint.alias("msg_partition"),
            col("_metadata.file_modification_time").alias("appended_at"),
            col("value").cast("binary"),
        )
    return read_parquet_stream(
        spark, location, f"{TOPIC_MESSAGES}, request_id BIGINT", max_bytes
    ).select(
        coalesce("msg_offset", "request_id").alias("msg_offset"),
        coalesce("msg_partition", lit(0)).alias("msg_partition"),
        "appended_at",
        "value",
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map Kafka record columns to the message schema used by the jobs."""
    return records_df.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("msg_partition"),
        col("timestamp").alias("appended_at"),
        "value",
    )


def publish_messages(messages: DataFrame, location: str) -> None:
    """Append the ``value`` column to a Kafka topic without keys, or to a directory as one line per message."""
    values_df = messages.select(col("value").cast("string"))
    if kafka_address := parse_kafka_location(location):
        brokers, topic = kafka_address
        values_df.write.format("kafka").option(
            "kafka.bootstrap.servers", brokers
        ).option("topic", topic).save()
    else:
        values_df.write.mode("append").text(location)


def publish_messages_once(messages: DataFrame, location: str, name: str) -> None:
    """Publish like ``publish_messages``, but make directory writes atomic and idempotent per ``name``."""
    if parse_kafka_location(location):
        publish_messages(messages, location)
    else:
        delivery_path = f"{location}/delivery={name}"
        FileSystem(messages.sparkSession, location).create_once(
            delivery_path, partial(publish_messages, messages)
        )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read line-delimited messages into a ``value`` column. Return an empty DataFrame if ``folder`` is missing."""
    if FileSystem(spark, folder).exists(folder):
        return spark.read.option("recursiveFileLookup", "true").text(folder)
    return create_local_df(spark, "value STRING", [])
