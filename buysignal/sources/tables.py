"""Helpers for reading tables with their declared schemas."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from buysignal.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", TABLES[name])


def read_parquet(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read the Parquet file or directory at ``path`` with the given schema."""
    return spark.read.schema(schema).parquet(path)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in ``path`` or any of its subdirectories."""
    return build_file_stream_reader(spark, max_bytes).schema(schema).parquet(path)


def build_file_stream_reader(
    spark: SparkSession, max_bytes: int | None = None
) -> DataStreamReader:
    """Build a reader that consumes all new files per trigger, or the oldest up to ``max_bytes`` (at least one file)."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


def create_local_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a small DataFrame from in-memory tuples or dicts. Dicts may omit null columns.

    The rows are passed to Spark as Arrow data, so reading them later does not require a Python worker.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(struct_type, rows), struct_type)


def create_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    """Create an Arrow table from rows in the format accepted by ``create_local_df``."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
