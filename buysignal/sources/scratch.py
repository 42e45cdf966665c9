"""Scratch space under the shared directory configured by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from buysignal.sources.filesystem import FileSystem, TemporaryFolder
from buysignal.sources.tables import read_parquet

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return a directory that is accessible to all executors and survives executor loss."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="buysignal-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/buysignal"


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path for one job run. Its contents are not cleaned up."""
    return f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"


def new_temporary_folder(spark: SparkSession) -> str:
    """Return a temporary directory scoped to the enclosing ``scratch_scope``, or otherwise to the application."""
    root = get_shared_folder(spark)
    temp_dir = FileSystem(spark, root).temporary_folder(f"{root}/temporary")
    if (scoped_dirs := _scope.get()) is not None:
        scoped_dirs.append(temp_dir)
    return temp_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up temporary directories created in the block, so they do not accumulate in a long-running stream."""
    scoped_dirs: list[TemporaryFolder] = []
    token = _scope.set(scoped_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for temp_dir in scoped_dirs:
            temp_dir.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the rows to a temporary table, which truncates lineage and survives executor loss."""
    path = f"{new_temporary_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return read_parquet(rows.sparkSession, path, rows.schema)


def split_by(rows: DataFrame, partition_col: str) -> Iterator[tuple[int, DataFrame]]:
    """Materialize the rows partitioned by an integer column and yield ``(value, DataFrame)`` in ascending order.

    Each value has its own directory, so iterating over the results reads every row only once. Each DataFrame has
    one partition per file, and Spark sizes those files, so a small one can be aggregated without a shuffle.
    """
    spark = rows.sparkSession
    path = f"{new_temporary_folder(spark)}/rows"
    rows.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(path)
    schema = rows.drop(partition_col).schema
    for value in FileSystem(spark, path).partition_values(path, partition_col):
        partition_df = read_parquet(spark, f"{path}/{partition_col}={value}", schema)
        yield value, partition_df.coalesce(len(partition_df.inputFiles()))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the rows for the duration of the context. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
