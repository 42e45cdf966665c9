"""Output tables with idempotent writes that can be retried without losing or duplicating rows.

A table is a Parquet folder with one ``commit=<n>`` subfolder per write. Commits are atomic and
immutable, so a repeated write is a no-op and readers never see a partial commit. Like Spark's
own streaming checkpoints, this requires a file system with atomic renames. Commit numbers increase
monotonically, and writes do not list earlier commits.
"""

import io
import logging
import uuid
from collections.abc import Callable, Container, Sequence
from functools import partial, reduce
from typing import Any

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when
from pyspark.sql.types import LongType, StructField, StructType

from buysignal.session import get_keep_compactions
from buysignal.sources.filesystem import FileSystem
from buysignal.sources.high_water import Extent, HighWaterMark
from buysignal.sources.leftovers import SupersededFolderCleaner
from buysignal.sources.tables import create_arrow_table, create_local_df

log = logging.getLogger(__name__)

# At the default trigger interval, a stream makes this many commits in about half an hour.
COMPACT_EVERY = 200


class ConcurrentWriteError(RuntimeError):
    """Raised when a concurrent writer has already used the intended commit number."""


class CommitTable:
    """An append-only table. A missing folder is treated as an empty table.

    Streaming sinks should set ``compact_every`` to limit the number of small files per read. Tables passed to
    ``filter_new_records`` should set their integer ``id_column``. Tables with no streaming readers can set ``may_free``
    to delete folders superseded by compaction, which takes effect only if ``get_keep_compactions`` returns a value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        compact_every: int | None = None,
        id_column: str | None = None,
        may_free: bool = False,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self._stored_schema = StructType(
            [*self.schema, StructField("commit", LongType())]
        )
        self._compact_every = compact_every
        self._id_column = id_column
        self._compacted = f"{self.path}/_compacted"
        self._fs = FileSystem(spark, self.path)
        self._mark = HighWaterMark(self._fs, self.path, self._survey)
        self._leftovers = SupersededFolderCleaner(
            get_keep_compactions(spark) if may_free else None
        )

    def exists(self) -> bool:
        """Return whether the table folder exists, with or without commits."""
        return self._fs.exists(self.path)

    def commits(self) -> list[int]:
        """Return the numbers of all commit folders in ascending order."""
        return self._fs.partition_values(self.path, "commit")

    def last_commit(self) -> int | None:
        """Return the latest commit number, or None if there are no commits."""
        return self._mark.extent().last_commit

    def next_commit(self) -> int:
        """Return the next commit number, or 0 for a new table."""
        return self._mark.extent().next_commit

    def has(self, commit: int) -> bool:
        """Return whether the commit's folder exists."""
        return self._fs.exists(self._folder(commit))

    def read(self) -> DataFrame:
        """Return all committed rows with their ``commit`` number."""
        return self._read(self._mark.extent())

    def read_ids(self, column: str, min_id: int, max_id: int) -> DataFrame:
        """Return the stored ids in an inclusive range. Older compactions are not listed if all their ids are lower."""
        extent = self._mark.extent()
        id_ceilings = extent.id_ceilings if column == self._id_column else None
        can_skip_older = id_ceilings is not None and (
            id_ceilings[0] is None or min_id > id_ceilings[0]
        )
        return (
            self._read(extent, newest_only=can_skip_older)
            .select(column)
            .filter(col(column).between(min_id, max_id))
        )

    def read_commit(self, commit: int) -> DataFrame:
        """Return the rows of one commit, falling back to compacted data if its folder no longer exists."""
        if self.has(commit):
            return self.spark.read.schema(self.schema).parquet(self._folder(commit))
        return self.read().filter(col("commit") == commit).drop("commit")

    def read_newest_partitions(
        self, column: str, partition_values: Container[int] | None = None
    ) -> DataFrame:
        """Read the latest version of each partition of an integer column, optionally only for ``partition_values``."""
        latest_paths = {
            value: f"{self._folder(commit)}/{column}={value}"
            for commit in self.commits()
            for value in self._fs.partition_values(self._folder(commit), column)
            if partition_values is None or value in partition_values
        }
        return self._scan(list(latest_paths.values())).select(*self.schema.names)

    def write(
        self, df: DataFrame, commit: int, partition_by: Sequence[str] = ()
    ) -> bool:
        """Write ``df`` as the given commit. Return False without writing if that commit or a later one exists."""
        conformed_df = self._in_file_order(
            df.select(*self.schema.names).to(self.schema)
        )
        return self._commit(
            commit, conformed_df.write.partitionBy(*partition_by).parquet
        )

    def write_record(self, record: dict[str, Any], commit: int) -> bool:
        """Like ``write``, but write a single record from the driver to avoid launching a Spark job."""
        return self._commit(commit, partial(self._write_records, [record]))

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Append ``df`` as the next commit and return the commit number."""
        commit = self.next_commit()
        if not self.write(df, commit, partition_by):
            raise ConcurrentWriteError(f"{self.path} is being written by another job")
        return commit

    def append_files(self, folder: str, commit: int | None = None) -> None:
        """Move a Parquet folder into the table as the next commit, without reading it.

        A missing folder produces an empty commit. With an explicit ``commit``, this is a no-op whenever ``write``
        would return False.
        """
        self._fs.make_folder(self.path)
        write_fn = (
            partial(self._fs.move, folder)
            if self._fs.exists(folder)
            else partial(self._write_records, [])
        )
        if (
            not self._commit(self.next_commit() if commit is None else commit, write_fn)
            and commit is None
        ):
            raise ConcurrentWriteError(f"{self.path} is being written by another job")

    def rewrite(self, transform: Callable[[DataFrame], DataFrame | None]) -> None:
        """Atomically replace the committed rows with the result of ``transform``; do nothing if it returns None.

        Concurrent commits are preserved. The folders of earlier commits are no longer read.
        """
        while True:
            extent = self._mark.extent()
            if (
                df := transform(
                    self._read(extent).filter(col("commit") < extent.next_commit)
                )
            ) is None:
                return
            generation = f"/rewrite-{uuid.uuid4().hex}"
            new_extent = Extent(
                extent.mark,
                generation,
                extent.next_commit - 1,
                None,
                (),
                extent.next_commit,
            )
            output_df = df.select(*self._stored_schema.names)
            self._fs.create_once(
                self._compaction(new_extent, new_extent.through),
                output_df.write.parquet,
            )
            if self._mark.move(new_extent):
                return

    def _commit(self, commit: int, write_fn: Callable[[str], None]) -> bool:
        if not (
            self._expect(commit)
            and (created_folder := self._fs.create_own(self._folder(commit), write_fn))
        ):
            return False
        self._leftovers.add(created_folder)
        log.info("wrote %s", self._folder(commit))
        while (
            self._compact_every
            and len((extent := self._mark.extent()).recent) >= self._compact_every
        ):
            self._compact(extent)
        return True

    def _expect(self, commit: int) -> bool:
        """Point the high-water mark at ``commit`` so readers can find it. Return False if it or a later one exists."""
        while (
            extent := self._mark.extent()
        ).last_commit is None or commit > extent.last_commit:
            if (extent.mark >= 0 and commit == extent.expected) or self._mark.move(
                extent._replace(expected=commit)
            ):
                return True
        return False

    def _compact(self, extent: Extent) -> None:
        """Compact the oldest uncompacted commits. Concurrent writers and retries all select the same commits."""
        to_compact = extent.with_recent(extent.recent[: self._compact_every])
        through = to_compact.last_commit
        created_folder = self._fs.create_own(
            self._compaction(extent, through),
            partial(self._write_compaction, to_compact),
        )
        id_ceilings = None
        if self._id_column and extent.id_ceilings:
            prev_max_id = extent.id_ceilings[1]
            id_ceilings = (
                prev_max_id,
                self._recent(to_compact)
                .agg(greatest(F.max(self._id_column), lit(prev_max_id)))
                .first()[0],
            )
        remaining = extent.with_recent(extent.recent[self._compact_every :])
        if self._mark.move(
            new_extent := remaining._replace(through=through, id_ceilings=id_ceilings)
        ):
            self._leftovers.after_compaction(
                created_folder, self._replaceable(new_extent)
            )

    def _replaceable(self, extent: Extent) -> set[str]:
        """Return the active folders that a later compaction may supersede."""
        return set(map(self._folder, extent.recent))

    def _write_compaction(self, extent: Extent, folder: str) -> None:
        """Copy the uncompacted commits into one folder, which ``read`` then uses instead."""
        self._recent(extent).write.parquet(folder)

    def _write_records(self, records: list[dict[str, Any]], folder: str) -> None:
        buffer = io.BytesIO()
        pq.write_table(create_arrow_table(self.schema, records), buffer)
        self._fs.write_bytes(f"{folder}/row.parquet", buffer.getvalue())

    def _folder(self, commit: int) -> str:
        return f"{self.path}/commit={commit}"

    def _compaction(self, extent: Extent, through: int) -> str:
        return f"{self._compacted}{extent.generation}/through={through}"

    def _survey(self) -> Extent:
        through = max(
            self._fs.partition_values(self._compacted, "through"), default=None
        )
        compacted = (
            Extent() if through is None else Extent(through=through, id_ceilings=None)
        )
        return compacted.with_recent(
            commit for commit in self.commits() if through is None or commit > through
        )

    def _read(self, extent: Extent, newest_only: bool = False) -> DataFrame:
        if extent.through is None:
            return self._scan([self.path] if self.exists() else [])
        candidates = (
            []
            if newest_only
            else self._fs.partition_values(
                f"{self._compacted}{extent.generation}", "through"
            )
        )
        compactions = [
            *(through for through in candidates if through < extent.through),
            extent.through,
        ]
        return self._with_recent(
            [self._compaction(extent, through) for through in compactions], extent
        )

    def _recent(self, extent: Extent) -> DataFrame:
        return self._scan([self._folder(commit) for commit in extent.recent])

    def _with_recent(self, compacted_paths: list[str], extent: Extent) -> DataFrame:
        recent_df = self._recent(extent)
        return (
            self.spark.read.schema(recent_df.schema)
            .parquet(*compacted_paths)
            .union(recent_df)
            if compacted_paths
            else recent_df
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, self._stored_schema, [])
        reader = self.spark.read.schema(self._stored_schema)
        return (
            reader if folders == [self.path] else reader.option("basePath", self.path)
        ).parquet(*folders)

    def _in_file_order(self, df: DataFrame) -> DataFrame:
        return df


def append_by_condition(
    df: DataFrame,
    condition: Column,
    matched_table: CommitTable,
    unmatched_table: CommitTable,
    commit: int | None = None,
) -> None:
    """Append rows that satisfy ``condition`` to ``matched_table`` and the rest to ``unmatched_table``, in one pass.

    Both tables must be on the same file system. Their files also contain the other table's columns, filled with nulls.
    With an explicit ``commit``, a table that already has that commit is left unchanged.
    """
    is_match = condition.eqNullSafe(True)

    def project_field(field: StructField) -> Column:
        in_target_schema = when(
            is_match, field.name in matched_table.schema.names
        ).otherwise(field.name in unmatched_table.schema.names)
        return when(in_target_schema, col(field.name).cast(field.dataType)).alias(
            field.name
        )

    fields = {
        field.name: field for field in (*matched_table.schema, *unmatched_table.schema)
    }
    routed_df = df.select(
        *map(project_field, fields.values()), is_match.alias("chosen")
    )
    filesystem = FileSystem(matched_table.spark, matched_table.path)
    staging = filesystem.temporary_folder(
        f"{matched_table.path.rpartition('/')[0] or '.'}/_staging"
    )
    matched_path, unmatched_path = (
        f"{staging.path}/rows/chosen={value}" for value in ("true", "false")
    )
    try:
        routed_df.write.partitionBy("chosen").parquet(f"{staging.path}/rows")
        matched_table.append_files(matched_path, commit)
        unmatched_table.append_files(unmatched_path, commit)
    finally:
        staging.discard()


def filter_new_records(
    df: DataFrame, id_column: str, *tables: CommitTable
) -> DataFrame:
    """Deduplicate ``df`` by id and drop ids already stored in any of the tables, regardless of their age.

    Only stored ids within the batch's id range are read. Monotonically increasing ids therefore keep the
    cost proportional to the batch size; other ids are slower but still give correct results.
    """
    deduplicated_df = df.dropDuplicates([id_column])
    existing_tables = [table for table in tables if table.exists()]
    min_id, max_id = (
        df.agg(F.min(id_column), F.max(id_column)).first()
        if existing_tables
        else (None, None)
    )
    if min_id is None:
        return deduplicated_df
    stored_id_dfs = (
        table.read_ids(id_column, min_id, max_id) for table in existing_tables
    )
    return deduplicated_df.join(
        reduce(DataFrame.union, stored_id_dfs), id_column, "left_anti"
    )
