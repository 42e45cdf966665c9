"""The persisted identity mapping from user IDs to visitor IDs."""

from pyspark.sql import DataFrame, SparkSession

from buysignal.operators.visitors import resolve_visitors, user_sessions, visitor_totals
from buysignal.sources.commit_table import CommitTable
from buysignal.sources.scratch import materialize, scratch_scope


class Visitors:
    """Stores a full snapshot of the mapping in each commit. New events can merge visitors but never split them."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = CommitTable(spark, path, "user_id BIGINT, visitor_id BIGINT")

    def stitch(self, events: DataFrame) -> DataFrame:
        """Merge the identity links in ``events`` into the mapping and return the events' ``visitor_totals``.

        The stored mapping captures all earlier links, so a run needs only the new sessions, each of them complete.
        Input periods may overlap because reprocessing a link is idempotent.
        """
        sessions = materialize(user_sessions(events))
        with scratch_scope():
            self.table.append(
                resolve_visitors(
                    sessions.select("user_id", "first_user").union(self.read())
                )
            )
        return visitor_totals(sessions, self.read())

    def read(self) -> DataFrame:
        """Return the current ``visitor_id`` for every ``user_id`` seen so far."""
        next_commit = self.table.next_commit()
        return (
            self.table.read_commit(next_commit - 1)
            if next_commit
            else self.table.read().drop("commit")
        )
