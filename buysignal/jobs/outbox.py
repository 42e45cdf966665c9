"""Transactional outbox that forwards event log messages to a topic only after they are committed."""

import hashlib
import uuid
from datetime import datetime, timezone
from functools import cached_property

from buysignal.sources.commit_table import COMPACT_EVERY, CommitTable
from buysignal.sources.filesystem import FileSystem
from buysignal.sources.topic import publish_messages_once

_PROGRESS_SCHEMA = "topic STRING, forwarded_at TIMESTAMP"


class Outbox:
    """Publishes each commit of a message log to a topic as one delivery, in order, and checkpoints its progress.

    The log is the source of truth for what to send, so a crash after a commit only delays its messages. A crash after
    a delivery causes a retry: a file topic deduplicates it by delivery id, while Kafka does not and receives that one
    commit again. Progress is tracked per topic, starting from the first commit.
    """

    def __init__(self, log: CommitTable, topic: str):
        self.log, self.topic = log, topic.rstrip("/")
        progress_path = (
            f"{log.path}/_outbox/{hashlib.sha256(self.topic.encode()).hexdigest()[:16]}"
        )
        self._progress = CommitTable(
            log.spark, progress_path, _PROGRESS_SCHEMA, COMPACT_EVERY, may_free=True
        )

    def pending(self) -> range:
        """Return the commits not yet recorded as delivered."""
        return range(self._progress.next_commit(), self.log.next_commit())

    def forward(self) -> range:
        """Deliver the pending commits and return their commit numbers."""
        pending = self.pending()
        for commit in pending:
            self.deliver(commit)
            self._progress.write_record(
                {"topic": self.topic, "forwarded_at": datetime.now(timezone.utc)},
                commit,
            )
        return pending

    def deliver(self, commit: int) -> None:
        """Publish one commit without recording progress."""
        publish_messages_once(
            self.log.read_commit(commit), self.topic, f"{self._sender}_{commit}"
        )

    @cached_property
    def _sender(self) -> str:
        """A producer id that lets multiple logs share a topic. It stays the same if the log is moved."""
        filesystem = FileSystem(self.log.spark, self.log.path)
        sender_dir = f"{self.log.path}/_outbox/sender"
        filesystem.create_once(
            sender_dir,
            lambda path: filesystem.write_bytes(
                f"{path}/id", uuid.uuid4().hex.encode()
            ),
        )
        return filesystem.read_bytes(f"{sender_dir}/id").decode()
