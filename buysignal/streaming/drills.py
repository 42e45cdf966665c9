"""Fault injection for recovery testing: replay ingest and crash at the two points where a message could be lost."""

from pyspark.errors import StreamingQueryException

from buysignal.jobs.ingest import Ingest
from buysignal.jobs.outbox import Outbox
from buysignal.sources.commit_table import CommitTable
from buysignal.sources.replay import Replay
from buysignal.streaming.control import IMMEDIATE_TRIGGER, run_replay
from buysignal.streaming.requests import start_ingest


class RehearsedCrash(RuntimeError):
    """An injected failure that terminates a job immediately."""


class CrashingOutbox(Outbox):
    """An outbox that crashes either ``before`` its first delivery, or ``after`` it but before it is recorded."""

    def __init__(self, log: CommitTable, topic: str, crash_point: str):
        super().__init__(log, topic)
        self._moment = crash_point

    def deliver(self, commit: int) -> None:
        if self._moment == "after":
            super().deliver(commit)
        raise RehearsedCrash(f"{self._moment} delivering commit {commit}")


def simulate_forwarding_crashes(posts_replay: Replay, output: str, topic: str) -> None:
    """Ingest and forward the posts in three runs that share only persisted state. The first two runs crash."""
    for crash_point in ("before", "after", None):
        stream_df = posts_replay.stream()
        ingest = Ingest(stream_df.sparkSession, output, topic)
        if crash_point:
            ingest.outbox = CrashingOutbox(ingest.log, topic, crash_point)
        try:
            run_replay(
                lambda: start_ingest(stream_df, ingest, IMMEDIATE_TRIGGER),
                posts_replay,
                restart_midway=False,
            )
        except StreamingQueryException as exc:
            if RehearsedCrash.__name__ not in str(exc):
                raise
