"""Streaming ingestion and model serving.

Both run their batch job on every micro-batch. The job is idempotent because it skips request ids it has already
written. This handles both records redelivered at any later time and replayed micro-batches, without streaming
state or a watermark that could drop late requests.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from buysignal.jobs.ingest import Ingest
from buysignal.jobs.serving import Serving
from buysignal.streaming.control import DEFAULT_TRIGGER, for_each_batch


def start_ingest(
    requests: DataFrame, ingest: Ingest, trigger: str = DEFAULT_TRIGGER
) -> list[StreamingQuery]:
    """Route incoming ingest requests to the event log or the quarantine."""
    return [
        for_each_batch(
            requests,
            lambda batch, _: ingest.append(batch),
            f"{ingest.output}/_checkpoint",
            trigger,
        )
    ]


def start_serving(
    requests: DataFrame, serving: Serving, trigger: str = DEFAULT_TRIGGER
) -> list[StreamingQuery]:
    """Score incoming requests. Each micro-batch rereads the model store, so new versions take effect immediately."""
    return [
        for_each_batch(
            requests,
            lambda batch, _: serving.append(batch),
            f"{serving.output}/_checkpoint",
            trigger,
        )
    ]
