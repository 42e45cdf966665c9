"""End-to-end pipeline, from ingesting posted payloads to serving scoring requests."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros

from buysignal.functions.barriers import constant_join_key
from buysignal.jobs.ingest import Ingest
from buysignal.jobs.serving import Serving
from buysignal.model import LearningConfig
from buysignal.operators.joins import as_of_join
from buysignal.sources.model_store import ModelStore
from buysignal.sources.replay import Replay
from buysignal.streaming.control import IMMEDIATE_TRIGGER, run_replay
from buysignal.streaming.training import start_training

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def ingest_train_serve(
    posts_df: DataFrame,
    triggers_df: DataFrame,
    requests_df: DataFrame,
    output: str,
    learning: LearningConfig = LearningConfig(),
) -> DataFrame:
    """Ingest the posts, train on the event log as a stream, and serve the requests with point-in-time models.

    The log is split into micro-batches at the ``triggered_at`` times in ``triggers_df``, and each model is
    timestamped with the trigger that closed its batch. Each request therefore sees only the model available at
    request time, and no model before the cold start. All stages write under ``output`` and skip completed work,
    so rerunning resumes an interrupted run and picks up any new posts and requests.

    Returns every request with its ``valid`` flag and response.
    """
    spark = posts_df.sparkSession
    ingest = Ingest(spark, f"{output}/ingest")
    store = ModelStore(spark, f"{output}/models")
    ingest.append(posts_df)
    for commit in ingest.log.commits():
        messages_df = ingest.log.read_commit(commit)
        _train(
            _with_trigger_time(messages_df, triggers_df),
            store,
            f"{output}/training/{commit}",
            learning,
        )
    serving = Serving(spark, store, f"{output}/serving", point_in_time=True)
    serving.append(requests_df)
    return serving.outcomes()


def _with_trigger_time(messages_df: DataFrame, triggers_df: DataFrame) -> DataFrame:
    """Add ``closed``: each message's next trigger time in epoch microseconds, or the last arrival + 1 if none."""
    last_arrival = messages_df.agg(F.max(unix_micros("appended_at"))).first()[0]
    # Negate the timestamps so that the backward as-of join finds the next trigger.
    negated_trigger_time = -unix_micros("triggered_at")
    joined_df = as_of_join(
        messages_df.withColumn("clock", constant_join_key(0)),
        triggers_df.withColumn("clock", constant_join_key(0)),
        on=["clock"],
        at=-unix_micros("appended_at") - 1,
        since=negated_trigger_time,
        value=negated_trigger_time,
        into="reversed_trigger",
    )
    return joined_df.withColumn(
        "closed", coalesce(-col("reversed_trigger"), lit((last_arrival or 0) + 1))
    )


def _train(
    messages_df: DataFrame,
    store: ModelStore,
    training_dir: str,
    learning: LearningConfig,
) -> None:
    replay = Replay(
        messages_df.select("value", col("closed").alias("delivery")),
        f"{training_dir}/replay",
    )

    def get_batch_end_time(batch_id: int) -> datetime:
        return _EPOCH + timedelta(microseconds=replay.delivered()[batch_id])

    options = {
        "learning": learning,
        "trigger": IMMEDIATE_TRIGGER,
        "clock": get_batch_end_time,
    }
    run_replay(
        lambda: start_training(
            replay.stream(), store, f"{training_dir}/checkpoint", **options
        ),
        replay,
    )
