"""The main job: online learning from the event stream."""

import json
from collections.abc import Callable
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from buysignal.functions.barriers import constant_join_key
from buysignal.functions.clock import event_second
from buysignal.jobs.training import OnlineTrainer, trained_snapshots, training_history
from buysignal.model import LearningConfig, Model
from buysignal.operators.batches import build_training_rows
from buysignal.operators.feature_lists import WINDOW_FEATURES, FeatureList
from buysignal.operators.joins import as_of_join
from buysignal.operators.wire import FEATURE_KEYS, decode_events, message_record_id
from buysignal.schemas import EVENT_KEYS, LIVE_MODEL
from buysignal.sources.commit_table import COMPACT_EVERY, CommitTable
from buysignal.sources.model_store import ModelStore
from buysignal.sources.replay import Replay
from buysignal.sources.scratch import materialize, scratch_scope
from buysignal.streaming.backlog import (
    BoundedBatches,
    read_consumed_messages,
    message_positions,
)
from buysignal.streaming.control import (
    DEFAULT_TRIGGER,
    IMMEDIATE_TRIGGER,
    for_each_batch,
    run_replay,
)
from buysignal.streaming.retries import RetryRule, InlineRetryFilter

_BATCH_LOG_SCHEMA = "batch_id BIGINT, outcome STRING, detail STRING, n_events BIGINT, update_count BIGINT"


def start_training(
    stream: DataFrame,
    store: ModelStore,
    checkpoint: str,
    model_id: str = LIVE_MODEL,
    learning: LearningConfig = LearningConfig(),
    trigger: str = DEFAULT_TRIGGER,
    clock: Callable[[int], datetime] | None = None,
    features: FeatureList = WINDOW_FEATURES,
    max_messages: int | None = None,
    retries: RetryRule | None = None,
) -> list[StreamingQuery]:
    """Train on each micro-batch of raw messages or decoded events, and publish every model update.

    The model is loaded from the store on startup and whenever another writer updates it. Each micro-batch is read
    once and appends one row to the table read by ``batch_outcomes``. ``clock`` maps a batch id to its snapshot
    timestamp, for cases where wall-clock time would be wrong. If ``max_messages`` is set, micro-batches are capped
    at that size and each one records the messages it consumed.

    If ``retries`` is set, events are deduplicated before training and retries go to the checkpoint's ``retry_table``.
    Messages then need a partition and an offset, which plain text sources do not provide.
    """
    batch_log = _outcome_table(stream.sparkSession, checkpoint)
    batches = BoundedBatches(stream.sparkSession, checkpoint, max_messages)
    get_trainer = cache(
        partial(
            OnlineTrainer,
            store,
            model_id=model_id,
            learning=learning,
            features=features.names,
        )
    )
    retry_filter = retries and InlineRetryFilter(
        stream.sparkSession, checkpoint, retries
    )

    def process_trigger(trigger_df: DataFrame, trigger_id: int) -> None:
        # The query id is stable across restarts. A new checkpoint gets a new query id and restarts batch ids at 0.
        trainer = get_trainer(
            "stream "
            + trigger_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
        )

        def train_batch(events: DataFrame, batch_id: int) -> None:
            training_rows = build_training_rows(
                events.withColumn("batch_id", constant_join_key(batch_id)),
                learning,
                features,
            )
            batch_log.write_record(
                trainer.learn(
                    training_rows, batch_id, clock and clock(batch_id)
                )._asdict(),
                batch_id,
            )

        def is_batch_started(batch_id: int) -> bool:
            return trainer.has_learned(batch_id) or bool(
                retry_filter and retry_filter.has_begun(batch_id)
            )

        for batch_id, batch in batches.of(trigger_df, trigger_id, is_batch_started):
            with scratch_scope():
                if retry_filter:
                    retry_filter.apply(batch, batch_id, train_batch)
                else:
                    train_batch(
                        materialize(batch) if features.rows else batch, batch_id
                    )

    events = (
        _select_full_events(stream)
        if retries
        else _select_training_events(stream, features)
    )
    return [for_each_batch(events, process_trigger, checkpoint, trigger)]


def batch_outcomes(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return one ``BatchOutcome`` row per micro-batch of the job that uses this checkpoint."""
    return _outcome_table(spark, checkpoint).read().drop("commit")


def join_messages_to_models(
    store: ModelStore, checkpoint: str, initial_model: Model, model_id: str = LIVE_MODEL
) -> DataFrame:
    """Join each consumed message to the model after its micro-batch, or ``initial_model`` before the first update."""
    batch_id, history = col("batch_id"), training_history(store, model_id)
    consumed = read_consumed_messages(store.table.spark, checkpoint)
    messages, history = (
        df.withColumn("job", constant_join_key(0)) for df in (consumed, history)
    )
    model = struct("batch_id", *Model._fields)
    joined = as_of_join(
        messages,
        history,
        on=["job"],
        at=batch_id,
        since=batch_id,
        value=model,
        into="model",
    )
    model_columns = (
        coalesce(f"model.{name}", lit(value)).alias(name)
        for name, value in initial_model._asdict().items()
    )
    return joined.select(*consumed.columns, *model_columns)


def train_on_replay(
    df: DataFrame,
    store: ModelStore,
    work_dir: str,
    model_id: str = LIVE_MODEL,
    learning: LearningConfig = LearningConfig(),
    before_batch: Callable[[int], None] | None = None,
    features: FeatureList = WINDOW_FEATURES,
    retries: RetryRule | None = None,
) -> DataFrame:
    """Replay stored messages or events through the training job, one micro-batch per ``batch_id``.

    Returns the model's ``trained_snapshots`` with the original batch ids.
    """
    base_columns = ("value", "action", "session_id", "event_time")
    columns = (
        name
        for name in df.columns
        if retries or name in base_columns or features.may_read(name)
    )
    replay = Replay(
        df.select(*columns, col("batch_id").alias("delivery")), f"{work_dir}/replay"
    )
    start_job = partial(
        start_training,
        replay.stream(),
        store,
        f"{work_dir}/checkpoint",
        model_id,
        learning,
        IMMEDIATE_TRIGGER,
    )
    run_replay(
        partial(start_job, features=features, retries=retries),
        replay,
        before_delivery=before_batch,
    )
    return with_delivery_ids(trained_snapshots(store, model_id), replay)


def with_delivery_ids(history: DataFrame, replay: Replay) -> DataFrame:
    """Replace the streaming batch ids in a training history with the replay's delivery ids."""
    original_ids = from_json(lit(json.dumps(replay.delivered())), "ARRAY<BIGINT>")
    return history.withColumn(
        "batch_id", get(original_ids, col("batch_id").cast("int"))
    )


def find_batches_after_resets(
    events: DataFrame, snapshots: DataFrame, model_id: str = LIVE_MODEL
) -> set[int]:
    """For each model reset, return the id of the first batch containing an event that arrived after it."""
    resets = snapshots.filter((col("model_id") == model_id) & col("weights").isNull())
    batches = events.groupBy("batch_id").agg(
        F.max(unix_micros("arrived_at")).alias("arrived")
    )
    saved_micros = unix_micros("saved_at")
    keyed_batches = batches.withColumn("model_id", constant_join_key(model_id))
    joined = as_of_join(
        keyed_batches,
        resets,
        on=["model_id"],
        at=col("arrived") - 1,
        since=saved_micros,
        value=saved_micros,
        into="reset",
    )
    preceding_window = Window.orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous_reset = F.max("reset").over(preceding_window)
    is_new = col("reset").isNotNull() & (
        previous_reset.isNull() | (col("reset") > previous_reset)
    )
    return {
        row.batch_id
        for row in joined.withColumn("is_new", is_new)
        .filter("is_new")
        .select("batch_id")
        .collect()
    }


def _select_training_events(stream: DataFrame, features: FeatureList) -> DataFrame:
    """Decode and select only the columns needed for training, since Catalyst cannot prune across foreachBatch."""
    events = stream
    if "value" in stream.columns:
        keys = [
            key for key in EVENT_KEYS if key in FEATURE_KEYS or features.may_read(key)
        ]
        events = decode_events(stream, keys).drop("value")
    columns = {
        name: col(name)
        for name in events.columns
        if name in FEATURE_KEYS or features.may_read(name)
    }
    if "event_time" in events.columns or "event_seconds" in events.columns:
        columns = {"event_seconds": event_second(events)} | columns
    return events.select(
        *(
            column.alias(name)
            for name, column in (columns | message_positions(stream)).items()
        )
    )


def _select_full_events(stream: DataFrame) -> DataFrame:
    """Select all event fields plus the arrival time and record id, as required for deduplication."""
    if "value" not in stream.columns:
        return stream.withColumns(message_positions(stream))
    events = (
        decode_events(stream)
        .drop("value")
        .withColumnRenamed("appended_at", "arrived_at")
    )
    return events.withColumn("record_id", message_record_id())


def _outcome_table(spark: SparkSession, checkpoint: str) -> CommitTable:
    return CommitTable(
        spark,
        f"{checkpoint}/batch_outcomes",
        _BATCH_LOG_SCHEMA,
        COMPACT_EVERY,
        may_free=True,
    )
