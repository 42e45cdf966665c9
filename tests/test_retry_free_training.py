"""Tests for training with client retries deduplicated. All events and messages are synthetic."""

import json

import pytest

from buysignal.jobs.training import replay_training, trained_snapshots
from buysignal.model import LearningConfig
from buysignal.operators.feature_lists import before_purchase
from buysignal.schemas import TOPIC_MESSAGES
from buysignal.sources.model_store import ModelStore
from buysignal.sources.tables import create_local_df
from buysignal.sources.topic import read_message_stream
from buysignal.streaming.control import AVAILABLE_NOW, IMMEDIATE_TRIGGER, await_all
from buysignal.streaming.retries import RetryRule, retry_table
from buysignal.streaming.training import batch_outcomes, start_training
from tests.support import (
    T0,
    assert_same_rows,
    at,
    event,
    make_events_df,
    collect_sorted_rows,
)

OPTIONS = {
    "learning": LearningConfig(from_zeros=True),
    "features": before_purchase(["n_prior", "clicks_in_session"]),
}
FIRST_ATTEMPTS = [
    *[event("a", "click", 0), event("a", "purchase", 9), event("b", "click", 3)],
    *[
        event("c", "click", 20, batch=1),
        event("c", "purchase", 25, batch=1),
        event("d", "view", 21, batch=1),
    ],
]
RETRIES = [
    event("a", "click", 0, arrived_at=at(2)),
    event("a", "purchase", 9, batch=1, arrived_at=at(22)),
    event("c", "click", 20, batch=1, arrived_at=at(23)),
]


def models(store: ModelStore) -> list[tuple]:
    return collect_sorted_rows(
        trained_snapshots(store),
        "batch_id",
        "update_count",
        "last_batch_size",
        "weights",
        "intercept",
    )


@pytest.fixture(scope="module")
def clean_models(spark, tmp_path_factory) -> list[tuple]:
    """Return baseline model snapshots trained on events without retries."""
    store = ModelStore(spark, str(tmp_path_factory.mktemp("clean") / "models"))
    replay_training(make_events_df(spark, FIRST_ATTEMPTS), store, **OPTIONS)
    assert len(snapshots := models(store)) == 2
    return snapshots


@pytest.mark.parametrize(
    "after", ["retries/commit=1", "models/commit=1", "last_copies/commit=0"]
)
def test_retries_do_not_affect_models_after_crash_recovery(
    spark, tmp_path, store, replay, survive_crash, clean_models, after
):
    source = replay(make_events_df(spark, FIRST_ATTEMPTS + RETRIES))
    checkpoint = str(tmp_path / "checkpoint")
    options = OPTIONS | {"trigger": IMMEDIATE_TRIGGER, "retries": RetryRule()}
    survive_crash(
        after,
        lambda: start_training(source.stream(), store, checkpoint, **options),
        source,
    )
    assert_same_rows(models(store), clean_models)
    retry_links = collect_sorted_rows(
        retry_table(spark, checkpoint).read(),
        "batch_id",
        "record_id",
        "previous_record_id",
    )
    assert retry_links == [(0, 6, 0), (1, 7, 1), (1, 8, 3)]


def test_resumed_replay_deduplicates_against_previous_run(spark, store, clean_models):
    events_df = make_events_df(spark, FIRST_ATTEMPTS + RETRIES)
    for archive_df in (events_df.filter("batch_id = 0"), events_df, events_df):
        replay_training(archive_df, store, retry_horizon=13, **OPTIONS)
    assert_same_rows(models(store), clean_models)


def test_backlog_batched_out_of_arrival_order_counts_each_event_once(
    spark, tmp_path, store
):
    def make_message(
        offset: int, partition: int, arrival_second: int, session_id: str | None
    ) -> tuple:
        body = (
            json.dumps({"action": "click", "session_id": session_id, "timestamp": T0})
            if session_id
            else "{"
        )
        return offset, partition, 0, at(arrival_second), body.encode()

    leading_messages = [make_message(0, 0, 50, "twice"), make_message(1, 0, 60, None)]
    lagging_messages = [make_message(0, 1, 1, None), make_message(1, 1, 40, "twice")]
    create_local_df(
        spark, TOPIC_MESSAGES, leading_messages + lagging_messages
    ).write.parquet(str(tmp_path / "topic"))
    stream = read_message_stream(spark, str(tmp_path / "topic"))
    checkpoint = str(tmp_path / "checkpoint")
    rule = RetryRule(horizon=60, lag=60)
    await_all(
        start_training(
            stream,
            store,
            checkpoint,
            trigger=AVAILABLE_NOW,
            max_messages=2,
            retries=rule,
        )
    )
    assert collect_sorted_rows(
        batch_outcomes(spark, checkpoint), "batch_id", "n_events"
    ) == [(0, 2), (1, 1)]
    assert collect_sorted_rows(
        retry_table(spark, checkpoint).read(), "session_id", "previous_record_id"
    ) == [("twice", 0)]
