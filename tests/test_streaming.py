"""Tests for streaming crash recovery, micro-batch boundaries and arrival order across streams.

All messages, valid or malformed, are synthetic.
"""

import json
from functools import partial

import pytest
from pyspark.sql.functions import col, timestamp_seconds

from buysignal.jobs.ingest import Ingest
from buysignal.jobs.serving import Serving
from buysignal.jobs.training import training_history
from buysignal.model import Model
from buysignal.operators.features import session_features
from buysignal.schemas import INGEST_REQUESTS
from buysignal.sources.model_store import SnapshotMetadata
from buysignal.sources.replay import compute_time_boundaries, time_slice_index
from buysignal.sources.tables import create_local_df
from buysignal.streaming.control import IMMEDIATE_TRIGGER, run_replay
from buysignal.streaming.merged import IntentAlerts
from buysignal.streaming.outcomes import RequestOutcomes
from buysignal.streaming.requests import start_ingest, start_serving
from buysignal.streaming.training import start_training
from buysignal.streaming.watermarked import LiveSessionFeatures
from tests.support import (
    at,
    event,
    make_events_df,
    request,
    make_requests_df,
    collect_sorted_rows,
    session,
)


@pytest.mark.parametrize("slice_rows, n_slices", [(10**6, 4), (1000, 12), (25, 512)])
def test_replay_slice_count_scales_with_table_size(spark, slice_rows, n_slices):
    df = spark.range(12_800).select(
        timestamp_seconds(col("id") * col("id")).alias("time")
    )
    slice_sizes_df = df.groupBy(
        time_slice_index("time", compute_time_boundaries(df, "time", slice_rows))
    ).count()
    assert [
        slice_index for slice_index, _ in collect_sorted_rows(slice_sizes_df)
    ] == list(range(n_slices))
    assert all(
        size < 2 * 12_800 / n_slices for _, size in collect_sorted_rows(slice_sizes_df)
    )


def test_training_with_new_checkpoint_resumes_from_stored_model(
    spark, tmp_path, store, replay
):
    store.save("live", Model(), SnapshotMetadata(update_count=17))
    for run_name in ("first", "second"):
        source = replay(make_events_df(spark, session("s", 1, 5, True)), name=run_name)
        checkpoint = str(tmp_path / run_name / "checkpoint")
        run_replay(
            partial(
                start_training,
                source.stream(),
                store,
                checkpoint,
                trigger=IMMEDIATE_TRIGGER,
            ),
            source,
        )
    assert collect_sorted_rows(training_history(store), "batch_id", "update_count") == [
        (0, 18),
        (0, 19),
    ]


def test_ingest_deduplicates_across_batches_and_recovers_from_partial_write(
    spark, tmp_path, replay, survive_crash
):
    body = json.dumps(
        {"user_id": 1, "url": "/", "action": "view", "session_id": "s", "timestamp": 5}
    )
    rows = [
        (1, at(9), body, 0),
        (2, at(9), "{", 0),
        (1, at(9), body, 1),
        (2, at(9), "{", 1),
        (0, at(-99999), body, 1),
    ]
    source = replay(create_local_df(spark, f"{INGEST_REQUESTS}, batch_id INT", rows))
    ingest = Ingest(spark, str(tmp_path / "out"))
    survive_crash(
        "events/commit=0",
        lambda: start_ingest(source.stream(), ingest, IMMEDIATE_TRIGGER),
        source,
    )
    assert collect_sorted_rows(ingest.outcomes(), "request_id", "accepted") == [
        (0, True),
        (1, True),
        (2, False),
    ]


def test_serving_picks_up_new_model_and_reset_without_restart(
    spark, tmp_path, store, replay
):
    source = replay(make_requests_df(spark, map(request, range(3))), "request_id")
    serving = Serving(spark, store, str(tmp_path / "out"))
    model_updates = {
        0: lambda: None,
        1: lambda: store.save("live", Model()),
        2: lambda: store.reset("live"),
    }
    run_replay(
        lambda: start_serving(source.stream(), serving, IMMEDIATE_TRIGGER),
        source,
        before_delivery=lambda delivery: model_updates[delivery](),
        restart_midway=False,
    )
    assert collect_sorted_rows(
        serving.answers.read(), "request_id", "purchase_probability"
    ) == [(0, 0.0), (1, 0.5), (2, 0.0)]


def test_live_features_recover_from_crash_and_evict_closed_windows(
    spark, tmp_path, replay, survive_crash
):
    valid_events = [
        event("ahead", "click", 1199, 0, arrived_at=at(599)),
        event("s", "click", 10, 0),
        event("s", "click", 30, 1, arrived_at=at(599)),
        event("s", "purchase", 0, 2, arrived_at=at(600)),
        event("much later", "view", 9000, 3),
    ]
    quarantined_events = [
        event("s", "click", 10**7, 0, arrived_at=at(0)),
        event("s", "click", None, 1),
    ]
    source = replay(make_events_df(spark, valid_events + quarantined_events))
    job = LiveSessionFeatures(spark, str(tmp_path / "out"))
    survive_crash(
        "features/commit=2",
        lambda: job.start(source.stream(), IMMEDIATE_TRIGGER),
        source,
    )
    assert collect_sorted_rows(job.read()) == collect_sorted_rows(
        session_features(make_events_df(spark, valid_events))
    )
    assert job.set_aside().count() == len(quarantined_events)
    state_df = spark.read.format("statestore").load(f"{job.table.path}/_checkpoint")
    assert collect_sorted_rows(state_df.select("key.session_id")) == [("much later",)]


def test_alert_is_emitted_once_despite_crash_before_append(
    spark, tmp_path, store, replay, survive_crash
):
    store.save("live", Model(1.0, 0.0, -1.5))
    events = [event("keen", "click", second, batch=second) for second in range(3)]
    events += [
        event("bought", action, second, second)
        for second, action in enumerate(["purchase", "click", "click"])
    ]
    source = replay(make_events_df(spark, events))
    alerts = IntentAlerts(spark, store, str(tmp_path / "out"))
    survive_crash(
        "state/commit=1",
        lambda: alerts.start(source.stream(), IMMEDIATE_TRIGGER),
        source,
    )
    assert collect_sorted_rows(
        alerts.read(), "session_id", "record_id", "clicks_in_session"
    ) == [("keen", 1, 2)]


def test_later_purchase_does_not_rewrite_matched_request(spark, tmp_path, replay):
    requests = [
        request(request_id, second=second, session_id="s")
        for request_id, second in enumerate([0, 15])
    ]
    request_source = replay(make_requests_df(spark, requests), "0", "requests")
    event_source = replay(
        make_events_df(
            spark, [event("s", "purchase", 10, 1), event("s", "purchase", 20, 2)]
        ),
        name="events",
    )
    matcher = RequestOutcomes(spark, str(tmp_path / "out"))
    run_replay(
        lambda: matcher.start(
            request_source.stream(), event_source.stream(), IMMEDIATE_TRIGGER
        ),
        request_source,
        event_source,
    )
    assert collect_sorted_rows(
        matcher.table.read_commit(2), "request_id", "ms_to_purchase"
    ) == [(1, 5000)]


@pytest.mark.parametrize(
    "request_batch, event_batch", [("0", "3 - record_id"), ("1 + request_id % 2", "0")]
)
def test_outcomes_are_independent_of_stream_arrival_order(
    spark, tmp_path, replay, request_batch, event_batch
):
    requests = [
        request(request_id, second=second, session_id="s")
        for request_id, second in enumerate([-1800.001, -1800, 0, 10])
    ]
    purchases = [
        event("s", "purchase", 0),
        event("s", "purchase", 10),
        event("s", "purchase", 10),
    ]
    request_source = replay(
        make_requests_df(spark, requests), request_batch, "requests"
    )
    event_source = replay(make_events_df(spark, purchases), event_batch, "events")
    matcher = RequestOutcomes(spark, str(tmp_path / "out"))
    run_replay(
        lambda: matcher.start(
            request_source.stream(), event_source.stream(), IMMEDIATE_TRIGGER
        ),
        request_source,
        event_source,
    )
    assert collect_sorted_rows(matcher.read()) == [
        (0, False, None, None),
        (1, True, 0, 1_800_000),
        (2, True, 1, 10_000),
        (3, False, None, None),
    ]
