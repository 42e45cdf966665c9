"""Tests for the output and idempotency of the batch jobs. All inputs are synthetic."""

import json

import pytest

from buysignal.functions.events import is_late
from buysignal.jobs.commands import apply_commands, get_current_models, export_models
from buysignal.jobs.feature_tables import (
    HourlyFeatures,
    MergedFeatures,
    update_reach_table,
)
from buysignal.jobs.ingest import Ingest
from buysignal.jobs.serving import Serving
from buysignal.jobs.training import train_then_serve
from buysignal.model import Model
from buysignal.operators.features import session_features, session_partials
from buysignal.schemas import INGEST_REQUESTS, MODEL_COMMANDS
from buysignal.sources.model_store import SnapshotMetadata, ModelStore
from buysignal.sources.tables import create_local_df
from tests.support import (
    T0,
    at,
    event,
    make_events_df,
    request,
    make_requests_df,
    collect_sorted_rows,
)

_BODY = '{"timestamp": "5", "user_id": 7.0, "url": "/", "action": "view", "session_id": "s", "extra": 1}'
_MESSAGE = '{"user_id":7,"url":"/","action":"view","session_id":"s","timestamp":5,"amount":null}'


def test_ingest_routes_each_request_once(spark, tmp_path):
    ingest = Ingest(spark, str(tmp_path / "out"), topic=str(tmp_path / "topic"))
    requests = [
        (1, at(0), _BODY),
        (1, at(0), _BODY),
        (2, at(1), _BODY),
        (3, at(2), "{bad"),
        (4, at(3), None),
    ]
    ingest.append(create_local_df(spark, INGEST_REQUESTS, requests))
    ingest.append(
        create_local_df(spark, INGEST_REQUESTS, [*requests, (0, at(4), _BODY)])
    )
    assert collect_sorted_rows(ingest.log.read(), "request_id", "value") == [
        (0, _MESSAGE),
        (1, _MESSAGE),
        (2, _MESSAGE),
    ]
    assert collect_sorted_rows(
        ingest.quarantine.read(), "request_id", "body", "reason"
    ) == [(3, "{bad", "body"), (4, None, "body")]
    assert (
        collect_sorted_rows(spark.read.text(str(tmp_path / "topic")), "value")
        == [(_MESSAGE,)] * 3
    )


def test_ingest_leaves_only_readable_commits_and_omits_accepted_bodies_from_log(
    spark, tmp_path
):
    Ingest(spark, str(tmp_path)).append(
        create_local_df(spark, INGEST_REQUESTS, [(1, at(0), _BODY)])
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "events")), "value", "body"
    ) == [(_MESSAGE, None)]
    assert spark.read.parquet(str(tmp_path / "quarantine")).isEmpty()
    assert not list(tmp_path.glob("_staging/*"))


def test_serving_falls_back_without_model_store_and_quarantines_invalid_requests(
    spark, tmp_path
):
    serving = Serving(
        spark, ModelStore(spark, str(tmp_path / "missing")), str(tmp_path / "out")
    )
    for _ in range(2):
        serving.append(make_requests_df(spark, [request(1), request(2, clicks="0")]))
    assert collect_sorted_rows(serving.outcomes()) == [
        (1, True, False, None, 0.0),
        (2, False, None, None, None),
    ]
    assert collect_sorted_rows(serving.invalid.read(), "reason") == [
        ("clicks_in_session:out_of_range",)
    ]


def test_serves_zero_weight_model_without_saved_model_or_trainable_batch(
    spark, tmp_path
):
    events = make_events_df(spark, [event("s", "click", 0)])
    requests = make_requests_df(spark, [request(1)])
    predictions = train_then_serve(
        events,
        requests,
        ModelStore(spark, str(tmp_path / "models")),
        str(tmp_path / "out"),
    )
    assert collect_sorted_rows(predictions) == [(1, 0, 0.5)]


def test_apply_commands_is_idempotent_and_preserves_later_training(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path / "models"))
    output_dir = str(tmp_path / "out")
    store.save(
        "live",
        Model(1.0, 1.0, 1.0),
        SnapshotMetadata(update_count=9, last_batch_size=9),
    )
    store.save("old", Model())
    rows = [
        (1, at(0), "live", "save_state", "[5]", "5", "{}"),
        (
            2,
            at(0),
            "live",
            "save_state",
            "[0.5, 2]",
            "-1",
            '{"update_count": 3, "by": "ops"}',
        ),
        (3, at(0), "live", "save_state", "[", "1", "{}"),
        (4, at(0), "old", "reset", None, None, None),
        (5, at(0), "live", "ping", None, None, None),
        (6, at(0), "live", "load", None, None, None),
    ]
    commands = create_local_df(spark, MODEL_COMMANDS, rows)
    apply_commands(commands, store, output_dir)
    assert collect_sorted_rows(get_current_models(store)) == [
        ("live", 2, [0.5, 2.0], -1.0, 3, None, None)
    ]
    ((_, document),) = collect_sorted_rows(
        export_models(store, f"{output_dir}/export"), "model_id", "document"
    )
    assert json.loads(document) == {
        "weights": [0.5, 2.0],
        "intercept": -1.0,
        "meta": {"update_count": 3, "by": "ops"},
    }

    store.save("old", Model(2.0, 2.0, 2.0))
    history = collect_sorted_rows(store.snapshots())
    apply_commands(commands, store, output_dir)
    assert collect_sorted_rows(store.snapshots()) == history and [
        row[0] for row in history
    ] == [1, 2, 3, 4, 5]
    rejected = spark.read.parquet(f"{output_dir}/rejected")
    assert collect_sorted_rows(rejected, "command_id", "reason") == [
        (3, "weights_json"),
        (6, "unknown_command"),
    ]


def test_feature_merge_is_incremental_and_idempotent(spark, tmp_path):
    rows = [
        (None, "click", 10, 1),
        ("s", "click", 0, 1),
        (None, "purchase", 4, 3),
        (None, "click", 9, 8),
    ]
    events = make_events_df(spark, (event(*row) for row in rows))
    table = MergedFeatures(spark, str(tmp_path))
    table.merge_archive(events.filter("batch_id < 8"))
    table.merge_archive(events)
    table.merge_archive(events)
    table.merge(session_partials(events.filter("batch_id = 3")), 3)
    assert collect_sorted_rows(table.read()) == [
        (T0, None, 2, 6, 1, 1, 8),
        (T0, "s", 1, 0, 0, 1, 1),
    ]
    with pytest.raises(ValueError, match="already merged"):
        table.merge(session_partials(events), 2)


def test_late_event_correction_rewrites_only_changed_hourly_partitions(spark, tmp_path):
    late_arrival = {"arrived_at": at(99_999)}
    events = make_events_df(
        spark,
        [
            event("updated", "click", 0),
            event("updated", "purchase", 5, **late_arrival),
            event("bystander", "view", 9),
            event("untouched", "view", 3600),
            event("unchanged", "view", 7200),
            event("unchanged", "view", 7200, **late_arrival),
            event("inserted", "click", 10800, **late_arrival),
        ],
    )
    features = HourlyFeatures(spark, str(tmp_path))
    features.write(session_features(events.filter(~is_late())))
    assert collect_sorted_rows(features.correct(events)) == [
        (T0, "updated", "update", 1, 0, 0, 1, 5, 1),
        (T0 + 10800, "inserted", "insert", None, None, None, 1, 0, 0),
    ]
    assert collect_sorted_rows(
        features.table.read_commit(1).select("hour_start").distinct()
    ) == [(T0,), (T0 + 10800,)]
    assert collect_sorted_rows(
        features.read().drop("hour_start")
    ) == collect_sorted_rows(session_features(events))
    assert features.correct(events).isEmpty() and features.table.commits() == [0, 1]


def test_reach_table_merges_sketches_for_same_window(spark, tmp_path):
    update_reach_table(
        make_events_df(
            spark, [event("", "view", 0, user_id=1), event(None, "view", 300)]
        ),
        str(tmp_path),
    )
    reach = update_reach_table(
        make_events_df(spark, [event("b", "view", 1, user_id=1)]), str(tmp_path)
    )
    assert collect_sorted_rows(reach) == [
        ("all", None, 3, 1, 2),
        ("hour", T0, 3, 1, 2),
        ("window", T0, 2, 1, 2),
        ("window", T0 + 300, 1, 0, 0),
    ]
