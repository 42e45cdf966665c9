"""Tests for feature computation and batch training eligibility, on inputs small enough to verify by hand."""

from buysignal.operators.batches import build_batch_log
from buysignal.operators.features import (
    pre_purchase_features,
    session_features,
    user_activity,
)
from buysignal.operators.journeys import sessionise_visits
from buysignal.schemas import MICRO_BATCHES, WEB_EVENTS
from buysignal.sources.tables import read_parquet
from buysignal.sources.tables import create_local_df
from tests.support import (
    T0,
    event,
    make_events_df,
    get_physical_plan,
    collect_sorted_rows,
)


def test_session_features(any_spark):
    events = [
        *(
            event("buyer", action, second)
            for action, second in [("click", 0), ("click", 10), ("purchase", 40)]
        ),
        event("reader", "view", 5.9),
        event("reader", None, 65.1),
        event("on the edge", "click", 299.999),
        event("on the edge", "purchase", 300),
        *[event("retried", "click", 7)] * 2,
        event(None, "click", 1),
        event("", "Click", 1),
        event("untimed", "click", None),
        event("long ago", "click", -T0 - 0.5),
    ]
    assert collect_sorted_rows(session_features(make_events_df(any_spark, events))) == [
        (-300, "long ago", 1, 0, 0),
        (T0, None, 1, 0, 0),
        (T0, "", 0, 0, 0),
        (T0, "buyer", 2, 40, 1),
        (T0, "on the edge", 1, 0, 0),
        (T0, "reader", 0, 60, 0),
        (T0, "retried", 2, 0, 0),
        (T0 + 300, "on the edge", 0, 0, 1),
    ]


def test_late_purchase_gets_separate_row_when_grouped_by_batch(spark):
    events = make_events_df(
        spark, [event("s", "click", 100, batch=0), event("s", "purchase", 50, batch=1)]
    )
    assert collect_sorted_rows(session_features(events, ["batch_id"])) == [
        (0, T0, "s", 1, 0, 0),
        (1, T0, "s", 0, 0, 1),
    ]
    assert collect_sorted_rows(session_features(events)) == [(T0, "s", 1, 50, 1)]
    assert collect_sorted_rows(
        session_features(events, window_seconds=60), "window_start"
    ) == [(T0,), (T0 + 60,)]


def test_session_features_shuffle_once_and_prune_columns(spark, shops):
    plan = get_physical_plan(
        session_features(
            read_parquet(spark, f"{shops['awkward']}/web_events.parquet", WEB_EVENTS)
        )
    )
    assert plan.count("Exchange") == 1 and "partial_" in plan
    assert (
        "ReadSchema: struct<action:string,session_id:string,event_time:timestamp>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(event_time)]" in plan


def test_user_activity_computes_mean_gap_between_events(spark):
    events = [
        *(event("s", "view", second, user_id=2**40) for second in (0, 0, 30)),
        event("s", "view", 9),
    ]
    activity = user_activity(make_events_df(spark, events))
    assert collect_sorted_rows(activity, "user_id", "n_events", "mean_gap_seconds") == [
        (None, 1, None),
        (2**40, 3, 15.0),
    ]


def test_pre_purchase_features_exclude_purchase_event(spark):
    steps = [("click", 0), ("click", 20), ("purchase", 20), ("click", 20), ("view", 50)]
    events = [*(event("s", *step) for step in steps), event("at once", "purchase", 3)]
    assert collect_sorted_rows(
        pre_purchase_features(make_events_df(spark, events))
    ) == [
        (T0, "at once", 0, 0, 0, 0, 1),
        (T0, "s", 2, 2, 20, 30, 1),
    ]


def test_visit_ends_at_exact_inactivity_timeout(spark):
    clicks = [("a", 0), ("b", 1799), ("a", 3598), ("a", 5398), (None, 5399)]
    events = make_events_df(
        spark,
        (
            event(session_id, "click", second, user_id=1)
            for session_id, second in clicks
        ),
    )
    assert collect_sorted_rows(sessionise_visits(events)) == [
        (1, T0, 3598, 3, 3, 2, 0),
        (1, T0 + 5398, 1, 2, 2, 1, 0),
    ]


def test_batch_log_status_reflects_training_eligibility(spark):
    batches = {
        1: [("a", "click", 0)] * 3,
        2: [("a", "purchase", 0), ("b", "purchase", 0), ("c", None, 0)],
        3: [("a", "click", 0), ("a", "purchase", 1)],
        4: [("a", "view", 0), ("b", "purchase", 0)],
        5: [("a", "click", 0), ("a", "purchase", 1)],
        6: [("a", "click", None), ("b", "purchase", None)],
    }
    events = make_events_df(
        spark,
        (
            event(*row, batch=batch_id)
            for batch_id, rows in batches.items()
            for row in rows
        ),
    )
    batch_log = build_batch_log(
        events,
        create_local_df(spark, MICRO_BATCHES, [{"batch_id": 0}, {"batch_id": 4}]),
    )
    assert collect_sorted_rows(
        batch_log, "batch_id", "n_events", "status", "update_count"
    ) == [
        (0, 0, "empty", 0),
        (1, 3, "one_class", 0),
        (2, 3, "one_class", 0),
        (3, 2, "deferred", 0),
        (4, 2, "cold_start", 1),
        (5, 2, "step", 2),
        (6, 2, "no_features", 2),
    ]
