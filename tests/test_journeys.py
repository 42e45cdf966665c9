"""Tests for session sequence operators and the models trained on them, using small hand-built datasets."""

import random

import pytest
from pyspark.sql.functions import col, unix_seconds, when

from buysignal.operators.journeys import (
    build_funnel,
    last_click_attribution,
    count_transitions,
)
from buysignal.operators.propensity import (
    next_action_probabilities,
    purchase_propensity,
)
from tests.support import (
    T0,
    assert_same_rows,
    event,
    make_events_df,
    collect_sorted_rows,
)


def walk(session_id: str, actions: str, start: float = 0, **overrides) -> list[dict]:
    """Build a session's events from space-separated actions, ten seconds apart."""
    return [
        event(session_id, action, start + 10 * step, **overrides)
        for step, action in enumerate(actions.split())
    ]


def test_funnel_counts_stages_only_in_order(spark):
    events = [
        *walk("complete", "click purchase view scroll click click purchase purchase"),
        *walk("backwards", "purchase click view"),
        *walk("no click between", "click view purchase click"),
        *walk("never looks", "click purchase"),
        *(event("all at once", action, 0) for action in ("view", "click", "purchase")),
    ]
    assert collect_sorted_rows(build_funnel(make_events_df(spark, events))) == [
        (T0, 5, 4, 3, 2, 20.0)
    ]


def test_transitions_skip_unknown_actions_and_add_end_state(spark):
    events = [
        *walk("a", "view hover click click"),
        *walk("b", "view"),
        *walk(None, "view view"),
    ]
    assert collect_sorted_rows(count_transitions(make_events_df(spark, events))) == [
        ("click", "click", 1, 0.5, 10.0),
        ("click", "end", 1, 0.5, None),
        ("view", "click", 1, 0.5, 20.0),
        ("view", "end", 1, 0.5, None),
    ]


def test_attribution_window_is_exactly_30_minutes(spark):
    events = [
        event("s", "click", 0, url="/earlier"),
        event("s", "click", 0.5, url="/credited"),
        event("s", "purchase", 1800.5),
        event("s", "purchase", 1800.501),
        event("s", "click", None, url="/untimed"),
        event(None, "purchase", 1),
    ]
    attributed_df = last_click_attribution(make_events_df(spark, events)).drop("amount")
    assert collect_sorted_rows(attributed_df) == [
        (2, 1, "/credited", 1800),
        (3, None, None, None),
        (5, None, None, None),
    ]


@pytest.fixture(scope="module")
def shop() -> list[dict]:
    """Generate sessions across ten windows, two of them held out. Most /basket sessions end in a purchase."""
    rng, events = random.Random(2), []
    for i in range(300):
        url = rng.choice(["/basket", "/help"])
        has_purchase = rng.random() < (0.8 if url == "/basket" else 0.1)
        events += walk(
            f"s{i}",
            "view click" + " purchase" * has_purchase,
            start=i % 10 * 300,
            url=url,
        )
    return events


def is_held_out_purchase():
    return (unix_seconds("event_time") % 1500 < 300) & (col("action") == "purchase")


def test_propensity_learns_from_urls_without_leaking_held_out_labels(spark, shop):
    events_df = make_events_df(spark, shop)
    scored_df = purchase_propensity(events_df)
    mean_by_label = dict(
        collect_sorted_rows(scored_df.groupBy("label").avg("purchase_probability"))
    )
    assert mean_by_label[1] > mean_by_label[0] + 0.3
    unlabelled_df = purchase_propensity(events_df.filter(~is_held_out_purchase()))
    assert_same_rows(
        collect_sorted_rows(unlabelled_df.drop("label")),
        collect_sorted_rows(scored_df.drop("label")),
    )


def test_next_action_prediction_does_not_leak_future_events(spark, shop):
    events_df = make_events_df(spark, shop)
    modified_df = events_df.withColumn(
        "action", when(is_held_out_purchase(), "scroll").otherwise(col("action"))
    )
    before, after = (next_action_probabilities(df) for df in (events_df, modified_df))
    assert collect_sorted_rows(before, "next_action") != collect_sorted_rows(
        after, "next_action"
    )
    assert_same_rows(
        collect_sorted_rows(before.drop("next_action")),
        collect_sorted_rows(after.drop("next_action")),
    )
