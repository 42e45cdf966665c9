"""Tests for the point-in-time training set built from requests. All requests and events are synthetic."""

import random

from pyspark.sql.functions import col

from buysignal.jobs.training_set import TrainingSet
from buysignal.operators.point_in_time import build_request_examples
from tests.support import (
    T0,
    at,
    event,
    make_events_df,
    request,
    make_requests_df,
    collect_sorted_rows,
)

EXAMPLE_COLUMNS = (
    "request_id",
    "n_known",
    "known_clicks",
    "known_span",
    "known_purchase",
    "label",
)


def reference_training_set(requests: list[dict], events: list[dict]) -> list[tuple]:
    examples = set()
    for request_row in requests:
        requested_at, session_events = request_row["requested_at"], [
            row for row in events if row["session_id"] == request_row["session_id"]
        ]
        arrived_events = [
            row
            for row in session_events
            if row["event_time"] and row["arrived_at"] <= requested_at
        ]
        window_events = [
            row
            for row in arrived_events
            if row["event_time"].timestamp() // 300 == requested_at.timestamp() // 300
        ]
        seconds = [int(row["event_time"].timestamp()) for row in window_events]
        actions = [row["action"] for row in window_events]
        purchase_delays = [
            (row["arrived_at"] - requested_at).total_seconds()
            for row in session_events
            if row["action"] == "purchase"
        ]
        span = max(seconds, default=0) - min(seconds, default=0)
        label = int(any(0 < delay <= 1800 for delay in purchase_delays))
        examples.add(
            (
                request_row["request_id"],
                len(window_events),
                actions.count("click"),
                span,
                "purchase" in actions,
                label,
            )
        )
    return sorted(examples)


def test_feature_cutoff_and_label_horizon_boundaries(spark):
    events = [
        event("s", "click", 299.9, arrived_at=at(5)),
        event("s", "purchase", 0, arrived_at=at(10)),
        event("s", "click", 1, arrived_at=at(10.000001)),
        event("s", "click", 300, arrived_at=at(6)),
        event("s", "purchase", None, arrived_at=at(1811)),
    ]
    requests = [
        request(request_id, second=second, session_id="s")
        for request_id, second in enumerate([4, 10, 11, 300])
    ]
    requests += [
        requests[0],
        request(7, "0", session_id="s"),
        request(8),
        request(9, " +3.0", session_id="new"),
    ]
    examples_df = build_request_examples(
        make_requests_df(spark, requests), make_events_df(spark, events)
    )
    assert collect_sorted_rows(examples_df, *EXAMPLE_COLUMNS, "sent_clicks") == [
        (0, 0, 0, 0, False, 1, 1),
        (1, 2, 1, 299, True, 0, 1),
        (2, 3, 2, 299, True, 1, 1),
        (3, 1, 1, 0, False, 1, 1),
        (9, 0, 0, 0, False, 0, 3),
    ]


def test_skewed_session_with_tied_arrivals_is_chunked_and_matches_reference(
    strained_spark,
):
    rng = random.Random(0)
    session_ids = ["hot", "hot", "hot", "a", "A"]

    def sample_second() -> int:
        return rng.randrange(0, 700, 50)

    actions = rng.choices(["click", "view", None, "purchase"], [30, 30, 5, 1], k=400)
    events = [
        event(
            rng.choice(session_ids),
            action,
            rng.uniform(0, 700),
            arrived_at=at(sample_second()),
        )
        for action in actions
    ]
    requests = [
        request(request_id, second=sample_second(), session_id=rng.choice(session_ids))
        for request_id in range(300)
    ]
    examples_df = build_request_examples(
        make_requests_df(strained_spark, requests),
        make_events_df(strained_spark, events),
    )
    assert "_chunk" in examples_df._jdf.queryExecution().optimizedPlan().toString()
    assert collect_sorted_rows(examples_df, *EXAMPLE_COLUMNS) == reference_training_set(
        requests, events
    )


def test_update_rewrites_only_hours_with_non_final_labels(spark, tmp_path):
    events = [
        event("s", "click", 1),
        event("s", "click", 3601, arrived_at=at(3599)),
        event("s", "view", 7100),
    ]
    events += [event("s", "purchase", 7300), event("t", "view", 20_000)]
    requests = [
        request(request_id, second=second, session_id="s")
        for request_id, second in enumerate([2, 3602, 7101, 7301])
    ]
    requests_df = make_requests_df(spark, requests)
    events_df = make_events_df(spark, events)
    training_set = TrainingSet(spark, str(tmp_path))
    training_set.update(
        requests_df.filter(col("request_id") < 3),
        events_df.filter(col("record_id") < 3),
    )
    assert collect_sorted_rows(
        training_set.read(), "request_id", "label", "is_final"
    ) == [(0, 0, True), (1, 0, True), (2, 0, False)]
    training_set.update(requests_df, events_df)
    assert collect_sorted_rows(
        training_set.read().filter("is_final"), *EXAMPLE_COLUMNS
    ) == reference_training_set(requests, events)
    assert collect_sorted_rows(
        training_set.table.read_commit(1).select("hour_start").distinct()
    ) == [(T0 + 3600,), (T0 + 7200,)]
