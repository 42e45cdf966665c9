"""Tests for serving predictions from server-side events. All requests, events and models are synthetic."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from buysignal.jobs.event_serving import EventServing
from buysignal.model import LinearModel
from buysignal.operators.feature_lists import PRIOR_FEATURES, prior_features
from buysignal.operators.request_features import with_point_in_time_features
from buysignal.plans import serving_sql, training
from tests.support import (
    assert_same_rows,
    at,
    event,
    make_events_df,
    request,
    make_requests_df,
    collect_sorted_rows,
    runs,
)

URLS = ["/basket", "/item/1", "/items", "/find?q=a", "item", None]


def generate_events(rng: random.Random, sessions: list) -> list[dict]:
    actions = rng.choices(
        ["click", "view", "scroll", None, "purchase"], [30, 30, 10, 5, 1], k=400
    )
    return [
        event(rng.choice(sessions), action, rng.uniform(0, 599), url=rng.choice(URLS))
        for action in actions
    ]


def reference_features(req: dict, events: list[dict]) -> tuple:
    as_of, prior_events = req["requested_at"], []
    for row in sorted(events, key=lambda row: row["arrived_at"]):
        same_session = (
            req["session_id"] is not None and row["session_id"] == req["session_id"]
        )
        if (
            same_session
            and row["arrived_at"] <= as_of
            and row["event_time"].timestamp() // 300 == as_of.timestamp() // 300
        ):
            if row["action"] == "purchase":
                break
            prior_events.append(row)
    actions = [row["action"] for row in prior_events]
    urls = [row["url"] for row in prior_events]
    timestamps = [int(row["event_time"].timestamp()) for row in prior_events]
    span = max(timestamps, default=0) - min(timestamps, default=0)
    base_features = (
        len(prior_events),
        actions.count("click"),
        span,
        span / max(len(prior_events) - 1, 1),
        int("/basket" in urls),
    )
    return (
        *base_features,
        actions.count("view"),
        actions.count("scroll"),
        urls.count("/item/1"),
        urls.count("/find?q=a"),
    )


def test_point_in_time_features_match_reference_with_hot_key_and_tied_arrivals(
    any_spark,
):
    rng = random.Random(1)
    sessions = ["hot", "hot", "hot", "a", "A", None]
    events = [
        row | {"arrived_at": at(rng.randrange(0, 700, 50))}
        for row in generate_events(rng, sessions)
    ]
    requests = [
        request(n, second=rng.randrange(0, 700, 50), session_id=rng.choice(sessions))
        for n in range(200)
    ]
    null_time_events = [event("hot", "purchase", None)]
    result = with_point_in_time_features(
        make_requests_df(any_spark, requests),
        make_events_df(any_spark, events + null_time_events),
    )
    expected = [
        (req["request_id"], *reference_features(req, events)) for req in requests
    ]
    assert_same_rows(
        collect_sorted_rows(result, "request_id", *PRIOR_FEATURES), expected
    )


def test_serving_features_match_training_features_at_window_end(spark):
    sessions = list("abcdef")
    events = make_events_df(spark, generate_events(random.Random(2), sessions))
    requests = [
        request(0, second=second, session_id=name)
        for name in sessions
        for second in (299.999999, 599.999999)
    ]
    serving_df = with_point_in_time_features(make_requests_df(spark, requests), events)
    training_df = prior_features(events, list(PRIOR_FEATURES))
    assert collect_sorted_rows(
        serving_df, "session_id", *PRIOR_FEATURES
    ) == collect_sorted_rows(training_df, "session_id", *PRIOR_FEATURES)


def test_serving_resolves_features_per_model_version_and_deduplicates_requests(
    spark, store, tmp_path
):
    models = [
        LinearModel((0.5, 0.25, 9.0), -1.0),
        LinearModel((2.0, -0.5), 0.0, ("saw_basket", "n_prior")),
        LinearModel((1.0,), 0.0, ("weather",)),
        None,
    ]
    for version, model in enumerate(models, 1):
        store.publish(store.head("live"), model, saved_at=at(10 * version))
    events = make_events_df(
        spark, [event("s", "click", 1, url="/basket"), event("s", "view", 5)]
    )
    requests = [
        request(request_id, "junk", second=10 * request_id, session_id="s")
        for request_id in range(5)
    ]
    requests += [
        request(5, second=20),
        request(6, second=20, session_id="s", model_id=None),
        requests[2],
    ]
    requests_df = make_requests_df(spark, requests)
    serving = EventServing(store, str(tmp_path / "out"), point_in_time=True)
    for batch_df in (
        requests_df.filter(col("request_id") < 3),
        requests_df,
        requests_df,
    ):
        serving.append(batch_df, events)
    scored = {
        1: (True, 1, 1 / (1 + math.exp(-0.5))),
        2: (True, 2, 1 / (1 + math.exp(-1))),
        5: (True, 2, 0.5),
    }
    expected = [
        (request_id, *scored.get(request_id, (False, None, 0.0)))
        for request_id in range(7)
    ]
    assert_same_rows(
        collect_sorted_rows(
            serving.read(),
            "request_id",
            "model_ready",
            "version",
            "purchase_probability",
        ),
        expected,
    )
    assert serving.answers.next_commit() == 2


def test_rejects_zero_length_window(store, tmp_path):
    with pytest.raises(ValueError, match="at least a second"):
        EventServing(store, str(tmp_path), window_seconds=0)


@runs(training.feature_list_train_and_serve, shops=("sample", "awkward", "empty"))
def test_train_and_serve_scores_all_live_requests_with_one_linear_model(run):
    columns = run.result.column_names[:6]
    assert_same_rows(
        collect_sorted_rows(run.result, *columns),
        collect_sorted_rows(run.sql(serving_sql.PREDICTIONS_FROM_EVENTS_SQL), *columns),
    )
    live_ids = run.sql(
        "SELECT DISTINCT request_id FROM prediction_requests WHERE model_id = 'live'"
    )["request_id"]
    assert {row["request_id"] for row in run.records if row["model_ready"]} == set(
        live_ids.to_pylist()
    )
    if unsaturated := [
        row for row in run.records if 1e-200 < row["purchase_probability"] < 0.999
    ]:
        x = np.array(
            [[1, *(row[column] for column in columns[1:])] for row in unsaturated]
        )
        p = np.array([row["purchase_probability"] for row in unsaturated])
        log_odds = np.log(p / (1 - p))
        assert x @ np.linalg.lstsq(x, log_odds)[0] == pytest.approx(log_odds, abs=1e-6)
