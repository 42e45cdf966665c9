"""Tests for fitting a model on the request training set. The hand-built requests and events are synthetic."""

import numpy as np
import pytest

from buysignal.jobs.request_model import REQUEST_MODEL, fit_request_model
from buysignal.jobs.training_set import TrainingSet
from buysignal.model import L2, Model
from buysignal.plans import training, training_sql
from tests.support import (
    event,
    make_events_df,
    request,
    make_requests_df,
    collect_sorted_rows,
    runs,
)

USABLE_EXAMPLES = f"""
SELECT known_clicks, known_span, label, max(asked) OVER () - asked AS age
FROM ({training_sql.REQUEST_EXAMPLES_SQL})
JOIN (SELECT DISTINCT request_id, epoch_us(requested_at) AS asked FROM prediction_requests) USING (request_id)
WHERE NOT known_purchase AND (SELECT max(epoch_us(arrived_at)) FROM web_events) - asked > 1800000000"""


def make_drift_trials(spark, store, path, turning_point: int):
    """Fit candidates on 40 sessions, one per window. Purchases shift from high- to low-click at `turning_point`."""
    events = [event("last", "view", 20_000)]
    requests = []
    for i in range(40):
        session_id = f"s{i}"
        start = 300 * i
        is_high_click = i % 2 == 1
        events += [event(session_id, "click", start)] * (4 if is_high_click else 1)
        events += [event(session_id, "purchase", start + 100)] * (
            is_high_click == (i < turning_point)
        )
        requests.append(request(i, second=start + 1, session_id=session_id))
    training_set = TrainingSet(spark, str(path), horizon=600)
    events_df = make_events_df(spark, events)
    training_set.update(make_requests_df(spark, requests), events_df)
    return fit_request_model(training_set, events_df, store, held_out=3000)


def test_later_purchases_do_not_leak_into_fit_and_model_is_published_only_if_best(
    spark, store, tmp_path
):
    drifted_df = make_drift_trials(spark, store, tmp_path / "turned", turning_point=29)
    assert (
        not any(row.published for row in drifted_df.collect())
        and store.head(REQUEST_MODEL).own_version is None
    )
    stable_df = make_drift_trials(spark, store, tmp_path / "steady", turning_point=40)
    assert collect_sorted_rows(
        stable_df, "candidate", "n_train", "n_test", "published"
    ) == [
        ("base_rate", 28, 10, False),
        ("point_in_time", 28, 10, True),
        ("whole_windows", 30, 10, False),
    ]
    for drifted_row, stable_row in zip(
        *(
            collect_sorted_rows(df, "candidate", *Model._fields)
            for df in (drifted_df, stable_df)
        )
    ):
        assert drifted_row[1:] == pytest.approx(stable_row[1:], abs=1e-6)
    assert [store.head(REQUEST_MODEL).model] == collect_sorted_rows(
        stable_df.filter("published"), *Model._fields
    )


@runs(training.point_in_time_fit, shops=("sample",))
def test_fit_is_optimal_on_early_requests_and_candidates_are_evaluated_on_last_hour(
    run,
):
    clicks, span, label, age = (
        column.to_numpy() for column in run.sql(USABLE_EXAMPLES).columns
    )
    x = np.column_stack([clicks, span, np.ones(len(age))])
    is_test = age < 3600e6
    is_training = age >= 5400e6
    candidates = {row["candidate"]: row for row in run.records}
    assert candidates.keys() == {"base_rate", "whole_windows", "point_in_time"}
    for row in candidates.values():
        logits = x[is_test] @ [row[name] for name in Model._fields]
        assert row["n_test"] == is_test.sum()
        assert row["log_loss"] == pytest.approx(
            np.mean(np.logaddexp(0, logits) - label[is_test] * logits)
        )
    point_in_time_row = candidates["point_in_time"]
    model = np.array([point_in_time_row[name] for name in Model._fields])
    residuals = 1 / (1 + np.exp(-x[is_training] @ model)) - label[is_training]
    assert point_in_time_row["n_train"] == len(residuals)
    assert residuals @ x[is_training] / len(residuals) + L2 * model * [
        1,
        1,
        0,
    ] == pytest.approx([0, 0, 0], abs=1e-3)
    assert point_in_time_row["published"] == (
        min(run.records, key=lambda row: row["log_loss"]) == point_in_time_row
    )


@runs(training.point_in_time_fit, shops=("empty",))
def test_no_model_is_fitted_without_requests(run):
    assert run.result.num_rows == 0
