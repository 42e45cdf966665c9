"""Tests for closing sessions after an inactivity timeout. All events are synthetic."""

from functools import partial

import pytest

from buysignal.model import Model
from buysignal.streaming.control import IMMEDIATE_TRIGGER
from buysignal.streaming.sessions import LiveSessions
from tests.support import T0, at, event, make_events_df, collect_sorted_rows

# Session "a" has a purchase, an event just before the timeout and a late event, then resumes exactly at the timeout.
EVENTS = [
    event("a", "purchase", 0),
    event("a", "click", 1790, 1, arrived_at=at(1799.999999)),
    event("a", "click", 1795, 2, arrived_at=at(1801)),
    event("a", "click", 5, 2, arrived_at=at(1802)),
    event("b", "view", 1803, 2),
    event("a", "view", 3602, 3),
    event(None, "view", 9000, 3),
    event("c", "view", None, 3, arrived_at=at(9000)),
]
EXPECTED_PERIODS = [
    ("a", 0, 4, True, True, T0 + 1500, 2, 5, 0.5),
    ("a", 5, 1, False, False, T0 + 3600, 0, 0, 0.5),
    ("b", 4, 1, False, False, T0 + 1800, 0, 0, 0.5),
]


@pytest.fixture
def new_job(spark, tmp_path, store):
    return partial(
        LiveSessions, spark, store, str(tmp_path / "live"), str(tmp_path / "history")
    )


def test_splits_single_batch_into_activity_periods(spark, store, new_job):
    store.save("live", Model(5.0, -2.0, 0.0))
    new_job().apply(make_events_df(spark, EVENTS), 0)
    assert collect_sorted_rows(new_job().read()) == EXPECTED_PERIODS


@pytest.mark.parametrize("after", ["history/commit=3", "live/commit=3"])
def test_closed_period_is_appended_once_after_crash(
    spark, store, new_job, replay, survive_crash, after
):
    store.save("live", Model(5.0, -2.0, 0.0))
    source = replay(make_events_df(spark, EVENTS))
    survive_crash(
        after, lambda: new_job().start(source.stream(), IMMEDIATE_TRIGGER), source
    )
    assert collect_sorted_rows(new_job().read()) == EXPECTED_PERIODS


def test_batch_writes_and_rescores_only_open_and_newly_closed_periods(
    spark, tmp_path, store, new_job
):
    job, row_counts = new_job(quiet=100), []
    for batch_id in range(5):
        if batch_id == 4:
            store.save("live", Model())
        job.apply(
            make_events_df(
                spark,
                [event(f"{batch_id}-{n}", "view", 60 * batch_id) for n in range(10)],
            ),
            batch_id,
        )
        row_counts.append(
            (job.live.read().count(), job.history.read_commit(batch_id).count())
        )
    assert row_counts == [(10, 0), (20, 0), (20, 10), (20, 10), (20, 10)]
    assert sorted(path.name for path in (tmp_path / "live").iterdir()) == [
        "commit=3",
        "commit=4",
    ]
    score_counts_df = job.read().groupBy("closed", "purchase_probability").count()
    assert collect_sorted_rows(score_counts_df) == [
        (False, 0.5, 20),
        (True, 0.5, 10),
        (True, 0.0, 20),
    ]
