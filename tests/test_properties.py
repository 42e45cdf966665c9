"""Property-based tests of invariants that hold for arbitrary events."""

import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from buysignal.operators.features import (
    merge_session_partials,
    session_features,
    session_partials,
)
from buysignal.operators.journeys import sessionise_visits
from tests.support import T0, event, make_events_df, collect_sorted_rows

_EVENTS = st.lists(
    st.builds(
        event,
        session=st.sampled_from(["a", "A", "", None]),
        action=st.sampled_from(["click", "view", "purchase", None]),
        second=st.none()
        | st.integers(-40, 40).map(lambda step: step * 150)
        | st.integers(-4000, 4000),
        batch=st.integers(0, 3),
        user_id=st.sampled_from([1, 2, None]),
    ),
    min_size=10,
    max_size=60,
)

property_test_settings = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


@property_test_settings
@given(_EVENTS, st.integers(1, 4))
def test_features_do_not_depend_on_order_partitioning_or_batches(
    spark, events, n_partitions
):
    expected_df = session_features(make_events_df(spark, events))
    shuffled_df = make_events_df(
        spark, random.Random(0).sample(events, len(events))
    ).repartition(n_partitions)
    merged_df = merge_session_partials(session_partials(shuffled_df, ["batch_id"]))
    assert collect_sorted_rows(merged_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )


@property_test_settings
@given(_EVENTS, st.sampled_from([150, 300, 1800]))
def test_sessionisation_matches_sequential_reference(spark, events, gap):
    valid_events = [row for row in events if row["user_id"] and row["event_time"]]
    visits_by_user = defaultdict(list)
    for row in sorted(valid_events, key=lambda row: row["event_time"]):
        visits = visits_by_user[row["user_id"]]
        if (
            not visits
            or (row["event_time"] - visits[-1][-1]["event_time"]).total_seconds() >= gap
        ):
            visits.append([])
        visits[-1].append(row)
    expected = [
        (
            user,
            visit[0]["event_time"].timestamp() - T0,
            len(visit),
            len({row["session_id"] for row in visit} - {None}),
        )
        for user, visits in visits_by_user.items()
        for visit in visits
    ]
    actual_df = sessionise_visits(make_events_df(spark, events), gap)
    actual_df = actual_df.select(
        "user_id", actual_df.visit_start - T0, "n_events", "n_client_sessions"
    )
    assert collect_sorted_rows(actual_df) == sorted(expected)
