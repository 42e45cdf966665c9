"""Tests for stitching user IDs into visitors. All events are synthetic."""

import random

from buysignal.jobs.visitors import Visitors
from buysignal.operators.visitors import resolve_visitors
from buysignal.sources.tables import create_local_df
from tests.support import event, make_events_df, collect_sorted_rows


def test_long_chain_and_star_graphs_each_resolve_to_one_visitor(spark):
    chain = random.Random(0).sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2**63 - 1, user_id) for user_id in range(-200, 0)),
        (7, 7),
    ]
    expected = (
        [(user_id, -200) for user_id in range(-200, 0)]
        + [(7, 7)]
        + [(user_id, 1000) for user_id in sorted(chain)]
    )
    assert collect_sorted_rows(
        resolve_visitors(create_local_df(spark, "a BIGINT, b BIGINT", edges))
    ) == [*expected, (2**63 - 1, -200)]


def test_incremental_stitching_merges_visitors_and_does_not_link_empty_ids(
    spark, tmp_path
):
    def make_user_events_df(*rows: tuple):
        return make_events_df(
            spark,
            [
                event(session_id, action, None, user_id=user_id)
                for user_id, session_id, action in rows
            ],
        )

    visitors = Visitors(spark, str(tmp_path))
    first_batch = [
        (2, "a", "click"),
        (2, "a", "click"),
        (1, "a", "purchase"),
        (2, None, None),
        (None, "a", "click"),
    ]
    first_batch += [
        (3, "A", "view"),
        (4, "A", "view"),
        (4, "b", "Click"),
        (4, "", "view"),
        (5, "", "view"),
        (5, None, None),
    ]
    assert collect_sorted_rows(visitors.stitch(make_user_events_df(*first_batch))) == [
        (1, 1, 2, 1, 4, 2, 1),
        (2, 1, 2, 1, 4, 2, 1),
        (3, 3, 2, 2, 4, 0, 0),
        (4, 3, 2, 2, 4, 0, 0),
        (5, 5, 1, 0, 2, 0, 0),
    ]
    visitors.stitch(make_user_events_df((2, "c", "view"), (4, "c", "view")))
    assert collect_sorted_rows(visitors.read()) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 5),
    ]
