"""Tests for reports and evaluations on small synthetic datasets with hand-computed expected values."""

from math import exp, inf, log, sqrt

import pytest

from buysignal.plans import evaluation, features, models, training
from tests.awkward_shop import write_dataset
from tests.support import (
    assert_same_rows,
    at,
    event,
    request,
    collect_sorted_rows,
    session,
    snapshot,
)

L, HOUR = log(3), 3600
HYPERPARAMETER_GRID = [
    (rate, l2) for rate in (0.0005, 0.005, 0.05) for l2 in (0.0, 0.01, 0.1)
]
_POST = '{"user_id": 1, "url": "", "action": "view", "session_id": "", "timestamp": 0}'

# The live model predicts 1/4 for no clicks, 1/2 for one and 3/4 for two. One of the four sessions has a purchase.
SCORED = {
    "web_events": [
        *session("a", 0, 10, False),
        *session(None, 0, 10, False),
        *session("c", 2, 10, False),
        *session("d", 2, 10, True),
        event("a", "click", None),
    ],
    "model_snapshots": [
        snapshot(1, [0.0, 0.0], 0.0, saved=-400),
        snapshot(2, None, None, saved=-350),
        snapshot(3, [1.0], 0.0, saved=-320),
        snapshot(4, [L, 0.0, 9.0], -L, saved=0),
        snapshot(5, [0.0, 0.0], 0.0, saved=-300, model_id="zero"),
        snapshot(6, [0.0, 0.0], 0.0, saved=-301, model_id="twin"),
    ],
    "prediction_requests": [
        *(
            request(request_id, second=second)
            for request_id, second in enumerate([-500, -350, -310])
        ),
        *[request(4, session_id="d")] * 2,
        request(5, second=10, session_id="d"),
        request(6, clicks="0", second=5, session_id="d"),
        request(7, model_id=None),
    ],
}

# Batches of one converting session each, with the listed click counts, plus one batch without a purchase.
DRIFTING = {
    "web_events": [
        *(
            row
            for batch, clicks in enumerate([1, 1, 2, 3, 3, 6])
            for row in session("s", clicks, 0, True, 2 * batch)
        ),
        *session("s", 50, 0, False, 9),
    ],
    "model_snapshots": [snapshot(1, [0.0, 0.0], 0.0)],
}

# Events at window boundaries and at the lateness threshold, including a retry, tied timestamps and nulls.
TRAFFIC = {
    "web_events": [
        event("s", "view", 0, user_id=1, url="/a?x"),
        event("s", "click", 299.9, user_id=1, url="/a#y"),
        event("s", "click", 299.9, 1, user_id=1, url="/a#y", arrived_at=at(300)),
        event(
            "s",
            "purchase",
            299,
            1,
            user_id=1,
            url="/pay",
            amount=5.0,
            arrived_at=at(899),
        ),
        event(None, "Click", 300, 1, url="b", amount=9.0, arrived_at=at(299)),
        event("t", "view", HOUR, 2, user_id=1, url="/B/c", arrived_at=at(HOUR + 601)),
        event("t", "view", HOUR, 2, user_id=2, url="/"),
        event("t", "view", None, 3, url="/z"),
        event("t", "purchase", HOUR + 1, 2, user_id=2, amount=inf),
    ],
    "ingest_requests": [
        {"request_id": request_id, "received_at": at(second), "body": body}
        for request_id, second, body in [
            (2, 0, _POST),
            (2, 0, _POST),
            (1, 1, _POST),
            (3, HOUR - 1, "{}"),
            (4, HOUR, None),
        ]
    ],
}

DATASETS = {"scored": SCORED, "drifting": DRIFTING, "traffic": TRAFFIC}


def psi_term(n_train: int, n_serve: int) -> float:
    train_share = (n_train + 1) / 14
    serve_share = (n_serve + 1) / 16
    return (serve_share - train_share) * log(serve_share / train_share)


# Larger results are checked on a subset: (total row count, filter condition, expected matching rows).
EXPECTED_RESULT_SUBSETS = {
    (models.probe_grid, "scored"): (
        42,
        "version BETWEEN 2 AND 4 AND clicks_in_session < 4",
        [
            *(
                ("live", version, clicks, clicks + 1, False, 0.0)
                for version in (2, 3)
                for clicks in (1, 3)
            ),
            ("live", 4, 1, 2, True, 0.5),
            ("live", 4, 3, 4, True, 0.9),
        ],
    ),
    (training.full_batch_descent, "scored"): (
        26,
        "step_no < 2",
        [
            (0, 0.0, 0.0, 0.0, log(2)),
            (1, 0.25, 0.0, -0.25, (log(1 + exp(-0.5)) + log(2)) / 2 + 0.005 / 16),
        ],
    ),
    (evaluation.threshold_sweep, "scored"): (
        19,
        "threshold_pct IN (20, 50, 80)",
        [
            (20, 1, 3, 0, 0, 0.25, 1.0, 0.4),
            (50, 1, 1, 2, 0, 0.5, 1.0, 2 / 3),
            (80, 0, 0, 3, 1, None, 0.0, 0.0),
        ],
    ),
    (evaluation.training_serving_skew, "scored"): (
        20,
        "feature = 'clicks_in_session' AND bin_low = 1",
        [
            (
                "clicks_in_session",
                1,
                0,
                6,
                psi_term(0, 6),
                psi_term(0, 6) + 2 * psi_term(2, 0) + 7 * psi_term(0, 0),
            )
        ],
    ),
    (evaluation.gradient_drift_alerts, "drifting"): (
        18,
        "batch_id >= 8 AND coefficient != 'time_on_page'",
        [
            (8, "clicks_in_session", -1.5, None, False),
            (8, "intercept", -0.5, None, False),
            (10, "clicks_in_session", -3.0, -4.0, True),
            (10, "intercept", -0.5, None, False),
        ],
    ),
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> dict[str, str]:
    def add_record_ids(tables: dict) -> dict:
        return tables | {
            "web_events": [
                {"record_id": n, **row} for n, row in enumerate(tables["web_events"])
            ]
        }

    return {
        name: write_dataset(tmp_path_factory.mktemp(name), add_record_ids(tables))
        for name, tables in DATASETS.items()
    }


@pytest.mark.parametrize("query, shop", EXPECTED_RESULT_SUBSETS)
def test_query_matches_expected_row_count_and_subset(spark, folders, query, shop):
    n_rows, condition, expected = EXPECTED_RESULT_SUBSETS[query, shop]
    result_df = query(spark, folders[shop])
    assert result_df.count() == n_rows
    assert_same_rows(collect_sorted_rows(result_df.filter(condition)), expected)


def test_pre_purchase_online_training_avoids_target_leakage_from_duration(
    spark, tmp_path
):
    # Converting and non-converting sessions are identical before the purchase; only the purchase extends the duration.
    session_pairs = [
        [
            event(f"b{n}", "view", 0),
            event(f"b{n}", "purchase", 99),
            event(f"o{n}", "view", 0),
        ]
        for n in range(3)
    ]
    events = [
        row | {"batch_id": batch_id}
        for batch_id in (0, 1)
        for pair_events in session_pairs
        for row in pair_events
    ]
    data_dir = write_dataset(
        tmp_path,
        {"web_events": [{"record_id": n, **row} for n, row in enumerate(events)]},
    )
    history = collect_sorted_rows(
        training.pre_purchase_online_training(spark, data_dir)
    )
    assert_same_rows(
        history,
        [(0, 1, 6, None, 0.0, 0.0, 0.0, 0.0), (1, 2, 6, 0.5, 0.0, 0.0, 0.0, 0.0)],
    )
