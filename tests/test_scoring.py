"""Tests for scoring and for views over the model snapshot history."""

import json

import pytest
from pyspark.sql.functions import col

from buysignal.model import Model
from buysignal.operators.scoring import (
    score_validated_requests,
    score_features,
    with_current_model,
    with_model_in_force,
)
from buysignal.operators.snapshots import export_documents, model_metrics, named_weights
from buysignal.operators.validation import validate_requests
from buysignal.sources.tables import create_local_df
from tests.support import (
    request,
    make_requests_df,
    collect_sorted_rows,
    snapshot,
    make_snapshots_df,
)

_FEATURES_SCHEMA = "number INT, clicks_in_session BIGINT, time_on_page BIGINT"


def probabilities(
    spark, model: Model | None, feature_rows: list[tuple]
) -> list[float | None]:
    features_df = create_local_df(
        spark,
        _FEATURES_SCHEMA,
        ((index, *row) for index, row in enumerate(feature_rows)),
    )
    return [
        p
        for _, p in collect_sorted_rows(
            score_features(features_df, model), "number", "purchase_probability"
        )
    ]


def test_probabilities_match_hand_computed_values(spark):
    feature_rows = [(1, 2), (20, 22), (5, 180), (1, 100000), (100000, 0), (None, 1)]
    expected = [0.2959, 0.648648, 0.000549, 0.0, 1.0, None]
    assert probabilities(
        spark, Model(0.12, -0.04, -0.9069), feature_rows
    ) == pytest.approx(expected, abs=1e-6)


def test_score_is_zero_without_model(spark):
    assert probabilities(spark, None, [(1, 2), (None, 1)]) == [0.0, 0.0]


def test_overflowing_terms_produce_valid_probabilities(spark):
    feature_rows = [(2**62, 2**61), (2**61, 2**62), (2**62, 2**62)]
    assert probabilities(spark, Model(1e308, -1e308, 0.0), feature_rows) == [
        1.0,
        0.0,
        0.5,
    ]


def test_scoring_uses_highest_model_version_as_of_request_time(any_spark):
    snapshots_df = make_snapshots_df(
        any_spark,
        [
            snapshot(1, [0.0, 0.0], 0.0, saved=10),
            snapshot(2, [0.0, 0.0], 0.0, saved=30),
            snapshot(3, [0.0, 0.0], 0.0, saved=20),
            snapshot(4, None, None, saved=40),
            snapshot(5, [0.0], 0.0, saved=50),
            snapshot(6, [0.0, 0.0, 9.0], 0.0, saved=60),
        ],
    )
    seconds = [9.999, 10, 20, 35, 40, 55, 60]
    requests = [
        request(request_id, second=second) for request_id, second in enumerate(seconds)
    ]
    requests += [request(7, model_id="Live"), request(8, model_id=None)]
    validated_df = validate_requests(make_requests_df(any_spark, requests))

    def collect_versions(join_model) -> list[int | None]:
        rows = collect_sorted_rows(
            score_validated_requests(join_model(validated_df, snapshots_df)),
            "request_id",
            "version",
            "purchase_probability",
        )
        assert all(
            probability == (0.5 if version else 0.0) for _, version, probability in rows
        )
        return [version for _, version, _ in rows]

    assert collect_versions(with_model_in_force) == [
        None,
        1,
        3,
        3,
        None,
        None,
        6,
        None,
        None,
    ]
    assert collect_versions(with_current_model) == [6] * 7 + [None] * 2


def test_weights_are_named_by_position(spark):
    weights_df = create_local_df(
        spark,
        "number INT, weights ARRAY<DOUBLE>",
        enumerate([None, [], [1.0], [1.0, None, 3.0]]),
    )
    weight_maps = [
        row[0]
        for row in weights_df.orderBy("number")
        .select(named_weights(col("weights")))
        .collect()
    ]
    assert weight_maps == [
        None,
        {},
        {"clicks_in_session": 1.0},
        {"clicks_in_session": 1.0, "time_on_page": None},
    ]


def test_reset_model_has_empty_metrics_and_is_not_exported(spark):
    meta = {"update_count": 17, "last_batch_size": 8421}
    snapshots_df = make_snapshots_df(
        spark,
        [
            snapshot(1, [0.1, 0.2], -1.0, meta=meta, model_id="gone"),
            snapshot(2, None, -1.0, meta=meta, model_id="gone"),
            snapshot(3, [0.5, -0.25], -1.0, meta=meta),
            snapshot(4, [], 2.0, model_id="bare"),
        ],
    )
    metrics = collect_sorted_rows(
        model_metrics(snapshots_df),
        "model_id",
        "model_exists",
        "update_count",
        "intercept",
    )
    assert metrics == [
        ("bare", True, 0, 2.0),
        ("gone", False, 0, None),
        ("live", True, 17, -1.0),
    ]
    assert {
        model_id: json.loads(document)
        for model_id, document, _ in collect_sorted_rows(export_documents(snapshots_df))
    } == {
        "bare": {"weights": [], "intercept": 2.0, "meta": {}},
        "live": {"weights": [0.5, -0.25], "intercept": -1.0, "meta": meta},
    }
