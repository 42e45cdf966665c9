"""Tests that compare forward feature selection with a NumPy reference implementation."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from buysignal.model import L2
from buysignal.operators.feature_lists import PRIOR_FEATURES, prior_features
from buysignal.operators.feature_search import MIN_GAIN, select_features
from buysignal.plans import training
from buysignal.sources.tables import create_local_df, read_table
from tests.support import collect_sorted_rows, runs


def held_out_loss(x: np.ndarray, label: np.ndarray, test_mask: np.ndarray) -> float:
    x, penalty = np.column_stack([x, np.ones(len(x))]), np.diag([L2] * x.shape[1] + [0])
    x_train = x[~test_mask]
    coefficients = np.zeros(x.shape[1])
    for _ in range(80):
        p = 1 / (1 + np.exp(-x_train @ coefficients))
        gradient = x_train.T @ (p - label[~test_mask]) / len(p) + penalty @ coefficients
        coefficients -= (
            np.linalg.solve(
                (x_train.T * p * (1 - p)) @ x_train / len(p) + penalty, gradient
            )
            / 2
        )
    logits = x[test_mask] @ coefficients
    return np.mean(np.logaddexp(0, logits) - label[test_mask] * logits)


def assert_matches_reference_search(
    result, features: list[str], x: np.ndarray, label: np.ndarray, test_mask: np.ndarray
) -> None:
    selected, expected, baseline_loss = (
        [],
        [],
        held_out_loss(x[:, :0], label, test_mask),
    )
    for step in range(1, len(features) + 1):
        losses = {
            i: held_out_loss(x[:, [*selected, i]], label, test_mask)
            for i in range(len(features))
            if i not in selected
        }
        best = min(losses, key=losses.get)
        improved = losses[best] < baseline_loss * (1 - MIN_GAIN)
        expected += [
            (step, features[i], improved and i == best, pytest.approx(loss))
            for i, loss in losses.items()
        ]
        if not improved:
            break
        selected, baseline_loss = [*selected, best], losses[best]
    assert collect_sorted_rows(
        result, "step_no", "feature", "chosen", "test_log_loss"
    ) == sorted(expected)


def test_selects_predictive_features_first_and_ignores_invalid_rows(strained_spark):
    rng = np.random.default_rng(0)
    features = ["constant", "weak", "group", "same_again"]
    weak, strong = rng.integers(0, 4, (2, 3000))
    label = (rng.logistic(size=3000) < 0.6 * weak + 1.2 * strong - 3).astype(int)
    x = np.column_stack([np.ones(3000), weak, strong, strong])
    test_mask = np.arange(3000) % 3 == 0
    rows = [
        (*values, y, is_test)
        for values, y, is_test in zip(x.tolist(), label.tolist(), test_mask.tolist())
    ]
    rows += [
        (1.0, invalid, 0.0, 0.0, 1, False) for invalid in (None, math.nan, math.inf)
    ] + [(1.0, 9.0, 0.0, 0.0, None, True)]
    df = create_local_df(
        strained_spark,
        "".join(f"{name} DOUBLE, " for name in features) + "label INT, x BOOLEAN",
        rows,
    )
    result = select_features(df, features, col("x"))
    assert collect_sorted_rows(result.filter("chosen"), "step_no", "feature")[:2] == [
        (1, "group"),
        (2, "weak"),
    ]
    assert_matches_reference_search(result, features, x, label, test_mask)
    assert select_features(df.filter("label = 1"), features, col("x")).isEmpty()
    with pytest.raises(ValueError, match="positive L2"):
        select_features(df, features, col("x"), l2=0.0)


@runs(training.feature_list_search, shops=("sample",))
def test_query_matches_reference_search(spark, run):
    features = list(PRIOR_FEATURES)
    table = prior_features(
        read_table(spark, run.data_dir, "web_events"), features
    ).toArrow()
    x = np.column_stack([table[name].to_numpy() for name in features])
    assert_matches_reference_search(
        run.result,
        features,
        x,
        table["label"].to_numpy(),
        table["window_start"].to_numpy() % 1500 == 0,
    )


@runs(training.feature_list_search, shops=("empty",))
def test_empty_input_returns_no_rows(run):
    assert run.result.num_rows == 0
