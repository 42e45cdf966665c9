"""Forward feature selection: greedily add the feature that most reduces the holdout loss until none improves it.

The input is read once and aggregated into distinct points. Each step evaluates all remaining candidates in parallel,
grouping points by the candidate and the selected features, so early steps process very few. Only one loss per
candidate is collected to the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, forall, get, lit

from buysignal.functions.clock import WINDOW_SECONDS
from buysignal.functions.logistic import linear_score, log_loss
from buysignal.functions.numbers import is_finite
from buysignal.model import L2
from buysignal.operators.feature_lists import PRIOR_FEATURES, prior_features
from buysignal.operators.fitting import fit_coefficients_per_group, label_counts
from buysignal.operators.gradients import weighted_mean
from buysignal.operators.joins import lookup_join
from buysignal.sources.scratch import materialize, scratch_scope
from buysignal.sources.tables import create_local_df

# Minimum relative reduction in holdout loss required to add a feature.
MIN_GAIN = 0.001

_HOLDOUT_INTERVAL = 5
_TRIAL_SCHEMA = (
    "step_no INT, feature STRING, test_log_loss DOUBLE, gain DOUBLE, chosen BOOLEAN"
)


def select_features(
    rows: DataFrame,
    feature_names: Sequence[str],
    is_holdout: Column,
    l2: float = L2,
    min_gain: float = MIN_GAIN,
) -> DataFrame:
    """Run forward selection and return one row per step and candidate feature.

    The ``chosen`` rows, ordered by ``step_no``, form the feature list. ``test_log_loss`` is the holdout loss of a
    regularised fit with the candidate added. ``gain`` is the relative reduction from the previous step's loss, or from
    the base rate loss in the first step. Losses equal to nine decimals are tied, and the feature listed first is chosen.
    Rows with a null ``label`` or a null or non-finite feature are excluded. The result is empty unless there are
    holdout rows and the training rows contain both labels.
    """
    if not feature_names or len(set(feature_names)) < len(feature_names) or l2 <= 0:
        raise ValueError(
            "the search needs distinct features and a positive L2 strength"
        )
    feature_vector = array(*(col(name).cast("double") for name in feature_names))
    valid_rows = rows.filter(
        col("label").isNotNull() & forall(feature_vector, is_finite)
    )
    valid_rows = valid_rows.select(
        is_holdout.alias("held_out"), feature_vector.alias("x"), "label"
    )
    trials, selected = [], []
    with scratch_scope():
        points = materialize(
            valid_rows.groupBy(*valid_rows.columns).agg(count("*").alias("n_rows"))
        )
        current_loss = _base_rate_loss(points)
        while current_loss and (
            remaining := [
                index for index in range(len(feature_names)) if index not in selected
            ]
        ):
            losses = _evaluate_candidate_features(points, selected, remaining, l2)
            best_index = min(remaining, key=lambda index: round(losses[index], 9))
            gains, step_no = {
                index: 1 - loss / current_loss for index, loss in losses.items()
            }, len(selected) + 1
            improved = gains[best_index] > min_gain
            trials += [
                (
                    step_no,
                    feature_names[index],
                    losses[index],
                    gains[index],
                    improved and index == best_index,
                )
                for index in remaining
            ]
            if not improved:
                break
            selected, current_loss = [*selected, best_index], losses[best_index]
    return create_local_df(rows.sparkSession, _TRIAL_SCHEMA, trials)


def select_prior_features(
    events: DataFrame,
    l2: float = L2,
    min_gain: float = MIN_GAIN,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Run ``select_features`` on ``PRIOR_FEATURES``, holding out every fifth window so drift affects both splits equally."""
    feature_names = list(PRIOR_FEATURES)
    is_holdout = col("window_start") % (_HOLDOUT_INTERVAL * window_seconds) == 0
    return select_features(
        prior_features(events, feature_names, (), window_seconds),
        feature_names,
        is_holdout,
        l2,
        min_gain,
    )


def _base_rate_loss(points: DataFrame) -> float | None:
    n_train, n_train_positive = label_counts(points.filter(~col("held_out")))
    n_test, n_test_positive = label_counts(points.filter("held_out"))
    if not (n_test and 0 < n_train_positive < n_train):
        return None
    base_rate = n_train_positive / n_train
    return (
        -(
            n_test_positive * math.log(base_rate)
            + (n_test - n_test_positive) * math.log1p(-base_rate)
        )
        / n_test
    )


def _evaluate_candidate_features(
    points: DataFrame, selected: list[int], remaining: list[int], l2: float
) -> dict[int, float]:
    """Map each remaining index into ``x`` to the holdout loss of a fit on that feature plus the selected ones."""
    feature_cols = {f"x{index}": get("x", index) for index in selected} | {
        "tried": get("x", col("group").cast("int"))
    }
    candidates = points.withColumn(
        "group", explode(lit(remaining).cast("array<bigint>"))
    ).withColumns(feature_cols)
    candidate_points = candidates.groupBy(
        "held_out", "group", *feature_cols, "label"
    ).agg(F.sum("n_rows").alias("n_rows"))
    with scratch_scope():
        candidate_points = materialize(candidate_points)
        models = fit_coefficients_per_group(
            candidate_points.filter(~col("held_out")),
            list(feature_cols),
            col("group"),
            lit(l2),
        )
        holdout_points = lookup_join(
            candidate_points.filter("held_out"), materialize(models), ["group"], "model"
        )
        weights = [get("model.weights", index) for index in range(len(feature_cols))]
        scored = holdout_points.withColumn(
            "z", linear_score(list(feature_cols), weights, col("model.intercept"))
        )
        return dict(
            scored.groupBy("group")
            .agg(weighted_mean(log_loss(col("z"), col("label"))))
            .collect()
        )
