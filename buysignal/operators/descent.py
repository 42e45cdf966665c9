"""Gradient descent runs for analysis and hyperparameter tuning. No models are published.

Steps depend on each other, so they run sequentially. Events are aggregated into feature points once, and each
step is then a single Spark aggregation over the points of its batch.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from buysignal.functions.events import has
from buysignal.model import L2, LearningConfig, Model, Standardisation
from buysignal.operators.batches import batch_profiles, build_training_points
from buysignal.operators.gradients import (
    gradient_from_row,
    measure,
    moment_aggregates,
    standardisation_from_row,
)
from buysignal.sources.scratch import materialize, scratch_scope, split_by
from buysignal.sources.tables import create_local_df

_MODEL_SCHEMA = "w_clicks DOUBLE, w_time DOUBLE, intercept DOUBLE"

# Compare losses at this precision to ignore floating-point noise from summation order.
_LOSS_DECIMALS = 12


def online_gradient_descent(
    events: DataFrame, learning: LearningConfig = LearningConfig()
) -> DataFrame:
    """Run one gradient step per trainable batch, starting from a zero-initialised model.

    Returns one row per step: the batch's feature row count ``n_rows``, the number used ``n_sampled``, and the model.
    """
    model, history = Model(), []
    with scratch_scope():
        for batch_id, points in split_by(
            build_training_points(events, learning), "batch_id"
        ):
            (metrics,) = measure(points, [model])
            if metrics.skip_reason is None:
                model = learning.step(model, gradient_from_row(metrics))
                history.append(
                    (batch_id, metrics.n_feature_rows, metrics.n_used, *model)
                )
    return create_local_df(
        events.sparkSession,
        f"batch_id BIGINT, n_rows BIGINT, n_sampled BIGINT, {_MODEL_SCHEMA}",
        history,
    )


def standardised_online_gradient_descent(
    events: DataFrame, learning: LearningConfig = LearningConfig()
) -> DataFrame:
    """Like ``online_gradient_descent``, but standardise features over the current and all earlier trained batches.

    Raw durations of up to five minutes make the default step overshoot, so the weights oscillate between
    batches; standardising prevents this. Returns one row per step: the ``log_loss`` before the update and the
    model after it, in standardised units.
    """
    model = Model()
    scaling = Standardisation()
    history = []
    with scratch_scope():
        all_points = materialize(build_training_points(events, learning))
        profiles = (
            batch_profiles(all_points, *moment_aggregates())
            .orderBy("batch_id")
            .toLocalIterator()
        )
        for (batch_id, points), profile in zip(
            split_by(all_points, "batch_id"), profiles, strict=True
        ):
            if profile.skip_reason is None:
                scaling += standardisation_from_row(profile)
                (metrics,) = measure(points, [scaling.raw_model(model)])
                model = learning.step(
                    model, scaling.standard_gradient(gradient_from_row(metrics))
                )
                history.append((batch_id, metrics.log_loss, *model))
    return create_local_df(
        events.sparkSession,
        f"batch_id BIGINT, log_loss DOUBLE, {_MODEL_SCHEMA}",
        history,
    )


def grid_search_hyperparameters(
    events: DataFrame,
    learning_rates: Sequence[float],
    l2_strengths: Sequence[float],
    learning: LearningConfig = LearningConfig(),
) -> DataFrame:
    """Replay online learning for every combination of learning rate and L2 strength, sharing the same Spark jobs.

    Returns one row per combination: its final model and its ``log_loss`` over all trained batches, each scored
    before training on it. ``best`` marks the lowest loss; ties go to the lower rate, then the lower strength.
    """
    grid = [
        replace(learning, learning_rate=rate, l2=l2)
        for rate in sorted(learning_rates)
        for l2 in sorted(l2_strengths)
    ]
    models, loss_sums, n_rows = [Model()] * len(grid), [0.0] * len(grid), 0
    with scratch_scope():
        for _, points in split_by(build_training_points(events, learning), "batch_id"):
            grid_metrics = measure(points, models)
            if grid_metrics[0].skip_reason is not None:
                continue
            n_rows += grid_metrics[0].n_feature_rows
            for index, metrics in enumerate(grid_metrics):
                loss_sums[index] += metrics.log_loss * metrics.n_feature_rows
                models[index] = grid[index].step(
                    models[index], gradient_from_row(metrics)
                )

    losses = [loss_sum / n_rows for loss_sum in loss_sums] if n_rows else []
    best_index = min(
        range(len(losses)),
        key=lambda index: round(losses[index], _LOSS_DECIMALS),
        default=None,
    )
    results = [
        (
            grid[index].learning_rate,
            grid[index].l2,
            *models[index],
            loss,
            index == best_index,
        )
        for index, loss in enumerate(losses)
    ]
    schema = f"learning_rate DOUBLE, l2 DOUBLE, {_MODEL_SCHEMA}, log_loss DOUBLE, best BOOLEAN"
    return create_local_df(events.sparkSession, schema, results)


def full_batch_gradient_descent(
    events: DataFrame,
    n_steps: int = 25,
    learning: LearningConfig = LearningConfig(1.0, L2),
) -> DataFrame:
    """Run gradient descent on all session windows as one standardised batch, starting from a zero-initialised model.

    Returns one row per ``step_no``, starting at 0: the model in standardised units and its regularised ``objective``.
    """
    full_batch = events.filter(has("event_time")).withColumn("batch_id", lit(0))
    history = []
    with scratch_scope():
        for _, points in split_by(
            build_training_points(full_batch, learning), "batch_id"
        ):
            model, scaling = Model(), standardisation_from_row(
                points.agg(*moment_aggregates()).first()
            )
            for step_no in range(n_steps + 1):
                (metrics,) = measure(points, [scaling.raw_model(model)])
                history.append(
                    (step_no, *model, metrics.log_loss + model.penalty(learning.l2))
                )
                model = learning.step(
                    model, scaling.standard_gradient(gradient_from_row(metrics))
                )
    return create_local_df(
        events.sparkSession, f"step_no INT, {_MODEL_SCHEMA}, objective DOUBLE", history
    )
