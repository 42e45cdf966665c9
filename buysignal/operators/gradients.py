"""Loss, accuracy and gradient of a model as Spark aggregates over feature points."""

import json
from collections.abc import Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    get,
    lit,
    try_divide,
    when,
)

from buysignal.functions.logistic import (
    is_correct,
    linear_score,
    log_loss,
    margin,
    sigmoid,
)
from buysignal.functions.numbers import exact
from buysignal.model import (
    Gradient,
    LearningConfig,
    LinearModel,
    Model,
    Moments,
    Standardisation,
)
from buysignal.operators.batches import batch_profiles, profile_aggregates
from buysignal.schemas import FEATURES

_INDEXED_MODELS_TYPE = (
    "ARRAY<STRUCT<number: INT, weights: ARRAY<DOUBLE>, intercept: DOUBLE>>"
)


def weighted_mean(value: Column, weight_col: str = "n_rows") -> Column:
    """Return the mean of ``value`` weighted by ``weight_col``, or null if the total weight is zero."""
    weights = col(weight_col)
    return try_divide(F.sum(when(weights > 0, value * weights)), F.sum(weights))


def mean_gradients(features: Sequence[str], weight_col: str = "n_rows") -> list[Column]:
    """Return the mean gradient for each feature, followed by the intercept. Requires the margin column ``z``."""
    error = sigmoid(col("z")) - col("label")
    return [
        weighted_mean(term, weight_col)
        for term in (*(error * col(name) for name in features), error)
    ]


def gradient_aggregates(weight_col: str = "n_rows") -> list[Column]:
    """Return the ``g_clicks``, ``g_time`` and ``g_intercept`` aggregates. Requires the margin column ``z``."""
    return [
        gradient.alias(name)
        for gradient, name in zip(
            mean_gradients(FEATURES, weight_col), Gradient._fields
        )
    ]


def quality_aggregates(weight_col: str = "n_rows") -> list[Column]:
    """Return the ``accuracy``, ``log_loss`` and ``brier`` aggregates. Requires the margin column ``z``."""
    z, label = col("z"), col("label")
    return [
        weighted_mean(is_correct(z, label), weight_col).alias("accuracy"),
        weighted_mean(log_loss(z, label), weight_col).alias("log_loss"),
        weighted_mean(F.pow(sigmoid(z) - label, 2), weight_col).alias("brier"),
    ]


def batch_gradients(points: DataFrame, model: Model) -> DataFrame:
    """Compute the profile and the gradient at ``model`` for each batch with at least one feature row."""
    gradients = batch_profiles(
        points.withColumn("z", margin(model)), *gradient_aggregates()
    )
    return gradients.filter(col("n_feature_rows") > 0)


def batch_steps(points: DataFrame, model: Model, learning: LearningConfig) -> DataFrame:
    """Return each batch's gradient at ``model`` and the coefficients after one gradient descent step."""
    updated_model = learning.step(model, Gradient(*map(col, Gradient._fields)))
    return batch_gradients(points, model).select(
        "batch_id",
        col("n_feature_rows").alias("n_rows"),
        *Gradient._fields,
        *(value.alias(name) for name, value in updated_model._asdict().items()),
    )


def measure(points: DataFrame, models: Sequence[Model | LinearModel]) -> list[Row]:
    """Return one row per model with the data profile, metrics and gradient on the training rows or points.

    A training step needs only this one job, regardless of the number of models. All models must use the same
    features. Returns an empty list if the input is empty.
    """
    # Pass the models as exploded rows rather than plain literals so that steps can reuse the generated code.
    indexed_models = [
        {"number": i, "weights": m.weights, "intercept": m.intercept}
        for i, m in enumerate(models)
    ]
    feature_exprs, z, aggregates = _get_metric_expressions(
        points.sparkSession.sparkContext, models[0].features
    )
    model = explode(from_json(lit(json.dumps(indexed_models)), _INDEXED_MODELS_TYPE))
    scored = (
        points.withColumns(feature_exprs).withColumn("model", model).withColumn("z", z)
    )
    return sorted(
        scored.groupBy("model.number").agg(*aggregates).collect(),
        key=lambda row: row.number,
    )


def gradient_from_row(row: Row) -> Gradient:
    """Extract the gradient from a row returned by ``measure``."""
    return Gradient(*row.gradient)


def moment_aggregates() -> list[Column]:
    """Return the exact sums that ``standardisation_from_row`` needs for each feature's mean and standard deviation."""
    n_rows = exact("n_rows")
    sums = [F.sum(n_rows * exact(name)).alias(f"sum_{name}") for name in FEATURES]
    sums_of_squares = [
        F.sum(n_rows * exact(name) * exact(name)).alias(f"squares_{name}")
        for name in FEATURES
    ]
    return [F.sum("n_rows").alias("n_summed"), *sums, *sums_of_squares]


def standardisation_from_row(row: Row) -> Standardisation:
    """Build a ``Standardisation`` from a row of ``moment_aggregates`` results."""
    return Standardisation(
        *(
            Moments(row.n_summed, int(row[f"sum_{name}"]), int(row[f"squares_{name}"]))
            for name in FEATURES
        )
    )


@lru_cache(maxsize=8)
def _get_metric_expressions(
    context: SparkContext, features: tuple[str, ...]
) -> tuple[dict[str, Column], Column, list[Column]]:
    """Return the metric expressions, cached per context as building them is slower than evaluating a small batch."""
    feature_exprs = {f"_x{i}": col(name) for i, name in enumerate(features)}
    weights = [get("model.weights", i) for i in range(len(features))]
    extra_aggregates = (
        array(*mean_gradients(list(feature_exprs), "n_used")).alias("gradient"),
        F.sum("n_used").alias("n_used"),
        F.sum(col("n_rows") * col("label")).alias("n_positive"),
    )
    z = linear_score(list(feature_exprs), weights, col("model.intercept"))
    return (
        feature_exprs,
        z,
        [*profile_aggregates(), *quality_aggregates(), *extra_aggregates],
    )
