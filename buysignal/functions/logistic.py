"""Logistic regression as column expressions."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, log1p, nanvl, when

# A power of two that keeps the product of any finite weight and any 64-bit feature finite.
_OVERFLOW_SCALE = 2.0**-70


def margin(
    model: Any, clicks_col: str = "clicks_in_session", time_col: str = "time_on_page"
) -> Column:
    """Compute the linear score, i.e. the log-odds of a purchase.

    ``model`` is anything with ``w_clicks``, ``w_time`` and ``intercept``: a ``Model`` or a struct column.
    """
    return linear_score(
        [clicks_col, time_col], [model.w_clicks, model.w_time], model.intercept
    )


def linear_score(
    features: Sequence[str],
    weights: Sequence[float | Column],
    intercept: float | Column,
) -> Column:
    """Compute a model's log-odds from the given feature columns; null if any feature is null.

    If terms overflow in opposite directions, they are scaled down before summing.
    """
    pairs = [
        (lit(weight), col(name)) for name, weight in zip(features, weights, strict=True)
    ]
    scaled_sum = sum((weight * _OVERFLOW_SCALE * x for weight, x in pairs), lit(0.0))
    return nanvl(
        sum((weight * x for weight, x in pairs), lit(intercept)),
        intercept + scaled_sum / _OVERFLOW_SCALE,
    )


def sigmoid(z: Column) -> Column:
    """Convert a margin to a probability. Only non-positive values are exponentiated, to avoid overflow."""
    return exp(least(z, lit(0.0))) / (1.0 + exp(-F.abs(z)))


def log_loss(z: Column, label: Column) -> Column:
    """Compute the negative log-likelihood of a 0/1 label given a margin, without clipping or overflow."""
    neg_signed_margin = when(label == 1, -z).otherwise(z)
    return greatest(neg_signed_margin, lit(0.0)) + log1p(exp(-F.abs(z)))


def is_correct(z: Column, label: Column) -> Column:
    """Return 1 if the prediction (a purchase when the probability exceeds 0.5) matches the label, else 0."""
    return ((z > 0) == (label == 1)).cast("int")
