"""Purchase probabilities for feature rows and for requests.

Without a usable model every row is still answered, with ``model_ready`` false and probability 0.0. An
older snapshot never stands in for one that was reset or is broken.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, unix_micros, when

from buysignal.functions.logistic import linear_score, margin, sigmoid
from buysignal.model import LinearModel, Model
from buysignal.operators.joins import as_of_join, lookup_join
from buysignal.operators.snapshots import coefficients, current


def score_features(features: DataFrame, model: Model | None) -> DataFrame:
    """Add ``model_ready`` and ``purchase_probability`` to a table or stream of feature rows."""
    probability = lit(0.0) if model is None else sigmoid(margin(model))
    return features.withColumns(
        {"model_ready": lit(model is not None), "purchase_probability": probability}
    )


def score_columns(rows: DataFrame, model: Model | LinearModel | None) -> DataFrame:
    """``score_features`` on the columns that the model names. A row that lacks one has a null probability."""
    probability = (
        lit(0.0)
        if model is None
        else sigmoid(linear_score(model.features, model.weights, model.intercept))
    )
    return rows.withColumns(
        {"model_ready": lit(model is not None), "purchase_probability": probability}
    )


def with_current_model(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add ``model``: the coefficients of the highest version of each row's ``model_id``, or null."""
    return lookup_join(rows, coefficients(current(snapshots)), ["model_id"], "model")


def with_model_in_force(
    rows: DataFrame, snapshots: DataFrame, at: str = "requested_at"
) -> DataFrame:
    """Add ``model``: the highest version of each row's ``model_id`` that was saved by the time ``at``, or null."""
    history = coefficients(snapshots)
    model = struct(*history.drop("model_id").columns)
    return as_of_join(
        rows,
        history,
        on=["model_id"],
        at=unix_micros(at),
        since=unix_micros("saved_at"),
        value=model,
        into="model",
    )


def score_validated_requests(requests: DataFrame) -> DataFrame:
    """Add ``model_ready``, ``version`` and ``purchase_probability`` to checked requests that have their ``model``."""
    model = col("model")
    ready = coalesce(model.model_ready, lit(False))
    return requests.withColumns(
        {
            "model_ready": ready,
            "version": when(ready, model.version),
            "purchase_probability": when(
                ready, sigmoid(margin(model, "clicks", "seconds"))
            ).otherwise(0.0),
        }
    )
