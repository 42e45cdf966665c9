"""Score requests on server-side, point-in-time session features, so models are not limited to the request payload.

A request carries only two client-computed features. The events provide all ``PRIOR_FEATURES``, computed as in training.
Requests and events are sorted into one timeline per session window, and long timelines are split into chunks. The cost
of a busy session therefore scales with the sum of its request and event counts rather than their product.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    lit,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from buysignal.functions.clock import WINDOW_SECONDS, window_start
from buysignal.functions.events import has, is_action
from buysignal.functions.logistic import linear_score, sigmoid
from buysignal.functions.numbers import is_finite
from buysignal.operators.feature_lists import (
    PRIOR_FEATURES,
    PrePurchaseStats,
    event_type_conditions,
)
from buysignal.operators.features import SESSION_WINDOW_KEYS, assign_windows
from buysignal.operators.joins import as_of_join, lookup_join, aggregate_as_of
from buysignal.operators.ordered import (
    running_max,
    lowest,
    with_running_aggregates,
    total,
)
from buysignal.operators.snapshots import current
from buysignal.schemas import FEATURES

_ARRIVAL_ORDER = ("arrived_at", "record_id")


def with_point_in_time_features(
    requests: DataFrame, events: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Add all ``PRIOR_FEATURES`` for each request's ``session_id``, as of ``requested_at``.

    Features cover the session's events in the request's window that arrived at or before ``requested_at`` and before
    any purchase in that window. Record ids break ties in arrival time. Later arrivals therefore never change a row.
    Every feature is 0 if the request has no session or no matching events.
    """
    event_types = event_type_conditions()
    arrived_before_window_end = (
        unix_seconds("arrived_at") < col("window_start") + window_seconds
    )
    indicators = (
        condition.cast("int").alias(f"_n_{event_type}")
        for event_type, condition in event_types.items()
    )
    windowed = assign_windows(events.filter(has("session_id")), window_seconds).filter(
        arrived_before_window_end
    )
    windowed = windowed.select(
        *SESSION_WINDOW_KEYS,
        *_ARRIVAL_ORDER,
        "second",
        is_action("purchase").alias("bought"),
        *indicators,
    )
    with_purchase_flag = with_running_aggregates(
        windowed,
        SESSION_WINDOW_KEYS,
        _ARRIVAL_ORDER,
        inclusive=True,
        has_bought=running_max(col("bought")),
    )
    enriched = aggregate_as_of(
        requests.withColumn(
            "window_start", window_start(unix_seconds("requested_at"), window_seconds)
        ),
        with_purchase_flag.filter(~col("has_bought")),
        on=SESSION_WINDOW_KEYS,
        at=unix_micros("requested_at"),
        since=unix_micros("arrived_at"),
        _first_second=lowest(col("second")),
        _last_second=running_max(col("second")),
        **{
            f"_n_{event_type}": total(col(f"_n_{event_type}"))
            for event_type in event_types
        },
    )
    duration_seconds = coalesce(col("_last_second") - col("_first_second"), lit(0))
    stats = PrePurchaseStats(
        {event_type: col(f"_n_{event_type}") for event_type in event_types},
        duration_seconds,
    )
    features = (
        compute_feature(stats).alias(name)
        for name, compute_feature in PRIOR_FEATURES.items()
    )
    return enriched.select(*requests.drop(*PRIOR_FEATURES).columns, *features)


def score_request_features(
    requests: DataFrame, snapshots: DataFrame, point_in_time: bool = False
) -> DataFrame:
    """Add ``model_ready``, ``version`` and ``purchase_probability`` to the output of ``with_point_in_time_features``.

    Each row is scored by the current version of its ``model_id`` or, with ``point_in_time``, by the version as of
    ``requested_at``. Each version may have its own feature list. If that version is missing or unusable, the columns
    are false, null and 0.0; there is no fallback to an older version.
    """
    if point_in_time:
        history = _weights_by_name(snapshots)
        time_kwargs = {
            "at": unix_micros("requested_at"),
            "since": unix_micros("saved_at"),
        }
        model_struct = struct(*history.drop("model_id").columns)
        joined = as_of_join(
            requests,
            history,
            on=["model_id"],
            value=model_struct,
            into="_model",
            **time_kwargs,
        )
    else:
        joined = lookup_join(
            requests, _weights_by_name(current(snapshots)), ["model_id"], "_model"
        )
    model = col("_model")
    feature_names = list(PRIOR_FEATURES)
    is_ready = model["model_ready"].eqNullSafe(True)
    probability = sigmoid(
        linear_score(
            feature_names, [model[name] for name in feature_names], model["intercept"]
        )
    )
    prediction_columns = {
        "model_ready": is_ready,
        "version": when(is_ready, model["version"]),
        "purchase_probability": when(is_ready, probability).otherwise(0.0),
    }
    return joined.withColumns(prediction_columns).drop("_model")


def _weights_by_name(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot with ``version`` first and a weight column for each of ``PRIOR_FEATURES`` (0 if unused).

    Snapshots without feature names default to ``FEATURES``. Those with a feature outside ``PRIOR_FEATURES`` are unusable.
    """
    feature_names = lit(list(FEATURES))
    if "features" in snapshots.columns:
        feature_names = coalesce("features", feature_names)

    def get_weight(name: str) -> Column:
        position = array_position(feature_names, name).cast("int")
        return (
            when(position > 0, get("weights", position - 1)).otherwise(0.0).alias(name)
        )

    all_features_supported = (
        array_size(array_except(feature_names, lit(list(PRIOR_FEATURES)))) == 0
    ).alias("model_ready")
    weights = map(get_weight, PRIOR_FEATURES)
    models = snapshots.select(
        "version", "model_id", "saved_at", all_features_supported, "intercept", *weights
    )
    finite_checks = (is_finite(col(name)) for name in ("intercept", *PRIOR_FEATURES))
    return models.withColumn(
        "model_ready", reduce(and_, finite_checks, col("model_ready"))
    )
