"""Scoring request outcomes: which model version served each request and whether a purchase followed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from buysignal.functions.clock import MICROS_PER_SECOND, hour_start, micros_between
from buysignal.functions.events import has, is_action
from buysignal.functions.numbers import floor_divide
from buysignal.operators.joins import as_of_join
from buysignal.operators.scoring import score_validated_requests, with_model_in_force
from buysignal.operators.snapshots import coefficients
from buysignal.operators.validation import get_valid_requests

# Conversion window: the maximum time from a request to a purchase that counts as its outcome.
HORIZON_SECONDS = 1800


def session_purchases(events: DataFrame) -> DataFrame:
    """Return ``session_id``, ``record_id`` and ``arrived_micros`` for purchases with a session ID."""
    purchases = events.filter(is_action("purchase") & has("session_id"))
    return purchases.select(
        "session_id", "record_id", unix_micros("arrived_at").alias("arrived_micros")
    )


def with_next_purchase(
    requests: DataFrame, purchases: DataFrame, horizon: int = HORIZON_SECONDS
) -> DataFrame:
    """Add the session's first purchase to arrive after ``requested_micros``, within ``horizon`` seconds.

    The new columns are ``converted``, ``purchase_record_id`` and ``ms_to_purchase``. This is a forward as-of
    join, so the cost for a hot session scales with the sum of its requests and purchases, not their product.
    """
    # The bitwise complement reverses the order of integers and, unlike negation, cannot overflow.
    reversed_arrival = bitwise_not("arrived_micros")
    reversed_sort_key = struct(
        reversed_arrival.alias("arrival"), bitwise_not("record_id").alias("record")
    )
    matched = as_of_join(
        requests,
        purchases,
        on=["session_id"],
        at=bitwise_not("requested_micros") - 1,
        since=reversed_arrival,
        value=reversed_sort_key,
        into="_next",
    )
    micros_to_purchase = bitwise_not("_next.arrival") - col("requested_micros")
    converted = coalesce(micros_to_purchase <= horizon * MICROS_PER_SECOND, lit(False))
    outcome_exprs = {
        "converted": converted,
        "purchase_record_id": when(converted, bitwise_not("_next.record")),
        "ms_to_purchase": when(converted, floor_divide(micros_to_purchase, 1000)),
    }
    return matched.withColumns(outcome_exprs).drop("_next")


def served_outcomes(
    requests: DataFrame,
    snapshots: DataFrame,
    events: DataFrame,
    horizon: int = HORIZON_SECONDS,
) -> DataFrame:
    """Compare served probabilities with actual conversions, per model and UTC hour.

    Includes only valid requests that have a session ID and were scored by a usable model.
    """
    session_requests = requests.filter(has("session_id"))
    valid_requests = get_valid_requests(
        session_requests, "requested_at", "model_id", "session_id", "clicks", "seconds"
    )
    served = score_validated_requests(
        with_model_in_force(valid_requests, snapshots)
    ).filter("model_ready")
    served = served.select(
        "model_id",
        "session_id",
        unix_micros("requested_at").alias("requested_micros"),
        hour_start(unix_seconds("requested_at")),
        col("purchase_probability").alias("p"),
    )
    outcomes = with_next_purchase(served, session_purchases(events), horizon)
    return outcomes.groupBy("model_id", "hour_start").agg(
        count("*").alias("n_requests"),
        count_if("converted").alias("n_converted"),
        avg("p").alias("mean_probability"),
        avg(F.pow(col("p") - col("converted").cast("int"), 2)).alias("brier"),
    )


def fallback_report(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count valid requests that received the no-model fallback, by cause, per requested model and UTC hour.

    A caller that ignores ``model_ready`` sees the fallback's 0.0 as a confident negative prediction, so a
    misspelt model ID, a reset or an invalid snapshot can go unnoticed without this report.
    """
    with_model = with_model_in_force(
        get_valid_requests(requests, "requested_at", "model_id"), snapshots
    )
    model = col("model")
    is_fallback = ~model.model_ready.eqNullSafe(True)
    return with_model.groupBy("model_id", hour_start(unix_seconds("requested_at"))).agg(
        count("*").alias("n_requests"),
        count_if(model.isNull()).alias("n_never_saved"),
        count_if(model.is_reset).alias("n_reset"),
        count_if(is_fallback & ~model.is_reset).alias("n_broken"),
        avg(is_fallback.cast("int")).alias("fallback_share"),
    )


def version_traffic(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Report valid requests, sessions and maximum model age at request time per snapshot, including unused ones."""
    with_model = with_model_in_force(
        get_valid_requests(requests, "requested_at", "model_id", "session_id"),
        snapshots,
    )
    age_ms = floor_divide(micros_between("model.saved_at", "requested_at"), 1000)
    traffic = with_model.groupBy("model.version").agg(
        count("*").alias("n_requests"),
        count_distinct("session_id").alias("n_sessions"),
        F.max(age_ms).alias("max_age_ms"),
    )
    versions = (
        coefficients(snapshots)
        .join(traffic, "version", "left")
        .fillna(0, ["n_requests", "n_sessions"])
    )
    return versions.select(
        "model_id", "version", "model_ready", "n_requests", "n_sessions", "max_age_ms"
    )
