"""Train a request-level model that predicts whether a session will purchase soon, from point-in-time features.

The online model has training-serving skew: it trains on completed windows, whose duration is inflated by the purchase
itself, but scores open ones. This model is fitted on the stored request training set, and both approaches are
evaluated on later requests.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from buysignal.functions.clock import MICROS_PER_SECOND
from buysignal.jobs.release import HELD_OUT_SECONDS
from buysignal.jobs.training_set import TrainingSet
from buysignal.model import L2, Model
from buysignal.operators.features import feature_points, session_features
from buysignal.operators.fitting import fit_model, fit_report, label_counts
from buysignal.schemas import FEATURES
from buysignal.sources.model_store import SnapshotMetadata, ModelStore
from buysignal.sources.scratch import materialize, scratch_scope
from buysignal.sources.tables import create_local_df

REQUEST_MODEL = "requests"

_TRIAL_SCHEMA = """
    candidate STRING, n_train BIGINT, n_test BIGINT, w_clicks DOUBLE, w_time DOUBLE, intercept DOUBLE,
    log_loss DOUBLE, brier DOUBLE, published BOOLEAN"""


def fit_request_model(
    training_set: TrainingSet,
    events: DataFrame,
    store: ModelStore,
    model_id: str = REQUEST_MODEL,
    held_out: int = HELD_OUT_SECONDS,
    l2: float = L2,
) -> DataFrame:
    """Fit and evaluate three candidates, one row each, and publish ``point_in_time`` if it has the lowest log-loss.

    ``base_rate`` predicts the overall purchase rate of requests, ``whole_windows`` is fitted on session windows, and
    ``point_in_time`` on the clicks and duration known at request time. Only requests with a final label and no prior
    purchase in their window are used. The last ``held_out`` seconds of them form the test set.

    To prevent leakage, no fit uses data that arrived after the test cutoff. Requests within one horizon before the
    cutoff are excluded because their labels depend on such events. The result is empty if the test set is empty or the
    training set lacks either class. The ``whole_windows`` row is omitted if the windows lack either class.
    """
    spark = events.sparkSession
    requested_micros = unix_micros("requested_at")
    examples = training_set.read().filter(col("is_final") & ~col("known_purchase"))
    examples = examples.withColumnsRenamed(
        dict(zip(("known_clicks", "known_span"), FEATURES))
    )
    cutoff = (
        examples.agg(F.max(requested_micros)).first()[0] or 0
    ) - held_out * MICROS_PER_SECOND
    is_test = when(requested_micros > cutoff, True).when(
        requested_micros <= cutoff - training_set.horizon * MICROS_PER_SECOND, False
    )
    with scratch_scope():
        points = materialize(feature_points(examples, [is_test.alias("is_test")]))
        train_df = points.filter(~col("is_test"))
        test_df = points.filter("is_test")
        n_train, n_positive = label_counts(train_df)
        if test_df.isEmpty() or not 0 < n_positive < n_train:
            return create_local_df(spark, _TRIAL_SCHEMA, [])
        base_rate = Model(intercept=math.log(n_positive / (n_train - n_positive)))
        baselines = [_evaluate_candidate("base_rate", base_rate, n_train, test_df)]

        train_events = events.filter(col("arrived_at") <= timestamp_micros(lit(cutoff)))
        windows = materialize(feature_points(session_features(train_events)))
        n_windows, n_positive_windows = label_counts(windows)
        if 0 < n_positive_windows < n_windows:
            baselines.append(
                _evaluate_candidate(
                    "whole_windows", fit_model(windows, l2), n_windows, test_df
                )
            )

        model = fit_model(train_df, l2)
        result = _evaluate_candidate("point_in_time", model, n_train, test_df)
    if all(result["log_loss"] < baseline["log_loss"] for baseline in baselines):
        store.save(
            model_id,
            model,
            SnapshotMetadata(update_count=1),
            n_rows=n_train,
            n_positive=n_positive,
        )
        result["published"] = True
    return create_local_df(spark, _TRIAL_SCHEMA, [*baselines, result])


def _evaluate_candidate(
    candidate: str, model: Model, n_train: int, test_df: DataFrame
) -> dict:
    report = fit_report(test_df, model).first()
    metrics = {"log_loss": report.log_loss, "brier": report.brier, "published": False}
    return {
        "candidate": candidate,
        "n_train": n_train,
        "n_test": report.n_rows,
        **model._asdict(),
        **metrics,
    }
