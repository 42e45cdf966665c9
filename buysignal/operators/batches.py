"""Per-micro-batch training data, batch profiles and training eligibility checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from buysignal.functions.clock import WINDOW_SECONDS, event_second, window_start
from buysignal.functions.events import event_label, has
from buysignal.functions.numbers import sum_or_zero
from buysignal.model import LearningConfig
from buysignal.operators.feature_lists import WINDOW_FEATURES, FeatureList
from buysignal.operators.features import session_aggregates, session_features
from buysignal.operators.sampling import sample_per_group
from buysignal.schemas import FEATURES
from buysignal.sources.scratch import materialize

_EVENT_COUNTS = ("n_events", "n_purchase", "n_other")


def batch_points(events: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Aggregate archived events into feature points per batch, with event counts and ``first_arrival``.

    This lets eligibility checks and training share one pass over the events. Events without a timestamp form
    a point with ``n_rows`` 0, which counts towards the batch size but has zero weight in any mean.
    """
    rows = _feature_rows_with_counts(
        events, window_seconds, F.min("arrived_at").alias("first_arrival")
    )
    return _aggregate_to_points(rows, F.min("first_arrival").alias("first_arrival"))


def build_training_rows(
    events: DataFrame, learning: LearningConfig, features: FeatureList = WINDOW_FEATURES
) -> DataFrame:
    """Build each batch's feature rows with event counts and ``n_used``, the row's weight in a gradient step.

    Without sampling, ``n_used`` equals ``n_rows``. With sampling, the sample is appended as extra rows whose other
    weights and counts are zero. Counts always come from the events, so eligibility checks work for any feature list.
    """
    if features.rows is None:
        rows = _feature_rows_with_counts(events, learning.window_seconds)
    else:
        rows = _union_batch_counts(
            features.rows(events, learning.window_seconds), features.names, events
        )
    if learning.sample_size is None:
        return rows.withColumn("n_used", col("n_rows"))
    rows = materialize(rows)
    candidates = rows.filter(col("n_rows") > 0).drop("n_rows", *_EVENT_COUNTS)
    sample = sample_per_group(
        candidates, "batch_id", learning.sample_size, learning.seed
    )
    return rows.unionByName(
        sample.withColumn("n_used", lit(1)), allowMissingColumns=True
    ).fillna(0)


def build_training_points(
    events: DataFrame, learning: LearningConfig, features: FeatureList = WINDOW_FEATURES
) -> DataFrame:
    """Aggregate the output of ``build_training_rows`` into feature points, for training that reads it repeatedly."""
    return _aggregate_to_points(
        build_training_rows(events, learning, features),
        F.sum("n_used").alias("n_used"),
        features.names,
    )


def sample_training_rows(
    events: DataFrame,
    sample_size: int,
    seed: int = 0,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` feature rows per batch, matching those a sampled gradient step uses."""
    features = materialize(session_features(events, ["batch_id"], window_seconds))
    return sample_per_group(features, "batch_id", sample_size, seed)


def profile_aggregates() -> list[Column]:
    """Return the aggregates that profile a batch from its points: counts, ``skip_reason`` and ``both_labels``.

    A batch is trainable if ``skip_reason`` is null, which requires a purchase event, an event with another
    action and a feature row. The initial fit also requires ``both_labels`` among the feature rows, as it has
    no finite solution otherwise.
    """
    n_events, n_purchase, n_other = (sum_or_zero(name) for name in _EVENT_COUNTS)
    n_rows = sum_or_zero("n_rows")
    n_positive = sum_or_zero(col("n_rows") * col("label"))
    skip_reason = (
        when(n_events == 0, "empty")
        .when((n_purchase == 0) | (n_other == 0), "one_class")
        .when(n_rows == 0, "no_features")
    )
    return [
        n_events.alias("n_events"),
        n_purchase.alias("n_purchase"),
        n_other.alias("n_other"),
        n_rows.alias("n_feature_rows"),
        skip_reason.alias("skip_reason"),
        ((n_positive > 0) & (n_positive < n_rows)).alias("both_labels"),
    ]


def batch_profiles(points: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one profile row per batch, with any extra aggregates."""
    return points.groupBy("batch_id").agg(*profile_aggregates(), *extra_aggs)


def can_cold_start() -> Column:
    """Return whether a profiled batch is eligible for the initial model fit."""
    return col("skip_reason").isNull() & col("both_labels")


def build_batch_log(
    events: DataFrame, triggers: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return each batch's ``status`` and cumulative ``update_count`` for a trainer that starts without a model.

    ``status`` is a skip reason, ``deferred``, ``cold_start`` or ``step``. ``triggers`` supplies batch ids so that
    empty batches are included. The running count covers one row per batch, regardless of event volume.
    """
    rows = _feature_rows_with_counts(events, window_seconds).unionByName(
        triggers.select("batch_id"), allowMissingColumns=True
    )
    cumulative_window = Window.orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cold_start_batch_id = F.min(when(can_cold_start(), col("batch_id"))).over(
        cumulative_window
    )
    status = coalesce(
        "skip_reason",
        when(cold_start_batch_id.isNull(), "deferred").when(
            cold_start_batch_id == col("batch_id"), "cold_start"
        ),
        lit("step"),
    )
    return (
        batch_profiles(rows)
        .select("batch_id", *_EVENT_COUNTS, "n_feature_rows", status.alias("status"))
        .withColumn(
            "update_count",
            count_if(col("status").isin("cold_start", "step")).over(cumulative_window),
        )
    )


def _feature_rows_with_counts(
    events: DataFrame, window_seconds: int, *extra_aggs: Column
) -> DataFrame:
    second = event_second(events)
    label = event_label()
    session_windows = events.groupBy(
        "batch_id", window_start(second, window_seconds), "session_id"
    ).agg(
        *session_aggregates(coalesce(second, lit(0))),
        count("*").alias("n_events"),
        count_if(label == 1).alias("n_purchase"),
        count_if(label == 0).alias("n_other"),
        *extra_aggs,
    )
    return session_windows.withColumn("n_rows", has("window_start").cast("bigint"))


def _union_batch_counts(
    rows: DataFrame, features: Sequence[str], events: DataFrame
) -> DataFrame:
    """Drop incomplete feature rows and append one zero-weight row of event counts per batch.

    Inputs without an ``action`` column are counted by their ``label`` column.
    """
    label = event_label() if "action" in events.columns else col("label")
    counts = events.groupBy("batch_id").agg(
        count("*"), count_if(label == 1), count_if(label == 0)
    )
    complete_rows = rows.dropna(subset=["label", *features]).withColumn(
        "n_rows", lit(1)
    )
    combined = complete_rows.unionByName(
        counts.toDF("batch_id", *_EVENT_COUNTS), allowMissingColumns=True
    )
    return combined.filter(has("batch_id")).fillna(0, ["n_rows"])


def _aggregate_to_points(
    rows: DataFrame, extra_agg: Column, features: Sequence[str] = FEATURES
) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_rows", *_EVENT_COUNTS))
    return rows.groupBy("batch_id", *features, "label").agg(*sums, extra_agg)
