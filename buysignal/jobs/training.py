"""Train and publish models, either online one batch at a time or with a single fit over a full archive."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit

from buysignal.jobs.serving import Serving
from buysignal.model import L2, LearningConfig, LinearModel, Model
from buysignal.operators.batches import (
    batch_points,
    batch_profiles,
    can_cold_start,
    build_training_points,
)
from buysignal.operators.feature_lists import WINDOW_FEATURES, FeatureList
from buysignal.operators.features import feature_points, session_features
from buysignal.operators.fitting import (
    fit_coefficients,
    fit_model,
    fit_report,
    label_counts,
)
from buysignal.operators.gradients import measure
from buysignal.operators.retries import first_attempts
from buysignal.schemas import FEATURES, LIVE_MODEL
from buysignal.sources.commit_table import ConcurrentWriteError
from buysignal.sources.model_store import SnapshotMetadata, ModelStore
from buysignal.sources.scratch import materialize, scratch_scope, split_by

log = logging.getLogger(__name__)


class BatchOutcome(NamedTuple):
    """Result of one batch: ``outcome`` is empty, skipped or trained, and ``detail`` is the reason or update type."""

    batch_id: int
    outcome: str
    detail: str
    n_events: int | None
    update_count: int


class OnlineTrainer:
    """Incrementally trains one stored model on the numbered batches of a named ``source``.

    If no model exists, the first eligible batch gets a full fit; each later batch applies one gradient
    step. Every snapshot records its source and batch. To keep updates idempotent, a batch is skipped
    if the store already records that batch or a later one from the same source.

    Every snapshot also records its ``features``. If the stored model's features differ in name or order,
    ``FeatureMismatchError`` is raised to avoid applying weights to the wrong features.
    """

    def __init__(
        self,
        store: ModelStore,
        source: str,
        model_id: str = LIVE_MODEL,
        learning: LearningConfig = LearningConfig(),
        features: Sequence[str] = FEATURES,
    ):
        self._store, self._learning = store, learning
        self._zeros = LinearModel((0.0,) * len(features), 0.0, tuple(features))
        self._head = store.head(model_id, source)
        self._head.model_of(features)

    @property
    def last_batch_id(self) -> int | None:
        """The ID of the source's last batch that updated the model, or None."""
        return self._head.last_batch_id

    def has_learned(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has already updated the model."""
        return self._head.has_learned(batch_id)

    def learn(
        self, batch_df: DataFrame, batch_id: int, saved_at: datetime | None = None
    ) -> BatchOutcome:
        """Train on one batch from ``build_training_rows`` or ``build_training_points`` and publish any update."""
        while True:
            self._head = self._store.refresh(self._head)
            try:
                with scratch_scope():
                    outcome, detail, n_events = self._attempt(
                        batch_df, batch_id, saved_at
                    )
            except ConcurrentWriteError:
                log.info(
                    "batch %d: the model changed meanwhile, so it is learned again",
                    batch_id,
                )
                continue
            update_count = self._head.update_count if self._head.linear_model else 0
            log.info(
                "batch %d: %s (%s), %s events, update %d",
                batch_id,
                outcome,
                detail,
                n_events,
                update_count,
            )
            return BatchOutcome(batch_id, outcome, detail, n_events, update_count)

    def _attempt(
        self, batch_df: DataFrame, batch_id: int, saved_at: datetime | None
    ) -> tuple[str, str, int | None]:
        head = self._head
        if head.has_learned(batch_id):
            return "skipped", "already_learned", None
        initial_model = head.model_of(self._zeros.features) or (
            self._zeros if self._learning.from_zeros else None
        )
        if initial_model is None:
            # Materialize because a full fit rescans the batch, which could otherwise decode raw messages again.
            batch_df = materialize(batch_df)
        measurements = measure(batch_df, [initial_model or self._zeros])
        if not measurements:
            return "empty", "no_events", 0
        (stats,) = measurements
        n_events = stats.n_events
        if stats.skip_reason is not None:
            return "skipped", stats.skip_reason, n_events

        if initial_model is not None:
            detail = "step"
            model = self._learning.step(initial_model, stats.gradient)
            metadata = SnapshotMetadata(head.update_count + 1, n_events, stats.accuracy)
        elif stats.both_labels:
            detail = "cold_start"
            model = self._zeros.moved_to(
                *fit_coefficients(batch_df, self._zeros.features)
            )
            metadata = SnapshotMetadata(1, n_events)
        else:
            return "skipped", "deferred", n_events
        if not model.is_finite:
            return "skipped", "not_finite", n_events
        counts = {"n_rows": stats.n_feature_rows, "n_positive": stats.n_positive}
        self._head = self._store.publish(
            head, model, metadata, batch_id, saved_at, **counts
        )
        return "trained", detail, n_events


def replay_training(
    events: DataFrame,
    store: ModelStore,
    model_id: str = LIVE_MODEL,
    learning: LearningConfig = LearningConfig(),
    source: str = "archive",
    features: FeatureList = WINDOW_FEATURES,
    retry_horizon: int | None = None,
) -> list[BatchOutcome]:
    """Train on archived events in ``batch_id`` order, as the streaming job would have.

    A rerun with the same ``source`` resumes after the last batch that updated the model. If ``retry_horizon`` is
    set, client retries are dropped, even when the first attempt was processed in an earlier run.
    """
    trainer = OnlineTrainer(store, source, model_id, learning, features.names)
    is_new = (
        lit(True)
        if trainer.last_batch_id is None
        else col("batch_id") > trainer.last_batch_id
    )
    with scratch_scope():
        events = (
            events.filter(is_new)
            if retry_horizon is None
            else first_attempts(events, retry_horizon, is_new)
        )
        batches = split_by(
            build_training_points(events, learning, features), "batch_id"
        )
        return [trainer.learn(points, batch_id) for batch_id, points in batches]


def ensure_model(store: ModelStore, model_id: str = LIVE_MODEL) -> None:
    """Publish a zero-initialized model if no usable model exists."""
    head = store.head(model_id)
    if head.model is None:
        store.publish(head, Model(), SnapshotMetadata(head.update_count))


def trained_snapshots(store: ModelStore, model_id: str = LIVE_MODEL) -> DataFrame:
    """Return a model's snapshots produced by training batches, with the ``meta`` struct flattened into columns."""
    trained = store.snapshots().filter(
        (col("model_id") == model_id) & col("batch_id").isNotNull()
    )
    return trained.select("*", "meta.*").drop("meta")


def training_history(
    store: ModelStore,
    model_id: str = LIVE_MODEL,
    weights: Sequence[str] = Model._fields[:-1],
) -> DataFrame:
    """Return one row per batch that updated a model: ``batch_id``, counters, named ``weights`` and intercept."""
    columns = (
        "batch_id",
        "update_count",
        "last_batch_size",
        *weight_columns(weights),
        "intercept",
        "last_accuracy",
    )
    return trained_snapshots(store, model_id).select(*columns)


def weight_columns(names: Sequence[str]) -> list[Column]:
    """Return one named column per element of a snapshot's ``weights`` array."""
    return [get("weights", index).alias(name) for index, name in enumerate(names)]


def train_then_serve(
    events: DataFrame,
    requests: DataFrame,
    store: ModelStore,
    output: str,
    model_id: str = LIVE_MODEL,
    learning: LearningConfig = LearningConfig(),
) -> DataFrame:
    """Update a stored model from archived batches, then score its requests and write the responses to ``output``.

    If no usable model exists, training starts from a zero-initialized one, which is saved only if no batch updates it.
    Returns the responses, each with the number of ``batches_trained`` in this run.
    """
    outcomes = replay_training(
        events, store, model_id, replace(learning, from_zeros=True)
    )
    ensure_model(store, model_id)
    serving = Serving(events.sparkSession, store, output)
    serving.append(requests.filter(col("model_id") == model_id))
    batches_trained = lit(sum(result.outcome == "trained" for result in outcomes)).cast(
        "bigint"
    )
    return serving.answers.read().select(
        "request_id", batches_trained.alias("batches_trained"), "purchase_probability"
    )


def cold_start(
    events: DataFrame, store: ModelStore, model_id: str = LIVE_MODEL
) -> DataFrame:
    """Fit and publish an initial model on the first eligible batch. Return one ``fit_report`` row, or no rows."""
    for range_events in _iter_expanding_batch_ranges(events):
        points = materialize(batch_points(range_events))
        if (
            first_batch := batch_profiles(points)
            .filter(can_cold_start())
            .orderBy("batch_id")
            .first()
        ):
            points = points.filter(col("batch_id") == first_batch.batch_id)
            model = fit_model(points)
            store.save(
                model_id,
                model,
                SnapshotMetadata(update_count=1, last_batch_size=first_batch.n_events),
            )
            return fit_report(points, model).withColumn(
                "batch_id", lit(first_batch.batch_id).cast("bigint")
            )
    return (
        fit_report(batch_points(events), Model())
        .withColumn("batch_id", lit(None).cast("bigint"))
        .limit(0)
    )


def refit(
    events: DataFrame, store: ModelStore, model_id: str = LIVE_MODEL, l2: float = L2
) -> DataFrame:
    """Refit and publish a model on all session windows. Return one ``fit_report`` row, or none if a class is missing.

    A trainer running against the same store continues from the new version.
    """
    points = materialize(feature_points(session_features(events)))
    n_rows, n_positive = label_counts(points)
    if not 0 < n_positive < n_rows:
        return fit_report(points, Model()).limit(0)
    model = fit_model(points, l2)
    store.save(model_id, model, SnapshotMetadata(update_count=1))
    return fit_report(points, model, l2)


def _iter_expanding_batch_ranges(
    events: DataFrame, growth_factor: int = 4
) -> Iterator[DataFrame]:
    """Yield events in exponentially growing batch ranges, so a search can stop early and needs few iterations."""
    n_batches = growth_factor
    while (
        batch_ids := events.select("batch_id")
        .dropna()
        .distinct()
        .orderBy("batch_id")
        .take(n_batches)
    ):
        yield events.filter(col("batch_id") <= batch_ids[-1].batch_id)
        events = events.filter(col("batch_id") > batch_ids[-1].batch_id)
        n_batches = n_batches * growth_factor
