"""Model store that keeps the full history of every model in one append-only table.

Each snapshot is a single row, so weights, intercept and counters are read atomically. A model's highest
version is its current state, and null weights mark a reset. The table is the only training state: after
a restart or a reset, a trainer resumes from the table's contents.
"""

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from buysignal.model import LinearModel, Model
from buysignal.schemas import FEATURES, MODEL_SNAPSHOTS
from buysignal.sources.commit_table import (
    COMPACT_EVERY,
    CommitTable,
    ConcurrentWriteError,
)

# Each snapshot also stores its feature names and provenance: either a batch from a named source, with its counts of
# feature rows and positive labels, or an operator command. ``meta_json`` holds operator-supplied metadata verbatim.
_SCHEMA = f"""{MODEL_SNAPSHOTS}, source STRING, batch_id BIGINT, command_id BIGINT, meta_json STRING,
    features ARRAY<STRING>, n_rows BIGINT, n_positive BIGINT"""


class FeatureMismatchError(ValueError):
    """Raised when a stored model's feature names or feature order differ from the trainer's."""


class SnapshotMetadata(NamedTuple):
    """Snapshot counters: batches trained on since the last fit, and the last batch's size and accuracy."""

    update_count: int | None = 0
    last_batch_size: int | None = None
    last_accuracy: float | None = None


@dataclass(frozen=True)
class StoreHead:
    """A writer's view of the store: the commit position, one model, and that model's progress through a source.

    ``linear_model`` is the snapshot with its feature names, or None if it cannot be used for scoring.
    """

    model_id: str
    source: str | None = None
    next_commit: int = 0
    highest_version: int = 0
    update_count: int = 0
    last_batch_id: int | None = None
    own_version: int | None = None
    linear_model: LinearModel | None = None

    @property
    def model(self) -> Model | None:
        """The snapshot as a clicks-and-seconds model, or None if it is unusable or requires other features."""
        return self.linear_model and self.linear_model.for_requests()

    def model_of(self, features: Sequence[str]) -> LinearModel | None:
        """Return the snapshot, raising ``FeatureMismatchError`` unless its features match ``features`` exactly."""
        if self.linear_model and self.linear_model.features != tuple(features):
            stored = ", ".join(self.linear_model.features)
            expected = ", ".join(features)
            raise FeatureMismatchError(
                f"{self.model_id} has the features {stored}, not {expected}; reset it or use a new id"
            )
        return self.linear_model

    def has_learned(self, batch_id: int) -> bool:
        """Return whether this batch from the source, or a later one, has already updated the model."""
        return self.last_batch_id is not None and batch_id <= self.last_batch_id


class ModelStore:
    """A model store backed by the directory ``path``. A missing directory is treated as an empty store.

    A plain Parquet table of snapshots can be used as a read-only store. To modify it, ``add`` it to a new store.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = CommitTable(spark, path, _SCHEMA, COMPACT_EVERY, may_free=True)

    def snapshots(self) -> DataFrame:
        """Return all snapshots published so far. Call again to pick up later ones."""
        return self.table.read().drop("commit")

    def add(self, snapshots_df: DataFrame, commit: int | None = None) -> None:
        """Append snapshots that are already versioned, such as another store's history.

        If the versions were derived from this store, pass the ``commit`` that was next at that time.
        ``ConcurrentWriteError`` is then raised if the store has changed since.
        """
        missing_fields = [
            field
            for field in self.table.schema
            if field.name not in snapshots_df.columns
        ]
        aligned_df = snapshots_df.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in missing_fields}
        )
        commit = self.table.next_commit() if commit is None else commit
        self._refuse_plain_table(commit)
        if not self.table.write(aligned_df, commit):
            raise ConcurrentWriteError(
                f"{self.table.path} changed while snapshots were being added"
            )

    def rewrite(
        self, select_snapshots: Callable[[DataFrame], DataFrame | None]
    ) -> None:
        """Retain only the selected snapshots via ``CommitTable.rewrite``. Each model's latest must be among them."""
        self._refuse_plain_table(self.table.next_commit())
        self.table.rewrite(select_snapshots)

    def head(self, model_id: str, source: str | None = None) -> StoreHead:
        """Read the current state of a model."""
        head = StoreHead(model_id, source, self.table.next_commit())
        if not self.table.exists():
            return head
        is_target_model = col("model_id") == model_id
        state = struct(
            "version", "weights", "intercept", "features", "meta.update_count"
        )
        max_version, latest, last_batch_id = (
            self.table.read()
            .filter(col("commit").isNull() | (col("commit") < head.next_commit))
            .agg(
                F.max("version"),
                max_by(state, when(is_target_model, col("version"))),
                F.max(
                    when(
                        is_target_model & (col("source") == lit(source)),
                        col("batch_id"),
                    )
                ),
            )
            .first()
        )
        head = replace(
            head, highest_version=max_version or 0, last_batch_id=last_batch_id
        )
        if latest is None:
            return head
        model = _build_valid_model(latest.weights, latest.intercept, latest.features)
        return replace(
            head,
            update_count=latest.update_count or 0,
            own_version=latest.version,
            linear_model=model,
        )

    def refresh(self, head: StoreHead) -> StoreHead:
        """Reload ``head`` if there are new commits; otherwise return it as is, without running a Spark job."""
        return (
            head
            if self.table.next_commit() == head.next_commit
            else self.head(head.model_id, head.source)
        )

    def publish(
        self,
        head: StoreHead,
        model: Model | LinearModel | None,
        meta: SnapshotMetadata = SnapshotMetadata(),
        batch_id: int | None = None,
        saved_at: datetime | None = None,
        **extra_columns: Any,
    ) -> StoreHead:
        """Write the next version after ``head`` and return the new head. ``saved_at`` defaults to now.

        Passing None as ``model`` records a reset, and ``extra_columns`` populates additional columns. Raises
        ``ConcurrentWriteError`` if this model has changed since ``head`` was read, so an update computed from
        stale state is never committed. Conflicts with writers of other models are retried at a later commit.
        """
        if model is not None and not model.is_finite:
            raise ValueError(f"refusing to publish a model that is not finite: {model}")
        if (
            model is not None
            and model.features is not None
            and not _has_unique_feature_per_weight(model.features, model.weights)
        ):
            raise ValueError(
                f"refusing to publish a model without one name of its own for each weight: {model}"
            )
        self._refuse_plain_table(head.next_commit)
        saved_at = saved_at or datetime.now(timezone.utc)
        record = {
            "model_id": head.model_id,
            "saved_at": saved_at,
            "source": head.source,
            "batch_id": batch_id,
        }
        if model is not None:
            record.update(
                weights=list(model.weights),
                intercept=model.intercept,
                meta=meta._asdict(),
            )
            record.update(features=model.features, **extra_columns)
        while not self.table.write_record(
            record | {"version": head.highest_version + 1}, head.next_commit
        ):
            expected_version = head.own_version
            head = self.head(head.model_id, head.source)
            if head.own_version != expected_version:
                raise ConcurrentWriteError(
                    f"{head.model_id} changed in {self.table.path} while it was being updated"
                )
        return replace(
            head,
            linear_model=model
            and _build_valid_model(model.weights, model.intercept, model.features),
            next_commit=head.next_commit + 1,
            highest_version=head.highest_version + 1,
            own_version=head.highest_version + 1,
            update_count=meta.update_count or 0,
            last_batch_id=head.last_batch_id if batch_id is None else batch_id,
        )

    def save(
        self,
        model_id: str,
        model: Model | LinearModel | None,
        meta: SnapshotMetadata = SnapshotMetadata(),
        **extra_columns: Any,
    ) -> None:
        """Create or replace a model, retrying on write conflicts with its trainer."""
        while True:
            with suppress(ConcurrentWriteError):
                self.publish(self.head(model_id), model, meta, **extra_columns)
                return

    def reset(self, model_id: str) -> None:
        """Reset a model. Readers see no model, and its trainer cold-starts on the next eligible batch."""
        self.save(model_id, None)

    def _refuse_plain_table(self, commit: int) -> None:
        # Spark reads either a directory's top-level files or its partitions, so a first commit would hide the table.
        if (
            commit == 0
            and self.table.exists()
            and not self.table.read().filter("commit IS NULL").isEmpty()
        ):
            raise ValueError(
                f"{self.table.path} is a plain table of snapshots; import it into a new store"
            )


def _build_valid_model(
    weights: Sequence | None, intercept: float | None, features: Sequence[str] | None
) -> LinearModel | None:
    if weights is None:
        return None
    if features is None:
        weights = weights[: len(FEATURES)]
        features = FEATURES
    model = LinearModel(tuple(weights), intercept, tuple(features))
    return (
        model
        if model.is_finite and _has_unique_feature_per_weight(features, weights)
        else None
    )


def _has_unique_feature_per_weight(features: Sequence[str], weights: Sequence) -> bool:
    return len(set(features)) == len(features) == len(weights)
