"""Scheduled retraining with a release gate: a candidate is promoted only if it beats the live model on recent traffic."""

import json
import logging
from contextlib import suppress
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from buysignal.functions.clock import MICROS_PER_SECOND
from buysignal.model import L2, Model
from buysignal.operators.features import (
    SESSION_WINDOW_KEYS,
    feature_points,
    session_aggregates,
    assign_windows,
)
from buysignal.operators.fitting import fit_model, fit_report, label_counts
from buysignal.schemas import LIVE_MODEL
from buysignal.sources.commit_table import CommitTable, ConcurrentWriteError
from buysignal.sources.model_store import SnapshotMetadata, ModelStore
from buysignal.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

HELD_OUT_SECONDS = 3600

_DECISION_SCHEMA = """
    n_train BIGINT, n_test BIGINT, w_clicks DOUBLE, w_time DOUBLE, intercept DOUBLE, candidate_loss DOUBLE,
    live_version BIGINT, live_loss DOUBLE, promoted BOOLEAN, serving_loss DOUBLE, decided_at TIMESTAMP"""


class ReleaseGate:
    """Evaluates candidate models against a stored model and records each decision in the ``decisions`` table."""

    def __init__(
        self, store: ModelStore, decisions_path: str, model_id: str = LIVE_MODEL
    ):
        self.decisions = CommitTable(
            store.table.spark, decisions_path, _DECISION_SCHEMA
        )
        self._store, self._model_id = store, model_id

    def retrain(
        self, events: DataFrame, held_out: int = HELD_OUT_SECONDS, l2: float = L2
    ) -> DataFrame:
        """Train and evaluate a candidate, using the last ``held_out`` seconds of arrivals as the holdout set.

        The candidate is published if its holdout log loss is lower than the current version's, or if that version
        cannot score. Otherwise the store is unchanged. Returns the decision, with the ``serving_loss`` of the model
        that is live afterwards. The result is empty if there are no holdout rows or the training set lacks either class.
        """
        self._record_interrupted_promotion()
        with scratch_scope():
            points = materialize(split_train_test(events, held_out))
            train_df = points.filter(~col("held_out"))
            test_df = points.filter("held_out")
            (n_train, n_positive), (n_test, _) = label_counts(train_df), label_counts(
                test_df
            )
            if not (n_test and 0 < n_positive < n_train):
                return self.decisions.read().drop("commit").limit(0)
            candidate = fit_model(train_df, l2)
            candidate_summary = {
                "n_train": n_train,
                "n_test": n_test,
                **candidate._asdict(),
            }
            decision = self._decide(
                candidate,
                candidate_summary | {"candidate_loss": _loss(test_df, candidate)},
                test_df,
            )
            return self._record(
                decision, _loss(test_df, self._store.head(self._model_id).model)
            )

    def _decide(
        self, candidate: Model, candidate_summary: dict, test_df: DataFrame
    ) -> dict:
        """Promote the candidate only over the exact version it beat. On a write conflict, retry against the new version."""
        while True:
            head = self._store.head(self._model_id, self._source())
            live_loss = _loss(test_df, head.model)
            promoted = (
                live_loss is None or live_loss > candidate_summary["candidate_loss"]
            )
            decision = candidate_summary | {
                "live_version": head.own_version,
                "live_loss": live_loss,
                "promoted": promoted,
            }
            with suppress(ConcurrentWriteError):
                if promoted:
                    # Encode the decision as a string so the JSON stays valid if a diverged model has infinite loss.
                    meta_json = json.dumps(
                        {"update_count": 1, "release": json.dumps(decision)}
                    )
                    self._store.publish(
                        head,
                        candidate,
                        SnapshotMetadata(update_count=1),
                        meta_json=meta_json,
                    )
                return decision

    def _record(self, decision: dict, serving_loss: float | None) -> DataFrame:
        commit = self.decisions.next_commit()
        record = decision | {
            "serving_loss": serving_loss,
            "decided_at": datetime.now(timezone.utc),
        }
        if not self.decisions.write_record(record, commit):
            raise ConcurrentWriteError(
                f"{self.decisions.path} is being written by another job"
            )
        log.info("decision %d: %s", commit, decision)
        return self.decisions.read_commit(commit)

    def _record_interrupted_promotion(self) -> None:
        """Recover the decision from the promoted snapshot's metadata if a previous run failed before recording it."""
        if (
            promoted_snapshot := self._store.snapshots()
            .filter(col("source") == self._source())
            .first()
        ):
            decision = json.loads(json.loads(promoted_snapshot.meta_json)["release"])
            self._record(decision, decision["candidate_loss"])

    def _source(self) -> str:
        return f"decision {self.decisions.next_commit()} in {self.decisions.path}"


def split_train_test(events: DataFrame, held_out: int = HELD_OUT_SECONDS) -> DataFrame:
    """Return feature points, flagged ``held_out`` if their window has an event in the last ``held_out`` seconds of arrivals."""
    arrival_micros = unix_micros("arrived_at")
    cutoff = (
        events.agg(F.max(arrival_micros)).first()[0] or 0
    ) - held_out * MICROS_PER_SECOND
    is_held_out = (F.max(arrival_micros) > cutoff).alias("held_out")
    features = (
        assign_windows(events)
        .groupBy(*SESSION_WINDOW_KEYS)
        .agg(*session_aggregates(col("second")), is_held_out)
    )
    return feature_points(features, ["held_out"])


def _loss(points: DataFrame, model: Model | None) -> float | None:
    return None if model is None else fit_report(points, model).first().log_loss
