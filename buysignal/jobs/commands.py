"""Apply admin commands to the model store and export the resulting models."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from buysignal.model import LinearModel
from buysignal.operators.ordered import with_running_aggregates, total
from buysignal.operators.snapshots import current, export_documents
from buysignal.operators.validation import validate_commands
from buysignal.schemas import MODEL_COMMANDS
from buysignal.sources.commit_table import CommitTable, filter_new_records
from buysignal.sources.model_store import SnapshotMetadata, ModelStore
from buysignal.sources.scratch import materialize, scratch_scope
from buysignal.sources.tables import create_local_df

_REJECTED_SCHEMA = f"{MODEL_COMMANDS}, reason STRING"
_EXPORT_SCHEMA = (
    "model_id STRING, document STRING, meta_keys ARRAY<STRING>, features ARRAY<STRING>"
)


def apply_commands(commands: DataFrame, store: ModelStore, output: str) -> None:
    """Apply ``save_state`` and ``reset`` commands in ``command_id`` order.

    Each command replaces the entire snapshot, so only the latest command per model is written, all in a single
    commit. Snapshots record their ``command_id``, so previously applied commands are skipped.
    Invalid and unknown commands are written to ``<output>/rejected`` and the resulting models to ``<output>/export``.
    """
    spark = commands.sparkSession
    with scratch_scope():
        validated = materialize(validate_commands(commands))
        rejected_table = CommitTable(spark, f"{output}/rejected", _REJECTED_SCHEMA)
        new_rejects = filter_new_records(
            validated.filter(col("errors") != ""), "command_id", rejected_table
        )
        if not new_rejects.isEmpty():
            rejected_table.append(new_rejects.withColumnRenamed("errors", "reason"))
        _write_last_commands(
            validated.filter((col("errors") == "") & (col("command") != "ping")), store
        )
    export_models(store, f"{output}/export")


def save_model(
    store: ModelStore,
    model_id: str,
    weights: Sequence[float],
    intercept: float,
    meta_json: str = "{}",
    features: Sequence[str] | None = None,
) -> None:
    """Save a model directly, as a ``save_state`` command would, with any number of weights and the metadata unchanged.

    Correctly typed metadata counters propagate to the metrics and the trainer. Invalid arguments raise ValueError.
    """
    arguments = {
        "weights_json": json.dumps(list(weights)),
        "intercept_text": str(intercept),
        "meta_json": meta_json,
    }
    command = create_local_df(
        store.table.spark, MODEL_COMMANDS, [{"command": "save_state", **arguments}]
    )
    validated = validate_commands(command).first()
    if validated.errors:
        raise ValueError(f"cannot save {model_id}: bad {validated.errors}")
    model = LinearModel(
        tuple(map(float, weights)),
        float(intercept),
        None if features is None else tuple(features),
    )
    store.save(model_id, model, SnapshotMetadata(*validated.meta), meta_json=meta_json)


def export_models(store: ModelStore, path: str) -> DataFrame:
    """Write and return the ``export_documents`` of the current models. Writes at most once per store commit."""
    export_table = CommitTable(store.table.spark, path, _EXPORT_SCHEMA)
    commit = store.table.next_commit()
    export_table.write(export_documents(store.snapshots()), commit)
    return export_table.read_commit(commit)


def get_current_models(store: ModelStore) -> DataFrame:
    """Return the current snapshot of each model that has one, with the ``command_id`` that wrote it, if any."""
    models = current(store.snapshots()).filter(col("weights").isNotNull())
    return models.select("model_id", "command_id", "weights", "intercept", "meta.*")


def add_next_versions(
    snapshots: DataFrame, order_col: str, store: ModelStore, commit: int
) -> None:
    """Add any snapshots to the store with sequential versions after its highest one, ordered by the unique ``order_col``."""
    pending = materialize(snapshots)
    if pending.isEmpty():
        return
    max_version = store.snapshots().agg(F.max("version")).first()[0] or 0
    numbered = with_running_aggregates(
        pending, [], [order_col], inclusive=True, place=total(lit(1))
    )
    store.add(numbered.withColumn("version", col("place") + max_version), commit)


def _write_last_commands(commands: DataFrame, store: ModelStore) -> None:
    commit = store.table.next_commit()
    history = store.snapshots()
    meta_json = when(col("meta").isNotNull(), col("meta_json")).alias("meta_json")
    snapshot = struct(
        "command_id",
        col("issued_at").alias("saved_at"),
        "weights",
        "intercept",
        "meta",
        meta_json,
    )
    latest = (
        commands.groupBy("model_id")
        .agg(max_by(snapshot, "command_id").alias("last"))
        .select("model_id", "last.*")
    )
    applied = history.groupBy("model_id").agg(F.max("command_id").alias("applied"))
    is_pending = col("applied").isNull() | (col("command_id") > col("applied"))
    add_next_versions(
        latest.join(applied, "model_id", "left").filter(is_pending),
        "command_id",
        store,
        commit,
    )
