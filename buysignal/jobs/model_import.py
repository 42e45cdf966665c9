"""Import models from JSON documents, to restore a backup or migrate from another store or system."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    forall,
    get,
    lit,
    when,
)

from buysignal.functions.json_fields import with_json_object
from buysignal.functions.json_text import json_members
from buysignal.functions.numbers import is_finite
from buysignal.jobs.commands import add_next_versions
from buysignal.operators.joins import lookup_join
from buysignal.operators.snapshots import export_documents
from buysignal.operators.validation import validate_commands
from buysignal.sources.model_store import ModelStore
from buysignal.sources.scratch import materialize, scratch_scope

# The export columns read by an import. Null ``features`` default to clicks and time on page.
MODEL_DOCUMENTS = "model_id STRING, document STRING, features ARRAY<STRING>"

_INPUT_COLUMNS = ("model_id", "document", "features")
_SNAPSHOT_COLUMNS = ("weights", "intercept", "meta", "meta_json")


def import_models(documents: DataFrame, store: ModelStore) -> DataFrame:
    """Import each valid document as its model's current version in a single commit, and return the rejected ones.

    The import is idempotent: a model whose export already matches gets no new version. Models without a valid
    document are unchanged. If the store is modified concurrently, ``ConcurrentWriteError`` is raised and nothing is
    written. Documents do not record which batches a model was trained on, so a trainer relies on its checkpoint.
    """
    validated = validate_documents(documents)
    version_cols = {"version": lit(0), "saved_at": lit(datetime.now(timezone.utc))}
    accepted = (
        validated.filter(col("reason").isNull())
        .select("model_id", "features", *_SNAPSHOT_COLUMNS)
        .withColumns(version_cols)
    )
    with scratch_scope():
        commit = store.table.next_commit()
        changed = export_documents(accepted).subtract(
            export_documents(store.snapshots())
        )
        add_next_versions(
            accepted.join(changed.select("model_id"), "model_id", "left_semi"),
            "model_id",
            store,
            commit,
        )
    return validated.filter(col("reason").isNotNull()).select(*_INPUT_COLUMNS, "reason")


def validate_documents(documents: DataFrame) -> DataFrame:
    """Return the distinct ``MODEL_DOCUMENTS`` rows with their parsed snapshot and first rejection ``reason``, or null.

    The reason names the invalid field. ``model_id`` must be non-null, ``document`` a single JSON object, ``weights`` an
    array of finite numbers, ``intercept`` a finite number, ``meta`` an object or absent, and ``features`` null or one
    unique name per weight. Other keys are ignored, and duplicate keys use the last value. Conflicting documents for the
    same model have no ordering, so they are all rejected as ``ambiguous``.
    """
    parsed = with_json_object(
        documents.select(*_INPUT_COLUMNS).distinct(), col("document"), [], "object"
    )
    is_object = col("object").isNotNull()
    members = json_members(
        when(is_object, col("document")), ("weights", "intercept", "meta")
    )
    save_commands = parsed.select(
        *_INPUT_COLUMNS, is_object.alias("is_object"), members.alias("parts")
    ).withColumns(
        {
            "command": lit("save_state"),
            "weights_json": get("parts", 0),
            "intercept_text": get("parts", 1),
            "meta_json": coalesce(get("parts", 2), lit("{}")),
        }
    )
    snapshots = materialize(
        validate_commands(save_commands).select(
            *_INPUT_COLUMNS, "is_object", *_SNAPSHOT_COLUMNS
        )
    )
    n_weights = array_size("weights")
    n_names = array_size(array_distinct(array_compact("features")))
    failure_conditions = {
        "model_id": col("model_id").isNull(),
        "document": ~col("is_object"),
        "weights": ~forall("weights", is_finite).eqNullSafe(True),
        "intercept": col("intercept").isNull(),
        "meta": col("meta").isNull(),
        "features": (n_names != n_weights) | (array_size("features") != n_weights),
        "ambiguous": col("same_id.count") > 1,
    }
    reason = coalesce(
        *(when(condition, name) for name, condition in failure_conditions.items())
    )
    with_counts = lookup_join(
        snapshots, snapshots.groupBy("model_id").count(), ["model_id"], "same_id"
    )
    return with_counts.select(
        *_INPUT_COLUMNS, *_SNAPSHOT_COLUMNS, reason.alias("reason")
    )
