"""Model store queries: current state, version history and admin commands."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from buysignal.jobs.commands import apply_commands, get_current_models, export_models
from buysignal.jobs.model_import import import_models
from buysignal.jobs.retention import archive_snapshots, read_full_history
from buysignal.operators import snapshots
from buysignal.plans.inputs import (
    copy_model_store,
    model_snapshots,
    prediction_requests,
)
from buysignal.sources.model_store import ModelStore
from buysignal.sources.scratch import new_run_folder
from buysignal.sources.tables import read_table


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existence flag, current weights and counters of every stored or requested model."""
    metrics = snapshots.model_metrics(
        model_snapshots(spark, data_dir), prediction_requests(spark, data_dir)
    )
    weights = col("weights")
    return metrics.select(
        "model_id",
        "model_exists",
        "update_count",
        "last_accuracy",
        "last_batch_size",
        weights["clicks_in_session"].alias("w_clicks"),
        weights["time_on_page"].alias("w_time"),
        "intercept",
    )


def apply_model_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending save and reset commands to a copy of the store and return the remaining models."""
    run_dir = new_run_folder(spark, "commands")
    store = copy_model_store(spark, data_dir, f"{run_dir}/models")
    apply_commands(read_table(spark, data_dir, "model_commands"), store, run_dir)
    return get_current_models(store)


def export_model_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending commands to a copy of the store and return each model as JSON, including all metadata."""
    run_dir = new_run_folder(spark, "export")
    store = copy_model_store(spark, data_dir, f"{run_dir}/models")
    apply_commands(read_table(spark, data_dir, "model_commands"), store, run_dir)
    return export_models(store, f"{run_dir}/export").select(
        "model_id", col("document").alias("snapshot"), "meta_keys"
    )


def restore_exported_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending commands, export the models and import them into a new store; return each import result."""
    run_dir = new_run_folder(spark, "restore")
    store = copy_model_store(spark, data_dir, f"{run_dir}/models")
    restored_store = ModelStore(spark, f"{run_dir}/restored")
    apply_commands(read_table(spark, data_dir, "model_commands"), store, run_dir)
    rejected = import_models(
        export_models(store, f"{run_dir}/export"), restored_store
    ).select("model_id", "reason")
    models = get_current_models(restored_store).select(
        "model_id", "weights", "intercept", "update_count", "last_batch_size"
    )
    return models.unionByName(rejected, allowMissingColumns=True)


def compact_model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the store to what the last hour's lookups need; return all snapshots with a ``kept`` flag."""
    run_dir = new_run_folder(spark, "retention")
    store = copy_model_store(spark, data_dir, f"{run_dir}/models")
    archive = ModelStore(spark, f"{run_dir}/archive")
    archive_snapshots(store, archive)
    columns = (
        "version",
        "kept",
        "model_id",
        "saved_at",
        "weights",
        "intercept",
        "meta.*",
    )
    return read_full_history(store, archive).select(*columns)


def weight_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each model's weights and intercept between consecutive usable versions."""
    return snapshots.weight_drift(model_snapshots(spark, data_dir))


def probe_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score seven fixed probe inputs with every model version to track changes in the response curve."""
    return snapshots.probe_responses(model_snapshots(spark, data_dir))
