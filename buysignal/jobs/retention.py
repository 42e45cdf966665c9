"""Archive old snapshots so that a model store stays fast even when it is written to every few seconds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros

from buysignal.functions.clock import MICROS_PER_SECOND
from buysignal.functions.events import has
from buysignal.sources.commit_table import filter_new_records
from buysignal.sources.model_store import ModelStore
from buysignal.sources.scratch import materialize, scratch_scope

RETENTION_SECONDS = 3600


def archive_snapshots(
    store: ModelStore, archive: ModelStore, retention: int = RETENTION_SECONDS
) -> None:
    """Move the snapshots that ``with_retention_flag`` does not retain to ``archive``, a regular model store.

    Snapshots are first added to the archive, then removed from the store atomically, so readers and trainers can run
    concurrently. An interrupted run may leave snapshots in both stores; rerunning completes the move.
    """
    if retention < 0 or store.table.path == archive.table.path:
        raise ValueError(
            "the retention cannot be negative, and the archive must not be the store itself"
        )

    def archive_expired(snapshots: DataFrame) -> DataFrame | None:
        flagged = materialize(with_retention_flag(snapshots, retention))
        expired = flagged.filter(~col("kept"))
        if expired.isEmpty():
            return None
        if not (
            unarchived := filter_new_records(expired, "version", archive.table)
        ).isEmpty():
            archive.add(unarchived)
        return flagged.filter("kept")

    with scratch_scope():
        store.rewrite(archive_expired)


def with_retention_flag(
    snapshots: DataFrame, retention: int = RETENTION_SECONDS
) -> DataFrame:
    """Add a ``kept`` flag to a store's snapshots, using a cutoff ``retention`` seconds before the latest snapshot.

    Snapshots saved after the cutoff are retained, along with each model's active snapshot at the cutoff, even if it
    is a reset. Lookups from the cutoff onward are therefore unaffected. Each model's latest snapshot per batch source
    and latest command snapshot are also retained, as they are the store's only record for idempotency checks.
    """
    saved_micros = unix_micros("saved_at")
    is_recent = (
        saved_micros
        > (snapshots.agg(F.max(saved_micros)).first()[0] or 0)
        - retention * MICROS_PER_SECOND
    )

    def get_latest_versions(df: DataFrame, *group_cols: str) -> DataFrame:
        return (
            df.groupBy("model_id", *group_cols)
            .agg(F.max("version").alias("version"))
            .select("version")
        )

    required_versions = (
        get_latest_versions(snapshots.filter(~is_recent))
        .union(get_latest_versions(snapshots.filter(has("batch_id")), "source"))
        .union(get_latest_versions(snapshots.filter(has("command_id"))))
    )
    flagged = snapshots.join(
        required_versions.distinct().withColumn("kept", lit(True)), "version", "left"
    )
    return flagged.withColumn("kept", coalesce("kept", is_recent, lit(True)))


def read_full_history(store: ModelStore, archive: ModelStore) -> DataFrame:
    """Return each snapshot exactly once, even during archiving, with ``kept`` true if it is still in the store."""
    retained = store.snapshots()
    archived = archive.snapshots().join(
        retained.select("version"), "version", "left_anti"
    )
    return retained.withColumn("kept", lit(True)).unionByName(
        archived.withColumn("kept", lit(False))
    )
