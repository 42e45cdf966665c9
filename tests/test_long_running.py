"""Tests for long-running and concurrent jobs: the data they scan and how they share the model store."""

import shutil
from collections import Counter

import pytest

from buysignal.functions.events import is_late
from buysignal.jobs import feature_tables, training
from buysignal.jobs.feature_tables import HourlyFeatures
from buysignal.jobs.training import OnlineTrainer, replay_training
from buysignal.model import LearningConfig, Model
from buysignal.operators.batches import build_training_rows
from buysignal.operators.features import session_features
from buysignal.sources.commit_table import CommitTable, filter_new_records
from buysignal.sources.filesystem import FileSystem
from buysignal.sources.model_store import ModelStore
from buysignal.sources.tables import create_local_df
from buysignal.streaming.merged import LiveSessionScores
from tests.support import (
    T0,
    at,
    event,
    make_events_df,
    get_physical_plan,
    collect_sorted_rows,
    session,
)


def train_with_concurrent_writer(spark, store, monkeypatch, concurrent_write) -> int:
    """Train on one batch, injecting a write during its first evaluation, and return the number of evaluations."""
    measure_calls = []
    original_measure = training.measure

    def measure_with_concurrent_write(rows, models):
        if not measure_calls:
            concurrent_write()
        measure_calls.append(models)
        return original_measure(rows, models)

    monkeypatch.setattr(training, "measure", measure_with_concurrent_write)
    training_df = build_training_rows(
        make_events_df(spark, session("s", 2, 10, True)), LearningConfig()
    )
    assert (
        OnlineTrainer(store, "test", learning=LearningConfig(learning_rate=1))
        .learn(training_df, 0)
        .outcome
        == "trained"
    )
    return len(measure_calls)


def test_concurrent_write_to_other_model_does_not_reevaluate_batch(
    spark, store, monkeypatch
):
    store.save("live", Model())
    assert (
        train_with_concurrent_writer(
            spark,
            store,
            monkeypatch,
            lambda: [store.save("shadow", Model()) for _ in range(2)],
        )
        == 1
    )
    assert collect_sorted_rows(store.snapshots(), "version", "model_id") == [
        (1, "live"),
        (2, "shadow"),
        (3, "shadow"),
        (4, "live"),
    ]


def test_concurrent_write_to_same_model_reevaluates_batch(spark, store, monkeypatch):
    store.save("live", Model(9.0, 9.0, 9.0))
    assert (
        train_with_concurrent_writer(
            spark, store, monkeypatch, lambda: store.save("live", Model())
        )
        == 2
    )
    assert store.head("live").model == (1.0, 5.0, 0.5)


def test_reset_succeeds_after_commit_conflict_with_trainer(spark, store, monkeypatch):
    trainer_store = ModelStore(spark, store.table.path)
    original_write_record = store.table.write_record

    def write_with_initial_conflict(record: dict, commit: int) -> bool:
        if commit == 0:
            trainer_store.save("live", Model())
        return original_write_record(record, commit)

    monkeypatch.setattr(store.table, "write_record", write_with_initial_conflict)
    store.reset("live")
    assert collect_sorted_rows(store.snapshots(), "version", "intercept") == [
        (1, 0.0),
        (2, None),
    ]


def test_resuming_from_reset_publishes_one_snapshot_per_trained_batch(spark, store):
    store.reset("live")
    events = [event("s", "view", 0, batch=0), *session("s", 2, 10, True, batch=1)]
    replay_training(
        make_events_df(spark, events),
        store,
        learning=LearningConfig(learning_rate=1, from_zeros=True),
    )
    assert collect_sorted_rows(store.snapshots(), "version", "batch_id", "weights") == [
        (1, None, None),
        (2, 1, [1.0, 5.0]),
    ]


def test_reading_current_session_scores_does_not_scan_window_history(
    spark, tmp_path, store
):
    store.save("live", Model())
    scores = LiveSessionScores(spark, store, str(tmp_path / "scores"), compact_every=2)
    for batch_id, offsets in enumerate([[0, 4000], [8000], [8001, 1], [2], [8005]]):
        clicks = [("click", "s", T0 + offset) for offset in offsets]
        scores.apply(
            create_local_df(
                spark, "action STRING, session_id STRING, event_seconds BIGINT", clicks
            ),
            batch_id,
        )
    assert collect_sorted_rows(scores.read()) == [("s", T0 + 7800, 3, 5, False, 0.5)]
    assert all(
        "/summary/" in file or "commit=4" in file for file in scores.read().inputFiles()
    )


def test_compaction_does_not_rewrite_inactive_session_scores(spark, tmp_path, store):
    store.save("live", Model())
    scores = LiveSessionScores(spark, store, str(tmp_path / "scores"), compact_every=1)
    rows_written = []
    for hour in range(3):
        clicks = [("click", f"{hour}-{i}", T0 + 3600 * hour) for i in range(20)]
        scores.apply(
            create_local_df(
                spark, "action STRING, session_id STRING, event_seconds BIGINT", clicks
            ),
            hour,
        )
        files = (tmp_path / f"scores/_buckets/through={hour}").rglob("*.parquet")
        rows_written.append(spark.read.parquet(*map(str, files)).count())
    assert rows_written == [40, 40, 40] and scores.read().count() == 60


def test_file_operations_per_publish_do_not_grow_with_commit_count(
    spark, store, monkeypatch
):
    calls = Counter()
    calls_by_commit = {}
    head = store.head("live")

    def wrap_with_counter(name: str):
        operation = getattr(FileSystem, name)
        return lambda *args: calls.update([name]) or operation(*args)

    for name in ("exists", "partition_values", "read_bytes"):
        monkeypatch.setattr(FileSystem, name, wrap_with_counter(name))
    for commit in range(1011):
        head = store.publish(store.refresh(head), Model(intercept=float(commit)))
        calls_by_commit[commit] = dict(calls)
        calls.clear()
    assert (
        calls_by_commit[10] == calls_by_commit[1010]
        and calls_by_commit[399] == calls_by_commit[999]
    )
    assert not any(
        "partition_values" in operations
        for commit, operations in calls_by_commit.items()
        if commit
    )
    assert (
        ModelStore(spark, store.table.path).table.next_commit() == 1011
        and calls["exists"] < 20
    )
    assert (
        store.head("live").model.intercept == 1010 and store.snapshots().count() == 1011
    )


@pytest.mark.parametrize("removed", ["commit=*", "_marks"])
def test_commit_numbering_continues_after_deleting_compacted_commits_or_high_water_marks(
    spark, tmp_path, removed
):
    table = CommitTable(spark, str(tmp_path), "id BIGINT", compact_every=2)
    for commit in (-3, 1, 5, 6):
        table.write_record({"id": commit}, commit)
    for folder in tmp_path.glob(removed):
        shutil.rmtree(folder)
    reopened = CommitTable(spark, str(tmp_path), "id BIGINT", compact_every=2)
    assert (
        not reopened.write_record({"id": 0}, 6)
        and reopened.append(spark.range(7, 8)) == 7
    )
    assert collect_sorted_rows(reopened.read()) == [
        (commit, commit) for commit in (-3, 1, 5, 6, 7)
    ]
    assert collect_sorted_rows(reopened.read_commit(5)) == [(5,)]


def test_deduplication_scans_older_compactions_only_for_old_ids(spark, tmp_path):
    table = CommitTable(
        spark, str(tmp_path), "id BIGINT", compact_every=2, id_column="id"
    )
    for commit in range(9):
        table.write_record({"id": commit}, commit)
    new_df, late_df = (
        filter_new_records(spark.range(min_id, 11), "id", table) for min_id in (6, 5)
    )
    assert collect_sorted_rows(new_df) == collect_sorted_rows(late_df) == [(9,), (10,)]
    scanned_partitions = [
        {file.split("/")[-2] for file in df.inputFiles()} for df in (new_df, late_df)
    ]
    assert (
        scanned_partitions[0] == {"through=7", "commit=8"}
        and len(scanned_partitions[1]) == 5
    )


def test_late_event_correction_reads_only_affected_hour(spark, tmp_path, monkeypatch):
    on_time_events = [event("s", "click", 3600 * hour) for hour in range(4)]
    make_events_df(
        spark, [*on_time_events, event("s", "click", 7201, arrived_at=at(9000))]
    ).write.parquet(str(tmp_path / "in"))
    events_df = spark.read.parquet(str(tmp_path / "in"))
    table = HourlyFeatures(spark, str(tmp_path / "features"))
    table.write(session_features(events_df.filter(~is_late())))
    materialized_dfs = []
    original_materialize = feature_tables.materialize
    monkeypatch.setattr(
        feature_tables,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    assert collect_sorted_rows(
        table.correct(events_df), "window_start", "old_clicks", "clicks_in_session"
    ) == [(T0 + 7200, 1, 2)]
    corrected_df, comparison_df = materialized_dfs
    assert "GreaterThanOrEqual(event_time" in get_physical_plan(corrected_df)
    stored_files = [file for file in comparison_df.inputFiles() if "/features/" in file]
    assert stored_files and all(
        f"hour_start={T0 + 7200}" in file for file in stored_files
    )
