"""Tests for model export, snapshot retention and model promotion. All models and events are synthetic."""

import json
import math
from decimal import Decimal
from functools import partial

import pytest
from hypothesis import given
from hypothesis import strategies as st

from buysignal.functions.json_text import normalize_json_text
from buysignal.jobs import release
from buysignal.jobs.commands import apply_commands, export_models, save_model
from buysignal.jobs.release import ReleaseGate
from buysignal.jobs.retention import archive_snapshots, read_full_history
from buysignal.model import Model
from buysignal.plans import models, training
from buysignal.plans.inputs_sql import FEATURES_CTE, MODELS_CTE
from buysignal.plans.models_sql import MODELS_AFTER_COMMANDS_SQL
from buysignal.schemas import MODEL_COMMANDS
from buysignal.sources.high_water import HighWaterMark
from buysignal.sources.model_store import SnapshotMetadata, ModelStore
from buysignal.sources.tables import create_local_df
from tests.brute_force import fit_reference_model, extract_coefficients, objective
from tests.support import (
    at,
    make_events_df,
    collect_sorted_rows,
    runs,
    session,
    snapshot,
    make_snapshots_df,
)

parse_json_exact = partial(json.loads, parse_float=Decimal)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda values: st.lists(values) | st.dictionaries(st.text(), values),
    max_leaves=10,
)


def fail(*_):
    raise OSError("lost the machine")


@given(JSON_VALUES, st.booleans())
def test_normalize_json_preserves_any_value(value, ensure_ascii):
    text = normalize_json_text(json.dumps(value, indent=2, ensure_ascii=ensure_ascii))
    assert text == json.dumps(value, separators=(",", ":"), ensure_ascii=ensure_ascii)


def test_normalize_json_keeps_last_duplicate_key_at_any_depth():
    assert (
        normalize_json_text(r'{"a": 1, "b": [{"c": 1, "c": {}}], "a": 1.10}')
        == r'{"a":1.10,"b":[{"c":{}}]}'
    )
    assert normalize_json_text("[" * 5000 + "]" * 5000) == "[" * 5000 + "]" * 5000


def test_export_preserves_metadata_of_manually_saved_model(tmp_path, store):
    meta_by_model = {
        "empty": "{}",
        "ill-typed": '{"update_count": "many", "last_accuracy": [1], "last_batch_size": null}',
        "long": f'{{\n"digits": {"7" * 60}, "tiny": 1e-400, "huge": 1E400, "\U0001f600": 0, "￮": "}}", "Z": ""}}',
        "repeated": '{"update_count": 1, "by": {"a": 1, "a": null}, "update_count": 2}',
    }
    for n_weights, (model_id, meta) in enumerate(meta_by_model.items()):
        save_model(store, model_id, [0.1 + 0.2] * n_weights, 1e-7, meta)
    for n_weights, (model_id, document, keys, _) in enumerate(
        collect_sorted_rows(export_models(store, str(tmp_path / "export")))
    ):
        assert parse_json_exact(document)["meta"] == parse_json_exact(
            meta_by_model[model_id]
        ) and keys == sorted(parse_json_exact(meta_by_model[model_id]))
        assert list(json.loads(document).items())[:-1] == [
            ("weights", [0.1 + 0.2] * n_weights),
            ("intercept", 1e-7),
        ]
        assert (
            "\n" not in document
            and document.count('"a"') <= 1
            and document.count("update_count") <= 1
        )
    assert (
        store.head("repeated").update_count,
        store.head("ill-typed").update_count,
    ) == (2, 0)


@pytest.mark.parametrize(
    "bad",
    [{"weights": [math.nan]}, {"meta_json": '{"a": NaN}'}, {"features": ["a", "b"]}],
)
def test_invalid_model_is_not_saved(store, bad):
    with pytest.raises(ValueError):
        save_model(store, "live", **{"weights": [1.0], "intercept": 0.0} | bad)
    assert store.table.next_commit() == 0


def test_non_finite_numbers_are_exported_as_nulls(spark, tmp_path, store):
    meta = {"update_count": 2**63 - 1, "last_accuracy": math.nan}
    store.add(
        make_snapshots_df(spark, [snapshot(1, [None, math.inf, -0.5], None, meta=meta)])
    )
    ((_, document, keys, _),) = collect_sorted_rows(
        export_models(store, str(tmp_path / "export"))
    )
    expected = {
        "weights": [None, None, -0.5],
        "intercept": None,
        "meta": meta | {"last_accuracy": None},
    }
    assert json.loads(document) == expected and keys == [
        "last_accuracy",
        "update_count",
    ]


@runs(models.export_model_snapshots, shops=("sample", "awkward", "empty"))
def test_export_contains_every_remaining_model(run):
    def finite_or_none(number):
        return number if number is not None and math.isfinite(number) else None

    meta_by_command = dict(
        collect_sorted_rows(run.sql("SELECT command_id, meta_json FROM model_commands"))
    )
    expected = {}
    for row in run.sql(MODELS_AFTER_COMMANDS_SQL).to_pylist():
        meta = {
            name: finite_or_none(row[name])
            for name in SnapshotMetadata._fields
            if row[name] is not None
        }
        meta = (
            meta
            if row["command_id"] is None
            else json.loads(meta_by_command[row["command_id"]])
        )
        document = {
            "weights": [*map(finite_or_none, row["weights"])],
            "intercept": finite_or_none(row["intercept"]),
            "meta": meta,
        }
        expected[row["model_id"]] = document, sorted(meta)
    assert {
        row["model_id"]: (json.loads(row["snapshot"]), row["meta_keys"])
        for row in run.records
    } == expected


@pytest.fixture
def archive(spark, tmp_path, store) -> ModelStore:
    """Return an empty archive and seed the store with tied and out-of-order timestamps (retention cutoff: 400s)."""
    save_times = [0, 400, 400, 4000, 100, 401]
    history = [
        snapshot(version, [1.0, 1.0], float(version), second)
        for version, second in enumerate(save_times, 1)
    ]
    reset_history = [
        snapshot(7, [1.0, 1.0], 0.0, 5, model_id="gone"),
        snapshot(8, None, None, 6, model_id="gone"),
    ]
    store.add(make_snapshots_df(spark, history + reset_history))
    return ModelStore(spark, str(tmp_path / "archive"))


def test_archiving_recovers_from_failure_and_is_idempotent(store, archive, monkeypatch):
    before = collect_sorted_rows(store.snapshots())
    original_move = HighWaterMark.move
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            HighWaterMark,
            "move",
            lambda mark, extent: (fail if extent.generation else original_move)(
                mark, extent
            ),
        )
        archive_snapshots(store, archive)
    assert (
        collect_sorted_rows(store.snapshots())
        == collect_sorted_rows(read_full_history(store, archive).drop("kept"))
        == before
    )
    for _ in range(2):
        archive_snapshots(store, archive)
        assert collect_sorted_rows(store.snapshots(), "version") == [
            (4,),
            (5,),
            (6,),
            (8,),
        ]
        assert collect_sorted_rows(archive.snapshots(), "version") == [
            (1,),
            (2,),
            (3,),
            (7,),
        ]
    assert store.table.spark.read.parquet(*store.snapshots().inputFiles()).count() == 4
    store.save("live", Model())
    assert (
        store.head("live").own_version,
        store.head("live").model,
        store.head("gone").model,
    ) == (9, Model(), None)


def test_trainer_can_publish_during_archiving(spark, store, archive, monkeypatch):
    trainer_store = ModelStore(spark, store.table.path)
    original_add = archive.add
    heads = [trainer_store.head("live")]
    monkeypatch.setattr(
        archive,
        "add",
        lambda df: (
            heads.append(trainer_store.publish(heads[-1], Model())),
            original_add(df),
        ),
    )
    archive_snapshots(store, archive)
    trainer_store.publish(heads[-1], Model(intercept=1.0))
    assert collect_sorted_rows(store.snapshots(), "version") == [
        (4,),
        (5,),
        (6,),
        (8,),
        (9,),
        (10,),
    ]


def test_archiving_preserves_record_of_trained_batches_and_applied_commands(
    spark, tmp_path, store
):
    commands_df = create_local_df(
        spark, MODEL_COMMANDS, [(1, at(0), "live", "save_state", "[1, 1]", "1", "{}")]
    )
    apply_commands(commands_df, store, str(tmp_path / "out"))
    head = store.head("live", "stream")
    for batch_id in (3, 4, None, None):
        head = store.publish(head, Model(), batch_id=batch_id, saved_at=at(1))
    archive_snapshots(store, ModelStore(spark, str(tmp_path / "archive")), retention=0)
    apply_commands(commands_df, store, str(tmp_path / "out"))
    assert collect_sorted_rows(store.snapshots(), "version") == [
        (1,),
        (3,),
        (5,),
    ] and store.head("live", "stream").has_learned(4)


@runs(training.retrain_and_promote)
def test_candidate_is_fitted_on_training_rows_and_evaluated_on_held_out_rows(run):
    rows = run.sql(
        f"""WITH {FEATURES_CTE} SELECT *, EXISTS (
            FROM timed t WHERE t.window_start = f.window_start AND t.session_id IS NOT DISTINCT FROM f.session_id
            AND arrived_at > (SELECT max(arrived_at) FROM web_events) - INTERVAL 1 HOUR) AS held FROM features f"""
    ).to_pandas()
    (record,), train, test = run.records, rows[~rows.held], rows[rows.held]
    (live_model,) = (
        run.sql(f"WITH {MODELS_CTE} FROM current_models WHERE model_id = 'live'")
        .drop("saved_at")
        .to_pylist()
    )
    assert (
        objective(train, extract_coefficients(record), 0.01)
        <= objective(train, fit_reference_model(train, 0.01), 0.01) + 1e-7
    )
    loss = objective(test, extract_coefficients(record))
    live_loss = (
        objective(test, extract_coefficients(live_model))
        if live_model["model_ready"]
        else None
    )
    promoted = live_loss is None or live_loss > loss
    expected = {
        "n_train": len(train),
        "n_test": len(test),
        "candidate_loss": loss,
        "live_version": live_model["version"],
    }
    expected |= {
        "live_loss": live_loss,
        "promoted": bool(promoted),
        "serving_loss": loss if promoted else live_loss,
    }
    assert {name: record[name] for name in expected} == pytest.approx(expected)


@pytest.fixture
def traffic(spark):
    """Return two copies of four sessions, arriving two hours apart. Sessions with multiple clicks have a purchase."""
    early = [
        row
        for clicks in range(4)
        for row in session(f"s{clicks}", clicks, 9, clicks > 1)
    ]
    late = [
        row | {"session_id": row["session_id"] * 2, "arrived_at": at(7200)}
        for row in early
    ]
    return make_events_df(spark, early + late)


def test_promotion_is_recorded_after_crash_and_tied_candidate_is_rejected(
    tmp_path, store, traffic, monkeypatch
):
    gate = ReleaseGate(store, str(tmp_path / "decisions"))
    assert gate.retrain(traffic, held_out=10_000).isEmpty()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(gate.decisions, "write_record", fail)
        gate.retrain(traffic)
    gate.retrain(traffic)
    assert collect_sorted_rows(
        gate.decisions.read(), "commit", "live_version", "promoted"
    ) == [(0, None, True), (1, 1, False)]
    assert store.snapshots().count() == 1


def test_better_model_published_during_evaluation_is_not_replaced(
    tmp_path, store, traffic, monkeypatch
):
    better_model = Model(40.0, 0.0, -60.0)
    original_loss = release._loss
    monkeypatch.setattr(
        release,
        "_loss",
        lambda df, model: (
            original_loss(df, model) if model else store.save("live", better_model)
        ),
    )
    decision = ReleaseGate(store, str(tmp_path / "decisions")).retrain(traffic).first()
    assert (decision.promoted, decision.serving_loss, store.head("live").model) == (
        False,
        decision.live_loss,
        better_model,
    )
