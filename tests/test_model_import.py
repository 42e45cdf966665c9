"""Tests for importing models from JSON documents. All documents, including the malformed ones, are synthetic."""

from buysignal.jobs.commands import export_models, save_model
from buysignal.jobs.model_import import MODEL_DOCUMENTS, import_models
from buysignal.model import LinearModel, Model
from buysignal.operators.snapshots import export_documents
from buysignal.sources.model_store import ModelStore
from buysignal.sources.tables import create_local_df
from tests.support import collect_sorted_rows

MINIMAL_MODEL_JSON = '{"weights": [1, 2], "intercept": 3}'


def test_export_round_trips_and_import_is_idempotent(spark, store, tmp_path):
    meta = '{"update_count": 7, "exact": 0.12345678901234567890123456789012345678901, "a": [null, {"é": "}\\""}]}'
    save_model(
        store,
        "wide",
        [1e-300, -0.1, 2.5],
        0.1 + 0.2,
        meta,
        ["saw_basket", "n_prior", "n_views"],
    )
    store.save("live", Model(1.0, 2.0, 3.0))
    exported_df = export_models(store, str(tmp_path / "export"))
    restored_store = ModelStore(spark, str(tmp_path / "restored"))
    restored_store.save("live", Model(9.0, 9.0, 9.0))
    for _ in range(2):
        assert import_models(exported_df, restored_store).isEmpty()
    assert collect_sorted_rows(
        export_documents(restored_store.snapshots())
    ) == collect_sorted_rows(export_documents(store.snapshots()))
    assert collect_sorted_rows(restored_store.snapshots(), "version", "model_id") == [
        (1, "live"),
        (2, "live"),
        (3, "wide"),
    ]
    head = restored_store.head("wide")
    assert (head.linear_model, head.update_count) == (
        store.head("wide").linear_model,
        7,
    )


def test_invalid_documents_are_rejected_with_reason_without_affecting_valid_ones(
    any_spark, tmp_path
):
    invalid_rows = [
        (None, MINIMAL_MODEL_JSON, None, "model_id"),
        *(
            (f"text {text}", text, None, "document")
            for text in (
                None,
                "",
                "[1]",
                MINIMAL_MODEL_JSON[:-1],
                MINIMAL_MODEL_JSON + " x",
            )
        ),
        ("no weights", "{}", None, "weights"),
        ("null weight", '{"weights": [null], "intercept": 0}', None, "weights"),
        ("huge weight", '{"weights": [1e999], "intercept": 0}', None, "weights"),
        ("quoted", '{"weights": [], "intercept": "0"}', None, "intercept"),
        ("listed meta", '{"weights": [], "intercept": 0, "meta": []}', None, "meta"),
        *(
            (f"names {names}", MINIMAL_MODEL_JSON, names, "features")
            for names in (["a"], ["a", "a"], ["a", "b", None])
        ),
        ("twice", MINIMAL_MODEL_JSON, None, "ambiguous"),
        ("twice", MINIMAL_MODEL_JSON, ["a", "b"], "ambiguous"),
    ]
    valid_row = (
        "live",
        ' {"intercept": 0, "other": {"weights": 1}, "weights": [4, 5e0], "intercept": -1.5}\n',
        None,
    )
    documents_df = create_local_df(
        any_spark,
        MODEL_DOCUMENTS,
        [valid_row, valid_row, *(row[:3] for row in invalid_rows)],
    )
    store = ModelStore(any_spark, str(tmp_path / "models"))
    assert sorted(
        map(str, map(tuple, import_models(documents_df, store).collect()))
    ) == sorted(map(str, invalid_rows))
    assert collect_sorted_rows(store.snapshots(), "model_id", "meta_json") == [
        ("live", "{}")
    ]
    assert store.head("live").linear_model == LinearModel(
        (4.0, 5.0), -1.5, Model().features
    )
