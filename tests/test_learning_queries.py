"""Tests that compare the training and sampling queries with brute-force reference implementations."""

from bisect import bisect_right
from itertools import dropwhile
from operator import itemgetter

import numpy as np
import pytest

from buysignal.jobs.training import training_history
from buysignal.plans import serving, training
from buysignal.plans.ingest_sql import ACCEPTED_EVENTS_SQL
from buysignal.plans.inputs_sql import (
    ARCHIVED_CTE,
    BATCH_FEATURES_CTE,
    REQUESTS_CTE,
    batch_features,
    floor_to,
)
from buysignal.sources.model_store import ModelStore
from buysignal.sources.scratch import new_run_folder
from buysignal.sources.tables import read_table
from buysignal.streaming.end_to_end import ingest_train_serve
from tests.brute_force import (
    fit_reference_model,
    gradient_terms,
    design_matrix,
    extract_coefficients,
    objective,
    apply_gradient_step,
    load_trainable_batches,
    load_window_features,
)
from tests.support import collect_sorted_rows, runs

_WITHOUT_SQL = (
    training.stream_online_training,
    training.stream_training_reset,
    training.replay_online_training,
    training.online_response_curves,
    training.training_sample,
    training.cold_start_fit,
    training.sampled_online_training,
    training.full_refit,
    training.hourly_refits,
    training.class_weighted_fit,
    training.cross_validated_penalty,
    training.context_purchase_model,
    training.next_action_model,
    serving.ingest_train_serve,
)


def check_history(run, batches: dict, resets: frozenset = frozenset()) -> list[tuple]:
    """Check the history against a reference replay and return (rows, record, previous model) per trained batch."""
    history = {record["batch_id"]: record for record in run.records}
    model = None
    update_count = 0
    trained = []
    pending_resets = sorted(resets)
    for batch_id, rows in batches.items():
        while pending_resets and pending_resets[0] <= batch_id:
            model, pending_resets = None, pending_resets[1:]
        if model is None and rows.label.nunique() < 2:
            continue
        record = history[batch_id]
        if model is None:
            assert (
                objective(rows, extract_coefficients(record))
                <= objective(rows, fit_reference_model(rows)) + 1e-6
            )
            update_count = 1
        else:
            assert extract_coefficients(record) == pytest.approx(
                apply_gradient_step(rows, model), rel=1e-9, abs=1e-12
            )
            update_count += 1
        assert record["update_count"] == update_count
        trained.append((rows, record, model))
        model = extract_coefficients(record)
    assert len(trained) == len(run.records) > 1
    return trained


@runs(*_WITHOUT_SQL, shops=["empty"])
def test_empty_tables_return_no_rows(run):
    assert run.records == []


@runs(training.stream_online_training)
def test_stream_fits_once_then_applies_gradient_steps(run):
    for rows, record, _ in check_history(
        run, load_trainable_batches(run, from_messages=True)
    ):
        assert record["last_batch_size"] == rows.n_events.iloc[0]


@runs(training.replay_online_training)
def test_replay_evaluates_each_batch_before_training(run):
    for rows, record, prev_model in check_history(run, load_trainable_batches(run)):
        accuracy = (
            None
            if prev_model is None
            else pytest.approx(
                ((design_matrix(rows) @ prev_model > 0) == rows.label).mean()
            )
        )
        assert (record["last_batch_size"], record["last_accuracy"]) == (
            rows.n_events.iloc[0],
            accuracy,
        )


@runs(training.online_response_curves)
def test_response_curves_match_initial_fit_and_gradient_steps(run):
    curves = run.result.to_pandas().sort_values("clicks_in_session").groupby("batch_id")
    batches = load_trainable_batches(run)
    model = None
    prev_probs = np.full(7, np.nan)
    for batch_id, curve in curves:
        model = (
            fit_reference_model(batches[batch_id])
            if model is None
            else apply_gradient_step(batches[batch_id], model)
        )
        probs = curve.purchase_probability.to_numpy()
        assert probs == pytest.approx(
            (1 + np.tanh(design_matrix(curve) @ model / 2)) / 2, abs=1e-4
        )
        assert curve.change.to_numpy() == pytest.approx(probs - prev_probs, nan_ok=True)
        prev_probs = probs
    assert len(curves) > 1


@runs(training.stream_training_reset)
def test_reset_triggers_new_cold_start(run):
    first_batches = run.sql(
        """SELECT min(batch_id) FROM model_snapshots JOIN web_events ON arrived_at > saved_at
           WHERE model_id = 'live' AND weights IS NULL GROUP BY version"""
    )
    trained = check_history(
        run, load_trainable_batches(run), frozenset(first_batches[0].to_pylist())
    )
    assert all(
        record["cold_start"] == (prev_model is None)
        for _, record, prev_model in trained
    )
    assert sum(record["cold_start"] for record in run.records) > 1


@runs(training.cold_start_fit)
def test_cold_start_is_optimal_on_first_batch_with_both_labels(run):
    batch_id, rows = next(
        batch
        for batch in load_trainable_batches(run).items()
        if batch[1].label.nunique() == 2
    )
    (record,) = run.records
    assert (record["batch_id"], record["n_rows"], record["n_positive"]) == (
        batch_id,
        len(rows),
        rows.label.sum(),
    )
    assert record["log_loss"] == pytest.approx(
        objective(rows, extract_coefficients(record))
    )
    assert record["log_loss"] <= objective(rows, fit_reference_model(rows)) + 1e-7


@runs(training.training_sample)
def test_small_batches_are_not_downsampled(run):
    all_keys = run.sql(
        f"WITH {ARCHIVED_CTE} SELECT DISTINCT batch_id, window_start, session_id FROM timed"
    )
    assert collect_sorted_rows(
        run.result, *all_keys.column_names
    ) == collect_sorted_rows(all_keys)


@runs(training.sampled_online_training)
def test_sampled_training_uses_exact_gradient_on_small_batches(run):
    batches = load_trainable_batches(run)
    model = np.zeros(3)
    assert [record["batch_id"] for record in run.records] == list(batches)
    for record, rows in zip(run.records, batches.values()):
        assert record["n_rows"] == record["n_sampled"] == len(rows)
        assert extract_coefficients(record) == pytest.approx(
            apply_gradient_step(rows, model), rel=1e-9, abs=1e-12
        )
        model = extract_coefficients(record)


@runs(training.training_sample, shops=["large"])
def test_large_batches_are_downsampled_to_cap_without_bias(run):
    population = run.sql(f"WITH {BATCH_FEATURES_CTE} SELECT * FROM batch_features")
    sampled_rows = collect_sorted_rows(run.result)
    assert len(set(sampled_rows)) == len(sampled_rows) and set(sampled_rows) < set(
        collect_sorted_rows(population)
    )
    samples = dict(iter(run.result.to_pandas().groupby("batch_id")))
    for batch_id, rows in population.to_pandas().groupby("batch_id"):
        assert len(samples[batch_id]) == min(len(rows), 5000)
        for column in ("label", "window_start", "clicks_in_session"):
            distributions = [
                df[column].value_counts(normalize=True)
                for df in (rows, samples[batch_id])
            ]
            assert (
                distributions[0].sub(distributions[1], fill_value=0).abs().max() < 0.02
            )


@runs(training.sampled_online_training, shops=["large"])
def test_sampled_gradient_steps_approximate_full_batch_steps(run):
    model = np.zeros(3)
    for record, rows in zip(
        run.records, load_trainable_batches(run).values(), strict=True
    ):
        assert (record["n_rows"], record["n_sampled"]) == (
            len(rows),
            min(len(rows), 5000),
        )
        standard_error = gradient_terms(rows, model).std(axis=0) / np.sqrt(
            record["n_sampled"]
        )
        assert (
            abs(extract_coefficients(record) - apply_gradient_step(rows, model))
            <= 0.05 * 3 * standard_error
        ).all()
        model = extract_coefficients(record)
    assert any(record["n_sampled"] < record["n_rows"] for record in run.records)


@runs(training.full_refit)
def test_refit_reaches_regularised_optimum(run):
    rows, (record,) = load_window_features(run), run.records
    assert (record["n_rows"], record["n_positive"]) == (len(rows), rows.label.sum())
    assert record["objective"] == pytest.approx(
        objective(rows, extract_coefficients(record), 0.01)
    )
    assert (
        record["objective"]
        <= objective(rows, fit_reference_model(rows, 0.01), 0.01) + 1e-8
    )


@runs(training.class_weighted_fit)
def test_class_weighted_fit_reaches_weighted_optimum(run):
    rows, (record,) = load_window_features(run), run.records
    weights = (len(rows) / (2 * rows.label.map(rows.label.value_counts()))).to_numpy()
    predicted = design_matrix(rows) @ extract_coefficients(record) > 0
    assert record["positive_weight"] == pytest.approx(weights[rows.label == 1][0])
    assert record["objective"] == pytest.approx(
        objective(rows, extract_coefficients(record), 0.01, weights)
    )
    assert (
        record["objective"]
        <= objective(rows, fit_reference_model(rows, 0.01, weights), 0.01, weights)
        + 1e-8
    )
    assert record["recall_rate"] == pytest.approx(predicted[rows.label == 1].mean())
    assert record["specificity"] == pytest.approx(1 - predicted[rows.label == 0].mean())


@runs(training.hourly_refits)
def test_hourly_refits_reach_optimum_for_each_hour(run):
    all_rows = load_window_features(run)
    rows_by_hour = dict(iter(all_rows.groupby(all_rows.window_start // 3600 * 3600)))
    assert sorted(record["hour_start"] for record in run.records) == list(rows_by_hour)
    for record in run.records:
        rows = rows_by_hour[record["hour_start"]]
        assert (record["n_rows"], record["n_positive"]) == (len(rows), rows.label.sum())
        if rows.label.nunique() < 2:
            assert [record["objective"], *extract_coefficients(record)] == [None] * 4
        else:
            assert record["objective"] == pytest.approx(
                objective(rows, extract_coefficients(record), 0.01)
            )
            assert (
                record["objective"]
                <= objective(rows, fit_reference_model(rows, 0.01), 0.01) + 1e-10
            )


@runs(training.cross_validated_penalty)
def test_cross_validation_scores_each_fold_with_model_fitted_on_other_folds(run):
    rows = load_window_features(run)
    folds = rows.window_start // 300 % 5
    assert collect_sorted_rows(run.result, "fold", "l2") == [
        (fold, l2) for fold in range(5) for l2 in (0.01, 0.1, 1.0, 10.0)
    ]
    for record in run.records:
        train = rows[folds != record["fold"]]
        test = rows[folds == record["fold"]]
        assert (record["n_train"], record["n_test"]) == (len(train), len(test))
        assert record["test_log_loss"] == pytest.approx(
            objective(test, fit_reference_model(train, record["l2"])), rel=1e-7
        )


@runs(training.context_purchase_model)
def test_purchase_propensity_beats_base_rate_on_held_out_sessions(run):
    sessions = run.sql(
        f"""WITH {ARCHIVED_CTE}
            SELECT session_id, min(window_start) % 1500 = 0 AS held_out,
                   max((action IS NOT DISTINCT FROM 'purchase')::INT) AS label
            FROM timed WHERE session_id IS NOT NULL GROUP BY 1
            HAVING first(action ORDER BY event_time, record_id) IS DISTINCT FROM 'purchase'"""
    ).to_pandas()
    held_out = sessions[sessions.held_out]
    scored = run.result.to_pandas()
    assert sorted(zip(scored.session_id, scored.label)) == sorted(
        zip(held_out.session_id, held_out.label)
    )
    assert scored.purchase_probability.between(0, 1, inclusive="neither").all()

    def log_loss(p) -> float:
        return -np.log(np.where(scored.label == 1, p, 1 - p)).mean()

    if len(scored) >= 1000:
        assert log_loss(scored.purchase_probability) < 0.9 * log_loss(
            sessions[~sessions.held_out].label.mean()
        )


@runs(training.next_action_model)
def test_next_action_beats_transition_count_baseline_on_held_out_events(run):
    examples = run.sql(f"""WITH {ARCHIVED_CTE}
            SELECT record_id, action, min(window_start) OVER (PARTITION BY session_id) % 1500 = 0 AS held_out,
                   lead(action) OVER (PARTITION BY session_id ORDER BY event_time, record_id) AS next_action
            FROM timed WHERE session_id IS NOT NULL AND action IN ('click', 'view', 'scroll', 'purchase')
            QUALIFY next_action IS NOT NULL ORDER BY record_id""").to_pandas()
    held_out = examples[examples.held_out]
    scored = run.result.to_pandas().sort_values("record_id")
    assert list(zip(scored.record_id, scored.next_action)) == list(
        zip(held_out.record_id, held_out.next_action)
    )
    probabilities = scored.filter(like="p_")
    assert (probabilities > 0).all(axis=None) and np.allclose(
        probabilities.sum(axis=1), 1
    )

    if len(scored) >= 1000:
        counts = (
            examples[~examples.held_out]
            .groupby(["action", "next_action"])
            .size()
            .unstack(fill_value=0)
            + 1
        )
        baseline_probs = [
            counts.loc[a, b] / counts.loc[a].sum()
            for a, b in zip(held_out.action, held_out.next_action)
        ]
        model_probs = [
            row[f"p_{row['next_action']}"] for row in scored.to_dict("records")
        ]
        assert -np.log(model_probs).mean() < -np.log(baseline_probs).mean()


def answers_and_models(spark, data_dir):
    """Run the end-to-end pipeline and return the union of its predictions and published models."""
    run_dir = new_run_folder(spark, "whole-system")
    tables = (
        read_table(spark, data_dir, name)
        for name in ("ingest_requests", "micro_batches", "prediction_requests")
    )
    predictions_df = ingest_train_serve(*tables, run_dir)
    return predictions_df.unionByName(
        training_history(ModelStore(spark, f"{run_dir}/models")),
        allowMissingColumns=True,
    )


@runs(answers_and_models)
def test_end_to_end_scores_each_request_with_model_as_of_request_time(run):
    batches = run.sql(f"""WITH accepted AS ({ACCEPTED_EVENTS_SQL}),
            logged AS (
                SELECT *, event_seconds AS second, {floor_to("event_seconds", 300)} AS window_start, coalesce(
                    (SELECT min(epoch_us(triggered_at)) FROM micro_batches WHERE triggered_at > received_at),
                    max(epoch_us(received_at)) OVER () + 1
                ) AS batch_id
                FROM accepted JOIN (SELECT DISTINCT request_id, received_at FROM ingest_requests) USING (request_id)
            ), {batch_features("logged")}
            SELECT * FROM batch_features JOIN trainable USING (batch_id)""")
    trainable = dict(iter(batches.to_pandas().groupby("batch_id")))
    batch_end_times = list(
        dropwhile(lambda end_time: trainable[end_time].label.nunique() < 2, trainable)
    )
    history = sorted(
        (record for record in run.records if record["update_count"]),
        key=itemgetter("update_count"),
    )
    models = [extract_coefficients(record) for record in history]
    first_batch, *later_batches = (trainable[end_time] for end_time in batch_end_times)
    assert (
        objective(first_batch, models[0])
        <= objective(first_batch, fit_reference_model(first_batch)) + 1e-6
    )
    for rows, prev_model, model in zip(
        later_batches, models[:-1], models[1:], strict=True
    ):
        assert model == pytest.approx(
            apply_gradient_step(rows, prev_model), rel=1e-9, abs=1e-12
        )

    predictions = {record["request_id"]: record for record in run.records}
    columns = "request_id, valid, model_id, requested_at, clicks, seconds"
    requests = run.sql(f"WITH {REQUESTS_CTE} SELECT {columns} FROM requests")
    assert len(run.records) == requests.num_rows + len(models) and len(models) > 1
    for request_id, valid, model_id, requested_at, *features in collect_sorted_rows(
        requests
    ):
        version = (
            bisect_right(batch_end_times, requested_at)
            if valid and model_id == "live"
            else 0
        )
        expected = (
            (1 + np.tanh(models[version - 1] @ [*features, 1] / 2)) / 2
            if version
            else 0.0 if valid else None
        )
        prediction = predictions[request_id]
        assert (prediction["valid"], prediction["version"]) == (valid, version or None)
        assert prediction["purchase_probability"] == pytest.approx(expected, abs=1e-9)
