"""Model serving queries: request predictions, session scoring and outcome tracking."""

from pyspark.sql import DataFrame, SparkSession

from buysignal.jobs.event_serving import EventServing
from buysignal.jobs.serving import Serving, score_archive
from buysignal.jobs.training import train_then_serve
from buysignal.operators import evaluation, outcomes
from buysignal.operators.validation import validate_requests
from buysignal.plans.inputs import (
    copy_model_store,
    model_snapshots,
    prediction_requests,
    open_model_store,
    web_events,
    load_window_features,
    report_with_live_model,
)
from buysignal.sources.model_store import ModelStore
from buysignal.sources.replay import (
    replay_in_time_order,
    compute_time_boundaries,
    time_slice_index,
)
from buysignal.sources.scratch import new_run_folder
from buysignal.sources.tables import read_table
from buysignal.streaming import end_to_end
from buysignal.streaming.control import IMMEDIATE_TRIGGER, run_replay
from buysignal.streaming.merged import IntentAlerts, LiveSessionScores
from buysignal.streaming.outcomes import RequestOutcomes
from buysignal.streaming.requests import start_serving
from buysignal.streaming.sessions import EVENT_COLUMNS, LiveSessions


def validate_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each prediction request's parameters as integers and report any validation errors."""
    validated = validate_requests(prediction_requests(spark, data_dir))
    return validated.select(
        "request_id", "clicks", "seconds", "clicks_error", "time_error", "valid"
    ).distinct()


def serve_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with its model's current version, or use the fallback if no usable model exists."""
    serving = Serving(
        spark, open_model_store(spark, data_dir), new_run_folder(spark, "serve")
    )
    serving.append(prediction_requests(spark, data_dir))
    return serving.outcomes()


def stream_serve_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a request stream across a restart, publishing the stored snapshots as the replay advances."""
    run_dir = new_run_folder(spark, "stream-serve")
    requests = prediction_requests(spark, data_dir)
    snapshots = model_snapshots(spark, data_dir)
    boundaries = compute_time_boundaries(requests, "requested_at")
    replay = replay_in_time_order(
        requests, "requested_at", f"{run_dir}/replay", boundaries
    )
    store = ModelStore(spark, f"{run_dir}/models")
    serving = Serving(spark, store, run_dir, point_in_time=True)

    def publish_snapshots(slice_index: int) -> None:
        store.add(
            snapshots.filter(time_slice_index("saved_at", boundaries) == slice_index)
        )

    run_replay(
        lambda: start_serving(replay.stream(), serving, IMMEDIATE_TRIGGER),
        replay,
        before_delivery=publish_snapshots,
    )
    return serving.answers.read().drop("commit")


def serve_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the model and session features available at request time."""
    serving = EventServing(
        open_model_store(spark, data_dir),
        new_run_folder(spark, "event-serving"),
        point_in_time=True,
    )
    serving.append(prediction_requests(spark, data_dir), web_events(spark, data_dir))
    return serving.read()


def train_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a copy of the live model on the archive, publish it and score its requests."""
    run_dir = new_run_folder(spark, "train-and-serve")
    store = copy_model_store(spark, data_dir, f"{run_dir}/models")
    return train_then_serve(
        web_events(spark, data_dir),
        prediction_requests(spark, data_dir),
        store,
        run_dir,
    )


def ingest_train_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: ingest posted events, train on the streamed log across a restart and score the requests."""
    return end_to_end.ingest_train_serve(
        read_table(spark, data_dir, "ingest_requests"),
        read_table(spark, data_dir, "micro_batches"),
        prediction_requests(spark, data_dir),
        new_run_folder(spark, "end-to-end"),
    )


def score_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every session window with the current live model, then write and return the results."""
    return score_archive(
        web_events(spark, data_dir),
        open_model_store(spark, data_dir),
        new_run_folder(spark, "scores"),
    )


def top_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's top ten sessions by purchase probability, excluding those that converted in it."""
    return report_with_live_model(
        spark,
        data_dir,
        load_window_features(spark, data_dir),
        evaluation.top_open_sessions,
    )


def stream_session_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each session's latest purchase probability from the topic stream, across a restart."""
    run_dir = new_run_folder(spark, "stream-scores")
    replay = replay_in_time_order(
        read_table(spark, data_dir, "topic_messages"),
        "appended_at",
        f"{run_dir}/replay",
    )
    scores = LiveSessionScores(
        spark, open_model_store(spark, data_dir), f"{run_dir}/scores"
    )
    run_replay(lambda: scores.start(replay.stream(), IMMEDIATE_TRIGGER), replay)
    return scores.read()


def stream_close_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track open sessions and archive inactive ones across a restart; return open and closed activity periods."""
    run_dir = new_run_folder(spark, "stream-sessions")
    replay = replay_in_time_order(
        web_events(spark, data_dir).select(*EVENT_COLUMNS),
        "arrived_at",
        f"{run_dir}/replay",
    )
    sessions = LiveSessions(
        spark,
        open_model_store(spark, data_dir),
        f"{run_dir}/live",
        f"{run_dir}/history",
    )
    run_replay(lambda: sessions.start(replay.stream(), IMMEDIATE_TRIGGER), replay)
    return sessions.read()


def stream_intent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once, even across a restart, when an active session's purchase probability first exceeds 0.5."""
    run_dir = new_run_folder(spark, "stream-alerts")
    events = web_events(spark, data_dir).select(
        "record_id", "arrived_at", "action", "session_id", "event_time"
    )
    replay = replay_in_time_order(events, "arrived_at", f"{run_dir}/replay")
    alerts = IntentAlerts(spark, open_model_store(spark, data_dir), run_dir)
    run_replay(lambda: alerts.start(replay.stream(), IMMEDIATE_TRIGGER), replay)
    return alerts.read()


def model_version_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model version's request count and maximum staleness while it was active."""
    return outcomes.version_traffic(
        prediction_requests(spark, data_dir), model_snapshots(spark, data_dir)
    )


def serving_fallback_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid requests with no usable model (never saved, reset or invalid), per model and hour."""
    return outcomes.fallback_report(
        prediction_requests(spark, data_dir), model_snapshots(spark, data_dir)
    )


def served_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare served probabilities with purchases in the following 30 minutes, per model and hour."""
    return outcomes.served_outcomes(
        prediction_requests(spark, data_dir),
        model_snapshots(spark, data_dir),
        web_events(spark, data_dir),
    )


def stream_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the request and event streams across a restart to label each request with its outcome."""
    run_dir = new_run_folder(spark, "stream-outcomes")
    requests = prediction_requests(spark, data_dir)
    events = web_events(spark, data_dir).select(
        "record_id", "arrived_at", "action", "session_id"
    )
    boundaries = compute_time_boundaries(requests, "requested_at")
    request_replay = replay_in_time_order(
        requests, "requested_at", f"{run_dir}/request-replay", boundaries
    )
    event_replay = replay_in_time_order(
        events, "arrived_at", f"{run_dir}/event-replay", boundaries
    )
    matcher = RequestOutcomes(spark, run_dir)
    run_replay(
        lambda: matcher.start(
            request_replay.stream(), event_replay.stream(), IMMEDIATE_TRIGGER
        ),
        request_replay,
        event_replay,
    )
    return matcher.read()
