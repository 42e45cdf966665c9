"""Purchase model training queries: online learning from streams and archives, full fits and experiments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from buysignal.jobs.event_serving import EventServing
from buysignal.jobs.release import ReleaseGate
from buysignal.jobs.request_model import fit_request_model
from buysignal.jobs.training import (
    cold_start,
    refit,
    replay_training,
    trained_snapshots,
    training_history,
    weight_columns,
)
from buysignal.jobs.training_set import TrainingSet
from buysignal.model import SAMPLE_SIZE, LearningConfig, Model
from buysignal.operators import batches, descent, fitting, propensity, snapshots
from buysignal.operators.feature_lists import before_purchase
from buysignal.operators.feature_search import select_prior_features
from buysignal.operators.gradients import batch_steps
from buysignal.operators.portions import assign_portions
from buysignal.operators.retries import RETRY_HORIZON_SECONDS
from buysignal.plans.inputs import (
    copy_model_store,
    model_snapshots,
    prediction_requests,
    web_events,
    load_window_features,
    report_with_live_model,
)
from buysignal.schemas import LIVE_MODEL
from buysignal.sources.model_store import ModelStore
from buysignal.sources.replay import write_backlog
from buysignal.sources.scratch import new_run_folder
from buysignal.sources.tables import read_table
from buysignal.sources.topic import read_message_stream
from buysignal.streaming.control import drain_backlog
from buysignal.streaming.retries import RetryRule
from buysignal.streaming.training import (
    find_batches_after_resets,
    join_messages_to_models,
    start_training,
    train_on_replay,
)

# Hyperparameter search grids.
_LEARNING_RATES = (0.0005, 0.005, 0.05)
_ONLINE_L2_STRENGTHS = (0.0, 0.01, 0.1)
_REFIT_L2_STRENGTHS = (0.01, 0.1, 1.0, 10.0)

# Pre-purchase feature lists, which avoid label leakage, and the ID of the models trained on them.
_BASE_FEATURES = before_purchase(["clicks_in_session", "time_on_page", "n_prior"])
_EXTENDED_FEATURES = before_purchase(
    ["n_prior", "clicks_in_session", "time_on_page", "mean_gap_seconds", "saw_basket"]
)
_LEAK_FREE_MODEL = "pre_purchase"

# Minimum number of micro-batches used to drain a backlog. Each reads several files, with a cap on messages per file.
_BACKLOG_BATCHES = 4
_FILES_PER_BATCH, _FILE_MESSAGES = 8, 1_000_000


def stream_online_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the topic across a restart (cold start, then one gradient step per batch); return each model."""
    run_dir = new_run_folder(spark, "stream-training")
    store = ModelStore(spark, f"{run_dir}/models")
    return _select_models_with_batch_size(
        train_on_replay(read_table(spark, data_dir, "topic_messages"), store, run_dir)
    )


def stream_training_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume training the stored live model from the topic, across a restart; return each new model."""
    run_dir = new_run_folder(spark, "stream-resume")
    store = copy_model_store(spark, data_dir, f"{run_dir}/models")
    messages = read_table(spark, data_dir, "topic_messages")
    return _select_models_with_batch_size(
        train_on_replay(
            messages, store, run_dir, learning=LearningConfig(from_zeros=True)
        )
    )


def stream_retry_free_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume training the live model from the topic across a restart, deduplicating retries; return each new model."""
    run_dir = new_run_folder(spark, "stream-retry-free")
    store = copy_model_store(spark, data_dir, f"{run_dir}/models")
    messages = read_table(spark, data_dir, "topic_messages")
    retry_rule = RetryRule(lag=RETRY_HORIZON_SECONDS)
    return _select_models_with_batch_size(
        train_on_replay(
            messages,
            store,
            run_dir,
            learning=LearningConfig(from_zeros=True),
            retries=retry_rule,
        )
    )


def replay_retry_free_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume training the stored live model on the archive, deduplicating retries; return each new model."""
    store = copy_model_store(
        spark, data_dir, new_run_folder(spark, "replay-retry-free")
    )
    events = web_events(spark, data_dir)
    learning_config = LearningConfig(from_zeros=True)
    replay_training(
        events, store, learning=learning_config, retry_horizon=RETRY_HORIZON_SECONDS
    )
    return _select_models_with_batch_size(trained_snapshots(store))


def stream_training_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the event stream while applying the live model's recorded resets to the store; return each model."""
    run_dir = new_run_folder(spark, "stream-reset")
    events = web_events(spark, data_dir)
    store = ModelStore(spark, f"{run_dir}/models")
    reset_batch_ids = find_batches_after_resets(
        events, model_snapshots(spark, data_dir)
    )

    def reset_if_due(batch_id: int) -> None:
        if batch_id in reset_batch_ids:
            store.reset(LIVE_MODEL)

    history = _select_models_with_batch_size(
        train_on_replay(events, store, run_dir, before_batch=reset_if_due)
    )
    return history.select(
        "batch_id",
        (col("update_count") == 1).alias("cold_start"),
        "update_count",
        *Model._fields,
    )


def stream_backlog_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the topic backlog in bounded micro-batches, across a restart; return each message's batch and model."""
    run_dir = new_run_folder(spark, "backlog")
    messages = read_table(spark, data_dir, "topic_messages")
    max_messages = max(1, -(-messages.count() // _BACKLOG_BATCHES))
    messages_per_file = min(max(1, max_messages // _FILES_PER_BATCH), _FILE_MESSAGES)
    backlog_bytes = write_backlog(
        assign_portions(messages, messages_per_file), f"{run_dir}/topic"
    )
    stream = read_message_stream(
        spark, f"{run_dir}/topic", max_bytes=backlog_bytes // _BACKLOG_BATCHES
    )
    store = copy_model_store(spark, data_dir, f"{run_dir}/models")
    checkpoint = f"{run_dir}/checkpoint"
    initial_model = store.head(LIVE_MODEL).model
    options = {
        "learning": LearningConfig(from_zeros=True),
        "max_messages": max_messages,
    }
    drain_backlog(
        lambda trigger: start_training(
            stream, store, checkpoint, trigger=trigger, **options
        )
    )
    message_models = join_messages_to_models(
        store, checkpoint, initial_model or Model()
    )
    return message_models.select(
        "msg_partition",
        "msg_offset",
        (col("batch_id") + 1).alias("batch_no"),
        *Model._fields,
    )


def replay_online_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the model history from the archive, measuring accuracy on each batch before training on it."""
    store = ModelStore(spark, new_run_folder(spark, "replay-training"))
    replay_training(web_events(spark, data_dir), store)
    return training_history(store)


def pre_purchase_online_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train online on pre-purchase features so that label leakage does not inflate accuracy."""
    store = ModelStore(spark, new_run_folder(spark, "pre-purchase"))
    replay_training(
        web_events(spark, data_dir), store, _LEAK_FREE_MODEL, features=_BASE_FEATURES
    )
    return _select_base_feature_models(trained_snapshots(store, _LEAK_FREE_MODEL))


def stream_pre_purchase_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on pre-purchase features from the event stream, across a restart; publish and return each model."""
    run_dir = new_run_folder(spark, "stream-pre-purchase")
    events = web_events(spark, data_dir)
    store = ModelStore(spark, f"{run_dir}/models")
    return _select_base_feature_models(
        train_on_replay(
            events, store, run_dir, _LEAK_FREE_MODEL, features=_BASE_FEATURES
        )
    )


def feature_list_online_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train online on five pre-purchase features, publishing each model with its feature names."""
    store = ModelStore(spark, new_run_folder(spark, "feature-list"))
    replay_training(
        web_events(spark, data_dir),
        store,
        _LEAK_FREE_MODEL,
        features=_EXTENDED_FEATURES,
    )
    models = trained_snapshots(store, _LEAK_FREE_MODEL)
    return models.select(
        "batch_id", "update_count", "n_rows", "n_positive", "weights", "intercept"
    )


def feature_list_train_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a live model on five features and score each request with their point-in-time values."""
    run_dir = new_run_folder(spark, "feature-list-serving")
    events = web_events(spark, data_dir)
    store = ModelStore(spark, f"{run_dir}/models")
    replay_training(events, store, features=_EXTENDED_FEATURES)
    serving = EventServing(store, f"{run_dir}/answers")
    serving.append(prediction_requests(spark, data_dir), events)
    return serving.read().select(
        "request_id",
        *_EXTENDED_FEATURES.names,
        "model_ready",
        "version",
        "purchase_probability",
    )


def online_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the archive and report the predictions for seven probe inputs, with their deltas, after each batch."""
    store = ModelStore(spark, new_run_folder(spark, "response-curves"))
    replay_training(web_events(spark, data_dir), store)
    return snapshots.response_curves(store.snapshots())


def batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each micro-batch's size, class counts, training eligibility and update count, without training."""
    return batches.build_batch_log(
        web_events(spark, data_dir), read_table(spark, data_dir, "micro_batches")
    )


def training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic uniform sample of at most 5,000 feature rows per batch."""
    return batches.sample_training_rows(web_events(spark, data_dir), SAMPLE_SIZE)


def batch_gradient_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batch's gradient at the live model and the model that one gradient step would produce."""
    points = batches.batch_points(web_events(spark, data_dir))
    return report_with_live_model(
        spark,
        data_dir,
        points,
        lambda df, model: batch_steps(df, model, LearningConfig()),
    )


def cold_start_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the initial model on the first batch eligible for training and publish it."""
    report = cold_start(
        web_events(spark, data_dir),
        ModelStore(spark, new_run_folder(spark, "cold-start")),
    )
    return report.select("batch_id", "n_rows", "n_positive", *Model._fields, "log_loss")


def sampled_online_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run online gradient descent from zero weights, uniformly sampling at most 5,000 feature rows per step."""
    return descent.online_gradient_descent(
        web_events(spark, data_dir), LearningConfig(sample_size=SAMPLE_SIZE)
    )


def scaled_online_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run online gradient descent on standardised features to keep the weights from oscillating between batches."""
    return descent.standardised_online_gradient_descent(web_events(spark, data_dir))


def learning_rate_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search learning rates and L2 strengths, measuring the loss on each batch before training on it."""
    return descent.grid_search_hyperparameters(
        web_events(spark, data_dir), _LEARNING_RATES, _ONLINE_L2_STRENGTHS
    )


def full_batch_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss curve of 25 gradient steps over all session windows, using standardised features."""
    return descent.full_batch_gradient_descent(web_events(spark, data_dir))


def full_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularised model on the full archive and publish it to replace one that has drifted."""
    report = refit(
        web_events(spark, data_dir), ModelStore(spark, new_run_folder(spark, "refit"))
    )
    return report.select("n_rows", "n_positive", *Model._fields, "objective")


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a candidate with the last hour held out, and promote it in a copy of the store if it wins on the holdout."""
    run_dir = new_run_folder(spark, "release")
    release_gate = ReleaseGate(
        copy_model_store(spark, data_dir, f"{run_dir}/models"), f"{run_dir}/decisions"
    )
    return release_gate.retrain(web_events(spark, data_dir)).drop("decided_at")


def point_in_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each request's point-in-time session features, labelled by whether a purchase followed."""
    training_set = TrainingSet(spark, new_run_folder(spark, "training-set"))
    training_set.update(
        prediction_requests(spark, data_dir), web_events(spark, data_dir)
    )
    return training_set.read().drop(
        "requested_at", "session_id", "is_final", "hour_start"
    )


def point_in_time_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on point-in-time features and compare it with the full-window fit on later requests."""
    run_dir = new_run_folder(spark, "request-model")
    events = web_events(spark, data_dir)
    training_set = TrainingSet(spark, f"{run_dir}/examples")
    training_set.update(prediction_requests(spark, data_dir), events)
    return fit_request_model(
        training_set, events, ModelStore(spark, f"{run_dir}/models")
    )


def hourly_refits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate model for each hour to show concept drift."""
    return fitting.hourly_fits(load_window_features(spark, data_dir))


def class_weighted_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced model, giving the rare purchase sessions the same total weight as all other sessions."""
    report = fitting.class_weighted_fit(load_window_features(spark, data_dir))
    count_columns = ("n_rows", "n_positive", "positive_weight")
    return report.select(
        *count_columns, *Model._fields, "objective", "recall_rate", "specificity"
    )


def cross_validated_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the held-out loss of four L2 strengths using five-fold cross-validation over time windows."""
    return fitting.cross_validate(
        load_window_features(spark, data_dir), _REFIT_L2_STRENGTHS
    )


def feature_list_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run forward feature selection, reporting each remaining candidate's held-out loss at every step."""
    return select_prior_features(web_events(spark, data_dir))


def context_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict purchase probabilities for held-out sessions from the pages visited and the time of day."""
    return propensity.purchase_propensity(web_events(spark, data_dir))


def next_action_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-action probabilities for held-out events."""
    return propensity.next_action_probabilities(web_events(spark, data_dir))


def _select_models_with_batch_size(models: DataFrame) -> DataFrame:
    weights = weight_columns(Model._fields[:-1])
    return models.select(
        "batch_id", "update_count", "last_batch_size", *weights, "intercept"
    )


def _select_base_feature_models(models: DataFrame) -> DataFrame:
    weights = weight_columns(["w_clicks", "w_time", "w_prior"])
    accuracy = col("last_accuracy").alias("accuracy")
    return models.select(
        "batch_id", "update_count", "n_rows", accuracy, *weights, "intercept"
    )
