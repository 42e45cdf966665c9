"""Table schemas. Each is declared once; schemas are never inferred."""

# The actions that a client may report.
ACTIONS = ("click", "view", "scroll", "purchase")

# The keys of an event message, in serialisation and validation order.
EVENT_KEYS = ("user_id", "url", "action", "session_id", "timestamp", "amount")

# The model's features, in the same order as its weights.
FEATURES = ("clicks_in_session", "time_on_page")

# The key of the production model in the model store.
LIVE_MODEL = "live"

WEB_EVENTS = """
    record_id BIGINT, batch_id BIGINT, arrived_at TIMESTAMP, user_id BIGINT, url STRING, action STRING,
    session_id STRING, event_time TIMESTAMP, amount DOUBLE"""

TOPIC_MESSAGES = """
    msg_offset BIGINT, msg_partition BIGINT, batch_id BIGINT, appended_at TIMESTAMP, value BINARY"""

INGEST_REQUESTS = "request_id BIGINT, received_at TIMESTAMP, body STRING"

PREDICTION_REQUESTS = """
    request_id BIGINT, requested_at TIMESTAMP, model_id STRING, session_id STRING,
    clicks_in_session STRING, time_on_page STRING"""

MICRO_BATCHES = "batch_id BIGINT, triggered_at TIMESTAMP"

MODEL_SNAPSHOTS = """
    version BIGINT, model_id STRING, saved_at TIMESTAMP, weights ARRAY<DOUBLE>, intercept DOUBLE,
    meta STRUCT<update_count: BIGINT, last_batch_size: BIGINT, last_accuracy: DOUBLE>"""

MODEL_COMMANDS = """
    command_id BIGINT, issued_at TIMESTAMP, model_id STRING, command STRING,
    weights_json STRING, intercept_text STRING, meta_json STRING"""

SESSION_FEATURES = """
    window_start BIGINT, session_id STRING, clicks_in_session BIGINT, time_on_page BIGINT, label INT"""

TABLES = {
    "web_events": WEB_EVENTS,
    "topic_messages": TOPIC_MESSAGES,
    "ingest_requests": INGEST_REQUESTS,
    "prediction_requests": PREDICTION_REQUESTS,
    "micro_batches": MICRO_BATCHES,
    "model_snapshots": MODEL_SNAPSHOTS,
    "model_commands": MODEL_COMMANDS,
}
