"""Shared DuckDB SQL fragments. Each ``*_CTE`` constant defines one or more common table expressions.

The reference queries favour simplicity over scalability so that they provide an independent check on the
Spark plans. They read the input tables through views of the same names.
"""


def floor_div(value: str, divisor: int) -> str:
    """Build a SQL integer division that rounds toward negative infinity."""
    return f"((({value}) - ((({value}) % {divisor}) + {divisor}) % {divisor}) // {divisor})"


def floor_to(value: str, length: int) -> str:
    return f"({floor_div(value, length)} * {length})"


def epoch_seconds(timestamp: str) -> str:
    return floor_div(f"epoch_us({timestamp})", 1_000_000)


def floor_to_hour(timestamp: str) -> str:
    return f"({floor_div(f'epoch_us({timestamp})', 3_600_000_000)} * 3600)"


def sigmoid(z: str) -> str:
    return f"(CASE WHEN ({z}) >= 0 THEN 1 / (1 + exp(-({z}))) ELSE exp({z}) / (1 + exp({z})) END)"


def log_loss(z: str) -> str:
    return f"(greatest({z}, 0) + ln(1 + exp(-abs({z}))) - label * ({z}))"


def count_if(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def parse_integer(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({text}, ' '), '[+-]?[0-9]+(\\.0+)?') "
        f"THEN TRY_CAST(split_part(trim({text}, ' '), '.', 1) AS BIGINT) END"
    )


def parse_decimal(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({text}, ' '), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"
    )


def json_if_type(text: str, json_type: str = "OBJECT") -> str:
    return f"CASE WHEN try(json_type({text})) = '{json_type}' THEN {text} END"


def json_field(document: str, key: str, json_types: str, sql_type: str) -> str:
    return (
        f"CASE WHEN json_type({document}, '$.{key}') IN ({json_types}) "
        f"THEN TRY_CAST(json_extract_string({document}, '$.{key}') AS {sql_type}) END"
    )


def json_string(document: str, key: str) -> str:
    return json_field(document, key, "'VARCHAR'", "VARCHAR")


def json_integer(document: str, key: str) -> str:
    return json_field(document, key, "'BIGINT', 'UBIGINT'", "BIGINT")


def json_number(document: str, key: str) -> str:
    return json_field(document, key, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")


def feature_rows_sql(source: str, group_by: str = "") -> str:
    """Build the feature query for timestamped events; ``group_by`` lists extra keys, each followed by a comma."""
    return f"""
    SELECT {group_by} window_start, session_id,
           {count_if("action = 'click'")} AS clicks_in_session,
           max(second) - min(second) AS time_on_page,
           max(CASE WHEN action = 'purchase' THEN 1 ELSE 0 END) AS label
    FROM {source} WHERE second IS NOT NULL GROUP BY {group_by} window_start, session_id"""


MARGIN_EXPR = "intercept + w_clicks * clicks_in_session + w_time * time_on_page"

ARCHIVED_CTE = f"""
archived AS (
    SELECT *, {floor_to("second", 300)} AS window_start
    FROM (SELECT *, {epoch_seconds("event_time")} AS second FROM web_events)
),
timed AS (SELECT * FROM archived WHERE second IS NOT NULL)"""

ON_TIME_CTE = "timely AS (SELECT * FROM timed WHERE abs(epoch_us(arrived_at) - epoch_us(event_time)) <= 600000000)"

DECODED_CTE = f"""
documents_read AS (SELECT *, {json_if_type("try(decode(value))")} AS document FROM topic_messages),
decoded AS (
    SELECT *, {floor_to("second", 300)} AS window_start
    FROM (
        SELECT msg_partition, msg_offset, batch_id, appended_at, document IS NULL AS malformed,
               {json_integer("document", "user_id")} AS user_id,
               {json_string("document", "url")} AS url,
               {json_string("document", "action")} AS action,
               {json_string("document", "session_id")} AS session_id,
               {json_integer("document", "timestamp")} AS second,
               {json_number("document", "amount")} AS amount
        FROM documents_read
    )
)"""

FEATURES_CTE = f"{ARCHIVED_CTE}, features AS ({feature_rows_sql('timed')})"


def batch_features(events: str) -> str:
    """Build the ``batch_features`` and ``trainable`` CTEs; ``step_no`` numbers the trainable batches from 1."""
    return f"""
batch_features AS ({feature_rows_sql(events, "batch_id,")}),
trainable AS (
    SELECT batch_id, count(*) AS n_events, row_number() OVER (ORDER BY batch_id) AS step_no
    FROM {events} GROUP BY batch_id
    HAVING bool_or(action = 'purchase') AND bool_or(action <> 'purchase') AND count(second) > 0
)"""


BATCH_FEATURES_CTE = f"{ARCHIVED_CTE}, {batch_features('archived')}"

MODELS_CTE = """
models AS (
    SELECT *, weights[1] AS w_clicks, weights[2] AS w_time,
           coalesce(isfinite(weights[1]) AND isfinite(weights[2]) AND isfinite(intercept), false) AS model_ready
    FROM model_snapshots
),
current_models AS (SELECT * FROM models QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY version DESC) = 1),
live AS (
    SELECT w_clicks, w_time, intercept FROM models WHERE model_id = 'live' AND model_ready ORDER BY version DESC LIMIT 1
)"""

SCORED_CTE = f"""{FEATURES_CTE}, {MODELS_CTE},
scored AS (SELECT *, {sigmoid("z")} AS p FROM (SELECT features.*, {MARGIN_EXPR} AS z FROM features, live))"""

REQUESTS_CTE = f"""
requests AS (
    SELECT *, coalesce(clicks > 0 AND seconds >= 0, false) AS valid
    FROM (
        SELECT DISTINCT *, {parse_integer("clicks_in_session")} AS clicks, {parse_integer("time_on_page")} AS seconds
        FROM prediction_requests
    )
)"""

REQUEST_PROBABILITY_EXPR = sigmoid("intercept + w_clicks * clicks + w_time * seconds")

MODEL_AS_OF_REQUEST_CTE = f"""{REQUESTS_CTE}, {MODELS_CTE},
in_force AS (
    SELECT r.*, m.saved_at, m.w_clicks, m.w_time, m.intercept, coalesce(m.model_ready, false) AS model_ready
    FROM (
        SELECT *, (
            SELECT max(version) FROM models WHERE model_id = requests.model_id AND saved_at <= requested_at
        ) AS version
        FROM requests WHERE valid
    ) r LEFT JOIN models m USING (version)
)"""

_RESIDUAL_EXPR = f"({sigmoid(MARGIN_EXPR)} - label)"

WARM_START_STEPS_CTE = f"""
steps AS (
    SELECT 0::BIGINT AS step_no,
           coalesce(max(w_clicks) FILTER (model_ready), 0) AS w_clicks,
           coalesce(max(w_time) FILTER (model_ready), 0) AS w_time,
           coalesce(max(intercept) FILTER (model_ready), 0) AS intercept
    FROM current_models WHERE model_id = 'live'
    UNION ALL
    SELECT t.step_no,
           w_clicks - 0.05 * (avg({_RESIDUAL_EXPR} * clicks_in_session) + 0.01 * w_clicks),
           w_time - 0.05 * (avg({_RESIDUAL_EXPR} * time_on_page) + 0.01 * w_time),
           intercept - 0.05 * avg({_RESIDUAL_EXPR})
    FROM steps s JOIN trainable t ON t.step_no = s.step_no + 1 JOIN batch_features USING (batch_id)
    GROUP BY t.step_no, w_clicks, w_time, intercept
)"""
