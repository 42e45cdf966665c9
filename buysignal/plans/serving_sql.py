"""DuckDB reference SQL for the serving queries."""

from buysignal.plans.inputs_sql import (
    ARCHIVED_CTE,
    BATCH_FEATURES_CTE,
    DECODED_CTE,
    FEATURES_CTE,
    MODEL_AS_OF_REQUEST_CTE,
    MARGIN_EXPR,
    MODELS_CTE,
    REQUESTS_CTE,
    REQUEST_PROBABILITY_EXPR,
    SCORED_CTE,
    WARM_START_STEPS_CTE,
    count_if,
    feature_rows_sql,
    floor_to,
    floor_to_hour,
    epoch_seconds,
    sigmoid,
)

_PURCHASE_JOIN_CONDITION = """
    e.session_id = r.session_id AND e.action = 'purchase'
    AND epoch_us(e.arrived_at) - epoch_us(r.requested_at) BETWEEN 1 AND 1800000000"""

VALIDATED_REQUESTS_SQL = f"""
WITH {REQUESTS_CTE}
SELECT request_id, clicks, seconds,
       CASE WHEN clicks_in_session IS NULL THEN 'missing' WHEN clicks IS NULL THEN 'not_integer'
            WHEN clicks <= 0 THEN 'out_of_range' END AS clicks_error,
       CASE WHEN time_on_page IS NULL THEN 'missing' WHEN seconds IS NULL THEN 'not_integer'
            WHEN seconds < 0 THEN 'out_of_range' END AS time_error,
       valid
FROM requests"""

CURRENT_PREDICTIONS_SQL = f"""
WITH {REQUESTS_CTE}, {MODELS_CTE}
SELECT request_id, valid, version IS NOT NULL AS model_ready, version,
       coalesce({REQUEST_PROBABILITY_EXPR}, 0) AS purchase_probability
FROM requests LEFT JOIN (SELECT * FROM current_models WHERE model_ready) USING (model_id) WHERE valid
UNION ALL
SELECT request_id, valid, NULL, NULL, NULL FROM requests WHERE NOT valid"""

POINT_IN_TIME_PREDICTIONS_SQL = f"""
WITH {MODEL_AS_OF_REQUEST_CTE}
SELECT request_id, model_ready, CASE WHEN model_ready THEN version END AS version,
       CASE WHEN model_ready THEN {REQUEST_PROBABILITY_EXPR} ELSE 0 END AS purchase_probability
FROM in_force"""

PREDICTIONS_AFTER_TRAINING_SQL = f"""
WITH RECURSIVE {BATCH_FEATURES_CTE}, {MODELS_CTE}, {WARM_START_STEPS_CTE}, {REQUESTS_CTE}
SELECT request_id, step_no AS batches_trained, {REQUEST_PROBABILITY_EXPR} AS purchase_probability
FROM requests, (SELECT * FROM steps ORDER BY step_no DESC LIMIT 1) WHERE valid AND model_id = 'live'"""

SCORED_WINDOWS_SQL = f"""
WITH {FEATURES_CTE}, {MODELS_CTE}
SELECT features.*, version IS NOT NULL AS model_ready, coalesce({sigmoid(MARGIN_EXPR)}, 0) AS purchase_probability
FROM features LEFT JOIN (SELECT * FROM current_models WHERE model_id = 'live' AND model_ready) ON true"""

TOP_OPEN_SESSIONS_SQL = f"""
WITH {SCORED_CTE}
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY z DESC, session_id)::INT AS place,
       session_id, clicks_in_session, time_on_page, p AS purchase_probability
FROM scored WHERE label = 0 AND session_id IS NOT NULL QUALIFY place <= 10"""

SESSION_SCORES_SQL = f"""
WITH {DECODED_CTE}, {MODELS_CTE}, features AS ({feature_rows_sql("decoded")})
SELECT session_id, window_start, clicks_in_session, time_on_page, label = 1 AS purchased,
       {sigmoid(MARGIN_EXPR)} AS purchase_probability
FROM features, live WHERE session_id IS NOT NULL
QUALIFY window_start = max(window_start) OVER (PARTITION BY session_id)"""

INTENT_ALERTS_SQL = f"""
WITH {ARCHIVED_CTE}, {MODELS_CTE},
so_far AS (
    SELECT window_start, session_id, arrived_at, record_id,
           {count_if("action = 'click'")} OVER seen AS clicks_in_session,
           max(second) OVER seen - min(second) OVER seen AS time_on_page,
           {count_if("action = 'purchase'")} OVER seen AS purchases
    FROM timed WHERE session_id IS NOT NULL
    WINDOW seen AS (PARTITION BY window_start, session_id ORDER BY arrived_at, record_id)
)
SELECT window_start, session_id, record_id, clicks_in_session, time_on_page, {sigmoid(MARGIN_EXPR)} AS purchase_probability
FROM so_far, live WHERE purchases = 0 AND {MARGIN_EXPR} > 0
QUALIFY row_number() OVER (PARTITION BY window_start, session_id ORDER BY arrived_at, record_id) = 1"""

VERSION_TRAFFIC_SQL = f"""
WITH {MODEL_AS_OF_REQUEST_CTE}
SELECT m.model_id, version, m.model_ready, count(request_id) AS n_requests, count(DISTINCT session_id) AS n_sessions,
       max((epoch_us(requested_at) - epoch_us(m.saved_at)) // 1000) AS max_age_ms
FROM models m LEFT JOIN in_force USING (version) GROUP BY 1, 2, 3"""

FALLBACK_REPORT_SQL = f"""
WITH {MODEL_AS_OF_REQUEST_CTE}
SELECT r.model_id, {floor_to_hour("requested_at")} AS hour_start, count(*) AS n_requests,
       {count_if("version IS NULL")} AS n_never_saved,
       {count_if("version IS NOT NULL AND weights IS NULL")} AS n_reset,
       {count_if("weights IS NOT NULL AND NOT model_ready")} AS n_broken,
       avg((NOT model_ready)::INT) AS fallback_share
FROM in_force r LEFT JOIN model_snapshots USING (version) GROUP BY 1, 2"""

SERVED_OUTCOMES_SQL = f"""
WITH {MODEL_AS_OF_REQUEST_CTE},
evaluated AS (
    SELECT model_id, {floor_to_hour("requested_at")} AS hour_start, {REQUEST_PROBABILITY_EXPR} AS p,
           (EXISTS (SELECT 1 FROM web_events e WHERE {_PURCHASE_JOIN_CONDITION}))::INT AS outcome
    FROM in_force r WHERE model_ready AND session_id IS NOT NULL
)
SELECT model_id, hour_start, count(*) AS n_requests, {count_if("outcome = 1")} AS n_converted,
       avg(p) AS mean_probability, avg((p - outcome) * (p - outcome)) AS brier
FROM evaluated GROUP BY 1, 2"""

REQUEST_OUTCOMES_SQL = f"""
WITH {REQUESTS_CTE}
SELECT request_id, record_id IS NOT NULL AS converted, record_id AS purchase_record_id,
       (epoch_us(arrived_at) - epoch_us(requested_at)) // 1000 AS ms_to_purchase
FROM requests r LEFT JOIN web_events e ON {_PURCHASE_JOIN_CONDITION}
WHERE valid AND r.session_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY arrived_at, record_id) = 1"""

SESSION_ACTIVITY_PERIODS_SQL = f"""
WITH {ARCHIVED_CTE}, {MODELS_CTE},
heard AS (
    SELECT *, epoch_us(arrived_at) AS arrival,
           arrival - lag(epoch_us(arrived_at)) OVER (PARTITION BY session_id ORDER BY arrived_at, record_id) AS gap
    FROM timed WHERE session_id IS NOT NULL
),
numbered AS (
    SELECT *, {count_if("gap >= 1800000000")} OVER (PARTITION BY session_id ORDER BY arrival, record_id) AS spell
    FROM heard
),
spells AS (
    SELECT session_id, spell, first(record_id ORDER BY arrival, record_id) AS first_record_id, count(*) AS n_events,
           {count_if("action = 'purchase'")} > 0 AS purchased, max(window_start) AS window_start,
           (SELECT max(arrival) FROM heard) - max(arrival) >= 1800000000 AS closed
    FROM numbered GROUP BY session_id, spell
)
SELECT session_id, first_record_id, n_events, purchased, closed, window_start, clicks_in_session, time_on_page,
       CASE WHEN model_ready THEN {sigmoid(MARGIN_EXPR)} ELSE 0 END AS purchase_probability
FROM spells JOIN ({feature_rows_sql("numbered", "spell,")}) USING (session_id, spell, window_start)
LEFT JOIN current_models ON model_id = 'live' """

PREDICTIONS_FROM_EVENTS_SQL = f"""
WITH {REQUESTS_CTE}, {MODELS_CTE}, {ARCHIVED_CTE},
before_purchase AS (
    SELECT * FROM timed
    QUALIFY {count_if("action = 'purchase'")}
            OVER (PARTITION BY session_id, window_start ORDER BY arrived_at, record_id) = 0
),
asked AS (
    SELECT request_id, requested_at, session_id, {floor_to(epoch_seconds("requested_at"), 300)} AS window_start,
           (SELECT max(version) FROM models WHERE model_id = requests.model_id AND saved_at <= requested_at) AS in_force
    FROM requests
),
known AS (
    SELECT request_id, in_force, count(record_id)::DOUBLE AS n_prior,
           ({count_if("action = 'click'")})::DOUBLE AS clicks_in_session,
           coalesce(max(second) - min(second), 0)::DOUBLE AS time_on_page,
           time_on_page / greatest(n_prior - 1, 1) AS mean_gap_seconds,
           least({count_if("url = '/basket'")}, 1)::DOUBLE AS saw_basket,
           ({count_if("action = 'view'")})::DOUBLE AS n_views,
           ({count_if("action = 'scroll'")})::DOUBLE AS n_scrolls,
           ({count_if("regexp_matches(url, '^/item([/?#]|$)')")})::DOUBLE AS n_on_items,
           ({count_if("regexp_matches(url, '^/find([/?#]|$)')")})::DOUBLE AS n_on_search
    FROM asked r LEFT JOIN before_purchase e
         ON e.session_id = r.session_id AND e.window_start = r.window_start AND arrived_at <= requested_at
    GROUP BY request_id, in_force
)
SELECT request_id, coalesce(m.model_ready, false) AS model_ready, CASE WHEN m.model_ready THEN in_force END AS version,
       CASE WHEN m.model_ready THEN {sigmoid(MARGIN_EXPR)} ELSE 0 END AS purchase_probability,
       known.* EXCLUDE (request_id, in_force)
FROM known LEFT JOIN models m ON m.version = in_force"""
