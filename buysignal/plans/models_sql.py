"""DuckDB reference SQL for the model store queries."""

from buysignal.plans.inputs_sql import (
    MARGIN_EXPR,
    MODELS_CTE,
    parse_decimal,
    json_integer,
    json_number,
    json_if_type,
    sigmoid,
)

MODEL_METRICS_SQL = f"""
WITH {MODELS_CTE},
ids AS (SELECT model_id FROM model_snapshots UNION SELECT model_id FROM prediction_requests WHERE model_id IS NOT NULL)
SELECT model_id, version IS NOT NULL AS model_exists, coalesce(meta.update_count, 0) AS update_count,
       meta.last_accuracy AS last_accuracy, meta.last_batch_size AS last_batch_size, w_clicks, w_time, intercept
FROM ids LEFT JOIN (SELECT * FROM current_models WHERE weights IS NOT NULL) USING (model_id)"""

MODELS_AFTER_COMMANDS_SQL = f"""
WITH {MODELS_CTE},
parsed AS (
    SELECT *, {json_if_type("weights_json", "ARRAY")} AS weight_list, {json_if_type("meta_json")} AS meta_object,
           {parse_decimal("intercept_text")} AS intercept
    FROM model_commands
),
states AS (
    SELECT model_id, NULL::BIGINT AS command_id, weights, intercept, meta.update_count AS update_count,
           meta.last_batch_size AS last_batch_size, meta.last_accuracy AS last_accuracy
    FROM current_models
    UNION ALL
    SELECT model_id, command_id, NULL, NULL, NULL, NULL, NULL FROM parsed WHERE command = 'reset'
    UNION ALL
    SELECT model_id, command_id, TRY_CAST(weight_list::JSON AS DOUBLE[]), intercept,
           {json_integer("meta_object", "update_count")}, {json_integer("meta_object", "last_batch_size")},
           {json_number("meta_object", "last_accuracy")}
    FROM parsed
    WHERE command = 'save_state' AND intercept IS NOT NULL AND meta_object IS NOT NULL
      AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], json_type(weight_list, '$[*]'))
)
SELECT * FROM states
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY command_id DESC NULLS LAST) = 1 AND weights IS NOT NULL"""

RESTORED_MODELS_SQL = f"""
WITH exported AS (
    SELECT *, CASE WHEN len([w FOR w IN weights IF isfinite(w)]) < len(weights) THEN 'weights'
                   WHEN NOT coalesce(isfinite(intercept), false) THEN 'intercept' END AS reason
    FROM ({MODELS_AFTER_COMMANDS_SQL})
)
SELECT model_id, weights, intercept, update_count, last_batch_size, reason FROM exported WHERE reason IS NULL
UNION ALL
SELECT model_id, NULL, NULL, NULL, NULL, reason FROM exported WHERE reason IS NOT NULL"""

WEIGHT_DRIFT_SQL = f"""
WITH {MODELS_CTE}
SELECT model_id, version, w_clicks, w_time, intercept, lag(version) OVER history AS previous_version,
       w_clicks - lag(w_clicks) OVER history AS d_clicks, w_time - lag(w_time) OVER history AS d_time,
       intercept - lag(intercept) OVER history AS d_intercept
FROM models WHERE model_ready WINDOW history AS (PARTITION BY model_id ORDER BY version)"""

PROBE_RESPONSES_SQL = f"""
WITH {MODELS_CTE}
SELECT model_id, version, clicks_in_session::BIGINT AS clicks_in_session, time_on_page::BIGINT AS time_on_page,
       model_ready, CASE WHEN model_ready THEN {sigmoid(MARGIN_EXPR)} ELSE 0 END AS purchase_probability
FROM models,
     (VALUES (1, 2), (3, 4), (5, 6), (7, 8), (10, 12), (15, 16), (20, 22)) probes(clicks_in_session, time_on_page)"""

RETAINED_SNAPSHOTS_SQL = """
WITH aged AS (SELECT *, saved_at <= max(saved_at) OVER () - INTERVAL 3600 SECOND AS is_old FROM model_snapshots)
SELECT version, NOT is_old OR version = max(version) FILTER (is_old) OVER (PARTITION BY model_id) AS kept,
       model_id, saved_at, weights, intercept, meta.update_count AS update_count,
       meta.last_batch_size AS last_batch_size, meta.last_accuracy AS last_accuracy
FROM aged"""
