"""DuckDB SQL for the expected results of the training queries that involve no model fitting or sampling."""

from buysignal.plans.ingest_sql import RETRY_LINKS_SQL
from buysignal.plans.inputs_sql import (
    ARCHIVED_CTE,
    BATCH_FEATURES_CTE,
    DECODED_CTE,
    FEATURES_CTE,
    MARGIN_EXPR,
    MODELS_CTE,
    REQUESTS_CTE,
    WARM_START_STEPS_CTE,
    batch_features,
    count_if,
    floor_to,
    log_loss,
    epoch_seconds,
    sigmoid,
)

_ERROR = f"({sigmoid(MARGIN_EXPR)} - label)"
_ZERO_MODEL = "0::DOUBLE AS w_clicks, 0::DOUBLE AS w_time, 0::DOUBLE AS intercept"


def _gradient_step_sql(learning_rate: str, l2: str) -> str:
    return f"""
           w_clicks - {learning_rate} * (avg({_ERROR} * clicks_in_session) + {l2} * w_clicks),
           w_time - {learning_rate} * (avg({_ERROR} * time_on_page) + {l2} * w_time),
           intercept - {learning_rate} * avg({_ERROR})"""


def _standardise_sql(column: str, window: str) -> str:
    return f"coalesce(({column} - avg({column}) OVER {window}) / nullif(stddev_pop({column}) OVER {window}, 0), 0) AS {column}"


BATCH_LOG_SQL = f"""
WITH {BATCH_FEATURES_CTE},
counted AS (
    SELECT batch_id,
           (SELECT count(*) FROM web_events WHERE batch_id = ids.batch_id) AS n_events,
           (SELECT count(*) FROM web_events WHERE batch_id = ids.batch_id AND action = 'purchase') AS n_purchase,
           (SELECT count(*) FROM web_events WHERE batch_id = ids.batch_id AND action <> 'purchase') AS n_other,
           (SELECT count(*) FROM batch_features WHERE batch_id = ids.batch_id) AS n_feature_rows,
           (SELECT count(DISTINCT label) FROM batch_features WHERE batch_id = ids.batch_id) AS n_labels
    FROM (SELECT batch_id FROM web_events UNION SELECT batch_id FROM micro_batches) ids
),
evaluated AS (
    SELECT batch_id, n_events, n_purchase, n_other, n_feature_rows, CASE
        WHEN n_events = 0 THEN 'empty'
        WHEN n_purchase = 0 OR n_other = 0 THEN 'one_class'
        WHEN n_feature_rows = 0 THEN 'no_features'
        WHEN batch_id > (SELECT min(batch_id) FROM counted WHERE n_purchase > 0 AND n_other > 0 AND n_labels = 2)
            THEN 'step'
        WHEN n_labels = 2 THEN 'cold_start'
        ELSE 'deferred' END AS status
    FROM counted
)
SELECT *, {count_if("status IN ('cold_start', 'step')")} OVER (ORDER BY batch_id) AS update_count FROM evaluated"""

GRADIENT_STEP_SQL = f"""
WITH {BATCH_FEATURES_CTE}, {MODELS_CTE},
gradients AS (
    SELECT batch_id, count(*) AS n_rows, avg({_ERROR} * clicks_in_session) AS g_clicks,
           avg({_ERROR} * time_on_page) AS g_time, avg({_ERROR}) AS g_intercept
    FROM batch_features, live GROUP BY 1
)
SELECT gradients.*, w_clicks - 0.05 * (g_clicks + 0.01 * w_clicks) AS w_clicks,
       w_time - 0.05 * (g_time + 0.01 * w_time) AS w_time, intercept - 0.05 * g_intercept AS intercept
FROM gradients, live"""

_RESUMED_MODELS = f"""{MODELS_CTE}, {WARM_START_STEPS_CTE}
SELECT batch_id,
       step_no + coalesce((SELECT meta.update_count FROM current_models WHERE model_id = 'live'), 0) AS update_count,
       n_events AS last_batch_size, w_clicks, w_time, intercept
FROM steps JOIN trainable USING (step_no)"""

RESUMED_TRAINING_SQL = f"""
WITH RECURSIVE {DECODED_CTE}, {batch_features("decoded")}, {_RESUMED_MODELS}"""

TRAINING_ON_DEDUPLICATED_MESSAGES_SQL = f"""
WITH RECURSIVE {DECODED_CTE},
compared AS (
    SELECT *, lag(micros) OVER (PARTITION BY sent, batch_id ORDER BY micros, msg_offset, msg_partition) AS own_copy,
           max(micros) OVER (
               PARTITION BY sent ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS old_copy,
           max(micros) OVER (ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM (
        SELECT *, epoch_us(appended_at) AS micros, (user_id, url, action, session_id, second, amount) AS sent
        FROM decoded
    )
),
first_attempts AS (
    SELECT * FROM compared WHERE (
        session_id IS NOT NULL AND second BETWEEN -62135596800 AND 253402300799 AND (
            micros - own_copy <= 600000000 OR (abs(micros - old_copy) <= 600000000 AND newest - old_copy <= 1200000000)
        )
    ) IS NOT TRUE
),
{batch_features("first_attempts")}, {_RESUMED_MODELS}"""

TRAINING_ON_DEDUPLICATED_EVENTS_SQL = f"""
WITH RECURSIVE {ARCHIVED_CTE},
first_attempts AS (SELECT * FROM archived JOIN ({RETRY_LINKS_SQL}) USING (record_id) WHERE kept),
{batch_features("first_attempts")}, {_RESUMED_MODELS}"""

STANDARDISED_TRAINING_SQL = f"""
WITH RECURSIVE {BATCH_FEATURES_CTE},
scaled AS (
    SELECT step_no, label, {_standardise_sql("clicks_in_session", "so_far")}, {_standardise_sql("time_on_page", "so_far")}
    FROM batch_features JOIN trainable USING (batch_id) WINDOW so_far AS (ORDER BY step_no)
),
steps AS (
    SELECT 0::BIGINT AS step_no, NULL::DOUBLE AS log_loss, {_ZERO_MODEL}
    UNION ALL
    SELECT x.step_no, avg({log_loss(MARGIN_EXPR)}), {_gradient_step_sql("0.05", "0.01")}
    FROM steps s JOIN scaled x ON x.step_no = s.step_no + 1 GROUP BY x.step_no, w_clicks, w_time, intercept
)
SELECT batch_id, log_loss, w_clicks, w_time, intercept FROM steps JOIN trainable USING (step_no)"""

LEARNING_RATE_SEARCH_SQL = f"""
WITH RECURSIVE {BATCH_FEATURES_CTE},
steps AS (
    SELECT 0::BIGINT AS step_no, learning_rate::DOUBLE AS learning_rate, l2::DOUBLE AS l2,
           0::DOUBLE AS loss, 0::BIGINT AS n, {_ZERO_MODEL}
    FROM (VALUES (0.0005), (0.005), (0.05)) rates(learning_rate), (VALUES (0), (0.01), (0.1)) strengths(l2)
    UNION ALL
    SELECT t.step_no, learning_rate, l2, loss + sum({log_loss(MARGIN_EXPR)}), n + count(*), {_gradient_step_sql("learning_rate", "l2")}
    FROM steps s JOIN trainable t ON t.step_no = s.step_no + 1 JOIN batch_features USING (batch_id)
    GROUP BY t.step_no, learning_rate, l2, loss, n, w_clicks, w_time, intercept
)
SELECT learning_rate, l2, w_clicks, w_time, intercept, loss / n AS log_loss,
       row_number() OVER (ORDER BY loss, learning_rate, l2) = 1 AS best
FROM steps WHERE step_no = (SELECT max(step_no) FROM trainable)"""

FULL_BATCH_GRADIENT_DESCENT_SQL = f"""
WITH RECURSIVE {FEATURES_CTE},
scaled AS (
    SELECT label, {_standardise_sql("clicks_in_session", "()")}, {_standardise_sql("time_on_page", "()")} FROM features
),
steps AS (
    SELECT 0 AS step_no, {_ZERO_MODEL}
    UNION ALL
    SELECT step_no + 1, {_gradient_step_sql("1", "0.01")}
    FROM steps, scaled WHERE step_no < 25 GROUP BY step_no, w_clicks, w_time, intercept
)
SELECT step_no, w_clicks, w_time, intercept,
       avg({log_loss(MARGIN_EXPR)}) + 0.005 * (w_clicks * w_clicks + w_time * w_time) AS objective
FROM steps, scaled GROUP BY 1, 2, 3, 4"""

REQUEST_EXAMPLES_SQL = f"""
WITH {REQUESTS_CTE}, {ARCHIVED_CTE},
pairs AS (
    SELECT request_id, clicks, seconds, action, second, epoch_us(arrived_at) - epoch_us(requested_at) AS wait,
           wait <= 0 AND window_start = {floor_to(epoch_seconds("requested_at"), 300)} AS is_known
    FROM requests LEFT JOIN archived USING (session_id) WHERE valid AND session_id IS NOT NULL
)
SELECT request_id, clicks AS sent_clicks, seconds AS sent_time, {count_if("is_known")} AS n_known,
       {count_if("is_known AND action = 'click'")} AS known_clicks,
       coalesce(max(second) FILTER (is_known) - min(second) FILTER (is_known), 0) AS known_span,
       {count_if("is_known AND action = 'purchase'")} > 0 AS known_purchase,
       ({count_if("action = 'purchase' AND wait BETWEEN 1 AND 1800000000")} > 0)::INT AS label
FROM pairs GROUP BY request_id, clicks, seconds"""
