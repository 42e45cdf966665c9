"""DuckDB reference SQL for the feature queries."""

from buysignal.plans.inputs_sql import (
    ARCHIVED_CTE,
    BATCH_FEATURES_CTE,
    DECODED_CTE,
    FEATURES_CTE,
    ON_TIME_CTE,
    count_if,
    feature_rows_sql,
    floor_div,
)

_ACTIVITY_SELECT = """
SELECT window_start, user_id, count(*) AS n_events,
       (max(second) - min(second)) / nullif(count(*) - 1, 0) AS mean_gap_seconds"""

SESSION_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM features"

BATCH_SESSION_FEATURES_SQL = f"WITH {BATCH_FEATURES_CTE} SELECT * FROM batch_features"

ON_TIME_SESSION_FEATURES_SQL = (
    f"WITH {ARCHIVED_CTE}, {ON_TIME_CTE} {feature_rows_sql('timely')}"
)

USER_ACTIVITY_SQL = f"WITH {ARCHIVED_CTE} {_ACTIVITY_SELECT} FROM timed GROUP BY 1, 2"

MESSAGE_USER_ACTIVITY_SQL = f"""
WITH {DECODED_CTE} {_ACTIVITY_SELECT} FROM decoded WHERE user_id IS NOT NULL AND second IS NOT NULL GROUP BY 1, 2"""

PRE_PURCHASE_FEATURES_SQL = f"""
WITH {ARCHIVED_CTE},
marked AS (
    SELECT *, {count_if("action = 'purchase'")} OVER (
        PARTITION BY window_start, session_id ORDER BY event_time, record_id
    ) = 0 AS is_prior
    FROM timed
)
SELECT window_start, session_id, {count_if("is_prior")} AS n_prior,
       {count_if("is_prior AND action = 'click'")} AS clicks_in_session,
       coalesce(max(second) FILTER (is_prior) - min(second) FILTER (is_prior), 0) AS time_on_page,
       max(second) - min(second) - time_on_page AS leaked_seconds,
       max(CASE WHEN action = 'purchase' THEN 1 ELSE 0 END) AS label
FROM marked GROUP BY 1, 2"""

CONTEXT_FEATURES_SQL = f"""
WITH {ARCHIVED_CTE},
firsts AS (
    SELECT *, count(*) OVER (PARTITION BY window_start, session_id) AS n_events FROM timed
    QUALIFY row_number() OVER (PARTITION BY window_start, session_id ORDER BY event_time, record_id) = 1
)
SELECT window_start, session_id, user_id,
       CASE WHEN starts_with(url, '/') THEN regexp_extract(url, '^/([^/?#]*)', 1) END AS section,
       isodow(DATE '1970-01-01' + {floor_div("window_start", 86400)}::INT)::INT AS day_of_week,
       second - (
           SELECT max(t.second) FROM timed t WHERE t.user_id = firsts.user_id AND t.second < firsts.window_start
       ) AS recency_seconds,
       n_events
FROM firsts"""

FEATURE_SUMMARY_SQL = f"""
WITH {FEATURES_CTE},
stacked AS (
    SELECT *, 'clicks_in_session' AS feature, clicks_in_session AS value FROM features
    UNION ALL
    SELECT *, 'time_on_page', time_on_page FROM features
)
SELECT label, feature, count(*) AS n_rows, {count_if("value = 0")} AS n_zero, avg(value) AS mean_value,
       stddev_samp(value) AS std_value, min(value) AS min_value, max(value) AS max_value,
       list(value ORDER BY value)[(count(*) + 1) // 2] AS median_value,
       CASE WHEN min(clicks_in_session) < max(clicks_in_session) AND min(time_on_page) < max(time_on_page)
            THEN corr(clicks_in_session, time_on_page) END AS correlation
FROM stacked GROUP BY 1, 2"""

FRAGMENTATION_SQL = f"""
WITH {BATCH_FEATURES_CTE},
compared AS (
    SELECT a.batch_id, a.label, count(b.batch_id) AS siblings, max(b.label) AS sibling_label,
           coalesce(sum(b.clicks_in_session), 0) AS sibling_clicks
    FROM batch_features a LEFT JOIN batch_features b
      ON a.window_start = b.window_start AND a.session_id IS NOT DISTINCT FROM b.session_id
     AND a.batch_id <> b.batch_id
    GROUP BY a.batch_id, a.window_start, a.session_id, a.label
)
SELECT batch_id, count(*) AS n_rows, {count_if("siblings > 0")} AS n_split,
       {count_if("label = 0 AND sibling_label = 1")} AS n_mislabelled,
       sum(sibling_clicks)::BIGINT AS clicks_elsewhere
FROM compared GROUP BY 1"""

MERGED_FEATURES_SQL = f"""
WITH {FEATURES_CTE},
batches AS (
    SELECT window_start, session_id, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
    FROM timed GROUP BY 1, 2
)
SELECT f.*, first_batch_id, last_batch_id
FROM features f JOIN batches b ON f.window_start = b.window_start AND f.session_id IS NOT DISTINCT FROM b.session_id"""

LATE_CORRECTIONS_SQL = f"""
WITH {FEATURES_CTE},
punctual AS (SELECT * FROM timed WHERE epoch_us(arrived_at) - epoch_us(event_time) <= 600000000),
stored AS ({feature_rows_sql("punctual")})
SELECT f.window_start, f.session_id, CASE WHEN s.label IS NULL THEN 'insert' ELSE 'update' END AS change_kind,
       s.clicks_in_session AS old_clicks, s.time_on_page AS old_time, s.label AS old_label,
       f.clicks_in_session, f.time_on_page, f.label
FROM features f LEFT JOIN stored s ON f.window_start = s.window_start AND f.session_id IS NOT DISTINCT FROM s.session_id
WHERE s.label IS NULL OR s.label <> f.label OR s.clicks_in_session <> f.clicks_in_session
   OR s.time_on_page <> f.time_on_page"""
