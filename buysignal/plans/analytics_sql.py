"""DuckDB reference SQL for the exact analytics queries."""

from buysignal.plans.inputs_sql import (
    ARCHIVED_CTE,
    ON_TIME_CTE,
    count_if,
    floor_to,
    floor_to_hour,
    epoch_seconds,
)

_REVENUE_EXPR = (
    "coalesce(sum(amount) FILTER (action = 'purchase' AND isfinite(amount)), 0)"
)

_SESSION_STEPS_CTE = """
steps AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY event_time, record_id) AS place
    FROM timed WHERE session_id IS NOT NULL
)"""

WINDOW_TRAFFIC_SQL = f"""
WITH {ARCHIVED_CTE}
SELECT window_start, {count_if("action = 'view'")} AS n_views, {count_if("action = 'click'")} AS n_clicks,
       {count_if("action = 'scroll'")} AS n_scrolls, {count_if("action = 'purchase'")} AS n_purchases,
       {count_if("action IS NULL OR action NOT IN ('view', 'click', 'scroll', 'purchase')")} AS n_other,
       count(DISTINCT user_id) AS n_users, count(DISTINCT session_id) AS n_sessions,
       count(DISTINCT session_id) FILTER (action = 'purchase') AS n_buying_sessions,
       n_buying_sessions / nullif(n_sessions, 0) AS conversion, {_REVENUE_EXPR} AS revenue
FROM timed GROUP BY 1"""

SLIDING_CONVERSION_SQL = f"""
WITH {ARCHIVED_CTE}, {ON_TIME_CTE}
SELECT {floor_to("second", 60)} - 60 * back AS window_start, count(*) AS n_events,
       {count_if("action = 'click'")} AS n_clicks, {count_if("action = 'purchase'")} AS n_purchases,
       n_purchases / nullif(n_clicks, 0) AS purchases_per_click, {_REVENUE_EXPR} AS revenue
FROM timely, range(5) minutes(back) GROUP BY 1"""

TOP_PAGES_SQL = f"""
WITH {ARCHIVED_CTE},
counted AS (
    SELECT {floor_to_hour("event_time")} AS hour_start, regexp_extract(url, '^[^?#]*') AS page,
           {count_if("action = 'view'")} AS n_views, {count_if("action = 'click'")} AS n_clicks,
           count(DISTINCT session_id) AS n_sessions
    FROM timed WHERE url IS NOT NULL GROUP BY 1, 2
)
SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY n_views DESC, page)::INT AS place,
       page, n_views, n_clicks, n_sessions
FROM counted WHERE n_views > 0 QUALIFY place <= 10"""

FUNNEL_SQL = f"""
WITH {ARCHIVED_CTE}, {_SESSION_STEPS_CTE},
viewed AS (
    SELECT session_id, min(place) AS place, min(event_time) AS reached FROM steps WHERE action = 'view' GROUP BY 1
),
clicked AS (
    SELECT session_id, min(s.place) AS place FROM steps s JOIN viewed v USING (session_id)
    WHERE action = 'click' AND s.place > v.place GROUP BY 1
),
purchased AS (
    SELECT session_id, min(event_time) AS reached FROM steps s JOIN clicked c USING (session_id)
    WHERE action = 'purchase' AND s.place > c.place GROUP BY 1
)
SELECT {floor_to_hour("event_time")} AS hour_start, count(*) AS n_sessions, count(v.place) AS n_viewed,
       count(c.place) AS n_clicked, count(p.reached) AS n_purchased,
       avg(epoch_us(p.reached) - epoch_us(v.reached)) / 1000000 AS mean_seconds_to_purchase
FROM steps s
LEFT JOIN viewed v USING (session_id) LEFT JOIN clicked c USING (session_id) LEFT JOIN purchased p USING (session_id)
WHERE s.place = 1 GROUP BY 1"""

TRANSITIONS_SQL = f"""
WITH {ARCHIVED_CTE},
moves AS (
    SELECT action AS from_action, coalesce(lead(action) OVER session, 'end') AS to_action,
           lead(epoch_us(event_time)) OVER session - epoch_us(event_time) AS gap
    FROM timed WHERE session_id IS NOT NULL AND action IN ('click', 'view', 'scroll', 'purchase')
    WINDOW session AS (PARTITION BY session_id ORDER BY event_time, record_id)
)
SELECT from_action, to_action, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_action) AS probability, avg(gap) / 1000000 AS mean_gap_seconds
FROM moves GROUP BY 1, 2"""

VISITS_SQL = f"""
WITH {ARCHIVED_CTE},
paused AS (
    SELECT *, coalesce(second - lag(second) OVER (PARTITION BY user_id ORDER BY second) >= 1800, true) AS opens
    FROM timed WHERE user_id IS NOT NULL
),
placed AS (
    SELECT *, max(second) FILTER (opens) OVER (PARTITION BY user_id ORDER BY second) AS visit_start FROM paused
)
SELECT user_id, visit_start, max(second) - visit_start AS duration_seconds, count(*) AS n_events,
       {count_if("action = 'click'")} AS n_clicks, count(DISTINCT session_id) AS n_client_sessions,
       max(CASE WHEN action = 'purchase' THEN 1 ELSE 0 END) AS label
FROM placed GROUP BY 1, 2"""

ATTRIBUTION_SQL = f"""
WITH {ARCHIVED_CTE}, {_SESSION_STEPS_CTE},
credited AS (
    SELECT p.record_id, c.record_id AS click_record_id, c.url, p.second - c.second AS seconds_before
    FROM steps p JOIN steps c ON c.session_id = p.session_id AND c.place < p.place
    WHERE p.action = 'purchase' AND c.action = 'click' AND epoch_us(p.event_time) - epoch_us(c.event_time) <= 1800000000
    QUALIFY row_number() OVER (PARTITION BY p.record_id ORDER BY c.place DESC) = 1
)
SELECT record_id, amount, click_record_id, credited.url, seconds_before
FROM web_events LEFT JOIN credited USING (record_id) WHERE action = 'purchase'"""

LATENESS_REPORT_SQL = f"""
WITH {ARCHIVED_CTE},
delayed AS (SELECT *, arrival - second AS delay FROM (SELECT *, {epoch_seconds("arrived_at")} AS arrival FROM archived))
SELECT batch_id, count(*) AS n_events, {count_if("delay IS NULL")} AS n_no_time, {count_if("delay < 0")} AS n_ahead,
       {count_if("delay > 600")} AS n_late, {count_if("arrival >= window_start + 300")} AS n_after_window,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay NULLS LAST)[(99 * count(delay) + 99) // 100] AS p99_delay,
       max(delay) AS max_delay
FROM delayed GROUP BY 1"""

DUPLICATE_REPORT_SQL = f"""
WITH {ARCHIVED_CTE},
marked AS (
    SELECT *, row_number() OVER copies > 1 AS is_repeat, first_value(batch_id) OVER copies AS original_batch
    FROM timed WINDOW copies AS (PARTITION BY user_id, url, action, session_id, event_time, amount ORDER BY record_id)
)
SELECT window_start, count(*) AS n_events, {count_if("is_repeat")} AS n_repeats,
       {count_if("is_repeat AND action = 'click'")} AS repeated_clicks,
       {count_if("is_repeat AND action = 'purchase'")} AS repeated_purchases,
       {count_if("batch_id <> original_batch")} AS n_cross_batch,
       coalesce(sum(amount) FILTER (is_repeat AND action = 'purchase' AND isfinite(amount)), 0) AS repeated_amount
FROM marked GROUP BY 1"""

VISITOR_TOTALS_SQL = f"""
WITH RECURSIVE used AS (
    SELECT user_id, nullif(session_id, '') AS session_id, action FROM web_events WHERE user_id IS NOT NULL
),
pairs AS (SELECT DISTINCT user_id, session_id FROM used),
links AS (SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM pairs a JOIN pairs b USING (session_id)),
reached AS (
    SELECT user_id, user_id AS target FROM pairs
    UNION SELECT user_id, other FROM reached JOIN links ON one = target
),
visitors AS (SELECT user_id, min(target) AS visitor_id FROM reached GROUP BY user_id),
totals AS (
    SELECT visitor_id, count(DISTINCT user_id) AS n_users, count(DISTINCT session_id) AS n_sessions,
           count(*) AS n_events, {count_if("action = 'click'")} AS n_clicks,
           {count_if("action = 'purchase'")} AS n_purchases
    FROM used JOIN visitors USING (user_id) GROUP BY visitor_id
)
SELECT user_id, totals.* FROM visitors JOIN totals USING (visitor_id)"""
