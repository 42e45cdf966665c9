"""DuckDB reference SQL for the ingest queries."""

from buysignal.plans.inputs_sql import (
    DECODED_CTE,
    count_if,
    parse_decimal,
    floor_to_hour,
    parse_integer,
    json_if_type,
    json_string,
)


def _validated_posts_cte(amount_required_expr: str = "false") -> str:
    return f"""
posts AS (
    SELECT request_id, received_at, document,
           {parse_integer("(document ->> '$.user_id')")} AS user_id,
           {json_string("document", "url")} AS url,
           {json_string("document", "action")} AS action,
           {json_string("document", "session_id")} AS session_id,
           {parse_integer("(document ->> '$.timestamp')")} AS event_seconds,
           {parse_decimal("(document ->> '$.amount')")} AS amount,
           (document ->> '$.amount') IS NOT NULL AS has_amount
    FROM (SELECT DISTINCT *, {json_if_type("body")} AS document FROM ingest_requests)
),
checked AS (
    SELECT *, CASE WHEN document IS NULL THEN 'body' ELSE concat_ws(',',
        CASE WHEN user_id IS NULL THEN 'user_id' END,
        CASE WHEN url IS NULL THEN 'url' END,
        CASE WHEN action IS NULL OR action NOT IN ('click', 'view', 'scroll', 'purchase') THEN 'action' END,
        CASE WHEN session_id IS NULL THEN 'session_id' END,
        CASE WHEN event_seconds IS NULL THEN 'timestamp' END,
        CASE WHEN amount IS NULL AND (has_amount OR {amount_required_expr}) THEN 'amount' END
    ) END AS errors
    FROM posts
)"""


ACCEPTED_EVENTS_SQL = f"""
WITH {_validated_posts_cte()}
SELECT request_id, user_id, url, action, session_id, event_seconds, amount FROM checked WHERE errors = ''"""

INGEST_OUTCOMES_SQL = f"""
WITH {_validated_posts_cte()}
SELECT request_id, true AS accepted, user_id, url, action, session_id, event_seconds, amount
FROM checked WHERE errors = ''
UNION ALL BY NAME
SELECT request_id, false AS accepted FROM checked WHERE errors <> ''"""

STRICT_VALIDATION_SQL = f"""
WITH {_validated_posts_cte("action = 'purchase'")}
SELECT request_id, errors = '' AS accepted, errors FROM checked"""

REJECTION_REPORT_SQL = f"""
WITH {_validated_posts_cte()},
counted AS (
    SELECT {floor_to_hour("received_at")} AS hour_start,
           CASE WHEN errors = '' THEN 'accepted' ELSE split_part(errors, ',', 1) END AS outcome,
           count(*) AS n_requests, min(request_id) AS example_request_id
    FROM checked GROUP BY 1, 2
)
SELECT hour_start, outcome, n_requests, n_requests / sum(n_requests) OVER (PARTITION BY hour_start) AS share,
       example_request_id
FROM counted"""

DECODED_MESSAGES_SQL = f"""
WITH {DECODED_CTE}
SELECT msg_partition, msg_offset, malformed, user_id, url, action, session_id, second AS event_seconds,
       CASE WHEN second BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(second * 1000000) END AS event_time,
       amount
FROM decoded"""

ARCHIVE_INVENTORY_SQL = f"""
WITH {DECODED_CTE}
SELECT {floor_to_hour("appended_at")} AS hour_start, msg_partition,
       {count_if("NOT malformed")} AS n_archived, {count_if("malformed")} AS n_malformed,
       {count_if("action = 'purchase'")} AS n_purchases,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM decoded GROUP BY 1, 2"""

DELIVERED_EVENTS_SQL = f"""
WITH {_validated_posts_cte()}
SELECT user_id, url, action, session_id, event_seconds, amount, count(*) AS n_messages
FROM checked WHERE errors = '' GROUP BY ALL"""

RETRY_LINKS_SQL = """
WITH linked AS (
    SELECT record_id,
           CASE WHEN session_id IS NOT NULL AND event_time IS NOT NULL
                 AND epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER copies) <= 600000000
                THEN lag(record_id) OVER copies END AS previous_record_id
    FROM web_events
    WINDOW copies AS (PARTITION BY user_id, url, action, session_id, event_time, amount ORDER BY arrived_at, record_id)
)
SELECT record_id, previous_record_id IS NULL AS kept, previous_record_id FROM linked"""

RETRIES_BY_HORIZON_SQL = f"""
WITH gaps AS (
    SELECT CASE WHEN action IN ('click', 'view', 'scroll', 'purchase') THEN action ELSE 'other' END AS kind,
           CASE WHEN action = 'purchase' AND isfinite(amount) THEN amount END AS revenue,
           CASE WHEN session_id IS NOT NULL AND event_time IS NOT NULL
                THEN epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER copies) END AS gap
    FROM web_events
    WINDOW copies AS (PARTITION BY user_id, url, action, session_id, event_time, amount ORDER BY arrived_at, record_id)
),
horizons AS (
    SELECT seconds, 1000000 * seconds AS longest,
           coalesce(1000000 * lag(seconds) OVER (ORDER BY seconds), -1) AS shorter
    FROM (SELECT unnest([0, 1, 5, 15, 60, 300, 600, 1800, 7200])::BIGINT AS seconds)
)
SELECT seconds AS horizon_seconds, kind AS action, count(*) AS n_events, {count_if("gap <= longest")} AS n_retries,
       {count_if("gap <= longest AND gap > shorter")} AS n_added,
       coalesce(sum(revenue) FILTER (gap <= longest), 0) AS retried_revenue
FROM gaps, horizons GROUP BY 1, 2"""
