"""Point-in-time correct training examples.

Archived feature rows cover complete windows and late events, neither of which is available at request time. To avoid
data leakage, each scoring request is joined to only the events received by then and labelled with its later outcome.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, unix_micros, unix_seconds

from buysignal.functions.clock import WINDOW_SECONDS, window_start
from buysignal.functions.events import has, is_action
from buysignal.operators.features import SESSION_WINDOW_KEYS, assign_windows
from buysignal.operators.joins import aggregate_as_of
from buysignal.operators.ordered import running_max, lowest, total
from buysignal.operators.outcomes import (
    HORIZON_SECONDS,
    session_purchases,
    with_next_purchase,
)
from buysignal.operators.validation import get_valid_requests

EXAMPLE_SCHEMA = """
    request_id BIGINT, requested_at TIMESTAMP, session_id STRING, sent_clicks BIGINT, sent_time BIGINT,
    n_known BIGINT, known_clicks BIGINT, known_span BIGINT, known_purchase BOOLEAN, label INT"""


def build_request_examples(
    requests: DataFrame,
    events: DataFrame,
    horizon: int = HORIZON_SECONDS,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Build one ``EXAMPLE_SCHEMA`` row per valid, deduplicated request with a session ID.

    The *known* events are those in the request's session and window that arrived at or before the request time.
    ``label`` is 1 if a purchase in the session arrived after the request, within ``horizon`` seconds.
    Requests and events are unioned and sorted, so the cost for a hot session scales with their sum, not their product.
    """
    valid_requests = get_valid_requests(
        requests.filter(has("session_id")),
        "requested_at",
        "session_id",
        "clicks",
        "seconds",
    )
    valid_requests = valid_requests.select(
        "*",
        unix_micros("requested_at").alias("requested_micros"),
        window_start(unix_seconds("requested_at"), window_seconds),
    )
    # Late events that arrive after their window ends are not visible to any request in that window.
    is_on_time = unix_seconds("arrived_at") < col("window_start") + window_seconds
    examples = aggregate_as_of(
        with_next_purchase(valid_requests, session_purchases(events), horizon).drop(
            "purchase_record_id", "ms_to_purchase"
        ),
        assign_windows(events.filter(has("session_id")), window_seconds).filter(
            is_on_time
        ),
        on=SESSION_WINDOW_KEYS,
        at=col("requested_micros"),
        since=unix_micros("arrived_at"),
        n_known=total(lit(1)),
        known_clicks=total(is_action("click").cast("int")),
        known_purchases=total(is_action("purchase").cast("int")),
        first_second=lowest(col("second")),
        last_second=running_max(col("second")),
    )
    return examples.select(
        *("request_id", "requested_at", "session_id"),
        col("clicks").alias("sent_clicks"),
        col("seconds").alias("sent_time"),
        *("n_known", "known_clicks"),
        coalesce(col("last_second") - col("first_second"), lit(0)).alias("known_span"),
        (col("known_purchases") > 0).alias("known_purchase"),
        col("converted").cast("int").alias("label"),
    )
