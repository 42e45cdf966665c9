"""Traffic, conversion and revenue over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    try_divide,
    unix_seconds,
    when,
)

from buysignal.functions.clock import WINDOW_SECONDS, hour_start
from buysignal.functions.events import has, is_action, page, revenue
from buysignal.functions.numbers import sum_or_zero
from buysignal.operators.features import assign_windows
from buysignal.operators.ranking import top_n_per_group

_ACTION_COUNTS = {
    "n_views": "view",
    "n_clicks": "click",
    "n_scrolls": "scroll",
    "n_purchases": "purchase",
}


def window_traffic(
    events: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute action counts, exact distinct users and sessions, session conversion rate and revenue per window."""
    # Spark expands its input once per distinct aggregate, so pre-aggregate by session and user.
    session_user_totals = (
        assign_windows(events, window_seconds)
        .groupBy("window_start", "session_id", "user_id")
        .agg(
            count("*").alias("n_events"),
            *(
                count_if(is_action(action)).alias(name)
                for name, action in _ACTION_COUNTS.items()
            ),
            F.sum(revenue()).alias("revenue"),
        )
    )
    n_sessions = count_distinct("session_id")
    n_buying_sessions = count_distinct(when(col("n_purchases") > 0, col("session_id")))
    return session_user_totals.groupBy("window_start").agg(
        *(F.sum(name).alias(name) for name in _ACTION_COUNTS),
        F.sum(col("n_events") - sum(map(col, _ACTION_COUNTS))).alias("n_other"),
        count_distinct("user_id").alias("n_users"),
        n_sessions.alias("n_sessions"),
        n_buying_sessions.alias("n_buying_sessions"),
        try_divide(n_buying_sessions, n_sessions).alias("conversion"),
        sum_or_zero("revenue").alias("revenue"),
    )


def top_pages(events: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most viewed pages per UTC hour, with click counts and exact distinct session counts."""
    page_counts = (
        events.filter(has("url", "event_time"))
        .groupBy(hour_start(unix_seconds("event_time")), page(col("url")).alias("page"))
        .agg(
            count_if(is_action("view")).alias("n_views"),
            count_if(is_action("click")).alias("n_clicks"),
            count_distinct("session_id").alias("n_sessions"),
        )
    )
    ranked = top_n_per_group(
        page_counts.filter(col("n_views") > 0),
        ["hour_start"],
        [desc("n_views"), asc("page")],
        n,
    )
    return ranked.select(
        "hour_start", "place", "page", "n_views", "n_clicks", "n_sessions"
    )


def sliding_conversion(
    events: DataFrame, window_seconds: int = WINDOW_SECONDS, slide_seconds: int = 60
) -> DataFrame:
    """Aggregate clicks, purchases and revenue over sliding windows of a batch DataFrame or watermarked stream."""
    window = F.window(
        "event_time", f"{window_seconds} seconds", f"{slide_seconds} seconds"
    )
    n_clicks = count_if(is_action("click"))
    n_purchases = count_if(is_action("purchase"))
    totals = events.groupBy(window).agg(
        count("*").alias("n_events"),
        n_clicks.alias("n_clicks"),
        n_purchases.alias("n_purchases"),
        try_divide(n_purchases, n_clicks).alias("purchases_per_click"),
        sum_or_zero(revenue()).alias("revenue"),
    )
    return totals.select(
        unix_seconds("window.start").alias("window_start"), *totals.columns[1:]
    )
