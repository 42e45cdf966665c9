"""User journey analytics across windows and batches: funnels, transitions, sessionisation and attribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    expr,
    lag,
    struct,
    unix_seconds,
    when,
)

from buysignal.functions.clock import (
    MICROS_PER_SECOND,
    hour_start,
    micros_between,
    period_start,
)
from buysignal.functions.events import has, is_action
from buysignal.operators.features import EVENT_ORDER
from buysignal.operators.ordered import running_max, lowest, with_running_aggregates
from buysignal.schemas import ACTIONS

# The inactivity gap that ends a visit, and the lookback window for attributing a purchase to a click.
VISIT_GAP_SECONDS = 1800
ATTRIBUTION_SECONDS = 1800


def session_events(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the session ID, order columns, action and ``extra_cols`` of events with a session ID and event time."""
    return events.filter(has("session_id", "event_time")).select(
        "session_id", *EVENT_ORDER, "action", *extra_cols
    )


def build_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions at each stage of the view, click, purchase funnel, by UTC hour of their first event.

    A purchase completes the funnel if and only if the last click before it came after the first view, so a
    single ordered pass finds all three stages.
    """
    sort_key = struct(*EVENT_ORDER)
    funnel_events = with_running_aggregates(
        session_events(events),
        ["session_id"],
        EVENT_ORDER,
        inclusive=True,
        first_view=lowest(when(is_action("view"), sort_key)),
        last_click=running_max(when(is_action("click"), sort_key)),
    )
    has_clicked = col("last_click") > col("first_view")
    sessions = funnel_events.groupBy("session_id").agg(
        F.min("event_time").alias("started"),
        F.min("first_view.event_time").alias("viewed"),
        bool_or(has_clicked).alias("clicked"),
        F.min(when(has_clicked & is_action("purchase"), col("event_time"))).alias(
            "purchased"
        ),
    )
    return sessions.groupBy(hour_start(unix_seconds("started"))).agg(
        count("*").alias("n_sessions"),
        count("viewed").alias("n_viewed"),
        count_if("clicked").alias("n_clicked"),
        count("purchased").alias("n_purchased"),
        (avg(micros_between("viewed", "purchased")) / MICROS_PER_SECOND).alias(
            "mean_seconds_to_purchase"
        ),
    )


def count_transitions(events: DataFrame) -> DataFrame:
    """Compute the count, probability and mean time gap of each transition between known actions or to ``end``."""
    valid_events = session_events(events).filter(col("action").isin(*ACTIONS))
    previous = running_max(struct(*EVENT_ORDER, "action"))
    lagged = with_running_aggregates(
        valid_events, ["session_id"], EVENT_ORDER, inclusive=False, previous=previous
    )
    transitions = lagged.groupBy(
        col("previous.action").alias("source"), col("action").alias("target")
    ).agg(
        count("*").alias("n"),
        (
            avg(micros_between("previous.event_time", "event_time")) / MICROS_PER_SECOND
        ).alias("gap"),
    )

    # An action's 'end' count is its incoming minus its outgoing transitions, so each pair expands to three rows.
    stacked = expr(
        "stack(3, source, target, n, gap,  target, 'end', n, NULL,  source, 'end', -n, NULL)"
    )
    counts = (
        transitions.select(stacked.alias("from_action", "to_action", "n", "gap"))
        .dropna(subset="from_action")
        .groupBy("from_action", "to_action")
        .agg(F.sum("n").alias("n_transitions"), F.max("gap").alias("mean_gap_seconds"))
        .filter(col("n_transitions") > 0)
    )
    probability = col("n_transitions") / F.sum("n_transitions").over(
        Window.partitionBy("from_action")
    )
    return counts.select(
        "from_action",
        "to_action",
        "n_transitions",
        probability.alias("probability"),
        "mean_gap_seconds",
    )


def sessionise_visits(
    events: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Group each user's events into visits separated by at least ``gap_seconds`` of inactivity.

    Time is bucketed into slots of ``gap_seconds``. A slot's events always belong to one visit, so they are
    pre-aggregated per slot. Window partition sizes then depend on the time range rather than the event volume.
    """
    epoch_seconds = unix_seconds("event_time")
    session_slots = (
        events.filter(has("user_id", "event_time"))
        .groupBy(
            "user_id",
            "session_id",
            period_start(epoch_seconds, gap_seconds).alias("slot"),
        )
        .agg(
            F.min(epoch_seconds).alias("first"),
            F.max(epoch_seconds).alias("last"),
            count("*").alias("n_events"),
            count_if(is_action("click")).alias("n_clicks"),
            F.max(is_action("purchase").cast("int")).alias("label"),
        )
    )
    # Count each session once per visit: it is new unless its previous slot belongs to the same visit.
    previous_slot = lag("slot").over(
        Window.partitionBy("user_id", "session_id").orderBy("slot")
    )
    slots = (
        session_slots.withColumn("seen_in", previous_slot)
        .groupBy("user_id", "slot", "seen_in")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("n_events").alias("n_events"),
            F.sum("n_clicks").alias("n_clicks"),
            count("session_id").alias("n_sessions"),
            F.max("label").alias("label"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("first", "seen_in")
    gap = col("first") - F.max("last").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_visit_starts = slots.withColumn(
        "opens_at", when(gap.isNull() | (gap >= gap_seconds), col("first"))
    )
    visit_start = col("visit_start")
    is_new_session = col("seen_in").isNull() | (
        col("seen_in") < period_start(visit_start, gap_seconds)
    )
    return (
        with_visit_starts.withColumn("visit_start", F.max("opens_at").over(user_window))
        .groupBy("user_id", "visit_start")
        .agg(
            (F.max("last") - visit_start).alias("duration_seconds"),
            F.sum("n_events").alias("n_events"),
            F.sum("n_clicks").alias("n_clicks"),
            F.sum(when(is_new_session, col("n_sessions")).otherwise(0)).alias(
                "n_client_sessions"
            ),
            F.max("label").alias("label"),
        )
    )


def last_click_attribution(
    events: DataFrame, lookback_seconds: int = ATTRIBUTION_SECONDS
) -> DataFrame:
    """Return every purchase with the last preceding click in its session, if within ``lookback_seconds``."""
    clicks_and_purchases = session_events(events, "url", "amount").filter(
        col("action").isin("click", "purchase")
    )
    last_click = running_max(when(is_action("click"), struct(*EVENT_ORDER, "url")))
    with_last_click = with_running_aggregates(
        clicks_and_purchases,
        ["session_id"],
        EVENT_ORDER,
        inclusive=False,
        click=last_click,
    )
    is_recent = (
        micros_between("click.event_time", "event_time")
        <= lookback_seconds * MICROS_PER_SECOND
    )
    click = when(is_recent, col("click"))
    attributed = with_last_click.filter(is_action("purchase")).select(
        "record_id",
        "amount",
        click["record_id"].alias("click_record_id"),
        click["url"].alias("url"),
        (unix_seconds("event_time") - unix_seconds(click["event_time"])).alias(
            "seconds_before"
        ),
    )
    unattributable = events.filter(
        is_action("purchase") & ~has("session_id", "event_time")
    )
    return attributed.unionByName(
        unattributable.select("record_id", "amount"), allowMissingColumns=True
    )
