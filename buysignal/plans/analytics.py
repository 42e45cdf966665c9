"""Analytics queries for site traffic, visitor journeys and event data quality."""

from pyspark.sql import DataFrame, SparkSession

from buysignal.jobs.feature_tables import update_reach_table
from buysignal.jobs.visitors import Visitors
from buysignal.operators import journeys, quality, sketches, traffic
from buysignal.plans.inputs import web_events
from buysignal.sources.replay import replay_in_time_order
from buysignal.sources.scratch import new_run_folder
from buysignal.streaming.control import IMMEDIATE_TRIGGER, run_replay
from buysignal.streaming.watermarked import LiveConversion


def window_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, users, sessions, conversion and revenue per five-minute window."""
    return traffic.window_traffic(web_events(spark, data_dir))


def stream_sliding_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream click, purchase and revenue totals over five-minute windows sliding every minute, across a restart."""
    run_dir = new_run_folder(spark, "stream-conversion")
    events = web_events(spark, data_dir).select(
        "arrived_at", "event_time", "action", "amount"
    )
    replay = replay_in_time_order(events, "arrived_at", f"{run_dir}/replay")
    job = LiveConversion(spark, f"{run_dir}/windows")
    run_replay(lambda: job.start(replay.stream(), IMMEDIATE_TRIGGER), replay)
    return job.read()


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed pages per hour, with click and session counts."""
    return traffic.top_pages(web_events(spark, data_dir))


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and sessions per window, per hour and overall from stored per-window sketches."""
    return update_reach_table(
        web_events(spark, data_dir), new_run_folder(spark, "reach")
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent sessions, users and URLs (e.g. from stuck clients), with approximate counts."""
    return sketches.heavy_hitters(web_events(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions reaching each funnel stage (view, click, purchase), by session start hour."""
    return journeys.build_funnel(web_events(spark, data_dir))


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition frequencies and the mean time between consecutive actions within sessions."""
    return journeys.count_transitions(web_events(spark, data_dir))


def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each user's events by a 30-minute inactivity gap rather than by session id or window."""
    return journeys.sessionise_visits(web_events(spark, data_dir))


def stitch_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the user-to-visitor mapping derived from shared sessions and return each user with its visitor totals."""
    return Visitors(spark, new_run_folder(spark, "visitors")).stitch(
        web_events(spark, data_dir)
    )


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the last page clicked before it in the same session."""
    return journeys.last_click_attribution(web_events(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and client clock skew per batch, to help choose a lateness threshold."""
    return quality.lateness_report(web_events(spark, data_dir))


def repeated_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicates from client retries inflate clicks, purchases and revenue per window."""
    return quality.duplicate_report(web_events(spark, data_dir))
