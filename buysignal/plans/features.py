"""Batch, incremental and streaming queries for session and user features."""

from pyspark.sql import DataFrame, SparkSession

from buysignal.functions.events import is_late
from buysignal.jobs.feature_tables import HourlyFeatures, MergedFeatures
from buysignal.operators import drift, features, quality, sketches
from buysignal.plans.inputs import web_events, load_window_features
from buysignal.sources.replay import replay_in_time_order
from buysignal.sources.scratch import new_run_folder
from buysignal.sources.tables import read_table
from buysignal.streaming.control import IMMEDIATE_TRIGGER, run_replay
from buysignal.streaming.merged import LiveUserActivity
from buysignal.streaming.watermarked import LiveSessionFeatures


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clicks, time on page and the purchase label per session and five-minute window."""
    return load_window_features(spark, data_dir)


def batch_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session features per window and micro-batch, as used for online learning."""
    return features.session_features(web_events(spark, data_dir), ["batch_id"])


def user_window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event count and mean seconds between events per user and five-minute window."""
    return features.user_activity(web_events(spark, data_dir)).drop(
        "first_second", "last_second"
    )


def pre_purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session features from pre-purchase events only, to avoid label leakage into time on page."""
    return features.pre_purchase_features(web_events(spark, data_dir))


def context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user, site section, day of week and user recency for each session window."""
    return features.context_features(web_events(spark, data_dir))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics of both features per label, for feature scaling and class comparison."""
    return drift.feature_summary(load_window_features(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of both features per hour and label."""
    return sketches.feature_quantiles(load_window_features(spark, data_dir))


def session_fragmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session windows split by batch boundaries, and the resulting mislabelled fragments, per batch."""
    return quality.fragmentation_report(web_events(spark, data_dir))


def session_feature_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return a table of full-window features by upserting one micro-batch at a time."""
    table = MergedFeatures(spark, new_run_folder(spark, "feature-upsert"))
    table.merge_archive(web_events(spark, data_dir))
    return table.read()


def late_feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write features for on-time events, backfill late-arriving events, and return the changed rows."""
    events = web_events(spark, data_dir)
    table = HourlyFeatures(spark, new_run_folder(spark, "feature-backfill"))
    table.write(features.session_features(events.filter(~is_late())))
    return table.correct(events)


def stream_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream session features across a restart, dropping events that arrive over ten minutes late or early."""
    run_dir = new_run_folder(spark, "stream-features")
    replay = replay_in_time_order(
        web_events(spark, data_dir), "arrived_at", f"{run_dir}/replay"
    )
    job = LiveSessionFeatures(spark, run_dir)
    run_replay(lambda: job.start(replay.stream(), IMMEDIATE_TRIGGER), replay)
    return job.read()


def stream_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream per-window user activity from the topic across a restart, with no lateness limit."""
    run_dir = new_run_folder(spark, "stream-user-activity")
    replay = replay_in_time_order(
        read_table(spark, data_dir, "topic_messages"),
        "appended_at",
        f"{run_dir}/replay",
    )
    job = LiveUserActivity(spark, f"{run_dir}/activity")
    run_replay(lambda: job.start(replay.stream(), IMMEDIATE_TRIGGER), replay)
    return job.read()
