"""Queries that evaluate stored models on archived events and monitor drift."""

from pyspark.sql import DataFrame, SparkSession

from buysignal.operators import drift, evaluation
from buysignal.operators.batches import batch_points
from buysignal.operators.features import session_features
from buysignal.plans.inputs import (
    model_snapshots,
    prediction_requests,
    web_events,
    load_window_features,
    report_with_live_model,
)
from buysignal.schemas import LIVE_MODEL


def batch_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batch's accuracy and confusion matrix using the live model published before the batch started."""
    points = batch_points(web_events(spark, data_dir))
    return evaluation.batch_accuracy(
        points, model_snapshots(spark, data_dir), LIVE_MODEL
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the current version of every model on the same session windows."""
    return evaluation.compare_models(
        load_window_features(spark, data_dir), model_snapshots(spark, data_dir)
    )


def model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every usable model version on the first five-minute window after it was saved."""
    return evaluation.backtest(
        load_window_features(spark, data_dir), model_snapshots(spark, data_dir)
    ).drop("brier")


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the live model's predicted probabilities with observed purchase rates in ten bins."""
    return report_with_live_model(
        spark, data_dir, load_window_features(spark, data_dir), evaluation.calibration
    )


def score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's ROC AUC per hour and overall."""
    return report_with_live_model(
        spark,
        data_dir,
        load_window_features(spark, data_dir),
        evaluation.area_under_roc,
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's precision, recall and F1 at thresholds from 5% to 95%."""
    return report_with_live_model(
        spark,
        data_dir,
        load_window_features(spark, data_dir),
        evaluation.threshold_sweep,
    )


def score_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gain and lift for each decile of the live model's scores."""
    return report_with_live_model(
        spark,
        data_dir,
        load_window_features(spark, data_dir),
        evaluation.cumulative_gains,
    )


def gradient_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag batches whose gradient under the live model deviates from that of the previous five batches."""
    return report_with_live_model(
        spark,
        data_dir,
        batch_points(web_events(spark, data_dir)),
        drift.gradient_alerts,
    )


def purchase_rate_by_session_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure concept drift as the hour-over-hour change in purchase rate by session size."""
    return drift.purchase_rate_by_size(load_window_features(spark, data_dir))


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) between training and serving feature distributions."""
    training_features = session_features(web_events(spark, data_dir), ["batch_id"])
    return drift.population_stability(
        training_features, prediction_requests(spark, data_dir)
    )
