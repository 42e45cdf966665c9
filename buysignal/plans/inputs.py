"""Input loaders and helpers shared by multiple queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from buysignal.model import Model
from buysignal.operators.features import session_features
from buysignal.operators.snapshots import last_usable_model
from buysignal.schemas import LIVE_MODEL
from buysignal.sources.model_store import ModelStore
from buysignal.sources.tables import read_table


def web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of decoded events."""
    return read_table(spark, data_dir, "web_events")


def model_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot history of all models."""
    return read_table(spark, data_dir, "model_snapshots")


def prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prediction request log without validating it."""
    return read_table(spark, data_dir, "prediction_requests")


def load_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features over full session windows from the event archive."""
    return session_features(web_events(spark, data_dir))


def open_model_store(spark: SparkSession, data_dir: str) -> ModelStore:
    """Open the snapshot table as a model store. Callers must treat it as read-only."""
    return ModelStore(spark, f"{data_dir}/model_snapshots.parquet")


def copy_model_store(spark: SparkSession, data_dir: str, path: str) -> ModelStore:
    """Create a store seeded from the snapshot table, for queries that publish models."""
    store = ModelStore(spark, path)
    store.add(model_snapshots(spark, data_dir))
    return store


def report_with_live_model(
    spark: SparkSession,
    data_dir: str,
    df: DataFrame,
    report_fn: Callable[[DataFrame, Model], DataFrame],
) -> DataFrame:
    """Run ``report_fn`` on ``df`` with the latest usable live model, or return an empty report if there is none."""
    model = last_usable_model(model_snapshots(spark, data_dir), LIVE_MODEL)
    return report_fn(df, model) if model else report_fn(df.limit(0), Model()).limit(0)
