"""SparkSession builder and accessors for this library's session configuration."""

from pyspark.sql import SparkSession

CHUNK_ROWS = "spark.buysignal.chunkRows"
BROADCAST_ROWS = "spark.buysignal.broadcastRows"
KEEP_COMPACTIONS = "spark.buysignal.keepCompactions"

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    app_name: str = "buysignal",
    master: str | None = None,
    options: dict[str, str] | None = None,
) -> SparkSession:
    """Return a SparkSession for the jobs. Cluster sizing is left to ``spark-submit`` or ``options``.

    These settings do not affect results, and the library also works with an externally created session.
    """
    default_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Unlike the INT96 default, this type has the statistics that let time filters skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Keep the window state of high-volume streams off-heap, and checkpoint only the changes after each batch.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Recording the Python call site of every column expression slows down each micro-batch.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map=default_conf | (options or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_chunk_rows(spark: SparkSession) -> int:
    """Return the row count above which a single key's ordered rows are split across tasks."""
    return int(spark.conf.get(CHUNK_ROWS, "100000"))


def get_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table."""
    return int(spark.conf.get(BROADCAST_ROWS, "100000"))


def get_keep_compactions(spark: SparkSession) -> int | None:
    """Return how many further compactions a job retains its superseded folders for; None means indefinitely."""
    setting = spark.conf.get(KEEP_COMPACTIONS, None)
    return None if setting is None else int(setting)
