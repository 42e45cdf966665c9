import os
import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.functions import expr

from buysignal.session import BROADCAST_ROWS, CHUNK_ROWS, build_session
from buysignal.sources.filesystem import FileSystem
from buysignal.sources.model_store import ModelStore
from buysignal.sources.replay import Replay
from buysignal.streaming.control import run_replay
from tests.awkward_shop import write_edge_case_dataset, write_empty_dataset
from tests.support import Run, get_physical_plan

_PROVIDED_DATASETS = {"sample": "sf0.01", "large": "sf0.1"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny plans, for which the C2 JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("buysignal-tests", "local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark) -> SparkSession:
    """Return a session with thresholds low enough for small inputs to trigger skew handling and non-broadcast joins.

    Its time zone has a large, fractional-hour UTC offset, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set(CHUNK_ROWS, "20")
    session.conf.set(BROADCAST_ROWS, "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(params=["plain", "strained"])
def any_spark(request, spark, strained_spark) -> SparkSession:
    return spark if request.param == "plain" else strained_spark


@pytest.fixture(scope="session")
def shops(tmp_path_factory) -> dict[str, str]:
    """Generate the datasets for end-to-end query tests and return their directories by name."""
    return {
        "awkward": write_edge_case_dataset(tmp_path_factory.mktemp("awkward")),
        "empty": write_empty_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def written_operators() -> Iterator[set[str]]:
    """Record the physical plan operators of every Parquet write, since a job's result only scans the written output."""
    operators = set()
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        operators.update(
            re.findall(r"\b[A-Z][A-Za-z]+\b", get_physical_plan(writer._df))
        )
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield operators


@pytest.fixture(scope="session")
def started_runs(
    request, spark, strained_spark, shops, written_operators
) -> Iterator[dict]:
    """Submit every query needed by the selected tests. They mostly wait on Spark, so several run concurrently."""
    callspecs = (getattr(item, "callspec", None) for item in request.session.items)
    cases = dict.fromkeys(
        spec.params["run"] for spec in callspecs if spec and "run" in spec.params
    )

    def run_query(query, dataset: str) -> Run:
        session = strained_spark if dataset == "awkward" else spark
        data_dir = shops.get(dataset) or os.path.join(
            os.environ["TEST_DATA_DIR"], _PROVIDED_DATASETS[dataset]
        )
        return Run.of(query(session, data_dir), data_dir)

    pool = ThreadPoolExecutor(min(6, os.cpu_count() or 1))
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_runs) -> Run:
    """Return the result for the query and dataset passed to ``support.runs``."""
    return started_runs[request.param].result()


@pytest.fixture
def store(spark, tmp_path) -> ModelStore:
    return ModelStore(spark, str(tmp_path / "models"))


@pytest.fixture
def replay(tmp_path) -> Callable:
    """Return a factory for replays with one micro-batch per distinct value of a SQL expression."""

    def make_replay(df, by: str = "batch_id", name: str = "replay") -> Replay:
        return Replay(df.withColumn("delivery", expr(by)), str(tmp_path / name))

    return make_replay


@pytest.fixture
def survive_crash(monkeypatch, tmp_path) -> Callable:
    """Return a helper that runs a replay, injects one failure right after a given directory commits, and resumes."""

    def crash_and_recover(after: str, start_job: Callable, *replays: Replay) -> None:
        original_create_once = FileSystem.create_once

        def create_and_fail(filesystem, path, write):
            created = original_create_once(filesystem, path, write)
            if path.startswith(str(tmp_path)) and path.endswith(after):
                monkeypatch.undo()
                raise OSError("lost the machine")
            return created

        monkeypatch.setattr(FileSystem, "create_once", create_and_fail)
        with pytest.raises(StreamingQueryException, match="lost the machine"):
            run_replay(start_job, *replays, restart_midway=False)
        run_replay(start_job, *replays, restart_midway=False)

    return crash_and_recover
