"""Helpers for building small inputs and for comparing results."""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from buysignal.schemas import MODEL_SNAPSHOTS, PREDICTION_REQUESTS, TABLES, WEB_EVENTS
from buysignal.sources.tables import create_local_df

# Base timestamp in epoch seconds, aligned to both an hour and a window boundary.
T0 = 1_721_001_600


def at(seconds: float | None, origin: int = T0) -> datetime | None:
    """Return the UTC datetime ``seconds`` after ``origin``, or None if ``seconds`` is None."""
    if seconds is None:
        return None
    return (
        datetime(1970, 1, 1, tzinfo=timezone.utc)
        + timedelta(seconds=origin)
        + timedelta(seconds=seconds)
    )


def event(
    session: str | None,
    action: str | None,
    second: float | None,
    batch: int = 0,
    **others,
) -> dict:
    """Build an archived event whose arrival time defaults to its event time."""
    timestamps = {"event_time": at(second), "arrived_at": at(second or 0)}
    return {
        "batch_id": batch,
        "session_id": session,
        "action": action,
        **timestamps,
        **others,
    }


def make_events_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return create_local_df(
        spark,
        WEB_EVENTS,
        ({"record_id": record_id, **row} for record_id, row in enumerate(events)),
    )


def session(
    session_id: str, clicks: int, seconds: int, purchased: bool, batch: int = 0
) -> list[dict]:
    """Build the events for one session window with the given features."""
    last_event = event(session_id, "purchase" if purchased else "view", seconds, batch)
    return [
        event(session_id, "view", 0, batch),
        *[event(session_id, "click", 0, batch)] * clicks,
        last_event,
    ]


def snapshot(
    version: int,
    weights: list | None,
    intercept: float | None,
    saved: float = 0,
    **others,
) -> dict:
    model = {"weights": weights, "intercept": intercept}
    return {
        "version": version,
        "model_id": "live",
        "saved_at": at(saved),
        **model,
        **others,
    }


def make_snapshots_df(spark: SparkSession, snapshots: Iterable[dict]) -> DataFrame:
    return create_local_df(spark, MODEL_SNAPSHOTS, snapshots)


def request(
    number: int,
    clicks: str | None = "1",
    seconds: str | None = "2",
    second: float = 0,
    **others,
) -> dict:
    parameters = {"clicks_in_session": clicks, "time_on_page": seconds}
    return {
        "request_id": number,
        "requested_at": at(second),
        "model_id": "live",
        **parameters,
    } | others


def make_requests_df(spark: SparkSession, requests: Iterable[dict]) -> DataFrame:
    return create_local_df(spark, PREDICTION_REQUESTS, requests)


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, converting timestamps to epoch microseconds."""
    if isinstance(table, DataFrame):
        table = (table.select(*columns) if columns else table).toArrow()
    elif columns:
        table = table.select(columns)
    arrays = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    # Sort on floating-point columns last, since two engines may compute them slightly differently.
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.field(index).type),
    )
    rows = zip(*(column.to_pylist() for column in arrays))
    return sorted(
        rows, key=lambda row: [_sort_key(row[index]) for index in sort_indices]
    )


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that sorted rows are equal. Only doubles get a tolerance, since summation order can vary."""
    for actual_row, expected_row in zip(actual, expected):
        assert _same(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def query_duckdb(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@dataclass(frozen=True)
class Run:
    """The result and physical plan of a query run on the tables in ``data_dir``."""

    result: pa.Table
    plan: str
    data_dir: str

    @classmethod
    def of(cls, df: DataFrame, data_dir: str) -> "Run":
        return cls(df.toArrow(), get_physical_plan(df), data_dir)

    @property
    def records(self) -> list[dict]:
        return self.result.to_pylist()

    def sql(self, statement: str) -> pa.Table:
        return query_duckdb(self.data_dir, statement)


def runs(*queries: Callable, shops: Sequence[str] = ("sample", "awkward")):
    """Parametrize a test's ``run`` fixture over each query and each dataset named in ``shops``."""
    cases = [(query, dataset) for query in queries for dataset in shops]
    case_ids = [f"{query.__name__}-{dataset}" for query, dataset in cases]
    return pytest.mark.parametrize("run", cases, ids=case_ids, indirect=True)


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, (list, dict)) or value != value:
        return (2, str(value))
    return (1, round(value, 7) if isinstance(value, float) else value)


def _same(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_same, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (float, int)):
        return (math.isnan(got) and math.isnan(wanted)) or math.isclose(
            got, wanted, rel_tol=1e-8, abs_tol=1e-10
        )
    return got == wanted
