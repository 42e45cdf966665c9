"""Tests for draining a backlog in bounded micro-batches and forwarding a log via the outbox, using synthetic data."""

import json
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import floor, log2

from buysignal.jobs.ingest import Ingest
from buysignal.jobs.outbox import Outbox
from buysignal.model import LearningConfig
from buysignal.operators.portions import assign_portions
from buysignal.plans import training
from buysignal.plans.inputs_sql import DECODED_CTE, MODELS_CTE
from buysignal.schemas import INGEST_REQUESTS, TOPIC_MESSAGES
from buysignal.sources import topic
from buysignal.sources.replay import write_backlog
from buysignal.sources.tables import create_local_df
from buysignal.sources.topic import read_message_stream, read_lines
from buysignal.streaming.backlog import read_consumed_messages
from buysignal.streaming.control import AVAILABLE_NOW, await_all
from buysignal.streaming.drills import CrashingOutbox, RehearsedCrash
from buysignal.streaming.training import batch_outcomes, start_training
from tests.brute_force import COEFFICIENTS, extract_coefficients, apply_gradient_step
from tests.support import T0, at, collect_sorted_rows, runs


def body(index: int) -> str:
    action = "purchase" if index % 2 else "click"
    return json.dumps(
        {
            "user_id": index,
            "url": "/",
            "action": action,
            "session_id": "s",
            "timestamp": T0 + index,
        }
    )


def make_messages_df(spark, offsets: range):
    return create_local_df(
        spark,
        TOPIC_MESSAGES,
        [(offset, 0, 0, at(0), body(offset).encode()) for offset in offsets],
    )


def posts(spark, *ids: int):
    return create_local_df(
        spark,
        INGEST_REQUESTS,
        [(request_id, at(0), body(request_id)) for request_id in ids],
    )


@pytest.fixture
def train(spark, tmp_path, store):
    """Provide a function that drains the ``topic`` directory and returns the sizes of all micro-batches so far."""

    def drain_topic(source_options: dict | None = None, **options) -> list[int]:
        stream = read_message_stream(spark, f"{tmp_path}/topic", **source_options or {})
        checkpoint = f"{tmp_path}/checkpoint"
        options |= {
            "learning": LearningConfig(from_zeros=True),
            "trigger": AVAILABLE_NOW,
        }
        await_all(start_training(stream, store, checkpoint, **options))
        batch_ids, batch_sizes = zip(
            *collect_sorted_rows(
                batch_outcomes(spark, checkpoint), "batch_id", "n_events"
            )
        )
        assert batch_ids == tuple(range(len(batch_ids)))
        return list(batch_sizes)

    return drain_topic


@runs(training.stream_backlog_catchup)
def test_catchup_trains_in_ordered_batches_capped_at_quarter_of_backlog(run):
    events = run.sql(
        f"WITH {DECODED_CTE} SELECT * EXCLUDE (appended_at) FROM decoded"
    ).to_pandas()
    result = run.result.to_pandas().merge(
        events, on=["msg_partition", "msg_offset"], validate="1:1"
    )
    assert len(result) == len(events) == run.result.num_rows
    assert (
        result.sort_values("msg_offset")
        .groupby("msg_partition")
        .batch_no.is_monotonic_increasing.all()
    )
    live_model = run.sql(
        f"WITH {MODELS_CTE} FROM current_models WHERE model_id = 'live' AND model_ready"
    ).select(COEFFICIENTS)
    coefficients = (
        extract_coefficients(live_model.to_pylist()[0])
        if live_model.num_rows
        else np.zeros(3)
    )
    for expected_batch_no, (batch_no, batch) in enumerate(
        result.groupby("batch_no"), 1
    ):
        assert batch_no == expected_batch_no and len(batch) <= -(-len(events) // 4)
        timestamped = batch.dropna(subset="second").assign(
            click=batch.action == "click", buys=batch.action == "purchase"
        )
        features = timestamped.groupby(
            ["window_start", "session_id"], dropna=False
        ).agg(
            clicks_in_session=("click", "sum"),
            time_on_page=("second", np.ptp),
            label=("buys", "max"),
        )
        if (
            "purchase" in set(batch.action)
            and batch.action.nunique() > 1
            and len(features)
        ):
            coefficients = apply_gradient_step(features, coefficients)
        assert batch[list(COEFFICIENTS)].drop_duplicates().to_numpy() == pytest.approx(
            coefficients[None]
        )


@runs(training.stream_backlog_catchup, training.retrain_and_promote, shops=["empty"])
def test_empty_input_returns_no_rows(run):
    assert run.records == []


def test_assign_portions_splits_partitions_proportionally_in_offset_order(
    strained_spark,
):
    partition_offsets = [(0, 2**62 + offset) for offset in range(150)] + [
        (1, 7 * offset) for offset in range(50)
    ]
    partition_offsets += [(2, offset) for offset in range(100)] + [(None, None)] * 5
    df = create_local_df(
        strained_spark, "msg_partition BIGINT, msg_offset BIGINT", partition_offsets
    ).repartition(4)
    assignments = collect_sorted_rows(assign_portions(df, 100))
    assert Counter(portion for *_, portion in assignments) == {
        0: 100,
        1: 100,
        2: 100,
        3: 5,
    }
    assert all(
        prev[2] <= curr[2]
        for prev, curr in zip(assignments, assignments[1:])
        if prev[0] == curr[0]
    )
    partition_counts = Counter(
        partition for partition, _, portion in assignments if portion == 2
    )
    assert abs(partition_counts[2] - 2 * partition_counts[1]) <= 2


def test_large_file_is_split_and_batch_boundaries_survive_restart_without_limit(
    spark, tmp_path, store, train
):
    def fail_on_third_batch(batch_id: int) -> None:
        if batch_id == 2:
            raise OSError("lost the machine")

    make_messages_df(spark, range(22)).coalesce(1).write.parquet(f"{tmp_path}/topic")
    with pytest.raises(StreamingQueryException, match="lost the machine"):
        train(max_messages=7, clock=fail_on_third_batch)
    make_messages_df(spark, range(22, 40)).write.mode("append").parquet(
        f"{tmp_path}/topic"
    )
    assert train() == [6, 6, 6, 4, 18] and store.head("live").update_count == 5
    consumed = collect_sorted_rows(
        read_consumed_messages(spark, f"{tmp_path}/checkpoint"),
        "msg_offset",
        "batch_id",
    )
    assert consumed == [(offset, offset // 6) for offset in range(22)]


def test_max_bytes_reads_oldest_files_first(spark, tmp_path, train):
    write_backlog(
        make_messages_df(spark, range(1, 16)).withColumn(
            "portion", floor(log2("msg_offset"))
        ),
        f"{tmp_path}/topic",
    )
    assert train({"max_bytes": 1}) == [1, 2, 4, 8]


def test_max_messages_applies_to_lines_without_offsets(spark, tmp_path, train):
    topic.publish_messages(
        make_messages_df(spark, range(5)).union(make_messages_df(spark, range(5))),
        f"{tmp_path}/topic",
    )
    assert train({"lines": True}, max_messages=4) == [4, 4, 2]


@pytest.mark.parametrize("moment, seen", [("before", 0), ("after", 2)])
def test_outbox_delivers_exactly_once_after_crash(spark, tmp_path, moment, seen):
    output_dir = str(tmp_path / "out")
    topic_dir = str(tmp_path / "topic")
    crashing_job = Ingest(spark, output_dir)
    crashing_job.outbox = CrashingOutbox(crashing_job.log, topic_dir, moment)
    with pytest.raises(RehearsedCrash):
        crashing_job.append(posts(spark, 1, 2))
    assert read_lines(
        spark, topic_dir
    ).count() == seen and crashing_job.outbox.pending() == range(1)
    restarted_job = Ingest(spark, output_dir, topic_dir)
    restarted_job.append(posts(spark, 1, 2, 3))
    assert sorted(
        json.loads(line)["user_id"]
        for line, in collect_sorted_rows(read_lines(spark, topic_dir))
    ) == [1, 2, 3]
    assert not restarted_job.outbox.forward()


def test_delivery_is_atomic_and_two_logs_can_share_a_topic(
    spark, tmp_path, monkeypatch
):
    topic_dir = str(tmp_path / "topic")
    original_publish = topic.publish_messages
    outboxes = []
    for name in ("east", "west"):
        ingest = Ingest(spark, str(tmp_path / name))
        ingest.append(posts(spark, 1, 2))
        outboxes.append(Outbox(ingest.log, topic_dir))

    def fail_after_partial_publish(df, path: str) -> None:
        original_publish(df.limit(1), path)
        raise OSError("lost the machine")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(topic, "publish_messages", fail_after_partial_publish)
        outboxes[0].forward()
    assert read_lines(spark, topic_dir).isEmpty()
    assert [outbox.forward() for outbox in outboxes] == [range(1)] * 2 and read_lines(
        spark, topic_dir
    ).count() == 4
