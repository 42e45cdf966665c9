"""Generate a small dataset of the edge cases the schemas allow. All data, including corrupted text, is synthetic.

One skewed session holds a third of the events, including clicks and purchases, and a tenth of the events duplicate
a single event. Timestamps include fractional seconds, ties, window boundaries and pre-1970 values. Record ids, batch
ids and arrival times are not ordered consistently, and every nullable column contains some nulls.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from buysignal.schemas import TABLES
from buysignal.sources.tables import create_arrow_table
from tests.support import T0, at

_SPAN_SECONDS = 9000
_BATCH_IDS = (2, 5, 6, 7, 9, 10, 11)
_SESSIONS = [f"s{index}" for index in range(45)] + [
    "",
    " s1",
    "S1",
    "café",
    "café",
    "\U0001f9e6",
    "￮",
]
_ACTIONS = (
    ["click"] * 9
    + ["view"] * 8
    + ["scroll"] * 3
    + ["purchase"] * 2
    + ["Click", "purchase ", "", None]
)
_URLS = [
    "/",
    "/item/1",
    "/item/2?x=#y",
    "/Item/1",
    "/basket#top",
    '/find?q=a\n"b"',
    "",
    "?q",
    "help/",
    "//",
    None,
]
_AMOUNTS = [None, None, 9.99, 120.5, 0.0, -3.25, float("nan"), float("inf")]
_MODEL_IDS = ["live"] * 6 + ["Live", "shadow", "broken", "gone"]
_PARAMETERS = [
    "1",
    "2",
    "3",
    "7",
    "40",
    "300",
    "0",
    "-1",
    "+4",
    " 5 ",
    "6.00",
    "6.5",
    "",
    "7\n",
    "７",
    "1e2",
    None,
]
_PARAMETERS += ["9223372036854775807", "9223372036854775808"]
_MALFORMED_PAYLOADS = [
    "",
    "null",
    "[3]",
    "{'user_id': 5}",
    '{"user_id": 5, "url": "/ite',
    '{"action": "click"} x',
    None,
]


def write_edge_case_dataset(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    events = _generate_events(rng)
    tables = {
        "web_events": events,
        "topic_messages": [
            _make_message(rng, offset, event) for offset, event in enumerate(events)
        ],
        "ingest_requests": _with_duplicates(
            rng, [_make_post(rng, event) for event in events[::3]]
        ),
        "prediction_requests": _with_duplicates(
            rng, [_make_request(rng, index, events) for index in range(500)]
        ),
        "micro_batches": [
            {"batch_id": batch_id, "triggered_at": at(batch_id * 800)}
            for batch_id in (0, 1, 2, 5, 8, 10)
        ],
        "model_snapshots": _generate_snapshots(rng),
        "model_commands": [
            _make_command(rng, command_id)
            for command_id in rng.sample(range(-20, 200), 60)
        ],
    }
    return write_dataset(output_dir, tables)


def write_empty_dataset(output_dir: Path) -> str:
    return write_dataset(output_dir, {})


def write_dataset(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Any table missing from ``tables`` is written empty."""
    for name, rows in (dict.fromkeys(TABLES, []) | tables).items():
        pq.write_table(
            create_arrow_table(StructType.fromDDL(TABLES[name]), rows),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_events(rng: random.Random) -> list[dict]:
    start_times = {session: rng.randrange(_SPAN_SECONDS - 900) for session in _SESSIONS}
    events = []
    for _ in range(1400):
        session = rng.choice(["hot"] * 26 + _SESSIONS + [None] * 2)
        arrival = (
            start_times[session] + rng.randrange(900)
            if session in start_times
            else rng.randrange(_SPAN_SECONDS)
        )
        arrival += rng.choice([0, 0, 0.0005, 0.75])
        offsets = [0] * 20 + [
            -0.5,
            -30,
            -600,
            -600.001,
            600,
            600.001,
            -1800,
            -4000,
            -(arrival % 300),
        ]
        event_seconds = rng.choice(
            [arrival + rng.choice(offsets)] * 40 + [None, -T0 - rng.random() * 900]
        )
        events.append(
            {
                "batch_id": _BATCH_IDS[
                    min(int(arrival * 7 / _SPAN_SECONDS) + (rng.random() < 0.05), 6)
                ],
                "arrived_at": at(arrival),
                "user_id": rng.choice([2**40, 2**40, 2**40, -1, None, *range(12)]),
                "url": rng.choice(_URLS),
                "action": rng.choice(_ACTIONS),
                "session_id": session,
                "event_time": at(event_seconds),
                "amount": rng.choice(_AMOUNTS),
            }
        )
    duplicate = events[0] | {
        "session_id": "hot",
        "action": "click",
        "event_time": at(3000),
        "arrived_at": at(3001),
    }
    events += [duplicate | {"batch_id": rng.choice((5, 6))} for _ in range(150)]
    events += [event | {"batch_id": 11} for event in rng.sample(events, 40)]
    # The first batch has no purchases and the second has only a converted session, so neither can initialize a model.
    events += [
        duplicate | {"batch_id": -2},
        duplicate | {"batch_id": 1},
        duplicate | {"batch_id": 1, "action": "purchase"},
    ]
    rng.shuffle(events)
    return [
        event | {"record_id": record_id}
        for event, record_id in zip(events, rng.sample(range(-5000, 5000), len(events)))
    ]


def _make_payload(event: dict) -> dict:
    amount = (
        event["amount"]
        if event["amount"] is not None and abs(event["amount"]) < 1000
        else None
    )
    epoch_seconds = event["event_time"] and int(event["event_time"].timestamp())
    passthrough_fields = {
        key: event[key] for key in ("user_id", "url", "action", "session_id")
    }
    return passthrough_fields | {"timestamp": epoch_seconds, "amount": amount}


def _fuzz_payload(rng: random.Random, event: dict) -> str | None:
    payload = _make_payload(event)
    if rng.random() < 0.04:
        return rng.choice(_MALFORMED_PAYLOADS)
    if rng.random() < 0.2:
        fuzz_values = [
            "7",
            7.0,
            7.5,
            True,
            [1],
            {"a": 1},
            "soon",
            "-2.5",
            2**63,
            T0 * 1000,
            None,
        ]
        payload[rng.choice([*payload, "extra"])] = rng.choice(fuzz_values)
    if rng.random() < 0.05:
        del payload[rng.choice(list(payload))]
    return json.dumps(
        payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def _make_message(rng: random.Random, offset: int, event: dict) -> dict:
    payload = _fuzz_payload(rng, event)
    value = (
        None
        if payload is None
        else payload.encode() if rng.random() < 0.99 else b'{"url": "\xff"}'
    )
    position = {"msg_offset": offset // 3, "msg_partition": offset % 3}
    return position | {
        "batch_id": event["batch_id"],
        "appended_at": event["arrived_at"],
        "value": value,
    }


def _make_post(rng: random.Random, event: dict) -> dict:
    return {
        "request_id": event["record_id"],
        "received_at": event["arrived_at"],
        "body": _fuzz_payload(rng, event),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, 25) + [rows[0]] * 100
    rng.shuffle(rows)
    return rows


def _make_request(rng: random.Random, index: int, events: list[dict]) -> dict:
    anchor_event = rng.choice(events)
    request_seconds = (
        anchor_event["arrived_at"].timestamp()
        - T0
        - rng.choice([0, 0.0005, 10, 700, 1800, 1800.001])
    )
    return {
        "request_id": index * 7 % 500,
        "requested_at": at(
            rng.choice([request_seconds] * 9 + [rng.randrange(0, _SPAN_SECONDS, 100)])
        ),
        "model_id": rng.choice([*_MODEL_IDS, "never_saved", None]),
        "session_id": anchor_event["session_id"],
        "clicks_in_session": rng.choice(_PARAMETERS[:5] * 4 + _PARAMETERS),
        "time_on_page": rng.choice(_PARAMETERS[:7] * 3 + _PARAMETERS),
    }


def _generate_snapshots(rng: random.Random) -> list[dict]:
    def make_snapshot(
        version: int, model_id: str, weights: list | None, intercept: float | None
    ) -> dict:
        meta = {
            "update_count": rng.choice([version, None]),
            "last_batch_size": 5,
            "last_accuracy": None,
        }
        saved_seconds = version * 100 + rng.choice([0, 0, -100, -700])
        state = {
            "weights": weights,
            "intercept": intercept,
            "meta": rng.choice([meta, meta, None]),
        }
        return {
            "version": version,
            "model_id": model_id,
            "saved_at": at(saved_seconds),
        } | state

    snapshots = []
    for version in range(3, 80):
        weights = [rng.uniform(-0.3, 0.6), rng.uniform(-0.01, 0.01)]
        weights = rng.choice(
            [weights] * 20 + [None, [], weights[:1], [*weights, 1.0], [None, 0.1]]
        )
        intercept = rng.choice(
            [rng.uniform(-2, 0)] * 15 + [None, float("inf"), float("nan")]
        )
        snapshots.append(
            make_snapshot(version, rng.choice(_MODEL_IDS), weights, intercept)
        )
    return [
        *snapshots,
        make_snapshot(1, "live", [0.1, 0.0], -1.0),
        make_snapshot(80, "live", None, None) | {"saved_at": at(4000)},
        make_snapshot(81, "live", [0.25, 0.00390625], -1.25),
        make_snapshot(82, "twin", [0.25, 0.00390625], -1.25),
        make_snapshot(83, "gone", None, -1.0),
        make_snapshot(84, "broken", [0.5], 0.0),
    ]


def _make_command(rng: random.Random, command_id: int) -> dict:
    return {
        "command_id": command_id,
        "issued_at": at(rng.randrange(3)),
        "model_id": rng.choice([*_MODEL_IDS, *(f"new{index}" for index in range(14))]),
        "command": rng.choice(["save_state"] * 8 + ["reset", "ping", "Reset"]),
        "weights_json": rng.choice(
            ["[0.5, -1]", "[1e-3]", "[]"] * 3
            + ["[1, null]", '["1"]', "[1] x", "1", None]
        ),
        "intercept_text": rng.choice(
            ["-0.5", "2", "1e-2"] * 3 + ["inf", "nan", "1,5", "1d", "", None]
        ),
        "meta_json": rng.choice(
            [
                "{}",
                '{"update_count": 3, "last_accuracy": 1}',
                '{"update_count": "3", "last_batch_size": 2.5}',
            ]
            * 3
            + ["[]", "{a: 1}", None]
        ),
    }
