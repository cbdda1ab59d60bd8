"""Small input tables for tests. All rows are synthetic, including the corrupt ones."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadpulse.sources.datasets import SCHEMAS

# Midnight on a Monday, so the data spans both a day and a week boundary.
MIDNIGHT = datetime(2024, 3, 4, tzinfo=UTC)
EDGE_CASE_IDS = [
    "5",
    "0005 ",
    "m_0005",
    "０００５",
    "\U0001f6a6",
    'a"b\\c\td\n',
    "12345",
    "00012",
]
MONITORS = [f"{number:04d}" for number in range(9)] + EDGE_CASE_IDS

BAD_PAYLOADS = [
    None,
    "",
    "null",
    "42",
    "heartbeat",
    '["0005","050"]',
    '[{"monitor_id":"0005","speed":"050"}]',
    '{"monitor_id":"0005","speed":"050"',
    '{"monitor_id":"0005","speed":"050"} x',
    '{"monitor_id":"0005","speed":"050"}]',
    '{"monitor_id":"0005","speed":"050"}}',
    '{"monitor_id":"0005","speed":"050"},{}',
    "{'monitor_id':'0005','speed':'050'}",
    "{}",
    '{"Monitor_ID":"0005","speed":"050"}',
    '{"monitor_id":"","speed":"050"}',
    '{"monitor_id":null,"speed":"050"}',
    '{"monitor_id":"0005","speed":null,"radar":{"speed":"1"}}',
    '{"monitor_id":"0005","speed":""}',
    '{"monitor_id":"0005","speed":"\\t50"}',
    '{"monitor_id":"0005","speed":"５０"}',
    '{"monitor_id":"0005","speed":50.0}',
    '{"monitor_id":"0005","speed":true}',
    '{"monitor_id":"0005","speed":"2147483648"}',
    '{"monitor_id":"0005","speed":-5}',
]
BAD_CELLS = [
    ("model", "0005", "/roads/models/model0005_20240101000000"),
    ("20230229_0001", "0000", "10_1"),
    ("20241301_0001", "0000", "10_1"),
    ("20240100_0001", "0000", "10_1"),
    ("20240303_", "0000", "10_1"),
    (" 20240303_0001", "0000", "10_1"),
    ("２０２４０３０３_0001", "0000", "10_1"),
    ("20240303_0001", "2400", "10_1"),
    ("20240303_0001", "0060", "10_1"),
    ("20240303_0001", "0100\n", "10_1"),
    ("20240303_0001", "0101", "10_1\n"),
    ("20240303_0001", "0102", "-10_1"),
    ("20240303_0001", "0103", "1234567890123456_1"),
    ("20240303_0001", "0104", "10_1_1"),
    ("20300101_0001", "0105", "10_000"),
]


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from ``MIDNIGHT``."""
    return MIDNIGHT + timedelta(minutes=minutes, seconds=seconds)


def payload(monitor_id: str, speed: int) -> str:
    """Serialize a speed reading to the JSON wire format."""
    fields = {"monitor_id": monitor_id, "speed": f"{speed:03d}"}
    return json.dumps(fields, separators=(",", ":"), ensure_ascii=False)


def packed(
    monitor_id: str, minute_ts: datetime, speed_sum: int, vehicle_count: int = 1
) -> tuple:
    """Encode a cell in the packed key-value format."""
    return (
        f"{minute_ts:%Y%m%d}_{monitor_id}",
        f"{minute_ts:%H%M}",
        f"{speed_sum}_{vehicle_count}",
    )


def write_file(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the given input table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_file(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_periodic_tables() -> dict[str, list[tuple]]:
    """Build an hour of history and an hour of incoming data for five monitors.

    Traffic alternates between two minutes of free flow and two minutes of congestion.
    """
    monitor_ids = [f"000{number}" for number in range(3, 8)]
    observations = [
        (monitor_id, minute, (45 if minute % 4 < 2 else 5) + pos - 2)
        for minute in range(126)
        for pos, monitor_id in enumerate(monitor_ids)
    ]
    readings = [
        (id_, at(minute, 35), speed)
        for id_, minute, speed in observations
        if minute > 60
    ]
    return {
        "packed_cells": [
            packed(id_, at(m), speed) for id_, m, speed in observations if m <= 60
        ],
        "speed_readings": readings,
        "speed_messages": [
            (n, ts, ts, payload(id_, v)) for n, (id_, ts, v) in enumerate(readings)
        ],
        "monitor_relations": [("0005", monitor_ids), ("0015", ["0014", "0015"])],
        "model_targets": [("0005",), ("0015",), ("0099",)],
    }


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Build small road network tables with gaps, ties, duplicates and invalid rows, in random order."""
    rng = random.Random(seed)
    relations = _generate_relations(rng)
    saved_models = _generate_saved_models(rng, relations)
    tables = {
        "speed_readings": _generate_readings(rng),
        "speed_messages": _generate_messages(rng),
        "window_totals": _generate_window_totals(rng),
        "packed_cells": _generate_packed_cells(rng),
        "monitor_relations": relations,
        "model_targets": [
            (id_,) for id_ in [*MONITORS, "0001", "0001", None, "", "quiet", "typo"]
        ],
        "saved_models": saved_models,
        "model_registry": _generate_registry(rng, saved_models),
        "model_evaluations": _generate_evaluations(rng),
        "training_logs": _generate_logs(rng),
    }
    shuffled = {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    return shuffled | {
        "unsynced_messages": list(map(_add_clock_skew, shuffled["speed_messages"]))
    }


def _add_clock_skew(message: tuple) -> tuple:
    message_id, sent_at, received_at, text = message
    skew_by_monitor = {"0001": 45.000001, "0002": -3600, "0003": 9 * 365 * 86400}
    skew = sum(
        seconds
        for id_, seconds in skew_by_monitor.items()
        if f'"{id_}"' in (text or "")
    )
    return message_id, sent_at and sent_at + timedelta(seconds=skew), received_at, text


def _random_speed(rng: random.Random) -> int:
    return rng.choice([0, 5, 10, 15, 15, 16, 29, 30, 30, 45, 60, 99, 100, 255])


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = [
        (
            rng.choice(MONITORS),
            at(seconds=rng.randrange(-2400, 2400) / 2),
            _random_speed(rng),
        )
        for _ in range(1500)
    ]
    rows += [("0001", at(1), 2**31 - 1)] * 3 + [("0002", at(-600), 0)]
    rows += [
        (None, at(), 1),
        ("", at(), 1),
        ("1", None, 1),
        ("1", at(), None),
        ("1", at(), -1),
    ]
    return rows


def _generate_messages(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(700):
        received_at = at(
            seconds=rng.randrange(-240, 240) * 5 + rng.choice([0, 0, 0.25])
        )
        delay = rng.choice([0, 1, 1, 1, 30, -30, 30.5, -31, 7200, None])
        sent_at = None if delay is None else received_at - timedelta(seconds=delay)
        monitor_id = rng.choice(MONITORS)
        speed = _random_speed(rng)
        payload_variants = [payload(monitor_id, speed)] * 4 + [
            json.dumps({"speed": speed, "lane": None, "monitor_id": monitor_id}),
            json.dumps(
                {"monitor_id": monitor_id, "speed": f" +{speed} ", "": [{}]}, indent=1
            ),
        ]
        rows.append((sent_at, received_at, rng.choice(payload_variants)))
    rows += [
        (s, r + timedelta(seconds=rng.choice([0, 700])), p) for s, r, p in rows[:40]
    ]
    rows += [(at(-5), at(-5), payload("12345", 2**31 - 1))] * 3
    rows += [(at(), at(rng.randrange(-20, 40)), text) for text in BAD_PAYLOADS]
    return [(message_id, *row) for message_id, row in enumerate(rows)]


def _generate_window_totals(rng: random.Random) -> list[tuple]:
    rows = [
        (
            write_seq,
            rng.choice(["0001", "0002", "new", "", None]),
            rng.choice([None] + [at(seconds=10 * k) for k in range(-12, 12)]),
            rng.choice([None, -1, 0, 50, 70, 90]),
            rng.choice([None, -1, 0, 1, 2, 3]),
        )
        for write_seq in range(400)
    ]
    return rows + rows[:30]


def _generate_packed_cells(rng: random.Random) -> list[tuple]:
    rows = []
    for index, monitor_id in enumerate(MONITORS):
        for minute in (day * 1440 + m for day in (-2, -1, 0) for m in range(-40, 35)):
            in_outage = minute in range(10, 15) or (minute + 3 * index) % 50 < index % 6
            if in_outage or rng.random() < 0.08:
                continue
            is_congested = (minute - index // 2) % 16 < 6
            count = rng.choice([1, 1, 2, 3])
            speed_sum = (
                rng.choice([8, 15] if is_congested else [16, 42, 45, 47, 110]) * count
            )
            speed_sum -= rng.randrange(count)
            is_stuck = monitor_id == "0008"
            rows.append(
                packed(
                    monitor_id,
                    at(minute),
                    *((1, 3) if is_stuck else (speed_sum, count)),
                )
            )
    rows += [
        packed("huge", at(-4 * 1440), 10**15 - 1),
        packed("lone", at(-1), 0, 10**15 - 1),
    ]
    return rows + rows[::9] + BAD_CELLS + BAD_CELLS[:3]


def _generate_relations(rng: random.Random) -> list[tuple]:
    relations = {
        id_: MONITORS[max(k - 2, 0) : k + 3] for k, id_ in enumerate(MONITORS[:-1])
    }
    relations |= {
        "0002": [None, "0002", "0003", "0003", "unknown"],
        "0003": rng.sample(MONITORS[:9], 9),
        "0007": ["0007"],
        "5": None,
        "0005 ": [],
        "m_0005": ["m_0005", "0001", "m_0005"],
        "12345": ["0001"],
        "quiet": ["quiet", "0001"],
        "island": ["islet"],
    }
    return list(relations.items())


def _generate_saved_models(rng: random.Random, relations: list[tuple]) -> list[tuple]:
    rows = []
    for target_id, input_ids in relations:
        for as_of in (at(-2900), at(-1445, 30), at(-1444), at(3, 0.5)):
            n_features = 3 * len(input_ids or [])
            weights = [
                [rng.gauss(0, 0.05) for _ in range(n_features)] for _ in range(11)
            ]
            intercepts = rng.choice([None, [rng.gauss(0, 1) for _ in range(11)]])
            edge_case_models = [
                (None, intercepts),
                (weights[:10], intercepts),
                ([*weights[:10], None], intercepts),
                (
                    [
                        *weights[:10],
                        [rng.choice([math.nan, math.inf, None])] * n_features,
                    ],
                    intercepts,
                ),
                (weights, [0.0] * 10 + [None]),
                ([[0.0] * n_features] * 11, None),
                ([[w * 1e6 for w in weights[k // 4]] for k in range(11)], None),
            ]
            model = rng.choice([(weights, intercepts)] * 14 + edge_case_models)
            path = f"/roads/models/model{target_id}_{as_of:%Y%m%d%H%M%S}"
            rows.append((path, target_id, as_of, input_ids and input_ids[::-1], *model))
    return rows


def _generate_registry(rng: random.Random, saved_models: list[tuple]) -> list[tuple]:
    rows = []
    for path, target_id, as_of, *_ in saved_models + rng.sample(saved_models, 15):
        registered_path = rng.choice(
            [path] * 8 + [rng.choice(saved_models)[0], "/roads/models/never-saved"]
        )
        if rng.random() < 0.85:
            rows.append(
                (
                    target_id,
                    as_of,
                    registered_path,
                    rng.choice([0.5, 0.6, 0.9, None, math.nan]),
                )
            )
    return [(entry_id, *row) for entry_id, row in enumerate(rows)]


def _generate_evaluations(rng: random.Random) -> list[tuple]:
    timestamps = [at(-1444), at(3, 0.5), at(-1), at(-5000)]
    targets = ["0001"] * 8 + ["new", ""] + EDGE_CASE_IDS
    accuracies = [0.1, 0.4, 0.41, 0.9, None, math.nan]
    rows = [
        (eval_id, rng.choice(targets), rng.choice(timestamps), 30, None, score)
        for eval_id, score in enumerate(rng.choices(accuracies, k=120))
    ]
    return rows + rows[:10]


def _generate_logs(rng: random.Random) -> list[tuple]:
    lines = ["(4.0,[41.5,-1.0,38.0])"] * 6 + [
        "(1.0E1,[1.5E-3])\r",
        "(2.0,[" + ",".join(["29.25"] * 3000) + "])",
        "0.75\r",
        "0.25",
        "NaN\r",
        "0.5\r\r",
        "1\r",
        "(4.0,[])",
        "(4.0,[41.5,NaN])",
        "(4.0,[41.5,3",
        " (4.0,[41.5])",
        "",
    ]
    line_numbers = [*range(1, 30), *range(9990, 10_010), 50_000]
    return [
        (log_id, line_no, rng.choice(lines))
        for log_id in range(3)
        for line_no in line_numbers
    ]
