"""Synthetic fleet data with a high rate of edge cases.

Includes nulls, NaN, infinities, extreme integers, tied and pre-1970 timestamps, boundary values, IDs that differ
only in case or Unicode normalization, and corrupted payloads. The data is skewed: one ID has a third of all rows.
"""

import math
import random
from datetime import timedelta
from pathlib import Path

from millwatch.schemas import (
    ALERTS,
    BROKER_MESSAGES,
    KPIS,
    MESSAGE,
    METRICS,
    READINGS,
    SCRAP,
    TELEMETRY_LOG,
    Schema,
)
from millwatch.vocabulary import ALERT_LEVELS, SCRAP_CATEGORIES, SHIFTS, STATES
from tests.building import at, append_data_file, make_payload

TABLES = (READINGS, TELEMETRY_LOG, BROKER_MESSAGES, METRICS, SCRAP, ALERTS, KPIS)

_MACHINES = ["HOT"] * 4 + ["A", "a", "A ", "All", "Ä", "Ä", "", "L" * 51]
_MINUTES = [-30 * 10**6, -1325, -605, -5, 55, 55, 105, 110, 110, 110, 115, 115, 115]
_STRING_VALUES = {
    "state": ["RUNNING"] * 4 + ["ERROR", *STATES, "running", ""],
    "shift": [*SHIFTS, "night", ""],
    "scrap_reason": [*SCRAP_CATEGORIES, "", "x" * 101, "\U0001f527" * 100],
    "scrap_category": [*SCRAP_CATEGORIES.values(), "", 'a "b" \\', "￮", "\U0001f527"],
    "alert_level": [*ALERT_LEVELS, "CRITICAL", "critical"],
    "alert_type": ["STATE", "SPEED"],
}
_NUMERIC_VALUES = {
    "temperature": [
        20.0,
        50.0,
        59.99,
        60.0,
        71.25,
        75.0,
        75.5,
        76.0,
        78.5,
        80.0,
        80.01,
    ],
    "speed": [0.0, 900.0, 1000.0, 1150.0, 1200.0, 1500.0, 2000.0],
}
_RATIO_VALUES = [-0.1, 0.0, 0.05, 0.1, 0.5, 0.7, 0.8, 0.85, 1.0, 1.2345]


def _random_timestamp(rng: random.Random):
    return at(
        rng.randrange(0, 600, 30) + rng.choice([0, 0, 0, 1e-6, -1e-6, 7.25]),
        rng.choice(_MINUTES),
    )


def _random_value(rng: random.Random, column: str, data_type: str):
    if column == "machine_id":
        return rng.choice(_MACHINES)
    if data_type == "string":
        return rng.choice(
            _STRING_VALUES.get(column, ["one", "one", "one", "two", "Two", ""])
        )
    if data_type == "boolean":
        return rng.random() < 0.2
    if data_type == "timestamp":
        return _random_timestamp(rng)
    if data_type == "double":
        if rng.random() < 0.02:
            return rng.choice([math.nan, math.inf, -math.inf, -400.0])
        return rng.choice(
            next(
                (
                    values
                    for keyword, values in _NUMERIC_VALUES.items()
                    if keyword in column
                ),
                _RATIO_VALUES,
            )
        )
    return (
        rng.choice([2**31 - 1, -(2**31)])
        if rng.random() < 0.01
        else rng.choice([-1, 0, 0, 1, 1, 2, 3, 5, 23, 160])
    )


def _rows(rng: random.Random, schema: Schema, count: int) -> list[dict]:
    def generate_value(field):
        return (
            _random_value(rng, field.name, field.type)
            if field.required or rng.random() > 0.08
            else None
        )

    rows = [
        {field.name: generate_value(field) for field in schema.fields}
        for _ in range(count)
    ]
    for row, row_id in zip(rows, rng.sample(range(count), count)):
        row.update({name: row_id for name in ("id", "reading_id") if name in row})
        if "window_start" in row:
            row["window_start"] = at(
                minutes=rng.choice(_MINUTES) + 5 * rng.randrange(4)
            )
            row["window_end"] = row["window_start"] + timedelta(minutes=5)
    return rows


def _random_payloads(rng: random.Random, count: int) -> list[bytes]:
    def make_corrupt_payload(message: dict) -> bytes:
        payload = make_payload(**message)
        bad_field_payload = make_payload(
            **{**message, rng.choice(MESSAGE.columns): rng.choice(["?", "", None])}
        )
        return rng.choice(
            [
                payload[:99],
                payload + b"\nbye",
                b"[" + payload + b"]",
                b"  ",
                b"{}",
                b"\xff\x00",
                bad_field_payload,
            ]
        )

    return [
        make_corrupt_payload(row) if rng.random() < 0.15 else make_payload(**row)
        for row in _rows(rng, MESSAGE, count)
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[Schema, list[dict]]:
    """Generate rows for all seven tables, each in arrival order."""
    rng = random.Random(seed)
    readings = _rows(rng, READINGS, 900)
    readings += [{**rng.choice(readings), "reading_id": 1000 + n} for n in range(60)]
    for row in readings:
        delay = rng.choice([-30, 0, 1, 45, 90, 120, 120, 120.000001, 900])
        row["ingested_at"] = row["timestamp"] + timedelta(seconds=delay)
    payloads = _random_payloads(rng, 500)
    topics = ["factory/machines/A/telemetry"] * 8 + [
        "factory/machines//telemetry",
        "factory/machines/A/telemetry\n",
    ]
    return {
        READINGS: sorted(
            readings, key=lambda row: (row["ingested_at"], row["reading_id"])
        ),
        TELEMETRY_LOG: [
            {
                "log_partition": n % 3,
                "log_offset": n // 3,
                "logged_at": at(20 * n),
                "value": value,
            }
            for n, value in enumerate(rng.choices([*payloads, *[None] * 5], k=700))
            if rng.random() > 0.1
        ],
        BROKER_MESSAGES: [
            {
                "topic": rng.choice(topics),
                "value": value,
                "received_at": _random_timestamp(rng),
            }
            for value in rng.choices(payloads, k=400)
        ],
        **{
            schema: _rows(rng, schema, 400) for schema in (METRICS, SCRAP, ALERTS, KPIS)
        },
    }


def write_edge_case_tables(data_dir: Path, num_files: int = 3, seed: int = 0) -> None:
    """Write each table as ``num_files`` Parquet files in arrival order."""
    for schema, rows in generate_edge_case_tables(seed).items():
        for part in range(num_files):
            append_data_file(
                data_dir,
                schema,
                rows[
                    part * len(rows) // num_files : (part + 1) * len(rows) // num_files
                ],
            )
