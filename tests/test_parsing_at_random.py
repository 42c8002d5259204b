"""Fuzz tests comparing the parser with a pure Python reference on randomly corrupted synthetic payloads."""

import json
import random
import re
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from millwatch.operators.audits import count_conversion_failures, profile_payload_keys
from millwatch.operators.parsing import parse_telemetry
from millwatch.schemas import MESSAGE
from tests.building import make_arrow_table, make_log_df
from tests.comparing import assert_same_rows, records

# Valid JSON values by data type. A field may also get a value that is valid for another type, or for no type.
VALID_JSON_VALUES = {
    "string": ['"A"', '"1.5"', '"\\u00e4 \\"x\\": 1.0"', '""', '"NaN"'],
    "int": ["0", "-7", "2147483647"],
    "double": ["0.1", "-3", "1e-2", "12345678.90"],
    "boolean": ["true", "false"],
    "timestamp": [
        '"2025-04-01T10:00:00.25+05:30"',
        '"2025-11-02 01:30:00"',
        '"1969-12-31T23:59:59Z"',
    ],
}
EDGE_CASE_JSON_VALUES = [
    "null",
    "NaN",
    "-Infinity",
    '"Infinity"',
    "2.50",
    "1E3",
    "3000000000",
    '" 7 "',
    '"-4.6"',
    '"Y"',
    '"1,5"',
    "1",
]
BOOLEAN_LITERALS = {
    **dict.fromkeys(["true", "t", "yes", "y", "1"], True),
    **dict.fromkeys(["false", "f", "no", "n", "0"], False),
}


def random_payload(rng):
    all_values = [
        *EDGE_CASE_JSON_VALUES,
        *[value for values in VALID_JSON_VALUES.values() for value in values],
    ]
    corruption_rate = rng.choice([0, 0.03, 0.3])
    fields = [field for field in MESSAGE.fields if rng.random() < 0.95] + rng.sample(
        MESSAGE.fields, rng.randrange(2)
    )
    rng.shuffle(fields)
    values = [
        rng.choice(
            all_values
            if rng.random() < corruption_rate
            else VALID_JSON_VALUES[field.type]
        )
        for field in fields
    ]
    members = [
        f'"{field.name}"{rng.choice([":", " : "])}{value}'
        for field, value in zip(fields, values)
    ]
    text = "{" + ",".join(members) + "}"
    return rng.choice(
        [text] * 8 + [text + " {", text[: rng.randrange(len(text))]]
    ).encode()


def texts_of(payload):
    try:
        decoded, _ = json.JSONDecoder(
            parse_int=str, parse_float=str, parse_constant=str
        ).raw_decode(payload.decode())
    except json.JSONDecodeError:
        return None
    return {
        key: json.dumps(value) if isinstance(value, bool) else value
        for key, value in decoded.items()
    }


def parse_value(text, data_type):
    if text is None or data_type == "string":
        return text
    text = text.strip()
    if data_type == "boolean":
        return BOOLEAN_LITERALS.get(text.lower())
    if data_type == "int":
        is_valid_int = (
            re.fullmatch(r"-?\d+(\.\d+)?", text)
            and -(2**31) <= int(Decimal(text)) < 2**31
        )
        return int(Decimal(text)) if is_valid_int else None
    try:
        if data_type == "double":
            return float(text)
        timestamp = datetime.fromisoformat(text)
        return timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc)
    except ValueError:
        return None


@pytest.fixture(scope="module")
def payloads():
    rng = random.Random(6)
    return [random_payload(rng) for _ in range(3000)]


@pytest.fixture(scope="module")
def objects(payloads):
    return [obj for obj in map(texts_of, payloads) if obj is not None]


def test_parsed_readings_match_reference(spark, payloads, objects):
    typed_rows = [
        {
            field.name: parse_value(obj.get(field.name), field.type)
            for field in MESSAGE.fields
        }
        for obj in objects
    ]
    expected = [
        row
        for row in typed_rows
        if row["machine_id"] is not None and row["timestamp"] is not None
    ]
    assert_same_rows(
        parse_telemetry(make_log_df(spark, payloads), keep=()),
        make_arrow_table(MESSAGE, expected),
    )


def test_conversion_failure_counts_match_reference(spark, payloads, objects):
    for actual in records(count_conversion_failures(make_log_df(spark, payloads))):
        field = MESSAGE[actual["field"]]
        present = [obj for obj in objects if obj.get(field.name) is not None]
        failed = [
            obj.get("machine_id")
            for obj in present
            if parse_value(obj[field.name], field.type) is None
        ]
        counts = (
            len(objects) - len(present),
            len(failed),
            len(present) - len(failed),
            len(set(failed) - {None}),
        )
        assert tuple(actual.values()) == (field.name, *counts)


def test_payload_key_profile_matches_reference(spark, payloads, objects):
    entries = [
        (obj.get("firmware_version"), key, value)
        for obj in objects
        for key, value in obj.items()
    ]
    message_counts = Counter((firmware, key) for firmware, key, _ in entries)
    null_counts = Counter(
        (firmware, key) for firmware, key, value in entries if value is None
    )
    actual = [
        tuple(row.values())[:4]
        for row in records(profile_payload_keys(make_log_df(spark, payloads)))
    ]
    assert Counter(actual) == Counter(
        (*key, count, null_counts[key]) for key, count in message_counts.items()
    )
