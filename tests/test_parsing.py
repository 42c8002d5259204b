"""Tests for parsing and encoding telemetry. The payloads are synthetic, and many are deliberately corrupted."""

import json
import math
from datetime import datetime, timezone

import pytest

from millwatch.operators.audits import count_conversion_failures, profile_payload_keys
from millwatch.operators.bridge import filter_by_topic, validate_messages
from millwatch.operators.parsing import (
    to_readings_schema,
    encode_telemetry,
    parse_telemetry,
)
from millwatch.plans.ingest import jobs
from millwatch.schemas import (
    BROKER_MESSAGES,
    LOG_POSITION,
    MESSAGE,
    READINGS,
    TELEMETRY_LOG,
)
from millwatch.sources.tables import read_table
from tests.building import START, make_df, make_log_df, make_payload, make_readings_df
from tests.comparing import assert_same_rows, records


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_payload_with_raw_json(*members: str) -> bytes:
    """Append the given JSON members verbatim to a valid payload."""
    return make_payload()[:-1] + ", ".join(["", *members]).encode() + b"}"


TYPE_CONVERSION_CASES = {
    "good_units": [
        ("12", 12),
        ('" 7 "', 7),
        ('"+7"', 7),
        ("12.7", 12),
        ("-12.7", -12),
        ('"-.5"', 0),
        ('"5."', 5),
        ("0.0001", 0),
        ("12345678.5", 12345678),
        ("4.99999999999999999999", 4),
        ("2147483647.9", 2147483647),
        ("-2147483648", -2147483648),
        ("2147483648", None),
        ("1e3", None),
        ('"1e3"', None),
        ('"1.5e3"', None),
        ('"."', None),
        ('""', None),
        ("true", None),
        ("[1]", None),
    ],
    "temperature": [
        ("66.66", 66.66),
        ("1e2", 100.0),
        ('" -1.5E-2 "', -0.015),
        ('"NaN"', math.nan),
        ("NaN", math.nan),
        ("-Infinity", -math.inf),
        ('"Infinity"', math.inf),
        ("1e999", math.inf),
        ('"1d"', None),
        ('"0x1p3"', None),
        ('"0,5"', None),
        ("null", None),
    ],
    "alarm": [
        ("true", True),
        ('" YES "', True),
        ("1", True),
        ('"F"', False),
        ("0", False),
        ("12", None),
        ("1.0", None),
        ('""', None),
        ('{"on": true}', None),
    ],
    "last_maintenance": [
        ('"2025-06-21T17:34:46.236153+02:00"', parse_utc("2025-06-21 15:34:46.236153")),
        ('"2025-06-21T17:34:46-0430"', parse_utc("2025-06-21 22:04:46")),
        ('" 2025-06-21 17:34:46 "', parse_utc("2025-06-21 17:34:46")),
        ('"2025-03-09T02:30:00.5"', parse_utc("2025-03-09 02:30:00.5")),
        ('"2025-06-21T17:34:46.123456789Z"', parse_utc("2025-06-21 17:34:46.123456")),
        ('"2025-06-21T17:34+02"', parse_utc("2025-06-21 15:34")),
        ('"2025-06-21T17:34"', parse_utc("2025-06-21 17:34")),
        ('"2025-06-21"', parse_utc("2025-06-21")),
        ('"20250401T100000Z"', parse_utc("2025-04-01 10:00")),
        ('"20250401T1000-0130"', parse_utc("2025-04-01 11:30")),
        ('" 20250401 100000,5 "', parse_utc("2025-04-01 10:00:00.5")),
        ('"2025-04-01T10:00:00,25+02:00"', parse_utc("2025-04-01 08:00:00.25")),
        ("20250401", None),
        ('"2025-0401T10:00:00"', None),
        ('"2025-02-30T00:00:00"', None),
        ('"T17:34:46"', None),
        ("2025", None),
        ("1700000000", None),
    ],
    "firmware_version": [
        ('" v1 "', " v1 "),
        ('""', ""),
        ("2.10", "2.10"),
        ("7", "7"),
        ("NaN", "NaN"),
        ("false", "false"),
        (r'"Ä\n"', "Ä\n"),
        (r'"2.5\nkey\": 1.50"', '2.5\nkey": 1.50'),
    ],
}


@pytest.mark.parametrize("field", TYPE_CONVERSION_CASES)
@pytest.mark.parametrize(
    "beside",
    ['"speed": 1', '"speed": "fast"'],
    ids=["sound_neighbour", "odd_neighbour"],
)
def test_fields_are_cast_or_set_to_null_without_dropping_rows(spark, field, beside):
    cases = TYPE_CONVERSION_CASES[field]
    parsed = parse_telemetry(
        make_log_df(
            spark,
            [
                make_payload_with_raw_json(beside, f'"{field}": {text}')
                for text, _ in cases
            ],
        )
    )
    actual = [row[field] for row in records(parsed.orderBy("log_offset"))]
    assert [(text, str(value)) for (text, _), value in zip(cases, actual)] == [
        (a, str(b)) for a, b in cases
    ]


REJECTED_PAYLOADS = {
    "blank": [b"", b"   "],
    "malformed": [
        b"online",
        b"null",
        b"[" + make_payload() + b"]",
        make_payload()[:-1],
        make_payload()[:-1] + b",}",
        make_payload().replace(b'"', b"'"),
        make_payload(state="X").replace(b"X", b"\xff"),
        b"\x8f\xc0",
    ],
    "missing_id": [
        b"{}",
        make_payload(machine_id=None),
        make_payload().replace(b"machine_id", b"Machine_ID"),
    ],
    "bad_timestamp": [
        make_payload(timestamp=None),
        make_payload(timestamp="soon"),
        make_payload(timestamp=1700000000),
    ],
}
ACCEPTED_PAYLOADS = [
    make_payload(),
    make_payload(),
    make_payload(machine_id=""),
    b" \n" + make_payload() + b"\nflush complete",
    make_payload(state="�") + b"\xff",
    make_payload(_unreadable="x", nested={"machine_id": None}),
]


def test_drops_only_payloads_without_machine_id_or_timestamp(spark):
    invalid_payloads = [
        None,
        *[payload for payloads in REJECTED_PAYLOADS.values() for payload in payloads],
    ]
    parsed = parse_telemetry(make_log_df(spark, ACCEPTED_PAYLOADS + invalid_payloads))
    assert sorted(row["log_offset"] for row in records(parsed)) == list(
        range(len(ACCEPTED_PAYLOADS))
    )


def test_validate_messages_reports_reject_reason(spark):
    expected = {
        payload: reason
        for reason, payloads in {**REJECTED_PAYLOADS, None: ACCEPTED_PAYLOADS}.items()
        for payload in payloads
    }
    messages = make_df(
        spark,
        BROKER_MESSAGES,
        [
            {"topic": "t", "value": payload, "received_at": START}
            for payload in expected
        ],
    )
    assert {
        row["value"]: row["reject_reason"]
        for row in records(validate_messages(messages))
    } == expected


def test_malformed_message_is_not_partially_parsed(spark):
    malformed_payload = rb'{"timestamp":"2025-04-01T10:00:00Z","machine_id":"a\q}'
    [row] = records(
        validate_messages(
            make_df(
                spark, BROKER_MESSAGES, [{"topic": "t", "value": malformed_payload}]
            )
        )
    )
    assert (row["reject_reason"], row["machine_id"], row["timestamp"]) == (
        "malformed",
        None,
        None,
    )


@pytest.mark.parametrize(
    "topic_filter, expected",
    [
        ("a/+/c", ["a//c", "a/b/c", "a/b\n/c"]),
        ("a/b/#", ["a/b", "a/b/c", "a/b/c\n", "a/b/c/d", "a/b/x/c"]),
        ("a.b", []),
    ],
)
def test_topic_filters(spark, topic_filter, expected):
    topics = [
        "a/b",
        "a/b/c",
        "a//c",
        "a/b\n/c",
        "a/b/c\n",
        "a/b/x/c",
        "a/b/c/d",
        "/a/b/c",
        "A/b/c",
        "a/bb",
    ]
    matched = filter_by_topic(
        make_df(spark, BROKER_MESSAGES, [{"topic": topic} for topic in topics]),
        topic_filter,
    )
    assert sorted(row["topic"] for row in records(matched)) == sorted(expected)


def test_rejects_wildcard_inside_topic_level(spark):
    with pytest.raises(ValueError, match="wildcard"):
        filter_by_topic(make_df(spark, BROKER_MESSAGES, []), "a/b+/#")


def test_duplicate_json_keys_use_last_value(spark):
    duplicate_key_payload = make_payload_with_raw_json(
        '"speed": 1',
        '"speed": null',
        '"firmware_version": "old"',
        '"firmware_version": 2.10',
    )
    messages = make_log_df(
        spark, [duplicate_key_payload, b"{}", b'{"a\\u00e4": {"inner": 1}}']
    )
    [reading] = records(parse_telemetry(messages))
    assert (reading["speed"], reading["firmware_version"]) == (None, "2.10")
    assert {tuple(row.values()) for row in records(profile_payload_keys(messages))} == {
        ("2.10", "timestamp", 1, 0, 1.0, True),
        ("2.10", "machine_id", 1, 0, 1.0, True),
        ("2.10", "firmware_version", 1, 0, 1.0, True),
        ("2.10", "speed", 1, 1, 1.0, True),
        (None, "aä", 1, 0, 0.5, False),
    }


def test_conversion_failures_are_counted_separately_from_missing_values(spark):
    messages = [
        make_payload(oee=""),
        make_payload(oee="x"),
        make_payload(oee="x", machine_id=None),
        make_payload(oee="NaN"),
        b"{}",
        b"no",
    ]
    [oee] = records(
        count_conversion_failures(make_log_df(spark, messages)).filter("field = 'oee'")
    )
    assert oee == {
        "field": "oee",
        "missing": 1,
        "failed": 3,
        "converted": 1,
        "failing_machines": 1,
    }


def test_parsing_field_subset_matches_full_parse(spark, awkward_dir):
    messages = read_table(spark, awkward_dir, TELEMETRY_LOG)
    projected = parse_telemetry(messages, fields=["oee", "good_units"])
    assert_same_rows(projected, parse_telemetry(messages).select(*projected.columns))


def test_log_records_become_readings_with_distinct_ids(spark, awkward_dir):
    parsed = parse_telemetry(
        read_table(spark, awkward_dir, TELEMETRY_LOG), [*LOG_POSITION, "logged_at"]
    )
    readings = to_readings_schema(parsed)
    assert readings.dtypes == [(field.name, field.type) for field in READINGS.fields]
    assert readings.select("reading_id").distinct().count() == parsed.count()


@pytest.mark.parametrize("fleet", ["data_dir", "awkward_dir"])
def test_readings_round_trip_through_exported_messages(
    spark, warehouse, request, fleet
):
    input_dir = request.getfixturevalue(fleet)
    original = read_table(spark, input_dir, READINGS).drop("ingested_at")
    messages = jobs.encode_telemetry(spark, input_dir, warehouse.root)
    assert_same_rows(
        parse_telemetry(messages.withColumnRenamed("payload", "value"), ["reading_id"]),
        original,
    )
    from_files = parse_telemetry(
        spark.read.text(warehouse.latest_export("replay_messages")), keep=()
    )
    assert from_files.count() == original.count()
    assert from_files.exceptAll(original.drop("reading_id")).isEmpty()


def test_wire_format(spark):
    [message] = records(
        encode_telemetry(
            make_readings_df(
                spark, [{"machine_id": "A/1", "oee": math.nan, "alarm": True}]
            )
        )
    )
    body = json.loads(message["payload"])
    assert list(body) == MESSAGE.columns
    assert (body["oee"], body["alarm"], body["speed"]) == ("NaN", True, None)
    assert (
        body["timestamp"]
        == message["timestamp_text"]
        == "2025-04-01T10:00:00.000000+00:00"
    )
    assert message["topic"] == "factory/machines/A/1/telemetry"
