"""Parse and serialize telemetry messages. All functions support both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    inline,
    lit,
    shiftleft,
    shiftright,
    struct,
    substring_index,
    to_json,
)

from millwatch.functions.columns import ColumnOrName
from millwatch.functions.payloads import parse_field_values
from millwatch.schemas import LOG_POSITION, MESSAGE, Field
from millwatch.vocabulary import TELEMETRY_TOPICS

_OFFSET_BITS = 48

_WIRE_FORMAT = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def parse_messages(
    records: DataFrame,
    keep: Sequence[ColumnOrName] = (),
    fields: Collection[str] | None = None,
) -> DataFrame:
    """Parse ``value``, returning one row per record with the ``keep`` columns, ``is_object`` and the message fields.

    ``is_object`` is true if the payload starts with a complete JSON object; otherwise the field values are undefined.
    A field that cannot be parsed as its type is null.
    """
    return records.select(
        *keep, inline(parse_field_values("value", _select_fields(fields)))
    )


def is_reading() -> Column:
    """Check that a ``parse_messages`` row is a JSON object with both required fields: machine ID and timestamp."""
    return (
        col("is_object") & col("machine_id").isNotNull() & col("timestamp").isNotNull()
    )


def parse_telemetry(
    records: DataFrame,
    keep: Sequence[ColumnOrName] = LOG_POSITION,
    fields: Collection[str] | None = None,
) -> DataFrame:
    """Parse valid readings from ``value``, returning the ``keep`` columns and 29 typed fields. Does not deduplicate.

    Pass ``fields`` to select a subset of the fixed schema, so the JSON parser can skip the rest.
    Required fields are always included, so the same rows are returned.
    """
    return parse_messages(records, keep, fields).filter(is_reading()).drop("is_object")


def reading_id() -> Column:
    """Pack the log partition and offset into a single ID, with the partition in the high bits."""
    return (
        shiftleft("log_partition", _OFFSET_BITS)
        .bitwiseXOR(col("log_offset"))
        .alias("reading_id")
    )


def to_readings_schema(parsed: DataFrame, *keep: ColumnOrName) -> DataFrame:
    """Convert parsed log records to the ``readings`` schema, so jobs written for that table can process them."""
    return parsed.select(
        reading_id(), col("logged_at").alias("ingested_at"), *MESSAGE.columns, *keep
    )


def with_log_position(readings: DataFrame) -> DataFrame:
    """Add the log partition and offset decoded from ``reading_id``, so a rebuild matches the processor's output."""
    partition = shiftright("reading_id", _OFFSET_BITS)
    offset = col("reading_id").bitwiseAND(2**_OFFSET_BITS - 1)
    return readings.withColumns(dict(zip(LOG_POSITION, (partition, offset))))


def with_reading_id(events: DataFrame) -> DataFrame:
    """Replace the log position columns of stored events with ``reading_id``."""
    return events.select(
        reading_id(), *[name for name in events.columns if name not in LOG_POSITION]
    )


def encode_telemetry(
    readings: DataFrame, keep: Sequence[str] = ("reading_id",)
) -> DataFrame:
    """Serialize each reading to a ``topic`` and a single-line JSON ``payload`` that round-trip losslessly."""
    topic_prefix, topic_suffix = TELEMETRY_TOPICS.split("+")
    return readings.withColumn("payload", as_json(*MESSAGE.columns)).select(
        *keep,
        concat(lit(topic_prefix), "machine_id", lit(topic_suffix)).alias("topic"),
        # The timestamp is the first payload field, so its value is between the third and fourth quotes.
        substring_index(substring_index("payload", '"', 4), '"', -1).alias(
            "timestamp_text"
        ),
        "payload",
    )


def as_json(*columns: ColumnOrName) -> Column:
    """Serialize the columns to a JSON object with explicit nulls and microsecond-precision UTC timestamps."""
    return to_json(struct(*columns), _WIRE_FORMAT)


def _select_fields(fields: Collection[str] | None) -> list[Field]:
    return [
        field
        for field in MESSAGE.fields
        if fields is None or field.required or field.name in fields
    ]
