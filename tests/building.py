"""Builders for small test input tables. All machines, people and messages are synthetic."""

import json
import os
import time
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from millwatch.schemas import READINGS, TELEMETRY_LOG, Schema

START = datetime(2025, 4, 1, 10, tzinfo=timezone.utc)

_SPARK_TO_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float = 0, minutes: float = 0) -> datetime:
    return START + timedelta(minutes=minutes, seconds=seconds)


def make_arrow_table(schema: Schema, rows: list[dict]) -> pa.Table:
    assert all(row.keys() <= set(schema.columns) for row in rows)
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            [(field.name, _SPARK_TO_ARROW_TYPES[field.type]) for field in schema.fields]
        ),
    )


def make_df(spark, schema: Schema, rows: list[dict]):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_reading_rows(rows: list[dict]) -> list[dict]:
    """Fill in reading defaults: machine A, timestamps five seconds apart, sequential IDs and no ingestion delay."""
    with_defaults = [
        {"reading_id": n, "machine_id": "A", "timestamp": at(5 * n), **row}
        for n, row in enumerate(rows)
    ]
    return [{"ingested_at": row["timestamp"], **row} for row in with_defaults]


def make_readings_df(spark, rows: list[dict]):
    return make_df(spark, READINGS, make_reading_rows(rows))


def make_payload(**fields) -> bytes:
    message = {"timestamp": START, "machine_id": "A", **fields}
    return json.dumps(message, default=datetime.isoformat, ensure_ascii=False).encode()


def make_log_rows(payloads: list[bytes | None], first_offset: int = 0) -> list[dict]:
    indexed_payloads = enumerate(payloads, first_offset)
    return [
        {"log_partition": 0, "log_offset": n, "logged_at": at(n), "value": value}
        for n, value in indexed_payloads
    ]


def make_log_df(spark, payloads: list[bytes | None]):
    return make_df(spark, TELEMETRY_LOG, make_log_rows(payloads))


def append_data_file(data_dir: Path, schema: Schema, rows: list[dict]) -> None:
    """Append a Parquet file to a table. File streams read in mtime order, so each file gets a later mtime."""
    table_dir = Path(data_dir) / f"{schema.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{file_index:03d}.parquet"
    pq.write_table(make_arrow_table(schema, rows), path)
    os.utime(path, (time.time() - 1000 + file_index,) * 2)
