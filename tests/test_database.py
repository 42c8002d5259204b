"""Test relational table loads against Spark's embedded Derby database."""

import math
import uuid
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from millwatch.schemas import KPIS, SCRAP, Field, Schema
from millwatch.sources.database import (
    Database,
    DatabaseTable,
    LosslessTable,
    BatchMarker,
)
from tests.building import at, make_df
from tests.comparing import assert_same_rows, records

COUNTS_SCHEMA = Schema(
    "counts",
    (
        Field("id", "bigint", True),
        Field("name", "string", True, 5),
        Field("units", "int", True),
    ),
)
SCRAP_READING_FIELDS = {
    "scrap_units": 1,
    "good_units": 1,
    "scrap_reason": "X",
    "alarm": True,
}


@pytest.fixture
def database(spark):
    return Database.in_memory(spark)


@pytest.fixture
def loaded(spark, database):
    def read_sorted_rows(schema, *columns):
        return sorted(
            map(
                tuple,
                DatabaseTable(spark, database, schema)
                .read()
                .select(*columns)
                .collect(),
            ),
            key=repr,
        )

    return read_sorted_rows


def counts(spark, **units):
    return make_df(
        spark,
        COUNTS_SCHEMA,
        [{"name": name, "units": value} for name, value in units.items()],
    ).drop("id")


def test_lossless_table_preserves_all_values_and_can_be_rewritten(spark, database):
    max_float = math.nextafter(math.inf, 0)
    texts = ["", None, " Ä ", "it's", "x" * 900, "a", "a "]
    numbers = [
        math.nan,
        math.inf,
        -math.inf,
        0.1 + 0.2,
        max_float,
        -max_float,
        math.nextafter(max_float, 0),
    ]
    required_fields = {
        "machine_id": "A",
        "scrap_units": 1,
        "good_units": 1,
        "total_produced_units": 2,
    }
    rows = [
        {
            "id": n,
            "timestamp": at(n + 1e-6),
            "job_id": text,
            "quality_score": number,
            **required_fields,
        }
        for n, (text, number) in enumerate(zip(texts, numbers))
    ]
    table = LosslessTable(spark, database, SCRAP)
    table.write(
        make_df(spark, SCRAP, [{**row, "scrap_rate": math.nan} for row in rows])
    )
    table.write(make_df(spark, SCRAP, rows + rows))
    assert_same_rows(table.read(), make_df(spark, SCRAP, rows))


def test_load_upserts_by_exact_key_and_rolls_back_on_failure(spark, database, loaded):
    table = DatabaseTable(spark, database, COUNTS_SCHEMA)
    table.load(counts(spark, **{"a": 1, "a ": 1, "b": 2}))
    table.load(counts(spark, b=7))
    table.load(counts(spark, a=3, b=4, c=5), ["name"])
    with pytest.raises(Py4JJavaError, match="NULL"):
        table.load(counts(spark, a=9, b=None), ["name"])
    assert loaded(COUNTS_SCHEMA, "name", "units") == [
        ("a ", 1),
        ("a", 3),
        ("b", 4),
        ("c", 5),
    ]
    assert table.read().rdd.getNumPartitions() > 1


def test_load_is_idempotent_per_stream_and_batch(spark, database, loaded):
    stream_a, stream_b = uuid.uuid4(), uuid.uuid4()
    for units, marker in enumerate(
        [(stream_a, 0), (stream_a, 0), (stream_a, 1), (stream_b, 0), (stream_a, 0)]
    ):
        DatabaseTable(spark, database, COUNTS_SCHEMA).load(
            counts(spark, a=units), receipt=BatchMarker(*marker)
        )
    assert loaded(COUNTS_SCHEMA, "units") == [(0,), (2,), (3,)]


def test_postgresql_ddl_uses_native_types_and_repr_hides_password(spark):
    # The host and credentials are placeholders; no connection is opened.
    table = DatabaseTable(
        spark,
        Database("jdbc:postgresql://db.invalid/plant", "loader", "not-a-secret"),
        KPIS,
    )
    table_ddl, index_ddl = table.create_statements()
    assert table_ddl.startswith(
        'CREATE TABLE factory_kpis ("id" BIGINT NOT NULL GENERATED BY DEFAULT AS IDENTITY, '
        """"scope" VARCHAR(50) DEFAULT 'factory_overall', "window_start" TIMESTAMP WITH TIME ZONE NOT NULL,"""
    )
    assert table_ddl.endswith(
        '"created_at" TIMESTAMP WITH TIME ZONE DEFAULT CURRENT_TIMESTAMP, PRIMARY KEY ("id"))'
    )
    assert (
        index_ddl
        == 'CREATE INDEX factory_kpis_by_window_start ON factory_kpis ("window_start" DESC)'
    )
    assert "not-a-secret" not in repr(table)
