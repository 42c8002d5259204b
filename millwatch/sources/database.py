"""JDBC access to the stored tables in a relational database.

PostgreSQL is the intended target and requires its JDBC jar on the classpath. The embedded Derby bundled
with Spark is also supported, but only in local mode, because other processes cannot access it.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, length, lit, when, xxhash64

from millwatch.functions.numbers import is_finite
from millwatch.operators.conformance import is_too_long
from millwatch.schemas import ALERTS, KPIS, METRICS, SCRAP, Field, Schema
from millwatch.session import is_single_process

_DERBY_MAX_VARCHAR_LENGTH = 32672
_DERBY_TIMESTAMP_RANGE = (
    datetime(1, 1, 2, tzinfo=UTC),
    datetime(9999, 12, 31, tzinfo=UTC),
)

# Mappings from Spark types to each database's column types.
_POSTGRESQL_TYPES = {
    "string": "TEXT",
    "boolean": "BOOLEAN",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
}
_DERBY_TYPES = {
    **_POSTGRESQL_TYPES,
    "string": f"VARCHAR({_DERBY_MAX_VARCHAR_LENGTH})",
    "timestamp": "TIMESTAMP",
}

# Indexes for report lookups. Each ends with a timestamp column in descending order.
_INDEXES = {
    METRICS.name: [("window_start",), ("machine_id", "window_start")],
    SCRAP.name: [
        ("machine_id", "timestamp"),
        ("job_id", "timestamp"),
        ("scrap_category", "timestamp"),
    ],
    ALERTS.name: [("machine_id", "timestamp"), ("alert_level", "timestamp")],
    KPIS.name: [("window_start",)],
}

# Tracks the last micro-batch loaded by each stream. A separate table avoids an extra column in the data tables.
_BATCH_MARKERS = Schema(
    "millwatch_receipts",
    (Field("stream", "string", True, 64), Field("batch", "bigint", True)),
)

_ROWS_PER_REQUEST = "10000"
_FINGERPRINT = Field("row_fingerprint", "bigint")

# Serializes transactions across streams in the same process to prevent catalog deadlocks.
_lock = threading.RLock()


class BatchMarker(NamedTuple):
    """Identifies a micro-batch by stream ID and batch ID."""

    stream: uuid.UUID
    batch: int


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``connections`` limits the concurrent connections per read or write."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8

    @classmethod
    def in_memory(cls, spark: SparkSession) -> Database:
        """Return settings for a new, empty in-memory Derby database."""
        if not is_single_process(spark):
            raise RuntimeError(
                "executors cannot reach an in-memory database; pass connection settings"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:memory:millwatch{uuid.uuid4().hex};create=true")

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @property
    def credentials(self) -> dict[str, str]:
        return {
            name: value
            for name, value in (("user", self.user), ("password", self.password))
            if value
        }

    def column_type(self, column: Field) -> str:
        if column.max_length:
            # Derby measures length in UTF-16 code units, and one code point can take two.
            return f"VARCHAR({column.max_length * (2 if self.is_derby else 1)})"
        return (_DERBY_TYPES if self.is_derby else _POSTGRESQL_TYPES)[column.type]

    def overflows(self, column: Field) -> Column:
        """Return a predicate matching values that this database cannot store in the column."""
        value = F.col(column.name)
        match column.type:
            case "int":
                return ~value.between(-(2**31), 2**31 - 1)
            case "string" if self.is_derby:
                return length(value) > (
                    column.max_length or _DERBY_MAX_VARCHAR_LENGTH // 2
                )
            case "string":
                return is_too_long(column) | value.contains("\0")
            case "double" if self.is_derby:
                return ~is_finite(value)
            case "timestamp" if self.is_derby:
                return ~value.between(*_DERBY_TIMESTAMP_RANGE)
        return lit(False)


@dataclass(frozen=True)
class DatabaseTable:
    """A table with an auto-increment ``id``, created on first load. An existing table is used as is."""

    spark: SparkSession
    database: Database
    schema: Schema

    def exists(self) -> bool:
        return bool(self._stored_columns())

    def load(
        self, df: DataFrame, key: Sequence[str] = (), receipt: BatchMarker | None = None
    ) -> None:
        """Upsert rows by ``key``, or append if there is none. A batch marked by ``receipt`` is applied only once.

        Columns missing from ``df`` get their database defaults. Extra columns, such as the log position, are used
        only for deduplication: rows that are identical across all input columns are loaded once.

        Executors write to a staging table in parallel, then a single transaction merges it into the target.
        The merge removes duplicates staged by tasks that were retried after committing.
        """
        fields = [
            self.schema[name] for name in df.columns if name in self.schema.columns
        ]
        staged_df = df.select(
            *[col.name for col in fields], xxhash64("*").alias(_FINGERPRINT.name)
        )
        staging = f"stage_{uuid.uuid4().hex}"
        self._create_if_missing()
        if receipt:
            replace(self, schema=_BATCH_MARKERS)._create_if_missing()
        merge_statements = self.move_statements(
            staging, fields, key, self._stored_columns()
        )
        with self._transaction() as execute:
            execute(self._staging_statement(staging, fields, key))
        try:
            options = {
                "numPartitions": str(self.database.connections),
                "batchsize": _ROWS_PER_REQUEST,
            }
            staged_df.write.jdbc(
                self.database.url,
                staging,
                "append",
                {**self.database.credentials, **options},
            )
            with self._transaction() as execute:
                if not receipt or _record_batch_if_new(receipt, execute):
                    for statement in merge_statements:
                        execute(statement)
        finally:
            with self._transaction() as execute:
                execute(f"DROP TABLE {staging}")

    def restore(self, df: DataFrame) -> None:
        """Upsert rows by their existing ``id``. For a new table, restart the identity sequence after the highest ID."""
        is_new = not self.exists()
        self.load(df, ["id"])
        if is_new and (max_id := df.agg(F.max("id")).first()[0]) is not None:
            with self._transaction() as execute:
                execute(
                    f'ALTER TABLE {self.schema.name} ALTER COLUMN "id" RESTART WITH {min(max_id + 1, 2**63 - 1)}'
                )

    def read(self) -> DataFrame:
        """Read the schema's columns over parallel connections, partitioned by ``id`` range."""
        name = self.schema.name
        column_map = self._stored_columns()
        if not column_map:
            raise LookupError(f"the database has no table {name}")
        id_column = _quote_identifiers(column_map["id"])
        reader = self.spark.read.format("jdbc").options(
            url=self.database.url, **self.database.credentials
        )
        bounds_query = f"(SELECT MIN({id_column}) AS low, MAX({id_column}) AS high FROM {name}) extremes"
        min_id, max_id = reader.load(dbtable=bounds_query).first()
        if min_id is not None:
            reader = reader.options(
                partitionColumn=id_column, lowerBound=min_id, upperBound=max_id
            )
        df = reader.load(
            dbtable=name,
            numPartitions=self.database.connections,
            fetchsize=_ROWS_PER_REQUEST,
        )
        return df.select(
            *[
                df[column_map[col.name]].cast(col.type).alias(col.name)
                for col in self.schema.fields
            ]
        )

    def create_statements(self) -> list[str]:
        """Return the DDL for the table and its indexes. The first column is the primary key."""
        name = self.schema.name
        definitions = ", ".join(map(self._definition, self.schema.fields))
        ddl = f"CREATE TABLE {name} ({definitions}, PRIMARY KEY ({_quote_identifiers(self.schema.columns[0])}))"
        indexes = _INDEXES.get(name, [])
        return [
            ddl,
            *[
                f"CREATE INDEX {name}_by_{cols[0]} ON {name} ({_quote_identifiers(*cols)} DESC)"
                for cols in indexes
            ],
        ]

    def move_statements(
        self,
        staging: str,
        fields: Sequence[Field],
        key: Sequence[str],
        column_map: Mapping[str, str],
    ) -> list[str]:
        """Return the SQL to merge ``staging`` into this table, using the catalog column names in ``column_map``."""
        name, key_conditions = self.schema.name, []
        for column in key:
            target_col = f"{name}.{_quote_identifiers(column_map[column])}"
            source_col = f"{staging}.{_quote_identifiers(column)}"
            key_conditions.append(f"{target_col} = {source_col}")
            if self.schema[column].type == "string":
                # Derby ignores trailing spaces in string comparisons.
                key_conditions.append(f"LENGTH({target_col}) = LENGTH({source_col})")
        pre_insert = [
            f"CREATE INDEX {staging}_key ON {staging} ({_quote_identifiers(*key)})",
            f"DELETE FROM {name} WHERE EXISTS (SELECT 1 FROM {staging} WHERE {' AND '.join(key_conditions)})",
        ]
        types = {
            _quote_identifiers(col.name): self.database.column_type(
                replace(col, max_length=None)
            )
            for col in fields
        }
        casts = ", ".join(
            f"CAST({column} AS {sql_type}) AS {column}"
            for column, sql_type in types.items()
        )
        dedup_query = f"SELECT DISTINCT {_quote_identifiers(_FINGERPRINT.name)}, {casts} FROM {staging}"
        insert_columns = _quote_identifiers(*[column_map[col.name] for col in fields])
        insert = f"INSERT INTO {name} ({insert_columns}) SELECT {', '.join(types)} FROM ({dedup_query}) staged"
        return [*pre_insert, insert] if key else [insert]

    def _definition(self, column: Field) -> str:
        parts = [
            _quote_identifiers(column.name),
            self.database.column_type(column),
            *(["NOT NULL"] if column.required else []),
        ]
        if column.name == "id":
            parts.append("GENERATED BY DEFAULT AS IDENTITY")
        elif column.name == "created_at":
            parts.append("DEFAULT CURRENT_TIMESTAMP")
        elif column.default is not None:
            parts.append(f"DEFAULT {column.default!r}")
        return " ".join(parts)

    def _staging_statement(
        self, staging: str, fields: Sequence[Field], key: Sequence[str]
    ) -> str:
        def get_staging_type(column: Field) -> str:
            # Spark binds null strings as CLOBs on Derby, which VARCHAR columns reject.
            needs_clob = (
                self.database.is_derby
                and column.type == "string"
                and column.name not in key
            )
            return "CLOB" if needs_clob else self.database.column_type(column)

        definitions = [
            f"{_quote_identifiers(col.name)} {get_staging_type(col)}"
            for col in (*fields, _FINGERPRINT)
        ]
        return f"CREATE TABLE {staging} ({', '.join(definitions)})"

    def _create_if_missing(self) -> None:
        with self._transaction() as execute:
            if not self.exists():
                for statement in self.create_statements():
                    execute(statement)

    def _stored_columns(self) -> dict[str, str]:
        """Map lowercase column names to their catalog names. The result is empty if the table does not exist."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            column_names = []
            name = (
                self.schema.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.schema.name
            )
            result_set = metadata.getColumns(None, connection.getSchema(), name, None)
            while result_set.next():
                column_names.append(result_set.getString("COLUMN_NAME"))
            return {col.lower(): col for col in column_names}

    @contextmanager
    def _connection(self) -> Iterator:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.database.credentials.items():
            properties.setProperty(name, value)
        with _lock:
            connection = jvm.java.sql.DriverManager.getConnection(
                self.database.url, properties
            )
            try:
                yield connection
            finally:
                connection.close()

    @contextmanager
    def _transaction(self) -> Iterator[Callable[[str], int]]:
        """Yield a function that executes SQL in a single transaction. Commit on success and roll back on error."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement().executeUpdate
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


class LosslessTable:
    """A table that round-trips values without loss, so the schema's string length limits are not applied.

    Derby does not support NaN or infinity, so it stores them as null, with a string copy in a side table keyed by ID.
    """

    def __init__(self, spark: SparkSession, database: Database, schema: Schema):
        self._doubles = [
            col.name
            for col in schema.fields
            if col.type == "double" and database.is_derby
        ]
        unbounded_schema = Schema(
            schema.name, tuple(replace(col, max_length=None) for col in schema.fields)
        )
        non_finite_fields = (
            schema["id"],
            *[Field(f"{name}_text", "string") for name in self._doubles],
        )
        self._table = DatabaseTable(spark, database, unbounded_schema)
        self._non_finite = DatabaseTable(
            spark, database, Schema(f"{schema.name}_non_finite", non_finite_fields)
        )

    def write(self, df: DataFrame) -> None:
        """Upsert rows by ``id``, so writes are idempotent."""
        self._table.restore(
            df.withColumns(
                {name: when(is_finite(name), F.col(name)) for name in self._doubles}
            )
        )
        if self._doubles:
            text_cols = {
                f"{name}_text": when(~is_finite(name), F.col(name).cast("string"))
                for name in self._doubles
            }
            encoded_df = df.withColumns(text_cols).select("id", *text_cols)
            updates_df = encoded_df.dropna(how="all", subset=list(text_cols))
            if self._non_finite.exists():
                updates_df = updates_df.union(
                    encoded_df.join(self._non_finite.read(), "id", "semi")
                )
            self._non_finite.load(updates_df, ["id"])

    def read(self) -> DataFrame:
        df = self._table.read()
        if not self._non_finite.exists():
            return df
        restored_cols = {
            name: coalesce(name, F.col(f"{name}_text").cast("double"))
            for name in self._doubles
        }
        return (
            df.join(self._non_finite.read(), "id", "left")
            .withColumns(restored_cols)
            .select(*df.columns)
        )


def _record_batch_if_new(receipt: BatchMarker, execute: Callable[[str], int]) -> bool:
    """Record a batch marker in the current transaction. Return False if this or a later batch is already recorded."""
    table = _BATCH_MARKERS.name
    stream_filter = f"{_quote_identifiers('stream')} = '{receipt.stream}'"
    if execute(
        f'UPDATE {table} SET "batch" = "batch" WHERE {stream_filter} AND "batch" >= {receipt.batch}'
    ):
        return False
    execute(f"DELETE FROM {table} WHERE {stream_filter}")
    execute(f"INSERT INTO {table} VALUES ('{receipt.stream}', {receipt.batch})")
    return True


def _quote_identifiers(*names: str) -> str:
    return ", ".join('"' + name.replace('"', '""') + '"' for name in names)
