"""The output directory for a job's tables, exports and streaming checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millwatch.operators.selection import DateRange
from millwatch.schemas import PARTIALS, STORED_TABLES, WINDOW_KEYS, Schema
from millwatch.session import new_temp_path
from millwatch.sources.database import Database, LosslessTable
from millwatch.sources.folders import Folder
from millwatch.sources.parquet_table import ParquetTable

_COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class Warehouse:
    """A root directory that stores checkpoints alongside their tables, so that both share a lifecycle."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, target: str | None) -> Warehouse:
        """The warehouse at ``target``, or a new one under ``spark.checkpoint.dir``."""
        return cls(spark, str(target).rstrip("/") if target else new_temp_path(spark))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, stream_name: str) -> str:
        return self.path(f"checkpoints/{stream_name}")

    def table(
        self, name: str, key: Sequence[str] = (), dated_by: str | None = None
    ) -> ParquetTable:
        return ParquetTable(self.spark, self.path(name), key, dated_by)

    def stored(self, schema: Schema) -> ParquetTable:
        """Return one of the four stored tables, with the key and date partitioning shared by all its writers."""
        return self.table(
            schema.name, WINDOW_KEYS.get(schema, ()), STORED_TABLES[schema]
        )

    def quarantine(self, schema: Schema) -> ParquetTable:
        """Return the quarantine table for rows rejected from a stored table."""
        return self.table(f"{schema.name}_quarantine", dated_by=STORED_TABLES[schema])

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows, dropping the partial aggregates stored by streaming jobs."""
        return self.table(name).read().drop(PARTIALS)

    def publish(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str] = (),
        dated_by: str | None = None,
        days: DateRange | None = None,
    ) -> DataFrame:
        """Overwrite the named table. See ``overwrite_table``."""
        return overwrite_table(self.table(name, key, dated_by), df, days)

    def import_tables(self, database: Database) -> None:
        """Import the four stored tables, including their serial ``id``, from an existing database."""
        for schema, time_column in STORED_TABLES.items():
            self.publish(
                schema.name,
                LosslessTable(self.spark, database, schema).read(),
                dated_by=time_column,
            )

    def export(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write a non-table artifact, such as a model, to the next numbered directory and return its path."""
        folder = Folder(self.spark, self.path(name))
        version = (
            f"{max(map(int, filter(str.isdigit, folder.names())), default=0) + 1:06d}"
        )
        write_fn(f"{folder.path}/{version}")
        folder.create_text(f"{version}/{_COMPLETE}", "")
        return f"{folder.path}/{version}"

    def latest_export(self, name: str) -> str | None:
        """Return the path of the latest completed export, or None if there is none."""
        folder = Folder(self.spark, self.path(name))
        for version in reversed(folder.names()):
            if folder.has(f"{version}/{_COMPLETE}"):
                return f"{folder.path}/{version}"
        return None


def overwrite_table(
    table: ParquetTable, df: DataFrame, days: DateRange | None = None
) -> DataFrame:
    """Overwrite the whole table, or the partitions for ``days``, with ``df`` and read back the result."""
    if days:
        table.replace_days(df, days.names())
        return table.read(days.names())
    table.replace(df)
    return table.read()
