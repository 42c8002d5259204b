"""Batch and streaming readers for the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millwatch.schemas import PARTIALS, READINGS, Schema
from millwatch.session import empty_dataframe
from millwatch.sources.archive import ARCHIVE, archived_readings
from millwatch.sources.folders import Folder
from millwatch.sources.parquet_table import ParquetTable


def read_table(spark: SparkSession, data_dir: str, schema: Schema) -> DataFrame:
    """Read ``<name>.parquet``, a file or a directory, with its declared schema.

    A table written to ``data_dir`` by one of this library's jobs takes precedence, so one job's output
    directory can be the next job's input. For ``readings``, that output is the log archive.
    """
    table = ParquetTable(spark, f"{data_dir}/{schema.name}")
    if table.exists():
        # Keyed tables have one row per key, so no serial id is needed to identify the latest row.
        return table.read(with_date=True).drop(PARTIALS, *(["id"] if table.key else []))
    if schema is READINGS and Folder(spark, data_dir).has(ARCHIVE):
        return archived_readings(spark, data_dir)
    return spark.read.schema(schema.ddl).parquet(f"{data_dir}/{_file_name(schema)}")


def read_table_or_empty(
    spark: SparkSession, data_dir: str, schema: Schema
) -> DataFrame:
    """Like ``read_table``, but return an empty DataFrame if the table does not exist yet."""
    if ParquetTable(spark, f"{data_dir}/{schema.name}").exists() or Folder(
        spark, data_dir
    ).has(_file_name(schema)):
        return read_table(spark, data_dir, schema)
    return empty_dataframe(spark, StructType.fromDDL(schema.ddl))


def stream_table(
    spark: SparkSession, data_dir: str, schema: Schema, max_files: int | None = None
) -> DataFrame:
    """Read ``<name>.parquet`` as a stream, oldest file first and at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema.ddl)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    name = _file_name(schema)
    if Folder(spark, data_dir).is_file(name):
        # The file source accepts only directories and globs, so pass a single file as a glob.
        name = f"{{{name}}}"
    return reader.parquet(f"{data_dir}/{name}").select(*schema.columns)


def read_payloads(spark: SparkSession, data_dir: str, schema: Schema) -> DataFrame:
    """Like ``read_table``, but repartition if needed to parallelise JSON parsing or serialisation."""
    return _repartition_single_file(
        read_table(spark, data_dir, schema), data_dir, schema
    )


def stream_payloads(
    spark: SparkSession, data_dir: str, schema: Schema, max_files: int | None = None
) -> DataFrame:
    """Like ``stream_table``, but repartition if needed to parallelise parsing of raw messages."""
    return _repartition_single_file(
        stream_table(spark, data_dir, schema, max_files), data_dir, schema
    )


def _repartition_single_file(df: DataFrame, data_dir: str, schema: Schema) -> DataFrame:
    """Repartition ``df`` only if its source is a single file with too few row groups to use most cores."""
    folder = Folder(df.sparkSession, data_dir)
    name = _file_name(schema)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if folder.is_file(name) and 2 * folder.row_groups(name) <= num_cores
        else df
    )


def _file_name(schema: Schema) -> str:
    return f"{schema.name}.parquet"
