"""The telemetry log archive, which stores each record once, partitioned by ``destination`` and ``day``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millwatch.operators.parsing import to_readings_schema
from millwatch.schemas import EVENT_DATE, MESSAGE, TELEMETRY_LOG

ARCHIVE = "telemetry_archive"

# Values of the ``destination`` partition column: parsed readings and malformed records.
LANDED, QUARANTINED = "landed", "quarantined"


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the committed records. Filters on ``destination`` and ``day`` enable partition pruning."""
    schema = f"{TELEMETRY_LOG.ddl}, {MESSAGE.ddl}, destination string, day date"
    return spark.read.schema(schema).parquet(f"{data_dir}/{ARCHIVE}")


def archived_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed records in the ``readings`` schema, plus ``event_date``."""
    landed_df = read_archive(spark, data_dir).filter(col("destination") == LANDED)
    return to_readings_schema(landed_df, col("day").alias(EVENT_DATE))
