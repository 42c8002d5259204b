"""Kafka and Parquet backends for the telemetry log, and a JSON Lines message source.

Kafka requires the Spark connector on the classpath: ``--packages org.apache.spark:spark-sql-kafka-0-10_2.13``.
The connector version must match the Spark version.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from millwatch.functions.measures import count_measure
from millwatch.operators.timeline import Timeline
from millwatch.schemas import TELEMETRY_LOG
from millwatch.session import materialize
from millwatch.sources.folders import Folder

LOG_PARTITIONS = 3


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic on the cluster at ``bootstrap_servers``."""

    bootstrap_servers: str
    name: str = "telemetry"

    def source_options(
        self, min_partitions: int, max_records: int | None = None
    ) -> dict[str, str]:
        """Return options to read from the earliest offset, skip expired offsets and split partitions across cores."""
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "minPartitions": str(min_partitions),
        }
        return (
            {**options, "maxOffsetsPerTrigger": str(max_records)}
            if max_records
            else options
        )

    def stream(self, spark: SparkSession, max_records: int | None = None) -> DataFrame:
        """Stream the topic as log records, at most ``max_records`` per micro-batch."""
        options = self.source_options(
            spark.sparkContext.defaultParallelism, max_records
        )
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes the ``value`` column without a key, with at-least-once delivery."""
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
        }
        return (
            messages_df.select("value").writeStream.format("kafka").options(**options)
        )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    return records_df.select(
        col("partition").cast("bigint").alias("log_partition"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("logged_at"),
        "value",
    )


def stream_json_lines(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream JSON lines as messages, using the file name as ``topic`` and modification time as ``received_at``."""
    reader = (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        if max_files
        else spark.readStream
    )
    return reader.text(path).select(
        col("_metadata.file_name").alias("topic"),
        col("value").cast("binary"),
        col("_metadata.file_modification_time").alias("received_at"),
    )


class FileLog:
    """A log backed by a Parquet directory. Offsets in each partition are unique, contiguous and start at 0.

    Each micro-batch is assigned offsets and staged. A batch marker commits the offsets before the files are published.
    A replay finds the marker and publishes any remaining files, so no offset is assigned twice.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._folder = Folder(spark, f"{data_dir}/{TELEMETRY_LOG.name}.parquet")
        self._folder.create()

    def read(self) -> DataFrame:
        """Read the log records, including their source ``topic``."""
        return self._records(self._folder.path)

    def append(self, messages_df: DataFrame, batch_id: int) -> None:
        """Append broker messages in arrival order. Batch IDs must be sequential from 0, as in a streaming query."""
        if not self._folder.has(_batch_marker_file(batch_id)):
            end_offsets = (
                self._receipt(batch_id - 1)["ends"]
                if batch_id
                else [0] * LOG_PARTITIONS
            )
            staging_dir = f"_drafts/{uuid.uuid4().hex}"
            _assign_offsets(messages_df, end_offsets).write.parquet(
                f"{self._folder.path}/{staging_dir}"
            )
            for partition, count in (
                self._records(f"{self._folder.path}/{staging_dir}")
                .groupBy("log_partition")
                .count()
                .collect()
            ):
                end_offsets[partition] += count
            self._folder.create_text(
                _batch_marker_file(batch_id),
                json.dumps({"draft": staging_dir, "ends": end_offsets}),
            )
        staging_dir = self._receipt(batch_id)["draft"]
        for file in self._folder.parquet_files(staging_dir):
            self._folder.put_in_place(
                f"{staging_dir}/{file}", f"{batch_id:010d}-{file}"
            )

    def _receipt(self, batch_id: int) -> dict:
        return json.loads(self._folder.read_text(_batch_marker_file(batch_id)))

    def _records(self, path: str) -> DataFrame:
        return self._spark.read.schema(f"{TELEMETRY_LOG.ddl}, topic string").parquet(
            path
        )


def _batch_marker_file(batch_id: int) -> str:
    return f"_receipts/{batch_id:010d}.json"


def _assign_offsets(messages_df: DataFrame, start_offsets: list[int]) -> DataFrame:
    """Assign log partitions and offsets. ``Timeline`` slices each partition so parallelism is not capped at three."""
    columns = {
        "log_partition": pmod(xxhash64("value"), lit(LOG_PARTITIONS)),
        "logged_at": col("received_at"),
        "arrival": monotonically_increasing_id(),
    }
    # ``arrival`` is the only tiebreaker for identical messages and is nondeterministic until materialized.
    timeline = Timeline.of(
        materialize(messages_df.withColumns(columns)),
        ["log_partition"],
        ["logged_at", "arrival"],
    )
    offset = (
        get(lit(start_offsets), col("log_partition").cast("int")) + col("number") - 1
    )
    records_df = timeline.with_running(number=count_measure()).rows.withColumn(
        "log_offset", offset
    )
    return records_df.select(*TELEMETRY_LOG.columns, "topic")
