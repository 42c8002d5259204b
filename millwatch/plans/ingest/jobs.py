"""Jobs that forward broker messages to the log and convert between log messages and typed readings.

Streaming jobs process the available input and then stop. When rerun with the same ``target``,
they read only new input.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, length, sha2, when

from millwatch.operators import bridge, parsing
from millwatch.operators.metrics import (
    METRICS_FIELDS,
    METRICS_KEY,
    to_stored_metrics,
    machine_metrics,
)
from millwatch.operators.views import current_health
from millwatch.plans.defaults import AS_OF
from millwatch.schemas import (
    BROKER_MESSAGES,
    LOG_POSITION,
    METRICS,
    READINGS,
    TELEMETRY_LOG,
)
from millwatch.session import cached, materialize
from millwatch.sources.archive import LANDED, read_archive
from millwatch.sources.logs import FileLog
from millwatch.sources.tables import read_payloads, stream_payloads, stream_table
from millwatch.sources.warehouse import Warehouse
from millwatch.streaming import transport
from millwatch.streaming.runner import StreamRunner, supervise
from millwatch.vocabulary import TELEMETRY_TOPICS


def parse_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw log into typed readings with their log position. One malformed field never drops the row."""
    return parsing.parse_telemetry(read_payloads(spark, data_dir, TELEMETRY_LOG))


def encode_telemetry(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Serialize archived readings back into messages, and export them as JSON lines for replay."""
    messages = materialize(
        parsing.encode_telemetry(read_payloads(spark, data_dir, READINGS))
    )
    Warehouse.at(spark, target).export(
        "replay_messages", messages.select("payload").write.text
    )
    return messages


def bridge_forward_messages(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files: int | None = None,
    topic_filter: str = TELEMETRY_TOPICS,
) -> DataFrame:
    """Forward telemetry from the broker to a log in ``target``, and list the size and hash of each message."""
    warehouse = Warehouse.at(spark, target)
    messages = stream_table(spark, data_dir, BROKER_MESSAGES, max_files)
    supervise(transport.start_bridge(StreamRunner(warehouse), messages, topic_filter))
    return (
        FileLog(spark, warehouse.root)
        .read()
        .select(
            "topic",
            col("logged_at").alias("received_at"),
            length("value").cast("bigint").alias("payload_bytes"),
            sha2("value", 256).alias("payload_sha256"),
        )
    )


def bridge_validate_messages(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    bridge_id: str = bridge.DEFAULT_BRIDGE_ID,
) -> DataFrame:
    """Store valid telemetry messages with bridge metadata, and quarantine the rest with a reject reason."""
    warehouse = Warehouse.at(spark, target)
    routed = bridge.filter_by_topic(read_payloads(spark, data_dir, BROKER_MESSAGES))
    is_valid = col("reject_reason").isNull()
    with cached(bridge.validate_messages(routed, bridge_id)) as validated:
        accepted = warehouse.publish(
            "accepted_messages", validated.filter(is_valid), dated_by="bridge_timestamp"
        )
        rejected = warehouse.publish(
            "rejected_messages",
            validated.filter(~is_valid),
            dated_by="bridge_timestamp",
        )
    return accepted.unionByName(rejected).drop("value")


def bridge_statistics(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Count the messages that the bridge received, accepted and rejected per 30-second window."""
    warehouse = Warehouse.at(spark, target)
    messages = stream_payloads(spark, data_dir, BROKER_MESSAGES, max_files)
    supervise(transport.start_bridge_statistics(StreamRunner(warehouse), messages))
    return warehouse.read(transport.BRIDGE_STATISTICS)


def stream_land_telemetry(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Archive the log as typed readings partitioned by day, retain unparseable records, and summarize both."""
    warehouse = Warehouse.at(spark, target)
    log = stream_payloads(spark, data_dir, TELEMETRY_LOG, max_files)
    supervise(transport.start_landing(StreamRunner(warehouse), log))
    return (
        read_archive(spark, warehouse.root)
        .groupBy("destination", "day", "log_partition")
        .agg(
            count("*").alias("records"),
            count_distinct(when(col("destination") == LANDED, col("machine_id"))).alias(
                "machines"
            ),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
        )
    )


def archive_broker_messages(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Ingest broker messages through the log into the archive, and return each message's destination."""
    runner = StreamRunner(Warehouse.at(spark, target))
    supervise(
        transport.start_bridge(
            runner, stream_table(spark, data_dir, BROKER_MESSAGES, max_files)
        )
    )
    supervise(
        transport.start_landing(
            runner, stream_table(spark, runner.warehouse.root, TELEMETRY_LOG, max_files)
        )
    )
    is_landed = col("destination") == LANDED
    fields = ["machine_id", "timestamp", "state", "scrap_units"]
    return read_archive(spark, runner.warehouse.root).select(
        *LOG_POSITION,
        when(is_landed, parsing.reading_id()).alias("reading_id"),
        "logged_at",
        "destination",
        *[when(is_landed, col(name)).alias(name) for name in fields],
    )


def stream_deduplicate_readings(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Deduplicate the readings stream, since the transport can redeliver messages."""
    warehouse = Warehouse.at(spark, target)
    readings = stream_table(spark, data_dir, READINGS, max_files)
    supervise(transport.start_deduplication(StreamRunner(warehouse), readings))
    return warehouse.read(transport.DISTINCT_READINGS)


def machine_health_from_messages(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the pipeline end to end: route and parse broker messages, store metrics, and report current health."""
    tie_break_cols = ("received_at", "value")
    routed = bridge.filter_by_topic(read_payloads(spark, data_dir, BROKER_MESSAGES))
    metrics = machine_metrics(
        parsing.parse_telemetry(routed, tie_break_cols, METRICS_FIELDS), tie_break_cols
    )
    metrics_table = Warehouse.at(spark, target).stored(METRICS)
    metrics_table.replace(to_stored_metrics(metrics))
    metric_cols = [
        "total_readings",
        "avg_oee",
        "scrap_rate",
        "availability_pct",
        "error_pct",
        "health_score",
    ]
    return current_health(metrics_table.read(with_date=True), as_of).select(
        *METRICS_KEY, *metric_cols
    )
