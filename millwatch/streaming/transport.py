"""Streaming queries that ingest messages from the broker into the log, and from the log into the archive.

Each micro-batch is written exactly once to the log and the archive, and both can be used as streaming sources.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from millwatch.functions.times import SECOND, utc_day
from millwatch.operators.bridge import (
    STATISTICS_WINDOW,
    filter_by_topic,
    statistics_rollup,
    validate_messages,
)
from millwatch.operators.parsing import is_reading, parse_messages
from millwatch.schemas import MESSAGE, TELEMETRY_LOG
from millwatch.session import cached
from millwatch.sources.archive import ARCHIVE, LANDED, QUARANTINED
from millwatch.sources.logs import FileLog, KafkaTopic
from millwatch.streaming.runner import StreamRunner
from millwatch.streaming.upserts import merge_batch
from millwatch.vocabulary import TELEMETRY_TOPICS

BRIDGE_STATISTICS = "bridge_statistics"
DISTINCT_READINGS = "distinct_readings"


def start_bridge(
    runner: StreamRunner,
    messages: DataFrame,
    topic_filter: str = TELEMETRY_TOPICS,
    kafka: KafkaTopic | None = None,
) -> StreamingQuery:
    """Run ``start_ingestion`` on the broker messages that match ``topic_filter``."""
    return start_ingestion(runner, filter_by_topic(messages, topic_filter), kafka)


def start_ingestion(
    runner: StreamRunner, messages: DataFrame, kafka: KafkaTopic | None = None
) -> StreamingQuery:
    """Forward raw messages unchanged to ``kafka`` if given, otherwise to the warehouse's single-writer file log."""
    if kafka:
        return runner.start("bridge", kafka.writer(messages), every=SECOND)
    file_log = FileLog(runner.warehouse.spark, runner.warehouse.root)
    return runner.for_each_batch("bridge", messages, file_log.append, every=10 * SECOND)


def start_bridge_statistics(
    runner: StreamRunner, messages: DataFrame, topic_filter: str = TELEMETRY_TOPICS
) -> StreamingQuery:
    """Maintain counts of received, accepted and rejected messages per 30-second arrival-time window."""
    table = runner.warehouse.table(
        BRIDGE_STATISTICS, ["window_start"], dated_by="window_start"
    )
    validated_df = validate_messages(filter_by_topic(messages, topic_filter)).select(
        "bridge_timestamp", "reject_reason"
    )
    write_batch = partial(merge_batch, table, statistics_rollup())
    return runner.for_each_batch(
        "bridge_statistics", validated_df, write_batch, STATISTICS_WINDOW
    )


def start_landing(runner: StreamRunner, log_df: DataFrame) -> StreamingQuery:
    """Archive every log record exactly once, partitioned by ``destination`` and ``day``.

    Readings go to ``landed`` as typed columns, partitioned by event date. All other records go to ``quarantined``
    with their raw payload, partitioned by the date they were logged.
    """
    routed_df = parse_messages(log_df, TELEMETRY_LOG.columns).select(
        "log_partition",
        "log_offset",
        "logged_at",
        *MESSAGE.columns,
        when(~is_reading(), col("value")).alias("value"),
        when(is_reading(), LANDED).otherwise(QUARANTINED).alias("destination"),
        utc_day(when(is_reading(), col("timestamp")).otherwise(col("logged_at"))).alias(
            "day"
        ),
    )
    writer = routed_df.writeStream.format("parquet").partitionBy("destination", "day")
    return runner.start(
        "landing", writer.option("path", runner.warehouse.path(ARCHIVE))
    )


def start_deduplication(runner: StreamRunner, readings: DataFrame) -> StreamingQuery:
    """Append deduplicated readings, regardless of how far apart the duplicates arrive.

    ``dropDuplicates`` would need unbounded state. Duplicates share a timestamp, so each micro-batch only
    needs to be compared with the existing output around the timestamps it contains.
    """
    table = runner.warehouse.table(DISTINCT_READINGS, dated_by="timestamp")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.exists():
            table.append(batch_df.distinct(), batch_id)
            return
        with cached(batch_df.distinct()) as distinct_df:
            table.append(
                distinct_df.exceptAll(table.read_around(distinct_df, "timestamp")),
                batch_id,
            )

    return runner.for_each_batch(
        "deduplication", readings.select(*MESSAGE.columns), write_batch
    )
