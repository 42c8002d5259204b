"""Broker-to-log bridge: message routing, validation and completeness checks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, sha2, trim, unhex, when

from millwatch.functions.measures import max_measure, count_measure
from millwatch.functions.text import matches_topic
from millwatch.functions.times import HOUR, floor_time, shift_time
from millwatch.operators.parsing import parse_messages
from millwatch.operators.rollup import Rollup
from millwatch.operators.timeline import Timeline
from millwatch.vocabulary import TELEMETRY_TOPICS

DEFAULT_BRIDGE_ID = "bridge-01"
STATISTICS_WINDOW = timedelta(seconds=30)


def filter_by_topic(
    messages: DataFrame, topic_filter: str = TELEMETRY_TOPICS
) -> DataFrame:
    """Return the broker messages whose topic matches ``topic_filter``, without inspecting payloads."""
    return messages.filter(matches_topic("topic", topic_filter))


def validate_messages(
    messages: DataFrame, bridge_id: str = DEFAULT_BRIDGE_ID
) -> DataFrame:
    """Return each message with three bridge metadata columns and a ``reject_reason`` (null if valid)."""
    metadata_columns = [
        col("topic").alias("mqtt_topic"),
        col("received_at").alias("bridge_timestamp"),
        lit(bridge_id).alias("bridge_id"),
    ]
    reason = (
        when(col("value").isNull() | (trim(col("value").cast("string")) == ""), "blank")
        .when(~col("is_object"), "malformed")
        .when(col("machine_id").isNull(), "missing_id")
        .when(col("timestamp").isNull(), "bad_timestamp")
    )
    parsed_columns = [
        when(col("is_object"), col(name)).alias(name)
        for name in ("machine_id", "timestamp")
    ]
    return parse_messages(messages, [*metadata_columns, "value"], fields=()).select(
        "mqtt_topic",
        "bridge_timestamp",
        "bridge_id",
        *parsed_columns,
        reason.alias("reject_reason"),
        "value",
    )


def statistics_rollup(window: timedelta = STATISTICS_WINDOW) -> Rollup:
    """Build the rollup that counts validated messages per arrival-time window."""
    return Rollup(
        keys={"window_start": floor_time("bridge_timestamp", window)},
        measures={
            "received": count_measure(),
            "accepted": count_measure(col("reject_reason").isNull()),
            "last_message_at": max_measure("bridge_timestamp"),
        },
        outputs=[
            "window_start",
            shift_time("window_start", window).alias("window_end"),
            "received",
            "accepted",
            (col("received") - col("accepted")).alias("rejected"),
            (col("accepted") / col("received")).alias("success_rate"),
            "last_message_at",
        ],
    )


def reconcile(routed: DataFrame, log: DataFrame) -> DataFrame:
    """Return hourly counts of messages received, logged, missing from either side and duplicated in the log.

    Payloads are compared by SHA-256 digest, so only 32 bytes are shuffled for each. Pre-aggregating by hour
    limits a repeatedly resent payload to one row per hour.
    """

    def hash_payloads(messages: DataFrame, time_column: str, in_log: bool) -> DataFrame:
        digest = unhex(sha2("value", 256)).alias("digest")
        return messages.select(
            digest,
            floor_time(time_column, HOUR).alias("hour"),
            lit(in_log).alias("in_log"),
        )

    digest_window = Window.partitionBy("digest")
    received = col("received")
    logged = col("logged")
    first_logged = col("first_logged")
    unique_logged = (
        when(col("digest").isNull(), logged)
        .when(col("hour") == first_logged, 1)
        .otherwise(0)
    )
    return (
        hash_payloads(routed, "received_at", False)
        .unionByName(hash_payloads(log, "logged_at", True))
        .groupBy("digest", "hour")
        .agg(
            count_if(~col("in_log")).alias("received"),
            count_if("in_log").alias("logged"),
        )
        .select(
            "*",
            F.min(when(logged > 0, col("hour")))
            .over(digest_window)
            .alias("first_logged"),
            bool_or(received > 0).over(digest_window).alias("ever_received"),
        )
        .groupBy("hour")
        .agg(
            F.sum(received).alias("received"),
            F.sum(logged).alias("logged"),
            F.sum(when(first_logged.isNull(), received).otherwise(0)).alias(
                "not_logged"
            ),
            F.sum(when(col("ever_received"), 0).otherwise(logged)).alias(
                "not_received"
            ),
            F.sum(logged - unique_logged).alias("repeated_in_log"),
        )
    )


def find_offset_gaps(log: DataFrame) -> DataFrame:
    """Return one row per range of missing offsets between consecutive records in a log partition."""
    offsets = log.select("log_partition", "log_offset", "logged_at")
    timeline = Timeline.of(offsets, ["log_partition"], ["log_offset"]).with_previous(
        "log_offset", "logged_at"
    )
    gap_size = col("log_offset") - col("previous_log_offset") - 1
    return timeline.rows.filter(gap_size > 0).select(
        "log_partition",
        (col("previous_log_offset") + 1).alias("first_missing"),
        (col("log_offset") - 1).alias("last_missing"),
        gap_size.alias("missing_records"),
        col("previous_logged_at").alias("before_at"),
        col("logged_at").alias("after_at"),
    )
