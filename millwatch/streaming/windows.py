"""Windowed metrics over a stream of readings, either finalized by a watermark or updated with all late data."""

from __future__ import annotations

import logging
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from millwatch.functions.measures import build_agg_columns
from millwatch.functions.times import DAY, floor_time, shift_time
from millwatch.operators.metrics import METRICS_KEY, metrics_rollup
from millwatch.session import cached
from millwatch.streaming.runner import StreamRunner
from millwatch.streaming.upserts import merge_batch, store_updates
from millwatch.vocabulary import ALLOWED_LATENESS, METRICS_WINDOW

WINDOWED_METRICS = "windowed_metrics"
COMPLETE_METRICS = "complete_metrics"
DROPPED_INPUT = "dropped_late_input"

# Spark's watermark starts at the Unix epoch, so pre-1970 readings would be dropped as late, even in the first batch.
# Event time is shifted forward by this offset to avoid that. Using whole days preserves window alignment.
_EVENT_TIME_OFFSET = timedelta(days=720_000)

_log = logging.getLogger(__name__)


def start_closing_windows(
    runner: StreamRunner,
    readings: DataFrame,
    allowance: timedelta = ALLOWED_LATENESS,
    window: timedelta = METRICS_WINDOW,
) -> StreamingQuery:
    """Compute metrics per machine and window using a stateful aggregation with a watermark.

    Open windows are upserted as they change. Once event time is ``allowance`` past a window's end, its state is evicted
    and later readings for it are dropped. ``dropped_late_input`` counts those per micro-batch, machine and window.
    """
    if DAY % window:
        raise ValueError(f"a day is not a whole number of windows of {window}")
    rollup = metrics_rollup(["reading_id"], window)
    windowed_df = (
        readings.withColumn("event_time", shift_time("timestamp", _EVENT_TIME_OFFSET))
        .withWatermark("event_time", f"{allowance.total_seconds()} seconds")
        .groupBy(
            "machine_id", F.window("event_time", f"{window.total_seconds()} seconds")
        )
        .agg(*build_agg_columns(rollup.measures))
        .withColumn("window_start", shift_time("window.start", -_EVENT_TIME_OFFSET))
    )
    metrics_table = runner.warehouse.table(
        WINDOWED_METRICS, METRICS_KEY, dated_by="window_start"
    )
    dropped_table = runner.warehouse.table(DROPPED_INPUT, dated_by="window_start")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            store_updates(
                metrics_table, batch_df.filter("total_readings IS NOT NULL"), batch_id
            )
            updated_df = metrics_table.read_last_batch()
            grouped_keys = batch_df.filter("total_readings IS NULL").groupBy(
                *METRICS_KEY
            )
            dropped_df = grouped_keys.agg(count("*").alias("dropped_readings")).join(
                updated_df, list(METRICS_KEY), "anti"
            )
            dropped_table.append(
                dropped_df.withColumn("batch_id", lit(batch_id).cast("bigint")),
                batch_id,
            )
        if (
            dropped_count := dropped_table.read_last_batch()
            .agg(F.sum("dropped_readings"))
            .first()[0]
        ):
            _log.warning("batch %d dropped %d late readings", batch_id, dropped_count)

    # Also emit each reading's key, bypassing the aggregation. If its window was not updated, it was dropped as late.
    input_keys_df = readings.select(
        "machine_id", floor_time("timestamp", window).alias("window_start")
    )
    combined_df = rollup.finish(windowed_df).unionByName(
        input_keys_df, allowMissingColumns=True
    )
    return runner.for_each_batch(
        WINDOWED_METRICS, combined_df, write_batch, mode="update"
    )


def start_complete_windows(
    runner: StreamRunner, readings: DataFrame, window: timedelta = METRICS_WINDOW
) -> StreamingQuery:
    """Maintain windowed metrics for all readings so far, including arbitrarily late ones, updated every micro-batch.

    The result matches Spark's complete mode, but uses no state store, and each batch writes only the affected windows.
    """
    table = runner.warehouse.table(
        COMPLETE_METRICS, METRICS_KEY, dated_by="window_start"
    )
    write_batch = partial(merge_batch, table, metrics_rollup(["reading_id"], window))
    return runner.for_each_batch(COMPLETE_METRICS, readings, write_batch)
