"""Order-dependent per-machine metrics, updated incrementally from out-of-order readings.

Input arrives in ``ingested_at`` order, and readings that exceed the allowed lateness are dropped. No accepted reading
can then be older than the watermark: the latest ingestion time minus the allowed lateness. Readings before the
watermark are merged into each machine's *finalised* state and discarded; the rest are buffered as *pending*. Published
metrics provisionally apply the pending readings to the finalised state, so they always cover every accepted reading.

If a source violates that order, as lagging log partitions can, an on-time reading may arrive behind the watermark. It
is still counted, but after readings that it should have preceded, and is recorded in ``<table>_out_of_order``.

State is updated by aggregating over a ``Timeline`` rather than with a per-key state function, so a skewed
machine id that dominates a micro-batch is still distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from millwatch.functions.measures import build_agg_columns, count_measure
from millwatch.functions.readings import in_state
from millwatch.functions.times import to_micros, micros_between, shift_time
from millwatch.operators.downtime import enters_error, error_counters
from millwatch.operators.quality import (
    INITIAL_QUALITY,
    ERROR_DECAY_FACTOR,
    PRODUCTION_DECAY_FACTOR,
    quality_gain,
)
from millwatch.operators.selection import latest_per_key
from millwatch.operators.timeline import Timeline
from millwatch.session import cached
from millwatch.sources.parquet_table import ParquetTable
from millwatch.streaming.runner import StreamRunner
from millwatch.vocabulary import ERROR, ALLOWED_LATENESS

DOWNTIME_COUNTERS = "downtime_counters"
QUALITY_SCORES = "quality_scores"


@dataclass(frozen=True)
class _Accumulator:
    """An incremental aggregation. ``summarise`` reduces a timeline to one row per machine, ignoring prior state.

    ``advance`` computes the updated metrics from that row and ``before``, the machine's prior state or null.
    """

    name: str
    figures: str
    summarise: Callable[[Timeline], DataFrame]
    advance: Callable[[], list[Column]]


def start_downtime_counters(
    runner: StreamRunner, readings: DataFrame, allowance: timedelta = ALLOWED_LATENESS
) -> StreamingQuery:
    """Track each machine's counts of ERROR readings and transitions into ERROR, and the latest transition time."""

    def summarise(timeline: Timeline) -> DataFrame:
        return _aggregate_per_machine(timeline, *build_agg_columns(error_counters()))

    def update_metrics() -> list[Column]:
        new_incidents = col("downtime_incidents") - _continued_error()
        last_error_time = when(new_incidents > 0, col("last_error_time")).otherwise(
            col("before.last_error_time")
        )
        return [
            (zeroifnull("before.error_count") + col("error_count")).alias(
                "error_count"
            ),
            (zeroifnull("before.downtime_incidents") + new_incidents).alias(
                "downtime_incidents"
            ),
            last_error_time.alias("last_error_time"),
        ]

    metrics_ddl = (
        "error_count bigint, downtime_incidents bigint, last_error_time timestamp"
    )
    return _start_accumulator_stream(
        runner,
        _Accumulator(DOWNTIME_COUNTERS, metrics_ddl, summarise, update_metrics),
        readings,
        [],
        allowance,
    )


def start_quality_scores(
    runner: StreamRunner, readings: DataFrame, allowance: timedelta = ALLOWED_LATENESS
) -> StreamingQuery:
    """Track each machine's smoothed quality score, as defined by ``quality_ewma``."""

    def cumulative_decay(productive_count: Column, incident_count: Column) -> Column:
        return F.pow(PRODUCTION_DECAY_FACTOR, productive_count) * F.pow(
            ERROR_DECAY_FACTOR, incident_count
        )

    def summarise(timeline: Timeline) -> DataFrame:
        # Each reading's gain decays once per subsequent update, so the sum needs no sequential pass.
        with_counts = timeline.with_remaining(
            productive=count_measure(col("gain").isNotNull()),
            entries=count_measure(enters_error()),
        )
        return _aggregate_per_machine(
            with_counts,
            F.sum(
                col("gain") * cumulative_decay(col("productive") - 1, col("entries"))
            ).alias("gain"),
            F.max("productive").alias("productive"),
            F.max("entries").alias("entries"),
            F.max("timestamp").alias("last_timestamp"),
        )

    def update_metrics() -> list[Column]:
        decay = cumulative_decay(col("productive"), col("entries") - _continued_error())
        quality = coalesce("before.quality", lit(INITIAL_QUALITY)) * decay + zeroifnull(
            "gain"
        )
        return [col("last_timestamp"), quality.alias("quality")]

    accumulator = _Accumulator(
        QUALITY_SCORES, "quality double", summarise, update_metrics
    )
    return _start_accumulator_stream(
        runner, accumulator, readings, [quality_gain().alias("gain")], allowance
    )


def _aggregate_per_machine(timeline: Timeline, *agg_columns: Column) -> DataFrame:
    is_first = col("previous_reading_id").isNull()
    return timeline.rows.groupBy("machine_id").agg(
        count("*").alias("readings"),
        bool_or(is_first & in_state(ERROR)).alias("starts_in_error"),
        max_by(in_state(ERROR), struct(*timeline.order)).alias("in_error"),
        *agg_columns,
    )


def _continued_error() -> Column:
    """Return 1 if a timeline's first reading continues a prior ERROR state rather than starting one, else 0."""
    return (
        (col("before.in_error") & col("starts_in_error")).eqNullSafe(True).cast("int")
    )


def _accumulate_readings(
    accumulator: _Accumulator, state_table: ParquetTable, readings: DataFrame
) -> DataFrame:
    """Apply ``readings`` to the finalised state and return the updated metrics for the affected machines."""
    timeline = Timeline.of(
        readings, ["machine_id"], ["timestamp", "reading_id"]
    ).with_previous("reading_id", "state")
    summary = accumulator.summarise(timeline)
    if state_table.exists():
        summary = summary.join(
            state_table.read().select("machine_id", struct("*").alias("before")),
            "machine_id",
            "left",
        )
    else:
        null_state = lit(None).cast(
            f"struct<readings bigint, in_error boolean, {accumulator.figures}>"
        )
        summary = summary.withColumn("before", null_state)
    reading_count = (zeroifnull("before.readings") + col("readings")).alias("readings")
    return summary.select(
        "machine_id", reading_count, *accumulator.advance(), "in_error"
    )


def _advance_watermark(
    watermark_table: ParquetTable,
    batch_df: DataFrame,
    allowance: timedelta,
    batch_id: int,
) -> Row:
    """Advance the watermark monotonically and return its old and new values in microseconds. Idempotent on replay."""
    if not watermark_table.has_batch(batch_id):
        previous = lit(
            watermark_table.read().first().horizon if watermark_table.exists() else None
        ).cast("bigint")
        candidate = unix_micros(shift_time(F.max("ingested_at"), -allowance))
        watermark_table.replace(
            batch_df.agg(
                previous.alias("passed"), greatest(previous, candidate).alias("horizon")
            ),
            batch_id,
        )
    return watermark_table.read().first()


def _start_accumulator_stream(
    runner: StreamRunner,
    accumulator: _Accumulator,
    readings: DataFrame,
    extra_columns: list[Column],
    allowance: timedelta,
) -> StreamingQuery:
    output_table = runner.warehouse.table(accumulator.name, ["machine_id"])
    state_table = runner.warehouse.table(f"{accumulator.name}_settled", ["machine_id"])
    pending_table = runner.warehouse.table(f"{accumulator.name}_waiting")
    watermark_table = runner.warehouse.table(f"{accumulator.name}_horizon")
    out_of_order_table = runner.warehouse.table(
        f"{accumulator.name}_out_of_order", dated_by="timestamp"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            previous_watermark, watermark = _advance_watermark(
                watermark_table, batch_df, allowance, batch_id
            )
            pending_df = batch_df.filter(
                micros_between("timestamp", "ingested_at") <= to_micros(allowance)
            ).drop("ingested_at")
            if not (
                out_of_order_df := pending_df.filter(
                    unix_micros("timestamp") < lit(previous_watermark)
                )
            ).isEmpty():
                out_of_order_table.append(out_of_order_df, batch_id)
            if pending_table.exists():
                pending_df = pending_df.unionByName(pending_table.read())
            is_final = (unix_micros("timestamp") < lit(watermark)).eqNullSafe(True)
            if not state_table.has_batch(batch_id):
                state_table.upsert(
                    _accumulate_readings(
                        accumulator, state_table, pending_df.filter(is_final)
                    ),
                    batch_id,
                )
            updates_df = state_table.read_last_batch().unionByName(
                _accumulate_readings(
                    accumulator, state_table, pending_df.filter(~is_final)
                )
            )
            output_table.upsert(
                latest_per_key(updates_df, ["machine_id"], ["readings"]), batch_id
            )
            # Overwrite the pending readings last, so that a replay starts from the same input.
            pending_table.replace(
                pending_df.filter(~is_final).hint("rebalance"), batch_id
            )

    input_df = readings.select(
        "reading_id", "machine_id", "timestamp", "ingested_at", "state", *extra_columns
    )
    return runner.for_each_batch(accumulator.name, input_df, process_batch)
