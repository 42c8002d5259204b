"""Streaming fleet monitors: latest state, error risk, overheating, data gaps and alerts preceding scrap."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lead,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from millwatch.functions.measures import max_measure, count_measure, sum_measure
from millwatch.functions.numbers import is_finite
from millwatch.functions.times import (
    MINUTE,
    floor_time,
    to_micros,
    micros_between,
    seconds_between,
    shift_time,
)
from millwatch.models import error_risk
from millwatch.operators.alerts import WARNING_PERIOD, preceding_alerts
from millwatch.operators.rollup import Rollup
from millwatch.operators.selection import identity_columns
from millwatch.session import cached
from millwatch.streaming.runner import StreamRunner
from millwatch.streaming.upserts import merge_batch, store_updates
from millwatch.vocabulary import CRITICAL_TEMPERATURE, METRICS_WINDOW

LATEST_STATE = "latest_machine_state"
MACHINE_RISKS = "machine_risks"
TEMPERATURE_WINDOWS = "heat_windows"
SILENCES = "machine_silences"
ALERTS_BEFORE_SCRAP = "alerts_before_scrap"

SILENCE_THRESHOLD = timedelta(minutes=10)

_STATE_COLUMNS = (
    "state",
    "alarm",
    "temperature",
    "speed",
    "oee",
    "operator_name",
    "location",
    "job_id",
)


def start_latest_state(runner: StreamRunner, readings: DataFrame) -> StreamingQuery:
    """Track each machine's latest reading by event time. The streaming state holds one row per machine."""
    latest_reading = max_by(
        struct("reading_id", "timestamp", *_STATE_COLUMNS),
        struct("timestamp", "reading_id"),
    )
    latest_state_df = (
        readings.groupBy("machine_id")
        .agg(
            latest_reading.alias("newest"),
            F.min("timestamp").alias("first_seen"),
            count("*").alias("readings"),
        )
        .select("machine_id", "newest.*", "first_seen", "readings")
    )
    process_batch = partial(
        store_updates, runner.warehouse.table(LATEST_STATE, ["machine_id"])
    )
    return runner.for_each_batch(
        "latest_state", latest_state_df, process_batch, mode="update"
    )


def start_error_risk(runner: StreamRunner, readings: DataFrame) -> StreamingQuery:
    """Track each machine's latest reading, its ERROR risk and the cumulative expected failures.

    The risk is null unless that reading is RUNNING with a finite temperature. Uses the latest model exported to
    the runner's warehouse.
    """
    model_path = runner.warehouse.latest_export(error_risk.EXPORT_NAME)
    if not model_path:
        raise FileNotFoundError(
            f"{runner.warehouse.root} has no model yet; run {error_risk.EXPORT_NAME} into it"
        )
    reading_struct = struct("reading_id", "timestamp", "state", "temperature", "risk")
    risk_df = (
        error_risk.score(PipelineModel.load(model_path), readings)
        .withColumn("risk", when(error_risk.is_scorable(), col("risk")))
        .groupBy("machine_id")
        .agg(
            max_by(reading_struct, struct("timestamp", "reading_id")).alias("newest"),
            count("risk").alias("scored_readings"),
            zeroifnull(F.sum("risk")).alias("expected_failures"),
        )
        .select("machine_id", "newest.*", "scored_readings", "expected_failures")
    )
    process_batch = partial(
        store_updates, runner.warehouse.table(MACHINE_RISKS, ["machine_id"])
    )
    return runner.for_each_batch("error_risk", risk_df, process_batch, mode="update")


def start_overheating(
    runner: StreamRunner,
    readings: DataFrame,
    limit: float = CRITICAL_TEMPERATURE,
    min_hot: int = 3,
    window: timedelta = METRICS_WINDOW,
    slide: timedelta = MINUTE,
) -> StreamingQuery:
    """Flag sliding windows as ``overheating`` when at least ``min_hot`` readings, and at least half, exceed ``limit``.

    All windows are stored, because a late reading can set or clear the flag.
    """
    hot_count = col("hot_readings")
    rollup = Rollup(
        keys={"machine_id": col("machine_id"), "window_start": col("window.start")},
        measures={
            "readings": count_measure(),
            "hot_readings": count_measure(col("temperature") > limit),
            "degrees": sum_measure("temperature"),
            "max_temperature": max_measure("temperature"),
        },
        outputs=[
            "machine_id",
            "window_start",
            shift_time("window_start", window).alias("window_end"),
            "readings",
            hot_count,
            (col("degrees") / col("readings")).alias("avg_temperature"),
            "max_temperature",
            ((hot_count >= min_hot) & (2 * hot_count >= col("readings"))).alias(
                "overheating"
            ),
        ],
    )
    sliding_window = F.window(
        "timestamp",
        f"{window.total_seconds()} seconds",
        f"{slide.total_seconds()} seconds",
    )
    windowed_df = readings.filter(is_finite("temperature")).select(
        "machine_id", "temperature", sliding_window
    )
    table = runner.warehouse.table(
        TEMPERATURE_WINDOWS, list(rollup.keys), dated_by="window_start"
    )
    return runner.for_each_batch(
        "overheating", windowed_df, partial(merge_batch, table, rollup)
    )


def start_silences(
    runner: StreamRunner, readings: DataFrame, limit: timedelta = SILENCE_THRESHOLD
) -> StreamingQuery:
    """Record each gap longer than ``limit`` in a machine's readings. Input must be in ingestion order.

    A gap is reported as soon as other machines' ingestion times show that the limit has been exceeded, and its
    row is closed when the machine resumes reporting.
    """
    silences_table = runner.warehouse.table(
        SILENCES, ["machine_id", "last_heard_at"], dated_by="last_heard_at"
    )
    last_seen_table = runner.warehouse.table(f"{SILENCES}_last_heard", ["machine_id"])

    def is_overdue_at(time: Column | str) -> Column:
        return micros_between("last_heard_at", time) > to_micros(limit)

    def max_ingestion_time(df: DataFrame) -> Column:
        return df.agg(F.max("last_heard_at")).scalar()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A bucket of length `limit` cannot contain a longer gap, so only its first and last ingestion times matter.
        buckets_df = batch_df.groupBy(
            "machine_id", floor_time("ingested_at", limit).alias("period")
        ).agg(
            F.min("ingested_at").alias("first_heard_at"),
            F.max("ingested_at").alias("last_heard_at"),
        )
        with cached(buckets_df.drop("period")) as new_intervals_df:
            intervals_df = new_intervals_df.withColumn("reported", lit(False))
            if last_seen_table.exists():
                previous_df = last_seen_table.read().withColumn(
                    "reported",
                    is_overdue_at(max_ingestion_time(last_seen_table.read())),
                )
                intervals_df = intervals_df.unionByName(
                    previous_df, allowMissingColumns=True
                )
            machine_window = Window.partitionBy("machine_id").orderBy("first_heard_at")
            is_newly_overdue = (
                col("resumed_at").isNull()
                & ~col("reported")
                & is_overdue_at(max_ingestion_time(new_intervals_df))
            )
            updates_df = (
                intervals_df.withColumn(
                    "resumed_at", lead("first_heard_at").over(machine_window)
                )
                .filter(is_overdue_at("resumed_at") | is_newly_overdue)
                .select("machine_id", "last_heard_at", "resumed_at")
                .withColumn(
                    "silent_seconds", seconds_between("last_heard_at", "resumed_at")
                )
            )
            # Commit the gaps first, because they depend on the previous last-seen times.
            silences_table.upsert(updates_df, batch_id)
            last_seen_table.upsert(
                new_intervals_df.groupBy("machine_id").agg(
                    F.max("last_heard_at").alias("last_heard_at")
                ),
                batch_id,
            )

    return runner.for_each_batch(
        "silences", readings.select("machine_id", "ingested_at"), process_batch
    )


def start_alerts_before_scrap(
    runner: StreamRunner,
    scrap: DataFrame,
    alerts: DataFrame,
    lookback: timedelta = WARNING_PERIOD,
) -> StreamingQuery:
    """Join each scrap event to the alerts in its ``lookback`` window, regardless of arrival order or lateness.

    New events are joined to all alerts; stored events are joined only to new alerts, which increment their
    counts. Each match is therefore counted once, and only the time ranges affected by a micro-batch are read.
    """
    key_columns = identity_columns(scrap)
    event_columns = [*key_columns, "machine_id", "timestamp", "scrap_units"]
    alert_columns = ["machine_id", "timestamp", "alert_level"]
    output_table = runner.warehouse.table(
        ALERTS_BEFORE_SCRAP, [*key_columns, "timestamp"], dated_by="timestamp"
    )
    seen_alerts_table = runner.warehouse.table(
        f"{ALERTS_BEFORE_SCRAP}_seen_alerts", dated_by="timestamp"
    )

    def build_updates(new_events: DataFrame, new_alerts: DataFrame) -> DataFrame:
        if not seen_alerts_table.exists():
            return preceding_alerts(new_events, new_alerts, key_columns, lookback)
        stored_alerts = seen_alerts_table.read_around(
            new_events, shift_time("timestamp", -lookback), "timestamp"
        )
        stored_events = output_table.read_around(
            new_alerts, "timestamp", shift_time("timestamp", lookback)
        )
        increments_df = preceding_alerts(
            stored_events.select(*event_columns), new_alerts, key_columns, lookback
        ).filter("alerts > 0")
        updated_events = (
            increments_df.unionByName(
                stored_events.join(increments_df, key_columns, "left_semi")
            )
            .groupBy(*event_columns)
            .agg(
                F.sum("alerts").alias("alerts"),
                F.sum("critical_alerts").alias("critical_alerts"),
                F.max("last_alert_at").alias("last_alert_at"),
            )
        )
        return preceding_alerts(
            new_events, new_alerts.unionByName(stored_alerts), key_columns, lookback
        ).unionByName(updated_events)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_alerts = batch_df.filter(~col("is_scrap")).select(*alert_columns)
            # Commit the results first, because they depend on the alerts seen before this batch.
            if not output_table.has_batch(batch_id):
                output_table.upsert(
                    build_updates(
                        batch_df.filter("is_scrap").select(*event_columns), new_alerts
                    ),
                    batch_id,
                )
            seen_alerts_table.append(new_alerts, batch_id)

    combined_df = scrap.select(*event_columns, lit(True).alias("is_scrap")).unionByName(
        alerts.select(*alert_columns, lit(False).alias("is_scrap")),
        allowMissingColumns=True,
    )
    return runner.for_each_batch("alerts_before_scrap", combined_df, process_batch)
