"""Queries for the monitoring dashboard panels. Time ranges are inclusive at both ends."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from millwatch.functions.health import ColourBands
from millwatch.functions.numbers import safe_divide, round_half_up
from millwatch.functions.times import MINUTE, floor_time
from millwatch.operators.selection import (
    current_windows,
    latest_window_per_machine,
    filter_time_range,
)
from millwatch.session import cached

ALL_MACHINES = "All"

# Colour thresholds used by the dashboard.
DASHBOARD_BANDS = {
    "temperature_band": ColourBands(
        "avg_temperature", "green", ((60, "yellow"), (80, "red"))
    ),
    "speed_band": ColourBands("avg_speed", "green", ((1500, "yellow"), (2000, "red"))),
    "scrap_band": ColourBands("scrap_rate", "green", ((0.05, "yellow"), (0.1, "red"))),
    "oee_band": ColourBands("avg_oee", "red", ((0.7, "yellow"), (0.85, "green"))),
    "progress_band": ColourBands(
        "job_progress", "red", ((0.5, "yellow"), (0.8, "green"))
    ),
}


def metric_series(
    metrics: DataFrame, column: str, start: datetime, end: datetime
) -> DataFrame:
    """Return one metrics column as a time series of ``time``, ``value`` and ``metric`` (the machine ID)."""
    return (
        current_windows(filter_time_range(metrics, "window_start", start, end))
        .select("window_start", column, "machine_id")
        .toDF("time", "value", "metric")
        .orderBy("time", "metric")
    )


def temperature_series(metrics: DataFrame, start: datetime, end: datetime) -> DataFrame:
    return metric_series(metrics, "avg_temperature", start, end)


def speed_series(metrics: DataFrame, start: datetime, end: datetime) -> DataFrame:
    return metric_series(metrics, "avg_speed", start, end)


def oee_series(metrics: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the OEE time series. Unlike the other series, it excludes windows with a null value."""
    return metric_series(metrics, "avg_oee", start, end).filter(
        col("value").isNotNull()
    )


def alarm_series(metrics: DataFrame, start: datetime, end: datetime) -> DataFrame:
    return metric_series(metrics, "alarm_count", start, end)


def machine_status_overview(
    metrics: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return each machine's latest window in the time range, rounded for display."""
    return (
        latest_window_per_machine(
            filter_time_range(metrics, "window_start", start, end)
        )
        .select(
            "machine_id",
            col("window_start").alias("last_update"),
            round_half_up("avg_temperature", 1).alias("avg_temperature"),
            round_half_up("avg_speed", 1).alias("avg_speed"),
            round_half_up("avg_oee", 3).alias("avg_oee"),
            "alarm_count",
            "operator_name",
            "shift",
            "location",
        )
        .orderBy("machine_id")
    )


def live_production_status(
    metrics: DataFrame, scrap: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return each machine's latest target in the time range, with progress based on good units in scrap events."""
    unit_totals = (
        filter_time_range(scrap, "timestamp", start, end)
        .groupBy("machine_id")
        .agg(
            F.sum("scrap_units").alias("scrap_units"),
            F.sum("good_units").alias("good_units"),
        )
    )
    return (
        latest_window_per_machine(
            filter_time_range(metrics, "window_start", start, end)
        )
        .select("machine_id", "target_units", "produced_units", "window_start")
        .join(unit_totals, "machine_id", "left")
        .fillna(0, ["scrap_units", "good_units"])
        .select(
            "machine_id",
            "target_units",
            "produced_units",
            "scrap_units",
            "good_units",
            round_half_up(
                safe_divide("good_units", "target_units", 0.0) * 100, 1
            ).alias("progress_percent"),
            col("window_start").alias("last_update"),
        )
        .orderBy("machine_id")
    )


def scrap_rate_trend(scrap: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return a time series of the mean event scrap rate per machine and minute."""
    return (
        filter_time_range(scrap, "timestamp", start, end)
        .groupBy(
            floor_time("timestamp", MINUTE).alias("time"),
            col("machine_id").alias("metric"),
        )
        .agg(avg("scrap_rate").alias("value"))
        .select("time", "value", "metric")
        .orderBy("time", "metric")
    )


def good_vs_scrap(scrap: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Sum good and scrap units per minute across all scrap events."""
    return (
        filter_time_range(scrap, "timestamp", start, end)
        .groupBy(floor_time("timestamp", MINUTE).alias("time"))
        .agg(
            F.sum("good_units").alias("good_units"),
            F.sum("scrap_units").alias("scrap_units"),
        )
        .orderBy("time")
    )


def machine_selector(metrics: DataFrame) -> DataFrame:
    """Return the distinct machine IDs in ``metrics``, plus the ``ALL_MACHINES`` option."""
    all_option = metrics.sparkSession.range(1, numPartitions=1).select(
        lit(ALL_MACHINES).alias("machine_id")
    )
    return (
        metrics.select("machine_id")
        .unionByName(all_option)
        .distinct()
        .orderBy("machine_id")
    )


@contextmanager
def dashboard(
    metrics: DataFrame, scrap: DataFrame, start: datetime, end: datetime
) -> Iterator[dict[str, DataFrame]]:
    """Yield the eight panels and the machine selector by name. The panels share cached inputs within the context."""
    metric_cols = [
        "avg_temperature",
        "avg_speed",
        "avg_oee",
        "alarm_count",
        "target_units",
        "produced_units",
    ]
    metrics_in_range = current_windows(
        filter_time_range(metrics, "window_start", start, end)
    )
    windows = metrics_in_range.select(
        "machine_id", "window_start", "operator_name", "shift", "location", *metric_cols
    )
    events = filter_time_range(scrap, "timestamp", start, end)
    events = events.select(
        "machine_id", "timestamp", "good_units", "scrap_units", "scrap_rate"
    )
    with cached(windows), cached(events):
        yield {
            "temperature_series": temperature_series(windows, start, end),
            "speed_series": speed_series(windows, start, end),
            "oee_series": oee_series(windows, start, end),
            "alarm_series": alarm_series(windows, start, end),
            "machine_status_overview": machine_status_overview(windows, start, end),
            "live_production_status": live_production_status(
                windows, events, start, end
            ),
            "scrap_rate_trend": scrap_rate_trend(events, start, end),
            "good_vs_scrap": good_vs_scrap(events, start, end),
            "machine_selector": machine_selector(metrics),
        }


def threshold_bands(
    metrics: DataFrame, bands: Mapping[str, ColourBands] = DASHBOARD_BANDS
) -> DataFrame:
    """Classify each window by threshold, with one colour column per entry in ``bands``."""
    colour_cols = [band.colour().alias(name) for name, band in bands.items()]
    return current_windows(metrics).select("machine_id", "window_start", *colour_cols)
