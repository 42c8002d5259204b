"""Fleet-wide management reports. ``as_of`` is the reference time for lookbacks; None means the current time."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    row_number,
    sort_array,
    struct,
    zeroifnull,
)

from millwatch.functions.health import health_score
from millwatch.functions.numbers import round_half_up, nan_to_null
from millwatch.functions.times import DAY, HOUR, timestamp_or_now, utc_day
from millwatch.operators.selection import current_windows, filter_lookback

FRESHNESS_THRESHOLD = timedelta(minutes=10)
FEED_PERIOD = timedelta(hours=2)


def fleet_summary(metrics: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return a single row of fleet KPIs for the last hour. Null aggregates default to 0."""
    return current_windows(filter_lookback(metrics, "window_start", HOUR, as_of)).agg(
        count_distinct("machine_id").alias("active_machines"),
        zeroifnull(round_half_up(avg("avg_temperature"), 1)).alias("avg_temperature"),
        zeroifnull(round_half_up(avg("avg_oee"), 3)).alias("avg_oee"),
        zeroifnull(F.sum("alarm_count")).alias("total_alarms"),
        zeroifnull(round_half_up(avg("scrap_rate"), 4)).alias("avg_scrap_rate"),
        zeroifnull(F.sum("error_seconds")).alias("total_error_seconds"),
    )


def scrap_breakdown(scrap: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Aggregate the last day's scrap incidents and units by stored category; null is a separate category."""
    return (
        filter_lookback(scrap, "timestamp", DAY, as_of)
        .groupBy(col("scrap_category").alias("category"))
        .agg(count("*").alias("incidents"), F.sum("scrap_units").alias("total_scrap"))
    )


def fleet_report(
    metrics: DataFrame, scrap: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return ``fleet_summary`` with ``scrap_breakdown`` nested as an array, ordered by category with nulls last."""
    sortable_entry = struct(
        col("category").isNull(),
        struct("category", "incidents", "total_scrap").alias("line"),
    )
    breakdown = scrap_breakdown(scrap, as_of).agg(
        sort_array(collect_list(sortable_entry))["line"]
    )
    return fleet_summary(metrics, as_of).select(
        "*",
        breakdown.scalar().alias("scrap_breakdown"),
        timestamp_or_now(as_of).alias("timestamp"),
    )


def recent_metrics(
    metrics: DataFrame, as_of: datetime | None = None, limit: int = 50
) -> DataFrame:
    """Return the fleet's latest ``limit`` windows from the last two hours, breaking ties by lowest machine id."""
    return (
        current_windows(filter_lookback(metrics, "window_start", FEED_PERIOD, as_of))
        .select(
            "machine_id",
            col("window_start").alias("timestamp"),
            col("avg_temperature").alias("temperature"),
            col("avg_oee").alias("oee"),
            "scrap_rate",
            "error_seconds",
        )
        .orderBy(desc("timestamp"), "machine_id")
        .limit(limit)
    )


def overview_series(
    metrics: DataFrame, as_of: datetime | None = None, limit: int = 10
) -> DataFrame:
    """Return the first ``limit`` rows of ``recent_metrics`` as chart points numbered from oldest to newest."""
    chronological_window = Window.orderBy("timestamp", desc("machine_id"))
    return recent_metrics(metrics, as_of, limit).select(
        row_number().over(chronological_window).alias("point"),
        "timestamp",
        "temperature",
        zeroifnull(col("oee") * 100).alias("oee_pct"),
    )


def data_freshness(metrics: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return a single row with the count of windows started in the last ten minutes and an ``is_flowing`` flag."""
    return (
        filter_lookback(metrics, "window_start", FRESHNESS_THRESHOLD, as_of)
        .agg(count_distinct("machine_id", "window_start").alias("recent_rows"))
        .withColumn("is_flowing", col("recent_rows") > 0)
    )


def least_healthy_machines(metrics: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` machines with the lowest mean health score for each day.

    Each task applies the limit locally before the ranking shuffle.
    """
    rank_window = Window.partitionBy("day").orderBy("avg_health", "machine_id")
    return (
        current_windows(metrics)
        .select(
            "machine_id",
            utc_day("window_start").alias("day"),
            nan_to_null(health_score()).alias("health"),
        )
        .filter(col("health").isNotNull())
        .groupBy("day", "machine_id")
        .agg(
            count("*").alias("windows"),
            avg("health").alias("avg_health"),
            F.min("health").alias("min_health"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= limit)
        .select("day", "place", "machine_id", "windows", "avg_health", "min_health")
    )
