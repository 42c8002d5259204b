"""Jobs for the monitoring dashboard. The time range runs from ``start`` to ``end``, inclusive."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from millwatch.operators import panels
from millwatch.plans.defaults import END, START
from millwatch.schemas import METRICS, SCRAP
from millwatch.sources.tables import read_table
from millwatch.sources.warehouse import Warehouse


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    start: datetime = START,
    end: datetime = END,
) -> DataFrame:
    """Overwrite all panel tables concurrently, and return the row count and time range of each."""
    warehouse = Warehouse.at(spark, target)
    metrics = read_table(spark, data_dir, METRICS)
    scrap = read_table(spark, data_dir, SCRAP)

    def refresh_panel(panel: str, df: DataFrame) -> DataFrame:
        stored = warehouse.publish(f"dashboard/{panel}", df)
        time_col = next(
            (name for name, dtype in stored.dtypes if dtype == "timestamp"),
            lit(None).cast("timestamp"),
        )
        return stored.agg(
            lit(panel).alias("panel"),
            count("*").alias("row_count"),
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
        )

    with panels.dashboard(metrics, scrap, start, end) as panel_dfs, ThreadPoolExecutor(
        len(panel_dfs)
    ) as pool:
        return reduce(
            DataFrame.unionByName,
            pool.map(refresh_panel, panel_dfs.keys(), panel_dfs.values()),
        )


def temperature_series(
    spark: SparkSession, data_dir: str, start: datetime = START, end: datetime = END
) -> DataFrame:
    """Return a time series of each machine's average temperature."""
    return panels.temperature_series(read_table(spark, data_dir, METRICS), start, end)


def speed_series(
    spark: SparkSession, data_dir: str, start: datetime = START, end: datetime = END
) -> DataFrame:
    """Return a time series of each machine's average speed."""
    return panels.speed_series(read_table(spark, data_dir, METRICS), start, end)


def oee_series(
    spark: SparkSession, data_dir: str, start: datetime = START, end: datetime = END
) -> DataFrame:
    """Return a time series of each machine's overall equipment effectiveness (OEE)."""
    return panels.oee_series(read_table(spark, data_dir, METRICS), start, end)


def alarm_series(
    spark: SparkSession, data_dir: str, start: datetime = START, end: datetime = END
) -> DataFrame:
    """Return each machine's alarm count per window."""
    return panels.alarm_series(read_table(spark, data_dir, METRICS), start, end)


def machine_status_overview(
    spark: SparkSession, data_dir: str, start: datetime = START, end: datetime = END
) -> DataFrame:
    """Return one row per machine with its latest metrics in the time range."""
    return panels.machine_status_overview(
        read_table(spark, data_dir, METRICS), start, end
    )


def live_production_status(
    spark: SparkSession, data_dir: str, start: datetime = START, end: datetime = END
) -> DataFrame:
    """Return each machine's progress towards its target, with good and scrap units in the time range."""
    metrics = read_table(spark, data_dir, METRICS)
    scrap = read_table(spark, data_dir, SCRAP)
    return panels.live_production_status(metrics, scrap, start, end)


def scrap_rate_trend(
    spark: SparkSession, data_dir: str, start: datetime = START, end: datetime = END
) -> DataFrame:
    """Return each machine's scrap rate per minute."""
    return panels.scrap_rate_trend(read_table(spark, data_dir, SCRAP), start, end)


def good_vs_scrap(
    spark: SparkSession, data_dir: str, start: datetime = START, end: datetime = END
) -> DataFrame:
    """Return good and scrap units per minute across all machines."""
    return panels.good_vs_scrap(read_table(spark, data_dir, SCRAP), start, end)


def machine_selector(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the machines available in the dashboard's selector."""
    return panels.machine_selector(read_table(spark, data_dir, METRICS))


def threshold_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each machine window green, yellow or red using the dashboard's thresholds."""
    return panels.threshold_bands(read_table(spark, data_dir, METRICS))
