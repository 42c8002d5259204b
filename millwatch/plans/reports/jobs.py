"""Reporting jobs over the stored metrics, scrap, alerts and KPIs. Lookback periods are relative to ``as_of``."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, to_json

from millwatch.operators import alerts, fleet, scrap, views
from millwatch.operators.parsing import as_json
from millwatch.plans.defaults import AS_OF
from millwatch.schemas import ALERTS, KPIS, METRICS, SCRAP
from millwatch.session import materialize
from millwatch.sources.reporting import VIEW_NAMES, ReportingSchema
from millwatch.sources.tables import read_table
from millwatch.sources.warehouse import Warehouse


def publish_reporting_views(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Register the four stored tables and six views for SQL queries, and return each view's row count."""
    ReportingSchema(spark, data_dir, as_of)
    row_count = count("*").alias("row_count")
    count_dfs = [
        spark.table(name).agg(lit(name).alias("view_name"), row_count)
        for name in VIEW_NAMES
    ]
    return reduce(DataFrame.unionByName, count_dfs)


def current_machine_status(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each machine's current availability, error share and health score."""
    return views.current_machine_status(read_table(spark, data_dir, METRICS), as_of)


def recent_alerts_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize the last hour's alerts by machine and level, most severe first."""
    return views.recent_alerts_summary(read_table(spark, data_dir, ALERTS), as_of)


def factory_performance_trends(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate the stored factory KPIs by hour over the last day."""
    return views.factory_performance_trends(read_table(spark, data_dir, KPIS), as_of)


def quality_metrics_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize scrap, quality and scrap causes by machine and hour over the last day."""
    return views.quality_metrics_summary(read_table(spark, data_dir, SCRAP), as_of)


def real_time_scrap_tracking(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Enrich the last hour's scrap events with each machine's latest operator and shift."""
    scrap_df = read_table(spark, data_dir, SCRAP)
    metrics_df = read_table(spark, data_dir, METRICS)
    return views.real_time_scrap_tracking(scrap_df, metrics_df, as_of)


def machine_state_analysis(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the state distribution per machine and window over the last day."""
    return views.machine_state_analysis(read_table(spark, data_dir, METRICS), as_of)


def data_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Check whether metrics are still arriving."""
    return fleet.data_freshness(read_table(spark, data_dir, METRICS), as_of)


def fleet_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return fleet-wide summary metrics for the last hour."""
    return fleet.fleet_summary(read_table(spark, data_dir, METRICS), as_of)


def scrap_breakdown(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate scrap incidents and units by category over the last day."""
    return fleet.scrap_breakdown(read_table(spark, data_dir, SCRAP), as_of)


def fleet_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Export the fleet summary and scrap breakdown as one JSON document for the management page."""
    metrics_df = read_table(spark, data_dir, METRICS)
    scrap_df = read_table(spark, data_dir, SCRAP)
    report_df = materialize(fleet.fleet_report(metrics_df, scrap_df, as_of))
    Warehouse.at(spark, target).export(
        "fleet_report", report_df.select(as_json(*report_df.columns)).write.text
    )
    return report_df.withColumn(
        "scrap_breakdown", to_json("scrap_breakdown", {"ignoreNullFields": "false"})
    )


def recent_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the 50 latest machine windows from the last two hours, for the live feed."""
    return fleet.recent_metrics(read_table(spark, data_dir, METRICS), as_of)


def overview_series(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the ten latest machine windows in chronological order, for the overview chart."""
    return fleet.overview_series(read_table(spark, data_dir, METRICS), as_of)


def least_healthy_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten machines with the lowest health scores per day, to prioritize maintenance."""
    return fleet.least_healthy_machines(read_table(spark, data_dir, METRICS))


def classify_scrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each scrap event's category from its reason and flag mismatches with the stored category."""
    return scrap.classify_scrap(read_table(spark, data_dir, SCRAP))


def scrap_operator_on_duty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each scrap event with the operator and shift as of its event time."""
    return scrap.operator_on_duty(
        read_table(spark, data_dir, SCRAP), read_table(spark, data_dir, METRICS)
    )


def scrap_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each machine's scrap reasons by scrapped units."""
    return scrap.scrap_pareto(read_table(spark, data_dir, SCRAP))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repeated alerts into actionable episodes."""
    return alerts.alert_episodes(read_table(spark, data_dir, ALERTS))
