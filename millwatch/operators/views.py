"""The six reporting views. Each looks back from ``as_of``, or from query time if ``as_of`` is None."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc

from millwatch.functions.health import health_score, state_column, state_percent
from millwatch.functions.numbers import round_half_up
from millwatch.functions.text import distinct_values_csv
from millwatch.functions.times import DAY, HOUR, floor_time
from millwatch.operators.selection import (
    current_windows,
    filter_lookback,
    latest_window_per_machine,
    identity_columns,
)
from millwatch.operators.skew import salted_join
from millwatch.schemas import ALERTS, KPIS, METRICS, SCRAP
from millwatch.vocabulary import (
    CRITICAL,
    ERROR,
    METRICS_WINDOW,
    RUNNING,
    STATES,
    WARNING,
)


def with_health(metrics: DataFrame) -> DataFrame:
    """Add each window's ``availability_pct``, ``error_pct`` and ``health_score``."""
    return metrics.withColumns(
        {
            "availability_pct": state_percent(RUNNING),
            "error_pct": state_percent(ERROR),
            "health_score": round_half_up(health_score(), 3),
        }
    )


def current_health(metrics: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the windows that started within the last five minutes, with their health metrics."""
    return with_health(
        current_windows(filter_lookback(metrics, "window_start", METRICS_WINDOW, as_of))
    )


def current_machine_status(
    metrics: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return each machine's current status, ordered by machine with the latest window first."""
    condition_cols = [
        "avg_temperature",
        "max_temperature",
        "avg_speed",
        "avg_oee",
        "alarm_count",
    ]
    production_cols = [
        "scrap_rate",
        "good_units",
        "scrap_units",
        "produced_units",
        "avg_quality_score",
    ]
    fault_cols = ["defect_count", "downtime_incidents"]
    context_cols = ["operator_name", "shift", "location", "window_start", "window_end"]
    return (
        current_health(metrics, as_of)
        .select(
            "machine_id",
            *condition_cols,
            "availability_pct",
            "error_pct",
            *production_cols,
            *fault_cols,
            *context_cols,
            "health_score",
        )
        .orderBy("machine_id", desc("window_start"))
    )


def recent_alerts_summary(
    alerts: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Summarize the last hour's alerts per machine and level, most severe first."""
    level = col("alert_level")
    return (
        filter_lookback(alerts, "timestamp", HOUR, as_of)
        .groupBy("machine_id", "alert_level")
        .agg(
            count("*").alias("alert_count"),
            F.max("timestamp").alias("last_alert"),
            distinct_values_csv("alert_type").alias("alert_types"),
        )
        .orderBy("machine_id", level != CRITICAL, level != WARNING, level)
    )


def factory_performance_trends(
    kpis: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Aggregate the last day's stored KPIs by hour. Rows are weighted equally, regardless of scope."""
    return (
        filter_lookback(kpis, "window_start", DAY, as_of)
        .groupBy(floor_time("window_start", HOUR).alias("hour"))
        .agg(
            avg("avg_temperature_all").alias("avg_temp"),
            avg("avg_speed_all").alias("avg_speed"),
            avg("avg_oee_all").alias("avg_oee"),
            avg("availability_percentage").alias("avg_availability"),
            F.sum("total_alarms").alias("total_alarms"),
        )
        .orderBy("hour")
    )


def quality_metrics_summary(
    scrap: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Summarize the last day's scrap and its causes per machine and hour.

    Readings without scrap are not in the scrap table, so their good units do not count here.
    """
    return (
        filter_lookback(scrap, "timestamp", DAY, as_of)
        .groupBy("machine_id", floor_time("timestamp", HOUR).alias("hour"))
        .agg(
            F.sum("scrap_units").alias("total_scrap"),
            F.sum("good_units").alias("total_good"),
            F.sum("total_produced_units").alias("total_produced"),
            round_half_up(avg("scrap_rate"), 4).alias("avg_scrap_rate"),
            round_half_up(avg("quality_score"), 3).alias("avg_quality_score"),
            count("*").alias("scrap_incidents"),
            distinct_values_csv("scrap_category").alias("scrap_categories"),
            distinct_values_csv("scrap_reason").alias("scrap_reasons"),
        )
        .orderBy("machine_id", desc("hour"))
    )


def real_time_scrap_tracking(
    scrap: DataFrame, metrics: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return the last hour's scrap events, newest first, with each machine's current operator and shift.

    For the operator at the time of the event, see ``operator_on_duty``.
    """
    detail_cols = [
        "job_id",
        "scrap_units",
        "scrap_reason",
        "scrap_category",
        "scrap_rate",
        "quality_score",
    ]
    recent_scrap = filter_lookback(scrap, "timestamp", HOUR, as_of)
    events = recent_scrap.select(
        *identity_columns(scrap), "machine_id", *detail_cols, "timestamp"
    )
    current_operators = latest_window_per_machine(metrics).select(
        "machine_id", "operator_name", "shift"
    )
    return salted_join(events, current_operators, ["machine_id"]).orderBy(
        desc("timestamp"), *identity_columns(scrap)
    )


def machine_state_analysis(
    metrics: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return the last day's windows with the count and percentage of readings in each state."""
    return (
        current_windows(filter_lookback(metrics, "window_start", DAY, as_of))
        .select(
            "machine_id",
            "window_start",
            *map(state_column, STATES),
            *[state_percent(state).alias(f"{state.lower()}_pct") for state in STATES],
            "downtime_incidents",
            "defect_count",
        )
        .orderBy("machine_id", desc("window_start"))
    )


# Maps each view to its source tables.
VIEWS = {
    current_machine_status: (METRICS,),
    recent_alerts_summary: (ALERTS,),
    factory_performance_trends: (KPIS,),
    quality_metrics_summary: (SCRAP,),
    real_time_scrap_tracking: (SCRAP, METRICS),
    machine_state_analysis: (METRICS,),
}
