"""Jobs that analyse the whole archive of readings: production, downtime, quality and condition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwatch.operators import alerts, condition, downtime, production, quality
from millwatch.schemas import READINGS
from millwatch.sources.tables import read_table


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's cumulative good and scrap units and lifetime scrap rate at every reading."""
    return production.running_totals(read_table(spark, data_dir, READINGS))


def window_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual production, scrap and error deltas per machine and five-minute window."""
    return production.window_deltas(read_table(spark, data_dir, READINGS))


def job_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute progress towards the target from the lifetime counter, and compare it with the device's value."""
    return production.job_progress(read_table(spark, data_dir, READINGS))


def counter_increases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily output from the lifetime counter, handling resets, to reveal units from lost messages."""
    return production.counter_increases(read_table(spark, data_dir, READINGS))


def oee_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down OEE into availability, performance and quality per machine and day."""
    return production.oee_components(read_table(spark, data_dir, READINGS))


def scrap_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each machine's hourly scrap rate with control limits to distinguish real changes from noise."""
    return production.scrap_control_chart(read_table(spark, data_dir, READINGS))


def shift_production_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up production by day, location and shift, with subtotals and a grand total."""
    return production.shift_production_rollup(read_table(spark, data_dir, READINGS))


def operator_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare operators within each shift by output, scrap, OEE and alarms."""
    return production.operator_scorecard(read_table(spark, data_dir, READINGS))


def production_job_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per work order with its time range, its output and when it reached its target."""
    return production.production_job_summary(read_table(spark, data_dir, READINGS))


def downtime_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each machine's error and downtime counters at every reading from its state history."""
    return downtime.downtime_tracking(read_table(spark, data_dir, READINGS))


def downtime_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ERROR episode with its start time, its duration and the machine's state after recovery."""
    return downtime.downtime_episodes(read_table(spark, data_dir, READINGS))


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and probability of each state transition across all machines."""
    return downtime.state_transitions(read_table(spark, data_dir, READINGS))


def machine_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's mean time between failures (MTBF) and mean time to recovery (MTTR)."""
    return downtime.machine_reliability(read_table(spark, data_dir, READINGS))


def failure_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve of time to failure after a repair or service, for maintenance planning."""
    return downtime.survival_curve(read_table(spark, data_dir, READINGS))


def time_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elapsed seconds in each state per machine and hour."""
    return downtime.time_in_state(read_table(spark, data_dir, READINGS))


def concurrent_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many machines per location were down concurrently, and how long at least one was down."""
    return downtime.concurrent_downtime(read_table(spark, data_dir, READINGS))


def alert_hit_rates(
    spark: SparkSession,
    data_dir: str,
    limits: alerts.AlertLimits = alerts.AlertLimits(),
) -> DataFrame:
    """Measure how often each alert type is followed by a failure within five minutes, to tune ``limits``."""
    return alerts.alert_hit_rates(read_table(spark, data_dir, READINGS), limits)


def quality_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quality impact of temperature and speed, and the expected scrap, for each RUNNING reading."""
    return quality.quality_factors(read_table(spark, data_dir, READINGS))


def quality_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's exponentially weighted (EWMA) quality score over its full history."""
    return quality.quality_ewma(read_table(spark, data_dir, READINGS))


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose temperature is an outlier relative to the machine's recent readings."""
    return condition.temperature_outliers(read_table(spark, data_dir, READINGS))


def stuck_sensor_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a running machine's temperature or speed sensor was stuck, masking threshold alerts."""
    return condition.stuck_sensor_episodes(read_table(spark, data_dir, READINGS))


def resample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular readings to one-minute intervals so that machines can be compared at the same timestamps."""
    return condition.resample_readings(read_table(spark, data_dir, READINGS))


def machine_configuration_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's firmware and location history."""
    return condition.configuration_history(read_table(spark, data_dir, READINGS))


def maintenance_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each machine's temperature, OEE and errors just before and after every maintenance period."""
    return condition.maintenance_effect(read_table(spark, data_dir, READINGS))
