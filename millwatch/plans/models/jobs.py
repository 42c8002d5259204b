"""Statistical and ML jobs. Classifiers train only on data available before ``cutoff``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millwatch.functions.times import timestamp_or_now
from millwatch.models import (
    anomalies,
    error_risk,
    regimes,
    regressions,
    scrap_reason,
    state_chains,
)
from millwatch.operators import co_alerting, sketches
from millwatch.plans.defaults import CUTOFF
from millwatch.schemas import ALERTS, ENDURANCE_READINGS, METRICS, READINGS
from millwatch.sources.tables import read_table
from millwatch.sources.warehouse import Warehouse


def approx_gauge_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature, speed and OEE percentiles per machine, for setting alert thresholds."""
    return sketches.gauge_percentiles(read_table(spark, data_dir, READINGS))


def approx_active_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store hourly sketches and estimate distinct active machines, jobs and operators by hour, by day and overall."""
    hourly_df = sketches.hourly_activity(read_table(spark, data_dir, READINGS))
    return sketches.active_counts(
        Warehouse.at(spark, target).publish("hourly_activity", hourly_df, ["hour"])
    )


def long_run_state_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each machine's long-run share of readings per state from its observed transitions."""
    return state_chains.long_run_state_shares(read_table(spark, data_dir, READINGS))


def error_reach_probability(
    spark: SparkSession, data_dir: str, steps: int = 60
) -> DataFrame:
    """Estimate the probability that a machine reaches ERROR within ``steps`` readings from each other state."""
    return state_chains.error_reach_probability(
        read_table(spark, data_dir, READINGS), steps
    )


def co_alerting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of machines whose critical alerts repeatedly co-occur, suggesting a common root cause."""
    return co_alerting.co_alerting_groups(read_table(spark, data_dir, ALERTS))


def error_risk_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Train and export a model that predicts ERROR at the next reading, then score the holdout set."""
    readings_df = read_table(spark, data_dir, READINGS)
    model = error_risk.train(readings_df, cutoff)
    Warehouse.at(spark, target).export(error_risk.EXPORT_NAME, model.save)
    holdout_df = readings_df.filter(col("timestamp") >= timestamp_or_now(cutoff))
    scored_df = error_risk.score(model, error_risk.labelled_examples(holdout_df))
    return scored_df.select(
        "reading_id", "machine_id", "timestamp", "next_is_error", "risk"
    )


def scrap_reason_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Train and export a scrap reason classifier, then score all scrap readings outside the training set."""
    readings_df = read_table(spark, data_dir, READINGS)
    model = scrap_reason.train(readings_df, cutoff)
    if model:
        Warehouse.at(spark, target).export(scrap_reason.EXPORT_NAME, model.save)
    unseen_df = readings_df.filter(
        (col("scrap_units") > 0) & ~scrap_reason.is_training_example(cutoff)
    )
    scored_df = scrap_reason.score(model, unseen_df)
    return scored_df.select(
        "reading_id", "machine_id", "scrap_reason", "predicted_reason", "confidence"
    )


def scrap_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the fleet's scrap rate on heat and speed deviation to calibrate the quality factors."""
    return regressions.scrap_rate_model(read_table(spark, data_dir, READINGS))


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression per machine to forecast its average temperature for the next five minutes."""
    return regressions.temperature_forecast(read_table(spark, data_dir, METRICS))


def operating_regimes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster machine windows into four regimes by temperature, speed and OEE, and store the centroids."""
    clustering = regimes.operating_regimes(read_table(spark, data_dir, METRICS))
    Warehouse.at(spark, target).publish("regime_centres", clustering.centres)
    return clustering.windows


def machine_anomaly_scores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store each machine's baseline and score its windows for drift, stuck sensors and multivariate outliers."""
    readings_df = read_table(spark, data_dir, READINGS)
    fitted_df = anomalies.fit_profiles(readings_df)
    profiles_df = Warehouse.at(spark, target).publish(
        "machine_profiles", fitted_df, anomalies.PROFILE_KEY
    )
    return anomalies.score_windows(readings_df, profiles_df)


def endurance_faults(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Detect persistent faults in test rigs and report each fault's onset time, sensor and type."""
    readings_df = read_table(spark, data_dir, ENDURANCE_READINGS)
    warehouse = Warehouse.at(spark, target)
    profiles_df = warehouse.publish(
        "rig_profiles", anomalies.fit_profiles(readings_df), anomalies.PROFILE_KEY
    )
    scores_df = anomalies.score_windows(readings_df, profiles_df)
    return anomalies.find_persistent_faults(
        warehouse.publish("rig_anomaly_scores", scores_df, dated_by="window_start")
    )
