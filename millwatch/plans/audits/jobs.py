"""Audit jobs that detect lost, ignored or invalid data between the machines and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwatch.operators import audits, bridge
from millwatch.schemas import BROKER_MESSAGES, READINGS, TELEMETRY_LOG
from millwatch.sources.tables import read_payloads, read_table
from millwatch.sources.warehouse import Warehouse


def reconcile_broker_and_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the broker with the log by hour to find messages that the bridge lost or duplicated."""
    routed = bridge.filter_by_topic(read_table(spark, data_dir, BROKER_MESSAGES))
    return bridge.reconcile(routed, read_table(spark, data_dir, TELEMETRY_LOG))


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the log, which the processor silently skips."""
    return bridge.find_offset_gaps(read_table(spark, data_dir, TELEMETRY_LOG))


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys sent by each firmware version to detect fields outside the fixed schema."""
    return audits.profile_payload_keys(read_payloads(spark, data_dir, TELEMETRY_LOG))


def payload_conversion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per field that parsing silently converts to null."""
    return audits.count_conversion_failures(
        read_payloads(spark, data_dir, TELEMETRY_LOG)
    )


def validate_readings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store readings that violate a documented range, allowed-value or length rule, and count them per machine."""
    readings = read_table(spark, data_dir, READINGS)
    invalid_readings = audits.find_invalid_readings(readings)
    stored = Warehouse.at(spark, target).publish(
        "violating_readings", invalid_readings, dated_by="timestamp"
    )
    return audits.count_violations(stored, readings)


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late and out-of-order arrivals per machine to evaluate the watermark delay."""
    return audits.arrival_lateness(read_table(spark, data_dir, READINGS))


def late_allowance_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many readings each candidate watermark delay could drop, to choose one for finalizing windows."""
    return audits.estimate_watermark_drops(read_table(spark, data_dir, READINGS))


def machine_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled machine ids, which split a machine's history, and pair each with its canonical id."""
    return audits.find_machine_id_variants(read_table(spark, data_dir, READINGS))
