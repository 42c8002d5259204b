"""Jobs that run a streaming query over the available input and return its output table.

When rerun with the same ``target``, a job reads only new input. ``max_files`` limits the input files per
micro-batch. To keep a stream running, use ``millwatch.streaming`` with a live ``StreamRunner``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millwatch.models import error_risk
from millwatch.operators.alerts import AlertLimits
from millwatch.operators.parsing import parse_telemetry
from millwatch.plans.defaults import CUTOFF
from millwatch.schemas import ALERTS, KPIS, METRICS, READINGS, SCRAP, TELEMETRY_LOG
from millwatch.sources.database import Database
from millwatch.sources.tables import (
    read_payloads,
    read_table,
    stream_payloads,
    stream_table,
)
from millwatch.sources.warehouse import Warehouse
from millwatch.streaming import ledgers, monitors, windows
from millwatch.streaming.processor import DEFAULT_OUTPUTS, Processor, stored_per_machine
from millwatch.streaming.runner import StreamRunner, supervise


def _process_log(
    warehouse: Warehouse,
    data_dir: str,
    max_files: int | None,
    outputs: Sequence[str],
    database: Database | None = None,
    limits: AlertLimits = AlertLimits(),
) -> Warehouse:
    log = stream_payloads(warehouse.spark, data_dir, TELEMETRY_LOG, max_files)
    Processor(StreamRunner(warehouse), database, limits).run(log, outputs)
    return warehouse


def _run_readings_stream(
    warehouse: Warehouse,
    data_dir: str,
    max_files: int | None,
    start_query: Callable[[StreamRunner, DataFrame], StreamingQuery],
) -> Warehouse:
    supervise(
        start_query(
            StreamRunner(warehouse),
            stream_table(warehouse.spark, data_dir, READINGS, max_files),
        )
    )
    return warehouse


def telemetry_processor(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files: int | None = None,
    database: Database | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Process the raw log into the metrics and scrap tables, and summarize the stored data per machine.

    A dry run writes nothing and returns the parsed readings instead.
    """
    if dry_run:
        return parse_telemetry(read_payloads(spark, data_dir, TELEMETRY_LOG))
    return stored_per_machine(
        _process_log(
            Warehouse.at(spark, target), data_dir, max_files, DEFAULT_OUTPUTS, database
        )
    )


def stream_machine_metrics(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Aggregate the raw log into five-minute machine metrics, merging late readings into stored windows."""
    warehouse = _process_log(
        Warehouse.at(spark, target), data_dir, max_files, ["metrics"]
    )
    return warehouse.read(METRICS.name).drop("id", "created_at")


def stream_scrap_events(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Append the raw log's scrap events to the scrap table, quarantining those that violate its constraints."""
    return (
        _process_log(Warehouse.at(spark, target), data_dir, max_files, ["scrap"])
        .read(SCRAP.name)
        .drop("created_at")
    )


def stream_machine_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files: int | None = None,
    limits: AlertLimits = AlertLimits(),
) -> DataFrame:
    """Raise an alert whenever a reading in the raw log crosses one of the ``limits``."""
    return _process_log(
        Warehouse.at(spark, target), data_dir, max_files, ["alerts"], limits=limits
    ).read(ALERTS.name)


def stream_factory_kpis(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Aggregate the raw log into factory-wide five-minute KPIs."""
    return _process_log(
        Warehouse.at(spark, target), data_dir, max_files, ["kpis"]
    ).read(KPIS.name)


def stream_late_data(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Aggregate readings into five-minute windows that are finalized after a two-minute watermark delay."""
    warehouse = _run_readings_stream(
        Warehouse.at(spark, target), data_dir, max_files, windows.start_closing_windows
    )
    count_cols = ["total_readings", "alarm_count"]
    return warehouse.read(windows.WINDOWED_METRICS).select(
        "machine_id", "window_start", "window_end", *count_cols
    )


def stream_complete_mode(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Aggregate readings into five-minute metrics, with complete results after every micro-batch."""
    warehouse = _run_readings_stream(
        Warehouse.at(spark, target), data_dir, max_files, windows.start_complete_windows
    )
    return warehouse.read(windows.COMPLETE_METRICS)


def stream_latest_machine_state(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Track each machine's latest reading. A late message never overwrites a newer reading."""
    warehouse = _run_readings_stream(
        Warehouse.at(spark, target), data_dir, max_files, monitors.start_latest_state
    )
    return warehouse.read(monitors.LATEST_STATE)


def stream_error_risk(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files: int | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Track each machine's current ERROR risk, scoring new readings with a model trained on data before ``cutoff``.

    The model is trained and exported only if ``target`` has none, so a resumed stream reuses the same model.
    """
    warehouse = Warehouse.at(spark, target)
    if not warehouse.latest_export(error_risk.EXPORT_NAME):
        warehouse.export(
            error_risk.EXPORT_NAME,
            error_risk.train(read_table(spark, data_dir, READINGS), cutoff).save,
        )
    return _run_readings_stream(
        warehouse, data_dir, max_files, monitors.start_error_risk
    ).read(monitors.MACHINE_RISKS)


def stream_downtime_tracking(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Count each machine's errors and downtime incidents in event-time order, handling out-of-order readings."""
    warehouse = _run_readings_stream(
        Warehouse.at(spark, target),
        data_dir,
        max_files,
        ledgers.start_downtime_counters,
    )
    return warehouse.read(ledgers.DOWNTIME_COUNTERS)


def stream_quality_ewma(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Update each machine's EWMA quality score in event-time order, handling out-of-order readings."""
    warehouse = _run_readings_stream(
        Warehouse.at(spark, target), data_dir, max_files, ledgers.start_quality_scores
    )
    return warehouse.read(ledgers.QUALITY_SCORES).drop("in_error")


def stream_sustained_overheating(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Flag sustained overheating over five-minute windows sliding every minute, so that brief spikes are ignored."""
    warehouse = _run_readings_stream(
        Warehouse.at(spark, target), data_dir, max_files, monitors.start_overheating
    )
    return (
        warehouse.read(monitors.TEMPERATURE_WINDOWS)
        .filter("overheating")
        .drop("overheating")
    )


def stream_silent_machines(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Report machines with no readings for over ten minutes, and when their readings resumed."""
    warehouse = _run_readings_stream(
        Warehouse.at(spark, target), data_dir, max_files, monitors.start_silences
    )
    return warehouse.read(monitors.SILENCES)


def stream_alerts_before_scrap(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Join the scrap and alert streams to show which scrap events had an alert in the preceding minute."""
    warehouse = Warehouse.at(spark, target)
    scrap, alerts = (
        stream_table(spark, data_dir, schema, max_files) for schema in (SCRAP, ALERTS)
    )
    supervise(
        monitors.start_alerts_before_scrap(StreamRunner(warehouse), scrap, alerts)
    )
    return warehouse.read(monitors.ALERTS_BEFORE_SCRAP)
