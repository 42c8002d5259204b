"""Tests for streaming output between micro-batches, graceful shutdown, failure and recovery."""

import threading
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from millwatch.plans.live import jobs
from millwatch.plans.statements import statement
from millwatch.schemas import METRICS, READINGS, TELEMETRY_LOG
from millwatch.sources.folders import Folder
from millwatch.sources.logs import KafkaTopic, from_kafka_records
from millwatch.sources.tables import stream_table
from millwatch.streaming import windows
from millwatch.streaming.runner import StreamRunner, supervise
from tests.building import (
    at,
    append_data_file,
    make_log_rows,
    make_payload,
    make_reading_rows,
)
from tests.comparing import records, run_sql

CRASH_RECOVERY_JOBS = [
    "stream_machine_metrics",
    "stream_scrap_events",
    "stream_machine_alerts",
    "bridge_forward_messages",
    "bridge_statistics",
    "stream_sustained_overheating",
    "stream_factory_kpis",
    "stream_deduplicate_readings",
    "stream_latest_machine_state",
    "stream_downtime_tracking",
    "stream_quality_ewma",
    "stream_silent_machines",
    "stream_alerts_before_scrap",
]


def test_processor_resumes_mid_window_and_is_noop_without_new_data(
    spark, tmp_path, warehouse
):
    def run_processor():
        [machine] = records(
            jobs.telemetry_processor(spark, str(tmp_path), warehouse.root)
        )
        return [
            machine[name]
            for name in (
                "windows",
                "total_readings",
                "scrap_events",
                "quarantined_events",
            )
        ]

    scrap = {"scrap_units": 1, "scrap_reason": ""}
    append_data_file(
        tmp_path,
        TELEMETRY_LOG,
        make_log_rows(
            [make_payload(timestamp=at(100), good_units=1, shift="Night", **scrap)]
        ),
    )
    assert run_processor() == [1, 1, 1, 0]
    append_data_file(
        tmp_path,
        TELEMETRY_LOG,
        make_log_rows([make_payload(timestamp=at(minutes=3000))], first_offset=1),
    )
    assert run_processor() == [2, 2, 1, 0]
    append_data_file(
        tmp_path,
        TELEMETRY_LOG,
        make_log_rows([make_payload(timestamp=at(50), **scrap)], first_offset=2),
    )
    assert run_processor() == [2, 3, 1, 1]
    assert [
        row["shift"] for row in records(warehouse.table(METRICS.name).read_last_batch())
    ] == [None]
    assert [
        row["rejected_for"]
        for row in records(warehouse.read("production_scrap_quarantine"))
    ] == ["good_units"]
    files = set(tmp_path.rglob("*.parquet"))
    assert run_processor() == [2, 3, 1, 1]
    assert set(tmp_path.rglob("*.parquet")) == files


def test_restart_fails_when_checkpoint_is_missing(spark, tmp_path, warehouse):
    append_data_file(tmp_path, TELEMETRY_LOG, make_log_rows([make_payload(alarm=True)]))
    jobs.stream_machine_alerts(spark, str(tmp_path), warehouse.root)
    Path(warehouse.checkpoint("alerts"), "metadata").unlink()
    with pytest.raises(RuntimeError, match="is gone"):
        jobs.stream_machine_alerts(spark, str(tmp_path), warehouse.root)


def test_graceful_shutdown_completes_current_batch(spark, tmp_path, warehouse):
    append_data_file(tmp_path, READINGS, make_reading_rows([{}, {}]))
    stop_event = threading.Event()

    def write_batch_with_delay(batch_df, batch_id):
        stop_event.set()
        threading.Event().wait(1)
        warehouse.table("copy").append(batch_df, batch_id)

    stream = stream_table(spark, str(tmp_path), READINGS)
    supervise(
        StreamRunner(warehouse, live=True).for_each_batch(
            "copy", stream, write_batch_with_delay
        ),
        stop=stop_event,
    )
    assert not spark.streams.active
    assert warehouse.read("copy").count() == 2


@pytest.fixture
def late_arrivals(tmp_path):
    """Write five input files. The fourth has 50 readings for a closed window and one for an open window."""
    for minutes in ([1], [11], [12], [2] * 50 + [13], [21]):
        append_data_file(
            tmp_path,
            READINGS,
            make_reading_rows(
                [{"timestamp": at(minutes=minute)} for minute in minutes]
            ),
        )
    return str(tmp_path)


def collect_counts_by_window(df):
    return [row["total_readings"] for row in records(df.orderBy("window_start"))]


def test_closing_windows_count_all_dropped_readings_after_crash_recovery(
    spark, late_arrivals, warehouse, monkeypatch
):
    original_create_text = Folder.create_text
    crash_schedule = iter([False, False, False, True])

    def crash_before_fourth_commit(folder, name, text):
        if folder.path.endswith(windows.DROPPED_INPUT) and next(crash_schedule, False):
            raise OSError("crashed on purpose")
        original_create_text(folder, name, text)

    monkeypatch.setattr(Folder, "create_text", crash_before_fourth_commit)
    stream = stream_table(spark, late_arrivals, READINGS, max_files=1)
    with pytest.raises(StreamingQueryException, match="on purpose"):
        supervise(windows.start_closing_windows(StreamRunner(warehouse), stream))
    supervise(query := windows.start_closing_windows(StreamRunner(warehouse), stream))
    assert collect_counts_by_window(warehouse.read(windows.WINDOWED_METRICS)) == [
        1,
        3,
        1,
    ]
    assert [
        tuple(row.values()) for row in records(warehouse.read(windows.DROPPED_INPUT))
    ] == [("A", at(0), 50, 3)]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def test_complete_mode_keeps_late_data_and_writes_only_updated_windows(
    spark, late_arrivals, warehouse
):
    assert collect_counts_by_window(
        jobs.stream_complete_mode(spark, late_arrivals, warehouse.root, max_files=1)
    ) == [51, 3, 1]
    assert collect_counts_by_window(
        warehouse.table(windows.COMPLETE_METRICS).read_last_batch()
    ) == [1]
    assert not Path(warehouse.checkpoint(windows.COMPLETE_METRICS), "state").exists()


@pytest.mark.parametrize("fleet", ["data_dir", "awkward_dir"])
def test_closing_windows_drop_only_late_readings(spark, request, fleet):
    input_dir = request.getfixturevalue(fleet)
    bounds = run_sql(
        """
        SELECT machine_id, window_start, count(*) FILTER (late IS NOT TRUE) AS fewest, count(*) AS most
        FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start,
                     window_start + INTERVAL 7 MINUTE <= max(timestamp) OVER (ORDER BY ingested_at, reading_id) AS late
              FROM readings)
        GROUP BY ALL
        """,
        input_dir,
    )
    actual = records(jobs.stream_late_data(spark, input_dir, max_files=1))
    counts_by_window = {
        (row["machine_id"], row["window_start"]): row["total_readings"]
        for row in actual
    }
    assert len(counts_by_window) == len(actual)
    for row in bounds.to_pylist():
        assert (
            row["fewest"]
            <= counts_by_window.pop((row["machine_id"], row["window_start"]), 0)
            <= row["most"]
        )
    assert not counts_by_window


def test_reporting_gap_is_emitted_while_open_and_closed_by_next_reading(
    spark, tmp_path, warehouse
):
    def ingest_and_get_gaps(machine_id, arrival_seconds):
        append_data_file(
            tmp_path,
            READINGS,
            make_reading_rows(
                [{"machine_id": machine_id, "ingested_at": at(arrival_seconds)}]
            ),
        )
        gaps = jobs.stream_silent_machines(spark, str(tmp_path), warehouse.root).filter(
            "machine_id = 'A'"
        )
        return [(row["last_heard_at"], row["silent_seconds"]) for row in records(gaps)]

    assert ingest_and_get_gaps("A", 0) == []
    assert ingest_and_get_gaps("B", 600) == []
    assert ingest_and_get_gaps("B", 601) == [(at(0), None)]
    assert ingest_and_get_gaps("A", 700.5) == [(at(0), 700.5)]


def test_downtime_tracking_reorders_by_event_time_and_evicts_old_buffered_readings(
    spark, tmp_path, warehouse
):
    def ingest_and_get_counters(reading_id, state, event_seconds, arrival_seconds):
        reading = {
            "reading_id": reading_id,
            "state": state,
            "timestamp": at(event_seconds),
            "ingested_at": at(arrival_seconds),
        }
        append_data_file(tmp_path, READINGS, make_reading_rows([reading]))
        [counters] = records(
            jobs.stream_downtime_tracking(spark, str(tmp_path), warehouse.root)
        )
        return counters["downtime_incidents"], counters["last_error_time"]

    assert ingest_and_get_counters(1, "ERROR", 0, arrival_seconds=0) == (1, at(0))
    assert ingest_and_get_counters(2, "ERROR", 20, arrival_seconds=130) == (1, at(0))
    assert ingest_and_get_counters(3, "IDLE", 10, arrival_seconds=130) == (2, at(20))
    assert ingest_and_get_counters(4, "ERROR", 900, arrival_seconds=900) == (2, at(20))
    assert warehouse.read("downtime_counters_waiting").count() == 1
    assert not warehouse.table("downtime_counters_out_of_order").exists()
    ingest_and_get_counters(5, "IDLE", 5, arrival_seconds=6)
    assert [
        row["reading_id"]
        for row in records(warehouse.read("downtime_counters_out_of_order"))
    ] == [5]


def test_kafka_source_starts_at_earliest_offset_and_tolerates_data_loss(spark):
    # The broker address is a placeholder; no connection is made.
    options = KafkaTopic("kafka.invalid:9092").source_options(
        min_partitions=8, max_records=1000
    )
    expected = {
        "subscribe": "telemetry",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    assert options.items() >= {**expected, "maxOffsetsPerTrigger": "1000"}.items()
    kafka_df = spark.sql(
        "SELECT X'00' AS key, X'01' AS value, 2 AS partition, 7L AS offset, now() AS timestamp"
    )
    assert from_kafka_records(kafka_df).dtypes == [
        (field.name, field.type) for field in TELEMETRY_LOG.fields
    ]
