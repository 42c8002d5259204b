"""Explicit schemas for the telemetry message and the stored tables. Schema inference is never used."""

from __future__ import annotations

from dataclasses import dataclass

from millwatch.vocabulary import FACTORY_SCOPE

# Partition column for date-partitioned tables: the UTC date of the event time.
EVENT_DATE = "event_date"

# Column that holds a stored row's partial aggregates, so later rows can be merged incrementally.
PARTIALS = "partials"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints. A ``derived`` column is computed from other columns."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    default: object = None
    derived: bool = False


@dataclass(frozen=True)
class Schema:
    """A named, ordered list of fields."""

    name: str
    fields: tuple[Field, ...]

    def __getitem__(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)


MESSAGE = Schema(
    "message",
    (
        Field("timestamp", "timestamp", required=True),
        Field("machine_id", "string", required=True),
        Field("temperature", "double"),
        Field("speed", "double"),
        Field("state", "string"),
        Field("alarm", "boolean"),
        Field("oee", "double"),
        Field("last_maintenance", "timestamp"),
        Field("operator_name", "string"),
        Field("shift", "string"),
        Field("production_count", "int"),
        Field("location", "string"),
        Field("firmware_version", "string"),
        Field("job_id", "string"),
        Field("job_progress", "double"),
        Field("target_units", "int"),
        Field("produced_units", "int"),
        Field("order_start_time", "timestamp"),
        Field("elapsed_time_sec", "int"),
        Field("good_units", "int"),
        Field("scrap_units", "int"),
        Field("quality_score", "double"),
        Field("error_count", "int"),
        Field("downtime_incidents", "int"),
        Field("last_error_time", "string"),
        Field("scrap_reason", "string"),
        Field("scrap_category", "string"),
        Field("total_good_units", "int"),
        Field("total_scrap_units", "int"),
    ),
)

# Columns that uniquely identify a log record and break ties between equal timestamps.
LOG_POSITION = ("log_partition", "log_offset")

BROKER_MESSAGES = Schema(
    "broker_messages",
    (
        Field("topic", "string", required=True),
        Field("value", "binary", required=True),
        Field("received_at", "timestamp", required=True),
    ),
)

TELEMETRY_LOG = Schema(
    "telemetry_log",
    (
        Field("log_partition", "bigint", required=True),
        Field("log_offset", "bigint", required=True),
        Field("logged_at", "timestamp", required=True),
        Field("value", "binary"),
    ),
)

READINGS = Schema(
    "readings",
    (
        Field("reading_id", "bigint", required=True),
        Field("ingested_at", "timestamp", required=True),
        *MESSAGE.fields,
    ),
)

# Readings from test rigs, which run continuously at a fixed operating point.
ENDURANCE_READINGS = Schema(
    "endurance_readings",
    (
        *[
            READINGS[name]
            for name in (
                "reading_id",
                "ingested_at",
                "timestamp",
                "machine_id",
                "state",
            )
        ],
        *[READINGS[name] for name in ("temperature", "speed", "oee", "quality_score")],
    ),
)

METRICS = Schema(
    "machine_metrics_5min",
    (
        Field("id", "bigint", required=True),
        Field("machine_id", "string", required=True, max_length=50),
        Field("window_start", "timestamp", required=True),
        Field("window_end", "timestamp", required=True),
        Field("avg_temperature", "double"),
        Field("max_temperature", "double"),
        Field("min_temperature", "double"),
        Field("avg_speed", "double"),
        Field("max_speed", "double"),
        Field("avg_oee", "double"),
        Field("min_oee", "double"),
        Field("production_delta", "int"),
        Field("alarm_count", "int"),
        Field("running_seconds", "int"),
        Field("maintenance_seconds", "int"),
        Field("idle_seconds", "int"),
        Field("error_seconds", "int", default=0),
        Field("total_readings", "int"),
        Field("operator_name", "string", max_length=100),
        Field("shift", "string", max_length=20),
        Field("location", "string", max_length=200),
        Field("firmware_version", "string", max_length=20),
        Field("job_id", "string", max_length=50),
        Field("job_progress", "double"),
        Field("target_units", "int"),
        Field("produced_units", "int"),
        Field("good_units", "int", default=0),
        Field("scrap_units", "int", default=0),
        Field("scrap_rate", "double", default=0),
        Field("order_start_time", "timestamp"),
        Field("elapsed_time_sec", "int"),
        Field("avg_quality_score", "double"),
        Field("defect_count", "int", default=0),
        Field("downtime_incidents", "int", default=0),
        Field("created_at", "timestamp"),
    ),
)

SCRAP = Schema(
    "production_scrap",
    (
        Field("id", "bigint", required=True),
        Field("machine_id", "string", required=True, max_length=50),
        Field("timestamp", "timestamp", required=True),
        Field("job_id", "string", max_length=50),
        Field("scrap_units", "int", required=True, default=0),
        Field("scrap_reason", "string", max_length=100),
        Field("scrap_category", "string", max_length=50),
        Field("total_produced_units", "int", required=True, default=0, derived=True),
        Field("good_units", "int", required=True, default=0),
        Field("scrap_rate", "double", default=0),
        Field("quality_score", "double"),
        Field("created_at", "timestamp"),
    ),
)

ALERTS = Schema(
    "machine_alerts",
    (
        Field("id", "bigint", required=True),
        Field("machine_id", "string", required=True, max_length=50),
        Field("alert_type", "string", required=True, max_length=50),
        Field("alert_level", "string", required=True, max_length=20),
        Field("alert_message", "string", required=True),
        Field("machine_state", "string", max_length=20),
        Field("temperature", "double"),
        Field("speed", "double"),
        Field("oee", "double"),
        Field("timestamp", "timestamp", required=True),
        Field("created_at", "timestamp"),
    ),
)

KPIS = Schema(
    "factory_kpis",
    (
        Field("id", "bigint", required=True),
        Field("scope", "string", max_length=50, default=FACTORY_SCOPE),
        Field("window_start", "timestamp", required=True),
        Field("window_end", "timestamp", required=True),
        Field("active_machines", "int"),
        Field("avg_temperature_all", "double"),
        Field("avg_speed_all", "double"),
        Field("avg_oee_all", "double"),
        Field("total_alarms", "int"),
        Field("availability_percentage", "double"),
        Field("total_production_estimate", "bigint"),
        Field("created_at", "timestamp"),
    ),
)

# The four reporting tables, each mapped to the timestamp column that determines its date partition.
STORED_TABLES = {
    METRICS: "window_start",
    SCRAP: "timestamp",
    ALERTS: "timestamp",
    KPIS: "window_start",
}

# Unique keys of the windowed tables. Event tables have no such key and carry each event's log position instead.
WINDOW_KEYS = {METRICS: ("machine_id", "window_start"), KPIS: ("scope", "window_start")}
