"""Windowed machine metrics and maintenance of the metrics table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from millwatch.functions.columns import alias_columns
from millwatch.functions.health import state_column
from millwatch.functions.measures import (
    max_measure,
    min_measure,
    mean_of,
    mean_measures,
    count_measure,
    sum_measure,
)
from millwatch.functions.numbers import sum_columns, count_or_zero, safe_divide
from millwatch.functions.times import HOUR, floor_time, shift_time
from millwatch.operators.rollup import Rollup
from millwatch.operators.selection import current_windows
from millwatch.schemas import LOG_POSITION, METRICS, PARTIALS, WINDOW_KEYS
from millwatch.vocabulary import METRICS_WINDOW, RUNNING, STATES

METRICS_KEY = WINDOW_KEYS[METRICS]
METRICS_COLUMNS = [name for name in METRICS.columns if name not in ("id", "created_at")]

# Context columns come from a window's first reading; lifetime totals come from its last.
_CONTEXT_COLUMNS = (
    "operator_name",
    "shift",
    "location",
    "firmware_version",
    "job_id",
    "job_progress",
    "target_units",
    "produced_units",
    "order_start_time",
    "elapsed_time_sec",
)
_TOTALS = ("total_good_units", "total_scrap_units")
_GAUGES = ("temperature", "speed", "oee", "quality_score")
_COUNTS = (
    "alarm_count",
    *map(state_column, STATES),
    "total_readings",
    "defect_count",
    "downtime_incidents",
)

# The message fields that metrics are computed from.
METRICS_FIELDS = (
    *_GAUGES,
    *_CONTEXT_COLUMNS,
    *_TOTALS,
    "state",
    "alarm",
    "error_count",
    "downtime_incidents",
)


def metrics_rollup(
    tiebreakers: Sequence[str],
    window: timedelta = METRICS_WINDOW,
    seconds_per_reading: int = 1,
) -> Rollup:
    """Build the rollup that defines the metrics table. Readings are ordered by ``timestamp``, then ``tiebreakers``.

    For compatibility with existing dashboards, some columns do not mean what their names suggest;
    see ``window_deltas`` for the true per-window values. The ``_seconds`` columns count readings, unless
    scaled by ``seconds_per_reading``. ``good_units`` and ``scrap_units`` are lifetime totals, so
    ``scrap_rate`` can exceed 1. ``defect_count`` and ``downtime_incidents`` are sums of lifetime counters.
    """
    order_by = ["timestamp", *tiebreakers]
    measures = {
        **mean_measures(*_GAUGES),
        "max_temperature": max_measure("temperature"),
        "min_temperature": min_measure("temperature"),
        "max_speed": max_measure("speed"),
        "min_oee": min_measure("oee"),
        "alarm_count": count_measure("alarm"),
        **{
            state_column(state): count_measure(col("state") == state)
            for state in STATES
        },
        "total_readings": count_measure(),
        "defect_count": sum_measure("error_count"),
        "downtime_incidents": sum_measure("downtime_incidents"),
        "opening": min_measure(struct(*order_by, *_CONTEXT_COLUMNS)),
        "closing": max_measure(struct(*order_by, *_TOTALS)),
    }
    derived = {
        "window_end": shift_time("window_start", window),
        "production_delta": lit(0),
        **{f"avg_{gauge}": mean_of(gauge) for gauge in _GAUGES},
        **{name: col(name) * seconds_per_reading for name in map(state_column, STATES)},
        **{name: col(f"opening.{name}") for name in _CONTEXT_COLUMNS},
        "good_units": col("closing.total_good_units"),
        "scrap_units": col("closing.total_scrap_units"),
        "scrap_rate": safe_divide(
            "closing.total_scrap_units", "opening.produced_units", 0.0
        ),
    }
    keys = {
        "machine_id": col("machine_id"),
        "window_start": floor_time("timestamp", window),
    }
    outputs = [
        derived[name].alias(name) if name in derived else name
        for name in METRICS_COLUMNS
    ]
    return Rollup(keys, measures, outputs)


def machine_metrics(
    readings: DataFrame,
    tiebreakers: Sequence[str] = ("reading_id",),
    window: timedelta = METRICS_WINDOW,
    seconds_per_reading: int = 1,
) -> DataFrame:
    """Aggregate readings into one row per machine and non-empty window; see ``metrics_rollup``."""
    return metrics_rollup(tiebreakers, window, seconds_per_reading).over(readings)


def stored_metrics_rollup() -> Rollup:
    """Build a ``metrics_rollup`` whose storable rows match the metrics table schema, breaking ties by log position.

    ``id`` is null, as only rows read from a database have one.
    """
    rollup = metrics_rollup(LOG_POSITION)
    return replace(rollup, outputs=[*rollup.outputs, *alias_columns(_audit_columns())])


def _audit_columns() -> dict[str, Column]:
    return {"id": lit(None).cast("bigint"), "created_at": current_timestamp()}


def to_stored_metrics(metrics: DataFrame) -> DataFrame:
    """Convert externally computed metrics to the metrics table schema, so a stream can merge readings into them.

    Missing partial aggregates are inferred: each mean is weighted by the window's total reading count, the context
    columns are preserved, and any reading merged later overrides the lifetime totals.
    """
    input_columns = set(metrics.columns)
    audit_defaults = {
        name: value
        for name, value in _audit_columns().items()
        if name not in input_columns
    }
    metrics = metrics.withColumns(
        {**audit_defaults, **{name: col(name).cast("bigint") for name in _COUNTS}}
    )
    if PARTIALS not in input_columns:
        min_sort_key = {
            "timestamp": col("window_start"),
            **dict.fromkeys(LOG_POSITION, lit(-(2**63))),
        }
        totals = {name: col(name.removeprefix("total_")) for name in _TOTALS}
        inferred = {
            "opening": struct(*alias_columns(min_sort_key), *_CONTEXT_COLUMNS),
            "closing": struct(*alias_columns(min_sort_key | totals)),
        }
        for gauge in _GAUGES:
            weight = when(
                col(f"avg_{gauge}").isNotNull(), greatest("total_readings", lit(1))
            ).otherwise(0)
            inferred |= {
                f"{gauge}_sum": col(f"avg_{gauge}") * weight,
                f"{gauge}_count": weight,
            }
        measures = {
            name: inferred.get(name, col(name))
            for name in metrics_rollup(LOG_POSITION).measures
        }
        metrics = metrics.withColumn(PARTIALS, struct(*alias_columns(measures)))
    return metrics.select(*METRICS_COLUMNS, *_audit_columns(), PARTIALS)


def compact_metrics(metrics: DataFrame) -> DataFrame:
    """Deduplicate to the latest row (highest ``id``) per machine and window, adding a ``versions`` count."""
    latest = max_by(struct(*metrics.columns), struct("id")).alias("newest")
    return (
        metrics.groupBy(*METRICS_KEY)
        .agg(latest, count("*").alias("versions"))
        .select("newest.*", "versions")
    )


def match_metrics(target: DataFrame, source: DataFrame) -> DataFrame:
    """Label each source row with its upsert ``action`` (updated or inserted) and whether it ``differs`` from target.

    An update keeps the ``id`` and ``created_at`` of the row that it replaces.
    """
    values = struct(*METRICS_COLUMNS)
    existing = target.select(
        *METRICS_KEY, struct(values.alias("figures"), *_audit_columns()).alias("before")
    )
    is_new = col("before").isNull()
    upsert_columns = {
        **{
            name: when(is_new, col(name)).otherwise(col(f"before.{name}"))
            for name in _audit_columns()
        },
        "action": when(is_new, "inserted").otherwise("updated"),
        "differs": ~values.eqNullSafe(col("before.figures")),
    }
    return (
        source.join(existing, list(METRICS_KEY), "left")
        .withColumns(upsert_columns)
        .drop("before")
    )


def hourly_metrics(metrics: DataFrame) -> DataFrame:
    """Roll up metrics to one row per machine and hour, weighting each window's averages by its reading count."""

    def weighted_mean(name: str) -> Column:
        weight = when(
            col(name).isNotNull() & (col("total_readings") > 0), col("total_readings")
        )
        return (F.sum(col(name) * weight) / F.sum(weight)).alias(name)

    known_state_seconds = F.sum(
        sum_columns(count_or_zero(state_column(state)) for state in STATES)
    )
    availability = (
        100
        * F.sum(count_or_zero(state_column(RUNNING)))
        / greatest(known_state_seconds, lit(1))
    )
    return (
        current_windows(metrics)
        .groupBy("machine_id", floor_time("window_start", HOUR).alias("hour"))
        .agg(
            count("*").alias("windows"),
            F.sum(count_or_zero("total_readings")).alias("total_readings"),
            F.sum(count_or_zero("alarm_count")).alias("alarm_count"),
            weighted_mean("avg_temperature"),
            weighted_mean("avg_speed"),
            weighted_mean("avg_oee"),
            F.min("min_temperature").alias("min_temperature"),
            F.max("max_temperature").alias("max_temperature"),
            availability.alias("availability_pct"),
        )
    )
