"""Machine condition monitoring: outliers, resampling, configuration history and the effect of maintenance."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from millwatch.functions.measures import (
    mean_of,
    mean_measures,
    build_merge_columns,
    count_measure,
)
from millwatch.functions.numbers import is_finite
from millwatch.functions.readings import in_state
from millwatch.functions.times import (
    MINUTE,
    ceil_time,
    floor_time,
    seconds_between,
    shift_time,
)
from millwatch.operators.downtime import MAX_STATE_DURATION
from millwatch.operators.selection import latest_per_key
from millwatch.operators.timeline import Timeline, machine_timeline
from millwatch.session import materialize
from millwatch.vocabulary import ERROR, RUNNING

SERVICE_PERIOD = timedelta(minutes=15)

# A lower baseline standard deviation indicates a stuck sensor, for which every change would be an outlier.
_MIN_BASELINE_STDDEV = 0.01


def temperature_outliers(
    readings: DataFrame,
    baseline_rows: int = 60,
    min_rows: int = 20,
    max_z_score: float = 3.0,
) -> DataFrame:
    """Return readings over ``max_z_score`` standard deviations from the mean of the preceding ``baseline_rows``."""
    with_baseline = machine_timeline(
        readings.filter(is_finite("temperature")), "temperature"
    ).trailing(
        baseline_rows,
        baseline_size=count("*"),
        baseline_mean=avg("temperature"),
        baseline_stddev=stddev_samp("temperature"),
    )
    return (
        with_baseline.filter(
            (col("baseline_size") >= min_rows)
            & (col("baseline_stddev") >= _MIN_BASELINE_STDDEV)
        )
        .withColumn(
            "z_score",
            try_divide(col("temperature") - col("baseline_mean"), "baseline_stddev"),
        )
        .filter(F.abs("z_score") > max_z_score)
        .select(
            "reading_id",
            "machine_id",
            "timestamp",
            "temperature",
            "baseline_mean",
            "baseline_stddev",
            "z_score",
        )
    )


def stuck_sensor_episodes(
    readings: DataFrame,
    sensors: Sequence[str] = ("temperature", "speed"),
    min_readings: int = 10,
) -> DataFrame:
    """Find runs of at least ``min_readings`` identical values from a sensor on a running machine.

    Non-finite values and readings in other states (where speed stays at 0) are skipped and do not end a run.
    """
    id_columns = ["machine_id", "timestamp", "reading_id"]
    values = readings.filter(in_state(RUNNING)).unpivot(
        id_columns, list(sensors), "sensor", "value"
    )
    return (
        Timeline.of(
            values.filter(is_finite("value")),
            ["machine_id", "sensor"],
            ["timestamp", "reading_id"],
        )
        .with_previous("value")
        .with_running(run=count_measure(col("value") != col("previous_value")))
        .rows.groupBy("machine_id", "sensor", "run")
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            count("*").alias("readings"),
            F.max("value").alias("value"),
        )
        .filter(col("readings") >= min_readings)
        .drop("run")
    )


def resample_readings(
    readings: DataFrame,
    step: timedelta = MINUTE,
    max_age: timedelta = MAX_STATE_DURATION,
) -> DataFrame:
    """Resample to multiples of ``step``, forward-filling each machine's latest reading younger than ``max_age``.

    Only the last reading in a step can be selected, so only that one is exploded to the following grid times.
    """
    keys = ["machine_id", "grid_time"]
    order_by = ["timestamp", "reading_id"]
    latest_per_step = latest_per_key(
        readings.withColumn("grid_time", ceil_time("timestamp", step)), keys, order_by
    )
    fill_times = array(
        *[
            shift_time("grid_time", offset * step)
            for offset in range(-(-max_age // step))
        ]
    )
    candidates = (
        latest_per_step.withColumn("grid_time", explode(fill_times))
        .withColumn("age_seconds", seconds_between("timestamp", "grid_time"))
        .filter(col("age_seconds") < max_age.total_seconds())
    )
    return latest_per_key(candidates, keys, order_by).select(
        *keys, "reading_id", "state", "temperature", "speed", "oee", "age_seconds"
    )


def configuration_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each machine's firmware and location, without gaps or overlaps."""
    configuration = struct("firmware_version", "location").alias("configuration")
    is_new_version = ~col("configuration").eqNullSafe(col("previous_configuration"))
    versioned = (
        machine_timeline(
            readings.dropna(subset=["firmware_version", "location"]), configuration
        )
        .with_previous("configuration")
        .with_running(version=count_measure(is_new_version))
    )
    # The reading that opens a version also closes the previous one, so emit a row for each.
    closing_flags = when(
        is_new_version & (col("version") > 1), lit([False, True])
    ).otherwise(lit([False]))
    is_closing_row = col("ends_it")
    return (
        versioned.rows.withColumn("ends_it", explode(closing_flags))
        .groupBy(
            "machine_id", (col("version") - is_closing_row.cast("int")).alias("version")
        )
        .agg(
            any_value(when(~is_closing_row, col("configuration")), True).alias(
                "configuration"
            ),
            F.min("timestamp").alias("valid_from"),
            F.max(when(is_closing_row, col("timestamp"))).alias("valid_to"),
            count_if(~is_closing_row).alias("readings"),
        )
        .select(
            "machine_id",
            "version",
            "configuration.*",
            "valid_from",
            "valid_to",
            "readings",
        )
    )


def maintenance_effect(
    readings: DataFrame, period: timedelta = SERVICE_PERIOD
) -> DataFrame:
    """Aggregate readings, errors, temperature and OEE over the ``period`` before and after each service.

    A range join of services to readings would explode the row count for an id shared by many devices. Instead,
    time is bucketed into blocks of ``period``. Any interval of that length is a suffix of one block plus a
    prefix of the next, so a marker row at each boundary gets those partial aggregates from running sums.
    """
    boundaries = materialize(
        readings.select("machine_id", col("last_maintenance").alias("serviced_at"))
        .dropna()
        .distinct()
    ).select(
        "*",
        posexplode(
            array(*[shift_time("serviced_at", n * period) for n in (-1, 0, 1)])
        ).alias("end", "at"),
    )
    gauges = ("temperature", "oee")
    samples = readings.select(
        "machine_id", col("timestamp").alias("at"), "reading_id", "state", *gauges
    )
    events = samples.unionByName(boundaries, allowMissingColumns=True).withColumn(
        "block", floor_time("at", period)
    )

    measures = {
        "readings": count_measure(col("reading_id").isNotNull()),
        "errors": count_measure(in_state(ERROR)),
        **mean_measures(*gauges),
    }
    # Boundary rows have a null reading_id, so they sort before readings with the same timestamp.
    boundary_totals = (
        Timeline.of(events, ["machine_id", "block"], ["at", "reading_id", "end"])
        .with_running(
            **{f"{name}_earlier": measure for name, measure in measures.items()}
        )
        .with_remaining(
            **{f"{name}_later": measure for name, measure in measures.items()}
        )
        .rows.filter(col("end").isNotNull())
    )

    def build_partial(suffix: str, interval: Column) -> Column:
        return struct(
            interval.alias("stretch"),
            *[col(f"{name}_{suffix}").alias(name) for name in measures],
        )

    # Interval 0 lies between boundaries 0 and 1, before the service; interval 1 follows the service.
    partials = array(
        build_partial("earlier", col("end") - 1), build_partial("later", col("end"))
    )
    interval_stats = (
        boundary_totals.select("machine_id", "serviced_at", inline(partials))
        .filter(col("stretch").isin(0, 1))
        .groupBy("machine_id", "serviced_at", "stretch")
        .agg(*build_merge_columns(measures))
        .withColumns({gauge: mean_of(gauge) for gauge in gauges})
    )
    return interval_stats.groupBy("machine_id", "serviced_at").agg(
        *[
            F.max(when(col("stretch") == interval, col(metric))).alias(
                f"{metric}_{suffix}"
            )
            for metric in ("readings", "errors", *gauges)
            for interval, suffix in enumerate(("before", "after"))
        ]
    )
