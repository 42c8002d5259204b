"""Machine state analysis: errors, downtime, state transitions and time spent in each state.

Each machine's readings are ordered by ``timestamp``, then ``reading_id``. An ERROR reading *enters* ERROR if the
previous reading was not in ERROR. A reading's state lasts until the next reading, capped at ``MAX_STATE_DURATION``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log1p,
    min_by,
    struct,
    when,
)

from millwatch.functions.measures import (
    Measure,
    max_measure,
    count_measure,
    sum_measure,
)
from millwatch.functions.numbers import safe_divide
from millwatch.functions.readings import in_state
from millwatch.functions.times import (
    HOUR,
    MINUTE,
    as_seconds,
    floor_time,
    to_micros,
    micros_between,
    seconds_between,
    shift_time,
)
from millwatch.operators.timeline import Timeline, machine_timeline
from millwatch.session import materialize
from millwatch.vocabulary import ERROR, MAINTENANCE, RUNNING, STATES

# After this long without a reading, a machine's state is unknown.
MAX_STATE_DURATION = timedelta(minutes=5)

OTHER_STATE = "OTHER"


def enters_error() -> Column:
    """Return whether a row is a transition into ERROR. Requires ``state`` and ``previous_state``; never null."""
    return in_state(ERROR) & ~in_state(ERROR, "previous_state")


def error_counters() -> dict[str, Measure]:
    """Return the measures for a machine's error count, downtime incidents and last error time."""
    return {
        "error_count": count_measure(in_state(ERROR)),
        "downtime_incidents": count_measure(enters_error()),
        "last_error_time": max_measure(when(enters_error(), col("timestamp"))),
    }


def downtime_tracking(readings: DataFrame) -> DataFrame:
    """Return each reading with its machine's cumulative error counters, including that reading."""
    counters = error_counters()
    timeline = (
        machine_timeline(readings, "state")
        .with_previous("state")
        .with_running(**counters)
    )
    entered_error = enters_error().alias("entered_error")
    return timeline.rows.select(
        "reading_id", "machine_id", "timestamp", entered_error, *counters
    )


def consecutive_states(readings: DataFrame) -> DataFrame:
    """Return ``from_state`` and ``to_state`` for each pair of consecutive readings with non-null states."""
    return (
        machine_timeline(readings, "state")
        .with_previous("state")
        .rows.select(
            "machine_id",
            col("previous_state").alias("from_state"),
            col("state").alias("to_state"),
        )
        .dropna()
    )


def state_transitions(readings: DataFrame) -> DataFrame:
    """Compute the fleet-wide count and probability of each state transition."""
    counts = (
        consecutive_states(readings)
        .groupBy("from_state", "to_state")
        .agg(count("*").alias("transitions"))
    )
    return (
        Timeline.of(materialize(counts), ["from_state"], ["to_state"])
        .with_overall(departures=sum_measure("transitions"))
        .rows.withColumn("probability", col("transitions") / col("departures"))
        .select("from_state", "to_state", "transitions", "probability")
    )


def downtime_episodes(readings: DataFrame) -> DataFrame:
    """Return one row per run of consecutive ERROR readings, with the recovery time and next state, if any.

    A running count of transitions into ERROR gives a run and its recovery reading the same episode number, so a
    single aggregation covers both.
    """
    timeline = (
        machine_timeline(readings, "state", "temperature")
        .with_previous("state")
        .with_running(episode=count_measure(enters_error()))
    )
    is_error = in_state(ERROR)
    return (
        timeline.rows.filter(is_error | in_state(ERROR, "previous_state"))
        .groupBy("machine_id", "episode")
        .agg(
            F.max(when(enters_error(), col("reading_id"))).alias("first_reading_id"),
            F.min("timestamp").alias("started_at"),
            F.max(when(~is_error, col("timestamp"))).alias("recovered_at"),
            F.max(when(~is_error, col("state"))).alias("next_state"),
            count_if(is_error).alias("error_readings"),
            F.max(when(is_error, col("temperature"))).alias("max_temperature"),
        )
        .select(
            "first_reading_id",
            "machine_id",
            "started_at",
            "recovered_at",
            "next_state",
            "error_readings",
            seconds_between("started_at", "recovered_at").alias("duration_seconds"),
            "max_temperature",
        )
    )


def _with_previous_interval(readings: DataFrame, *columns: str) -> DataFrame:
    """Add the previous reading's ``columns`` and its validity interval, ``held_from`` to ``held_until``."""
    lagged = (
        machine_timeline(readings, *columns).with_previous("timestamp", *columns).rows
    )
    interval_end = least(
        "timestamp", shift_time("previous_timestamp", MAX_STATE_DURATION)
    )
    return lagged.withColumn("held_until", interval_end).withColumnRenamed(
        "previous_timestamp", "held_from"
    )


def machine_reliability(readings: DataFrame) -> DataFrame:
    """Compute failures, uptime, downtime, mean time between failures and mean time to recovery per machine."""

    def sum_state_seconds(state: str) -> Column:
        duration_micros = when(
            in_state(state, "previous_state"), micros_between("held_from", "held_until")
        )
        return as_seconds(F.sum(duration_micros.otherwise(0)))

    return (
        _with_previous_interval(readings, "state")
        .groupBy("machine_id")
        .agg(
            count_if(enters_error()).alias("failures"),
            sum_state_seconds(RUNNING).alias("uptime_seconds"),
            sum_state_seconds(ERROR).alias("downtime_seconds"),
        )
        .withColumn("mtbf_seconds", safe_divide("uptime_seconds", "failures"))
        .withColumn("mttr_seconds", safe_divide("downtime_seconds", "failures"))
    )


def uptime_intervals(readings: DataFrame) -> DataFrame:
    """Return ``running_minutes``, rounded down, for each uptime interval between ERROR or MAINTENANCE stops.

    ``failed`` is true if the interval ended in ERROR. Readings are grouped by their count of preceding stops, which
    assigns each stop to the interval it ends.
    """
    after_stop = in_state(ERROR, "previous_state") | in_state(
        MAINTENANCE, "previous_state"
    )
    duration_micros = least(
        micros_between("previous_timestamp", "timestamp"),
        lit(to_micros(MAX_STATE_DURATION)),
    )
    return (
        machine_timeline(readings, "state")
        .with_previous("timestamp", "state")
        .with_running(life=count_measure(after_stop))
        .rows.groupBy("machine_id", "life")
        .agg(
            F.sum(
                when(in_state(RUNNING, "previous_state"), duration_micros).otherwise(0)
            ).alias("ran"),
            bool_or(in_state(RUNNING)).alias("has_run"),
            bool_or(in_state(ERROR)).alias("failed"),
        )
        .filter("has_run")
        .select(
            "machine_id",
            expr(f"ran DIV {to_micros(MINUTE)}").alias("running_minutes"),
            "failed",
        )
    )


def survival_curve(readings: DataFrame) -> DataFrame:
    """Compute the fleet-wide Kaplan-Meier survival estimate at each duration observed in ``uptime_intervals``.

    An interval ended by maintenance or the end of the data is ``censored``: it counts as at risk up to its duration,
    but not as a failure.
    """
    by_duration = uptime_intervals(readings).groupBy("running_minutes")
    counts = by_duration.agg(
        count_if("failed").alias("failures"), count_if(~col("failed")).alias("censored")
    )
    hazard = col("failures") / col("at_risk")
    return (
        Timeline.of(materialize(counts), [], ["running_minutes"])
        .with_remaining(at_risk=sum_measure(col("failures") + col("censored")))
        .with_running(log_survival=sum_measure(log1p(-hazard)))
        .rows.withColumn(
            "survival", when(hazard < 1, exp("log_survival")).otherwise(0.0)
        )
        .select("running_minutes", "at_risk", "failures", "censored", "survival")
    )


def time_in_state(readings: DataFrame) -> DataFrame:
    """Compute seconds per machine, hour and state, splitting intervals at hour boundaries."""
    state = when(col("previous_state").isin(*STATES), col("previous_state")).otherwise(
        OTHER_STATE
    )
    hours = array_distinct(
        array(floor_time("held_from", HOUR), floor_time("held_until", HOUR))
    )
    overlap_micros = micros_between(
        greatest("held_from", "hour"), least("held_until", shift_time("hour", HOUR))
    )
    return (
        _with_previous_interval(readings, "state")
        .filter(col("held_from") < col("held_until"))
        .select(
            "machine_id",
            state.alias("state"),
            "held_from",
            "held_until",
            explode(hours).alias("hour"),
        )
        .groupBy("machine_id", "hour", "state")
        .agg(F.sum(overlap_micros).alias("held"))
        .filter(col("held") > 0)
        .select(
            "machine_id",
            "hour",
            "state",
            as_seconds(col("held")).alias("seconds"),
            (
                col("held")
                / F.sum("held").over(Window.partitionBy("machine_id", "hour"))
            ).alias("share"),
        )
    )


def concurrent_downtime(readings: DataFrame) -> DataFrame:
    """Compute peak machines down, time with any machine down and total machine downtime per location.

    Uses a sweep line over downtime start and end events. Events with the same timestamp are summed first, so
    adjacent intervals never count as overlapping.
    """
    start_event = struct(col("held_from").alias("at"), lit(1).alias("change"))
    end_event = struct(col("held_until").alias("at"), lit(-1).alias("change"))
    with_error_location = readings.withColumn(
        "location", when(in_state(ERROR), col("location"))
    )
    changes = (
        _with_previous_interval(with_error_location, "state", "location")
        .filter(in_state(ERROR, "previous_state"))
        .select(
            col("previous_location").alias("location"),
            inline(array(start_event, end_event)),
        )
        .groupBy("location", "at")
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
    )
    timeline = Timeline.of(materialize(changes), ["location"], ["at"]).with_previous(
        "at"
    )
    previous_down_count = col("down") - col("change")
    elapsed = micros_between("previous_at", "at")
    return (
        timeline.with_running(down=sum_measure("change"))
        .rows.groupBy("location")
        .agg(
            F.max("down").alias("peak_machines_down"),
            min_by("at", struct(-col("down"), "at")).alias("peak_at"),
            as_seconds(F.sum(when(previous_down_count > 0, elapsed))).alias(
                "any_down_seconds"
            ),
            as_seconds(F.sum(previous_down_count * elapsed)).alias(
                "machine_down_seconds"
            ),
        )
    )
