"""Production metrics per reading, window, day, shift, operator and work order.

These operators sum the units reported by each reading, treating null as 0. Unlike the metrics and scrap
tables, they cover every reading and, except for ``counter_increases``, ignore the devices' lifetime counters.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping,
    lit,
    pmod,
    sqrt,
    struct,
    when,
)

from millwatch.functions.measures import (
    Measure,
    build_agg_columns,
    min_measure,
    build_merge_columns,
    count_measure,
    sum_measure,
)
from millwatch.functions.numbers import clamp, count_or_zero, safe_divide, round_half_up
from millwatch.functions.readings import in_state, units_produced
from millwatch.functions.times import HOUR, floor_time, shift_time, utc_day
from millwatch.operators.downtime import enters_error
from millwatch.operators.skew import salted_join
from millwatch.operators.timeline import Timeline, machine_timeline
from millwatch.session import materialize
from millwatch.vocabulary import ERROR, METRICS_WINDOW, OPTIMAL_SPEED, RUNNING, STATES


def _unit_measures() -> dict[str, Measure]:
    return {
        "good_units": sum_measure(count_or_zero("good_units")),
        "scrap_units": sum_measure(count_or_zero("scrap_units")),
    }


def _scrap_rate(default: float | None) -> Column:
    return safe_divide("scrap_units", col("good_units") + col("scrap_units"), default)


def running_totals(readings: DataFrame) -> DataFrame:
    """Compute each machine's cumulative good units, scrap units and scrap rate at every reading."""
    totals = machine_timeline(readings, "good_units", "scrap_units").with_running(
        **_unit_measures()
    )
    return totals.rows.select(
        "reading_id",
        "machine_id",
        "timestamp",
        col("good_units").alias("cumulative_good"),
        col("scrap_units").alias("cumulative_scrap"),
        units_produced().alias("cumulative_units"),
        round_half_up(_scrap_rate(0.0), 4).alias("lifetime_scrap_rate"),
    )


def window_deltas(readings: DataFrame, window: timedelta = METRICS_WINDOW) -> DataFrame:
    """Aggregate units produced, scrap rate, ERROR readings and transitions into ERROR per machine and window."""
    return (
        machine_timeline(readings, "state", "good_units", "scrap_units")
        .with_previous("state")
        .rows.groupBy(
            "machine_id", floor_time("timestamp", window).alias("window_start")
        )
        .agg(
            *build_agg_columns(_unit_measures()),
            count_if(in_state(ERROR)).alias("error_readings"),
            count_if(enters_error()).alias("error_entries"),
        )
        .select(
            "machine_id",
            "window_start",
            shift_time("window_start", window).alias("window_end"),
            col("good_units").alias("good_delta"),
            col("scrap_units").alias("scrap_delta"),
            units_produced().alias("production_delta"),
            _scrap_rate(0.0).alias("true_scrap_rate"),
            "error_readings",
            "error_entries",
        )
    )


def job_progress(readings: DataFrame) -> DataFrame:
    """Derive job progress from the lifetime counter and flag whether it matches the units the device reported."""
    has_target = col("target_units") > 0
    units = when(
        has_target,
        pmod(col("production_count").cast("bigint"), "target_units").cast("int"),
    )
    return readings.select(
        "reading_id",
        "machine_id",
        "job_id",
        units.alias("derived_units"),
        safe_divide(units, "target_units", 0.0).alias("derived_progress"),
        (units == col("produced_units")).alias("agrees"),
    )


def counter_increases(readings: DataFrame) -> DataFrame:
    """Reconcile daily lifetime counter increases with reported units. A decrease is treated as a reset to zero."""
    counter = col("production_count")
    prev_counter = col("previous_production_count")
    increment = when(counter < prev_counter, counter).otherwise(
        count_or_zero(counter - prev_counter)
    )
    return (
        machine_timeline(
            readings.filter(counter >= 0), counter, units_produced().alias("units")
        )
        .with_previous("production_count")
        .rows.groupBy("machine_id", utc_day("timestamp").alias("day"))
        .agg(
            count("*").alias("readings"),
            count_if(counter < prev_counter).alias("resets"),
            F.sum(increment).alias("counter_units"),
            F.sum("units").alias("reported_units"),
        )
        .withColumn("unreported_units", col("counter_units") - col("reported_units"))
    )


def oee_components(readings: DataFrame) -> DataFrame:
    """Compute availability, performance, quality, their product and the mean reported OEE per machine and day."""
    known_state_count = count_if(col("state").isin(*STATES))
    return (
        readings.groupBy("machine_id", utc_day("timestamp").alias("day"))
        .agg(
            (count_if(in_state(RUNNING)) / greatest(known_state_count, lit(1))).alias(
                "availability"
            ),
            (avg(when(in_state(RUNNING), col("speed"))) / OPTIMAL_SPEED).alias(
                "performance"
            ),
            safe_divide(
                F.sum(count_or_zero("good_units")), F.sum(units_produced())
            ).alias("quality"),
            avg("oee").alias("reported_oee"),
        )
        .withColumn(
            "computed_oee", col("availability") * col("performance") * col("quality")
        )
        .select(
            "machine_id",
            "day",
            "availability",
            "performance",
            "quality",
            "computed_oee",
            "reported_oee",
        )
    )


def scrap_control_chart(readings: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Build a p-chart of each machine's hourly scrap rate, with control limits centred on its overall rate.

    Hours with fewer units get wider limits. Readings with a negative unit count are excluded.
    """
    is_valid = (
        (count_or_zero("good_units") >= 0)
        & (count_or_zero("scrap_units") >= 0)
        & (units_produced() > 0)
    )
    # The window runs after aggregation, so each machine has one row per hour regardless of its reading count.
    machine_window = Window.partitionBy("machine_id")
    baseline = col("usual_rate")
    rate = col("scrap_rate")
    margin = sigmas * sqrt(baseline * (1 - baseline) / col("units"))
    return (
        readings.filter(is_valid)
        .groupBy("machine_id", floor_time("timestamp", HOUR).alias("hour"))
        .agg(
            F.sum(units_produced()).alias("units"),
            F.sum(count_or_zero("scrap_units")).alias("scrap_units"),
        )
        .withColumn("scrap_rate", col("scrap_units") / col("units"))
        .withColumn(
            "usual_rate",
            F.sum("scrap_units").over(machine_window)
            / F.sum("units").over(machine_window),
        )
        .withColumns(
            {
                "lower_limit": clamp(baseline - margin, 0.0, 1.0),
                "upper_limit": clamp(baseline + margin, 0.0, 1.0),
            }
        )
        .withColumn(
            "out_of_control", ~rate.between(col("lower_limit"), col("upper_limit"))
        )
    )


def shift_production_rollup(readings: DataFrame) -> DataFrame:
    """Roll up production by day, location and shift, with ``level`` labelling each subtotal and the grand total.

    Readings are pre-aggregated per machine, so the four rollup levels expand aggregates rather than raw readings.
    """
    measures = {
        "readings": count_measure(),
        **_unit_measures(),
        "alarms": count_measure("alarm"),
    }
    level = (
        when(grouping("shift") == 0, "shift")
        .when(grouping("location") == 0, "location")
        .when(grouping("day") == 0, "day")
        .otherwise("total")
    )
    by_machine = readings.groupBy(
        utc_day("timestamp").alias("day"), "location", "shift", "machine_id"
    )
    # A rollup over empty input has no grand total, so always include a row of zeros.
    zero_row = readings.sparkSession.range(1, numPartitions=1).select(
        *[lit(0).alias(name) for name in measures]
    )
    return (
        by_machine.agg(*build_agg_columns(measures))
        .unionByName(zero_row, allowMissingColumns=True)
        .rollup("day", "location", "shift")
        .agg(
            level.alias("level"),
            count_distinct("machine_id").alias("machines"),
            *build_merge_columns(measures),
        )
        .filter("readings > 0 OR level = 'total'")
        .withColumn("scrap_rate", _scrap_rate(0.0))
        .select(
            "level",
            "day",
            "location",
            "shift",
            "readings",
            "machines",
            *_unit_measures(),
            "scrap_rate",
            "alarms",
        )
    )


def operator_scorecard(readings: DataFrame) -> DataFrame:
    """Aggregate metrics per operator and shift, ranked by scrap rate within each shift. Ties share a rank."""
    scorecards = materialize(
        readings.filter((col("operator_name") != "") & (col("shift") != ""))
        .groupBy("shift", "operator_name")
        .agg(
            count("*").alias("readings"),
            count_distinct("machine_id").alias("machines"),
            *build_agg_columns(_unit_measures()),
            safe_divide(
                F.sum(count_or_zero("scrap_units")), F.sum(units_produced())
            ).alias("scrap_rate"),
            avg("oee").alias("avg_oee"),
            count_if("alarm").alias("alarms"),
        )
    )
    rate_counts = (
        scorecards.filter(col("scrap_rate").isNotNull())
        .groupBy("shift", "scrap_rate")
        .agg(count("*").alias("tied"))
    )
    ranks = (
        Timeline.of(rate_counts, ["shift"], ["scrap_rate"])
        .with_running(no_worse=sum_measure("tied"))
        .rows.select(
            "shift",
            "scrap_rate",
            (col("no_worse") - col("tied") + 1).alias("scrap_rank"),
        )
    )
    return salted_join(scorecards, ranks, ["shift", "scrap_rate"])


def production_job_summary(readings: DataFrame) -> DataFrame:
    """Summarize each machine and work order: time range, yield, and when its first reported target was reached."""
    job_readings = readings.filter(col("job_id").isNotNull()).select(
        "machine_id",
        "job_id",
        "timestamp",
        "reading_id",
        "target_units",
        "good_units",
        "scrap_units",
    )
    reported_target = when(
        col("target_units") > 0, struct("timestamp", "reading_id", "target_units")
    )
    target = col("first_target.target_units")
    return (
        Timeline.of(job_readings, ["machine_id", "job_id"], ["timestamp", "reading_id"])
        .with_running(units_so_far=sum_measure(units_produced()))
        .with_overall(first_target=min_measure(reported_target))
        .rows.groupBy("machine_id", "job_id")
        .agg(
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            count("*").alias("readings"),
            F.max(target).alias("target_units"),
            *build_agg_columns(_unit_measures()),
            safe_divide(
                100 * F.sum(count_or_zero("good_units")), F.max(target), 0.0
            ).alias("progress_percent"),
            F.min(when(col("units_so_far") >= target, col("timestamp"))).alias(
                "target_reached_at"
            ),
        )
    )
