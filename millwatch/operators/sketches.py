"""Approximate aggregations using fixed-size sketches that merge across tasks regardless of group size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
    zeroifnull,
)

from millwatch.functions.numbers import is_finite
from millwatch.functions.times import DAY, HOUR, floor_time

GAUGES = ("temperature", "speed", "oee")
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
DISTINCT_COUNT_COLUMNS = {
    "machines": "machine_id",
    "jobs": "job_id",
    "operators": "operator_name",
}


def gauge_percentiles(readings: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute the exact count, min and max and approximate percentiles of finite values per machine and gauge."""
    percentiles = percentile_approx(
        "value", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        readings.unpivot("machine_id", list(GAUGES), "gauge", "value")
        .filter(is_finite("value"))
        .groupBy("machine_id", "gauge")
        .agg(
            count("*").alias("n"),
            F.min("value").alias("min_value"),
            *[percentiles[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max("value").alias("max_value"),
        )
    )


def hourly_activity(readings: DataFrame, precision: int = 14) -> DataFrame:
    """Compute hourly reading counts and HyperLogLog sketches of machines, jobs and operators.

    A sketch has ``2 ** precision`` registers; 14 gives a standard error of 0.8%. Values are hashed first
    because sketches ignore empty strings.
    """
    sketches = [
        hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), precision
        ).alias(name)
        for name, column in DISTINCT_COUNT_COLUMNS.items()
    ]
    return readings.groupBy(floor_time("timestamp", HOUR).alias("hour")).agg(
        count("*").alias("readings"), *sketches
    )


def active_counts(hourly: DataFrame) -> DataFrame:
    """Estimate hourly, daily and overall distinct counts by merging the sketches from ``hourly_activity``."""
    agg_cols = [
        zeroifnull(F.sum("readings")).alias("readings"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in DISTINCT_COUNT_COLUMNS
        ],
    ]
    with_day = hourly.withColumn("day", floor_time("hour", DAY))
    periods = with_day.unpivot(
        ["readings", *DISTINCT_COUNT_COLUMNS], ["hour", "day"], "period", "period_start"
    )
    overall = hourly.agg(lit("all").alias("period"), *agg_cols)
    return (
        periods.groupBy("period", "period_start")
        .agg(*agg_cols)
        .unionByName(overall, allowMissingColumns=True)
    )
