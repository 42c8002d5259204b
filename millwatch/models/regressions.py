"""Closed-form least-squares regressions, each fitted with a single aggregation regardless of data size."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    regr_intercept,
    regr_slope,
    sqrt,
    when,
    zeroifnull,
)

from millwatch.functions.numbers import is_finite
from millwatch.functions.readings import (
    heat_penalty,
    is_productive,
    speed_penalty,
    units_produced,
)
from millwatch.functions.times import shift_time
from millwatch.operators.selection import current_windows
from millwatch.vocabulary import METRICS_WINDOW

# Features whose squared correlation is this close to 1 are collinear in double precision.
_COLLINEARITY_TOLERANCE = 1e-10


def scrap_rate_model(readings: DataFrame) -> DataFrame:
    """Fit a linear regression of scrap rate on the heat and speed penalties, weighted by units produced.

    Returns one row. The coefficients and ``rmse`` are null if the fit is underdetermined.
    """
    examples = readings.filter(
        is_productive() & (col("good_units") >= 0) & (col("scrap_units") >= 0)
    ).select(
        units_produced().alias("units"),
        heat_penalty().alias("heat"),
        speed_penalty().alias("speed"),
        (col("scrap_units") / units_produced()).alias("rate"),
    )
    # Subtract a reference row so that a constant feature becomes exactly 0 instead of leaving rounding error.
    column_names = ("heat", "speed", "rate")
    reference_row = examples.first() or dict.fromkeys(column_names, 0.0)
    shifted = {name: col(name) - reference_row[name] for name in column_names}
    weight = col("units")
    sums = examples.agg(
        count("*").alias("examples"),
        F.sum(weight).alias("units"),
        *[F.sum(weight * shifted[name]).alias(name) for name in column_names],
        *[
            F.sum(weight * shifted[a] * shifted[b]).alias(f"{a}_{b}")
            for a, b in combinations_with_replacement(column_names, 2)
        ],
    )

    def mean(name: str) -> Column:
        return reference_row[name] + col(name) / weight

    def covariance(a: str, b: str) -> Column:
        return (col(f"{a}_{b}") - col(a) * col(b) / weight) / weight

    heat_var = covariance("heat", "heat")
    speed_var = covariance("speed", "speed")
    heat_speed_cov = covariance("heat", "speed")
    heat_rate_cov = covariance("heat", "rate")
    speed_rate_cov = covariance("speed", "rate")
    determinant = when(
        heat_var * speed_var - heat_speed_cov * heat_speed_cov
        > _COLLINEARITY_TOLERANCE * heat_var * speed_var,
        heat_var * speed_var - heat_speed_cov * heat_speed_cov,
    )
    heat_effect = col("heat_effect")
    speed_effect = col("speed_effect")
    residual_var = (
        covariance("rate", "rate")
        - heat_effect * heat_rate_cov
        - speed_effect * speed_rate_cov
    )
    return sums.withColumns(
        {
            "heat_effect": (speed_var * heat_rate_cov - heat_speed_cov * speed_rate_cov)
            / determinant,
            "speed_effect": (heat_var * speed_rate_cov - heat_speed_cov * heat_rate_cov)
            / determinant,
        }
    ).select(
        "examples",
        zeroifnull("units").alias("units"),
        (
            mean("rate") - heat_effect * mean("heat") - speed_effect * mean("speed")
        ).alias("intercept"),
        heat_effect,
        speed_effect,
        when(residual_var < 0, 0.0).otherwise(sqrt(residual_var)).alias("rmse"),
    )


def temperature_forecast(metrics: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Fit an AR(1) model of mean window temperature per machine and forecast one step past its latest window."""
    windows = (
        current_windows(metrics)
        .filter(is_finite("avg_temperature"))
        .select("machine_id", "window_start", col("avg_temperature").alias("x"))
    )
    next_windows = windows.select(
        "machine_id", shift_time("window_start", -METRICS_WINDOW), "x"
    )
    paired_x = when(col("y").isNotNull(), col("x"))
    return (
        windows.join(
            next_windows.toDF("machine_id", "window_start", "y"),
            ["machine_id", "window_start"],
            "left",
        )
        .groupBy("machine_id")
        .agg(
            count("y").alias("pairs"),
            regr_intercept("y", paired_x).alias("intercept"),
            regr_slope("y", paired_x).alias("slope"),
            shift_time(F.max("window_start"), METRICS_WINDOW).alias("forecast_start"),
            max_by("x", "window_start").alias("newest"),
            (F.min(paired_x) < F.max(paired_x)).alias("varies"),
        )
        .filter((col("pairs") >= min_pairs) & col("varies"))
        .withColumn(
            "forecast_temperature", col("intercept") + col("slope") * col("newest")
        )
        .drop("newest", "varies")
    )
