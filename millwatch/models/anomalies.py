"""Detect anomalies that fixed thresholds miss by comparing each machine with its own baseline for the same state.

A baseline profile holds each sensor's mean, standard deviation and flatline rate, plus the correlations between
sensors. It is fitted on the earlier part of a machine's history so that a persistent fault cannot contaminate its own
baseline. All scores are expressed in standard deviations:

* ``stuck_score``: how unlikely it is that a sensor reported a constant value throughout the window.
* ``drift_score``: how far a sensor's window mean deviates from its baseline mean.
* ``combination_score``: the largest residual in the window when a sensor is predicted from the other sensors. It is
  high for values that are individually normal but jointly anomalous.

Window functions here run on pre-aggregated five-minute windows, regardless of how many readings a machine sent.
"""

from __future__ import annotations

from datetime import timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    covar_pop,
    get,
    greatest,
    least,
    lit,
    log,
    median,
    mode,
    regr_avgx,
    regr_avgy,
    regr_count,
    sqrt,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from millwatch.functions.columns import alias_columns
from millwatch.functions.numbers import sum_columns, clamp, is_finite, safe_divide
from millwatch.functions.times import floor_time
from millwatch.operators.downtime import OTHER_STATE
from millwatch.operators.skew import salted_join
from millwatch.session import materialize
from millwatch.vocabulary import METRICS_WINDOW, STATES

# The smallest increment each sensor reports, used as a lower bound on its standard deviation.
SENSOR_RESOLUTION = {
    "temperature": 0.01,
    "speed": 1.0,
    "oee": 0.001,
    "quality_score": 0.001,
}
SENSORS = tuple(SENSOR_RESOLUTION)

PROFILE_KEY = ("machine_id", "state")

_SENSOR_PAIRS = {f"{a}_with_{b}": (a, b) for a, b in combinations(SENSORS, 2)}
# Profiles with fewer readings or windows than this are blended with the fleet profile. Sensor values change slowly,
# so even many readings underestimate the variance if they come from only a few windows.
_MIN_PROFILE_READINGS = 60
_MIN_PROFILE_WINDOWS = 24
# Windows that deviate from the median by more than this multiple of the median deviation are excluded from the fit.
_OUTLIER_THRESHOLD = 6
# Upper bound on the absolute correlation between two sensors.
_MAX_CORRELATION = 0.98


def fit_profiles(
    readings: DataFrame, window: timedelta = METRICS_WINDOW, train_fraction: float = 0.5
) -> DataFrame:
    """Fit a baseline profile per machine and state, plus a fleet profile per state with a null ``machine_id``.

    Each sensor is fitted on the earliest ``train_fraction`` of the windows in which it has a value, excluding outliers.
    """
    machine_profiles = materialize(
        _fit_machine_profiles(
            _with_weights(_window_moments(readings, window), train_fraction)
        )
    )
    fleet_profiles = machine_profiles.groupBy("state").agg(
        *alias_columns(_fleet_stats())
    )
    fleet_lookup = fleet_profiles.select(
        "state", struct(*_fleet_stats()).alias("fleet")
    )
    blended = machine_profiles.join(broadcast(fleet_lookup), "state").select(
        *PROFILE_KEY, *alias_columns(_stats_with_fallback())
    )
    return blended.unionByName(
        fleet_profiles.withColumns(dict.fromkeys(_SENSOR_PAIRS, lit(0.0))),
        allowMissingColumns=True,
    )


def score_windows(
    readings: DataFrame,
    profiles: DataFrame,
    window: timedelta = METRICS_WINDOW,
    threshold: float = 4.0,
) -> DataFrame:
    """Score each machine, window and state. Scores are null only if no profiled sensor has a finite value.

    ``cause`` and ``sensor`` identify the first score above ``threshold`` in the order stuck, drift, combination,
    because each anomaly type also raises the later scores. Machines without a profile fall back to the fleet profile.
    """
    profile_stats = struct(*profiles.drop(*PROFILE_KEY).columns)
    machine_profiles = profiles.filter("machine_id IS NOT NULL").select(
        *PROFILE_KEY, profile_stats.alias("own")
    )
    fleet_profiles = profiles.filter("machine_id IS NULL").select(
        "state", profile_stats.alias("fleet")
    )
    scores = {
        "stuck": [
            sqrt(2 * _flatline_steps(s) * -log(F.max(f"usual.{s}_stillness")))
            for s in SENSORS
        ],
        "drift": [F.abs(avg(f"z_{s}")) for s in SENSORS],
        "combination": [sqrt(F.max(_squared_prediction_error(s))) for s in SENSORS],
    }
    cause = coalesce(*[when(array_max(name) > threshold, name) for name in scores])
    sensor_position = coalesce(
        *[when(cause == name, array_position(name, array_max(name))) for name in scores]
    )
    return (
        salted_join(_sensor_values(readings, window), machine_profiles, PROFILE_KEY)
        .join(broadcast(fleet_profiles), "state", "left")
        .withColumn("usual", coalesce("own", "fleet"))
        .withColumns(
            {
                f"z_{s}": (col(s) - col(f"usual.{s}_mean")) / col(f"usual.{s}_spread")
                for s in SENSORS
            }
        )
        .groupBy("machine_id", "window_start", "state")
        .agg(
            count("*").alias("readings"),
            *[
                array(*sensor_scores).alias(name)
                for name, sensor_scores in scores.items()
            ],
        )
        .select(
            "machine_id",
            "window_start",
            "state",
            "readings",
            *[array_max(name).alias(f"{name}_score") for name in scores],
            array_max(concat(*scores)).alias("anomaly_score"),
            cause.alias("cause"),
            get(lit(list(SENSORS)), sensor_position.cast("int") - 1).alias("sensor"),
            cause.isNotNull().alias("is_anomalous"),
        )
    )


def find_persistent_faults(scores: DataFrame, min_windows: int = 3) -> DataFrame:
    """Find the start of each machine's first run of at least ``min_windows`` anomalous windows within one state.

    ``scores`` is the output of ``score_windows``. ``cause`` and ``sensor`` are the most frequent pair in such runs.
    They and ``faulty_since`` are null for a machine with no qualifying run.
    """
    ordered_window = Window.partitionBy(*PROFILE_KEY).orderBy("window_start")
    run_length = count_if("is_anomalous").over(Window.partitionBy(*PROFILE_KEY, "run"))
    is_persistent = col("is_anomalous") & (col("length") >= min_windows)
    return (
        scores.withColumn("run", count_if(~col("is_anomalous")).over(ordered_window))
        .withColumn("length", run_length)
        .groupBy("machine_id")
        .agg(
            count("*").alias("windows"),
            count_if("is_anomalous").alias("anomalous_windows"),
            F.max("anomaly_score").alias("peak_score"),
            F.min(when(is_persistent, col("window_start"))).alias("faulty_since"),
            mode(
                when(is_persistent, struct("cause", "sensor")), deterministic=True
            ).alias("fault"),
        )
        .select("*", "fault.*")
        .drop("fault")
    )


def _sensor_values(readings: DataFrame, window: timedelta) -> DataFrame:
    return readings.select(
        "reading_id",
        "machine_id",
        when(col("state").isin(*STATES), col("state"))
        .otherwise(OTHER_STATE)
        .alias("state"),
        floor_time("timestamp", window).alias("window_start"),
        *[when(is_finite(sensor), col(sensor)).alias(sensor) for sensor in SENSORS],
    )


def _flatline_steps(sensor: str) -> Column:
    """Build an aggregate returning n - 1 if all n sensor values are equal, 0 if they vary, or null if n is 0."""
    return (F.min(sensor) == F.max(sensor)).cast("int") * (count(sensor) - 1)


def _window_moments(readings: DataFrame, window: timedelta) -> DataFrame:
    """Compute per-window moments: a struct per sensor, and one per sensor pair over the readings with both values."""
    moments = {
        s: {
            "n": count(s),
            "mean": avg(s),
            "variance": var_pop(s),
            "still": _flatline_steps(s),
        }
        for s in SENSORS
    }
    for pair, (a, b) in _SENSOR_PAIRS.items():
        means = {a: regr_avgy(a, b), b: regr_avgx(a, b)}
        moments[pair] = {"n": regr_count(a, b), "covariance": covar_pop(a, b), **means}
    by_window = _sensor_values(readings, window).groupBy(*PROFILE_KEY, "window_start")
    return by_window.agg(
        *[
            struct(*alias_columns(fields)).alias(name)
            for name, fields in moments.items()
        ]
    )


def _mean_squared_deviation(sensor: str, centre: Column) -> Column:
    """Compute a window's mean squared deviation from ``centre`` using its moments."""
    return col(f"{sensor}.variance") + (col(f"{sensor}.mean") - centre) ** 2


def _with_weights(windows: DataFrame, train_fraction: float) -> DataFrame:
    """Add each sensor's ``_weight`` (reading count for training windows, otherwise null) and weighted ``_mean``."""
    profile_window = Window.partitionBy(*PROFILE_KEY)
    preceding_window = profile_window.orderBy("window_start").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def build_weight_columns(s: str) -> dict[str, Column]:
        mean, in_train_period, distance, weight = map(
            col, (f"{s}.mean", f"{s}_is_early", f"{s}_distance", f"{s}_weight")
        )
        median_distance = greatest(
            median(distance).over(profile_window), lit(SENSOR_RESOLUTION[s] ** 2)
        )
        return {
            "is_early": count(mean).over(preceding_window)
            < train_fraction * count(mean).over(profile_window),
            "distance": when(
                in_train_period,
                _mean_squared_deviation(
                    s, median(when(in_train_period, mean)).over(profile_window)
                ),
            ),
            "weight": when(
                distance <= _OUTLIER_THRESHOLD**2 * median_distance, col(f"{s}.n")
            ),
            "mean": F.sum(weight * mean).over(profile_window)
            / F.sum(weight).over(profile_window),
        }

    columns_by_sensor = {sensor: build_weight_columns(sensor) for sensor in SENSORS}
    for suffix in columns_by_sensor[SENSORS[0]]:
        windows = windows.withColumns(
            {
                f"{sensor}_{suffix}": columns_by_sensor[sensor][suffix]
                for sensor in SENSORS
            }
        )
    return windows


def _fit_machine_profiles(windows: DataFrame) -> DataFrame:
    stats = {}
    for s in SENSORS:
        weight = col(f"{s}_weight")
        flatline_steps = F.sum(when(weight > 0, col(f"{s}.still")))
        blend_weight = least(
            F.sum(weight) / _MIN_PROFILE_READINGS,
            count(weight) / _MIN_PROFILE_WINDOWS,
            lit(1.0),
        )
        stats |= {
            f"{s}_trust": blend_weight,
            f"{s}_mean": F.max(f"{s}_mean"),
            f"{s}_variance": F.sum(
                weight * _mean_squared_deviation(s, col(f"{s}_mean"))
            )
            / F.sum(weight),
            f"{s}_stillness": (flatline_steps + 1) / (F.sum(weight - 1) + 2),
        }
    for pair, (a, b) in _SENSOR_PAIRS.items():
        weight = when(
            (col(f"{a}_weight") > 0) & (col(f"{b}_weight") > 0), col(f"{pair}.n")
        )
        deviation_product = (col(f"{pair}.{a}") - col(f"{a}_mean")) * (
            col(f"{pair}.{b}") - col(f"{b}_mean")
        )
        # Shrink small-sample covariance by treating any shortfall from the minimum count as uncorrelated readings.
        padded_count = greatest(F.sum(weight), lit(_MIN_PROFILE_READINGS))
        covariance = (
            F.sum(weight * (col(f"{pair}.covariance") + deviation_product))
            / padded_count
        )
        correlation = safe_divide(
            covariance, sqrt(stats[f"{a}_variance"] * stats[f"{b}_variance"])
        )
        stats[pair] = _MAX_CORRELATION * zeroifnull(clamp(correlation, -1.0, 1.0))
    return windows.groupBy(*PROFILE_KEY).agg(*alias_columns(stats))


def _fleet_stats() -> dict[str, Column]:
    """Build fleet aggregates over machine profiles. The standard deviation includes between-machine variance."""
    stats = {}
    for s, resolution in SENSOR_RESOLUTION.items():
        stddev = greatest(
            sqrt(avg(f"{s}_variance") + var_pop(f"{s}_mean")), lit(resolution)
        )
        stats |= {
            f"{s}_mean": avg(f"{s}_mean"),
            f"{s}_spread": stddev,
            f"{s}_stillness": avg(f"{s}_stillness"),
        }
    return stats


def _stats_with_fallback() -> dict[str, Column]:
    def blend(sensor: str, stat_name: str, fleet_value: Column) -> Column:
        blend_weight = col(f"{sensor}_trust")
        return blend_weight * zeroifnull(f"{sensor}_{stat_name}") + when(
            blend_weight < 1, (1 - blend_weight) * fleet_value
        ).otherwise(0.0)

    stats = {}
    for s, resolution in SENSOR_RESOLUTION.items():
        variance = blend(s, "variance", col(f"fleet.{s}_spread") ** 2)
        stats |= {
            f"{s}_mean": blend(s, "mean", col(f"fleet.{s}_mean")),
            f"{s}_spread": greatest(sqrt(variance), lit(resolution)),
            f"{s}_stillness": blend(s, "stillness", col(f"fleet.{s}_stillness")),
        }
    return stats | {pair: col(pair) for pair in _SENSOR_PAIRS}


def _squared_prediction_error(sensor: str) -> Column:
    """Return a reading's mean squared standardised residual, predicting ``sensor`` from each other available sensor."""
    errors = []
    for pair, pair_sensors in _SENSOR_PAIRS.items():
        if sensor in pair_sensors:
            [predictor], correlation = set(pair_sensors) - {sensor}, col(
                f"usual.{pair}"
            )
            errors.append(
                (col(f"z_{sensor}") - correlation * col(f"z_{predictor}")) ** 2
                / (1 - correlation**2)
            )
    return safe_divide(
        sum_columns(map(zeroifnull, errors)),
        sum_columns(error.isNotNull().cast("int") for error in errors),
    )
