"""Estimate expected quality from a machine's operating conditions.

The score is an exponentially weighted moving average (EWMA) starting at 1. A productive reading contributes its
expected yield with weight 0.2, a transition into ERROR reduces the score by 5%, and other readings have no effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when, zeroifnull

from millwatch.functions.readings import (
    expected_scrap_rate,
    heat_penalty,
    is_productive,
    is_running_without_alarm,
    speed_penalty,
)
from millwatch.operators.downtime import enters_error
from millwatch.operators.timeline import machine_timeline

INITIAL_QUALITY = 1.0
PRODUCTION_DECAY_FACTOR = 0.8
ERROR_DECAY_FACTOR = 0.95


def quality_gain() -> Column:
    """Return a productive reading's weighted contribution to the score, or null for any other reading."""
    return when(
        is_productive(), (1 - PRODUCTION_DECAY_FACTOR) * (1 - expected_scrap_rate())
    )


def quality_factors(readings: DataFrame) -> DataFrame:
    """Compute temperature and speed quality factors and the expected scrap rate for alarm-free running readings."""
    return readings.filter(is_running_without_alarm()).select(
        "reading_id",
        "machine_id",
        "timestamp",
        (1 - heat_penalty()).alias("temperature_factor"),
        (1 - speed_penalty()).alias("speed_factor"),
        expected_scrap_rate().alias("expected_scrap_rate"),
    )


def quality_ewma(readings: DataFrame, initial: float = INITIAL_QUALITY) -> DataFrame:
    """Compute each machine's smoothed ``quality`` score after every reading."""
    decay = (
        when(col("gain").isNotNull(), PRODUCTION_DECAY_FACTOR)
        .when(enters_error(), ERROR_DECAY_FACTOR)
        .otherwise(1.0)
    )
    return (
        machine_timeline(readings, "state", quality_gain().alias("gain"))
        .with_previous("state")
        .recurrence("quality", scale=decay, shift=zeroifnull("gain"), initial=initial)
        .select("reading_id", "machine_id", "timestamp", "quality")
    )
