"""Machine state and quality expressions for individual readings. They use the message schema's column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, lit, try_element_at, when

from millwatch.functions.columns import ColumnOrName, as_column
from millwatch.functions.numbers import clamp, is_finite, count_or_zero
from millwatch.vocabulary import (
    OPTIMAL_SPEED,
    RUNNING,
    SCRAP_CATEGORIES,
    UNKNOWN_CATEGORY,
)

# Machine quality model: a 1% penalty per degree above 50, capped at 30%, and a 1% penalty per 10 rpm of
# deviation from the optimal speed, capped at 20%. One fifth of the combined loss becomes scrap.
HEAT_PENALTY_THRESHOLD = 50.0
MAX_HEAT_PENALTY = 0.3
MAX_SPEED_PENALTY = 0.2
SCRAP_PER_QUALITY_LOSS = 0.2


def in_state(state: str, column: str = "state") -> Column:
    """Return whether ``column`` equals ``state``, or false if it is null."""
    return col(column).eqNullSafe(state)


def units_produced() -> Column:
    return count_or_zero("good_units") + count_or_zero("scrap_units")


def is_running_without_alarm() -> Column:
    return (col("state") == RUNNING) & ~col("alarm").eqNullSafe(True)


def is_productive() -> Column:
    """Return whether the machine produced units while running without an alarm, with finite temperature and speed."""
    return (
        is_running_without_alarm()
        & is_finite("temperature")
        & is_finite("speed")
        & (units_produced() > 0)
    )


def heat_penalty() -> Column:
    return clamp(
        (col("temperature") - HEAT_PENALTY_THRESHOLD) / 100, 0.0, MAX_HEAT_PENALTY
    )


def speed_penalty() -> Column:
    return clamp(F.abs(col("speed") - OPTIMAL_SPEED) / 1000, 0.0, MAX_SPEED_PENALTY)


def expected_scrap_rate() -> Column:
    return (1 - (1 - heat_penalty()) * (1 - speed_penalty())) * SCRAP_PER_QUALITY_LOSS


def scrap_category(reason: ColumnOrName) -> Column:
    """Map a scrap reason to its root-cause category, or null if the reason is null or empty."""
    reason = as_column(reason)
    category_map = create_map(
        *[lit(item) for pair in SCRAP_CATEGORIES.items() for item in pair]
    )
    return when(
        reason != "",
        coalesce(try_element_at(category_map, reason), lit(UNKNOWN_CATEGORY)),
    )
