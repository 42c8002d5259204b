"""Machine health expressions for windowed metrics. They use the metrics table's column names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from millwatch.functions.numbers import sum_columns, round_half_up, nan_to_null
from millwatch.vocabulary import ERROR, STATES


def state_column(state: str) -> str:
    """Return the metrics column name for a state. Despite its name, the column counts readings, not seconds."""
    return f"{state.lower()}_seconds"


def state_share(state: str) -> Column:
    """Return the fraction of known-state readings that are in ``state``. A null or zero total is treated as 1."""
    total_readings = sum_columns(
        col(state_column(known_state)).cast("bigint") for known_state in STATES
    )
    return col(state_column(state)) / greatest(total_readings, lit(1))


def state_percent(state: str) -> Column:
    return round_half_up(state_share(state) * 100, 2)


def health_score() -> Column:
    """Return OEE discounted by the scrap and error rates. A scrap rate above 1 makes the score negative."""
    return (
        col("avg_oee")
        * (1 - coalesce("scrap_rate", lit(0.0)))
        * (1 - state_share(ERROR))
    )


@dataclass(frozen=True)
class ColourBands:
    """Colour thresholds for a column. Each step applies at or above its threshold; ``lowest`` applies below all."""

    column: str
    lowest: str
    steps: tuple[tuple[float, str], ...]

    def colour(self) -> Column:
        """Return the colour for the column's value, or null if the value is null or NaN."""
        value = nan_to_null(self.column)
        step_colours = [
            when(value >= threshold, colour)
            for threshold, colour in sorted(self.steps, reverse=True)
        ]
        return coalesce(*step_colours, when(value.isNotNull(), self.lowest))
