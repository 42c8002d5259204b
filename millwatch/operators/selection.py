"""Time range filters and deduplication helpers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from millwatch.functions.times import DAY, timestamp_or_now, shift_time, utc_day
from millwatch.schemas import EVENT_DATE, LOG_POSITION


def filter_lookback(
    df: DataFrame, time_col: str, lookback: timedelta, as_of: datetime | None
) -> DataFrame:
    """Keep rows at or after ``as_of - lookback``. There is no upper bound, so rows from clocks running ahead remain."""
    start = shift_time(timestamp_or_now(as_of), -lookback)
    if EVENT_DATE in df.columns:
        df = df.filter(col(EVENT_DATE) >= utc_day(start))
    return df.filter(col(time_col) >= start)


def filter_time_range(
    df: DataFrame, time_col: str, start: datetime, end: datetime
) -> DataFrame:
    """Keep rows between ``start`` and ``end``, inclusive."""
    if EVENT_DATE in df.columns:
        df = df.filter(
            col(EVENT_DATE).between(
                utc_day(timestamp_or_now(start)), utc_day(timestamp_or_now(end))
            )
        )
    return df.filter(
        col(time_col).between(timestamp_or_now(start), timestamp_or_now(end))
    )


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of UTC dates from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(f"{self.last} is before {self.first}")

    def names(self) -> list[str]:
        return [
            (self.first + offset * DAY).isoformat()
            for offset in range((self.last - self.first).days + 1)
        ]

    def select(self, df: DataFrame, time_col: str) -> DataFrame:
        start = datetime.combine(self.first, datetime.min.time())
        end = datetime.combine(self.last, datetime.max.time())
        return filter_time_range(df, time_col, start, end)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key.

    Spark keeps only each task's top row per key before the shuffle, so skewed keys are not a bottleneck.
    """
    window_spec = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    return (
        df.withColumn("_place", row_number().over(window_spec))
        .filter("_place = 1")
        .drop("_place")
    )


def identity_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify a stored event: a database serial, or its source reading ID or log position."""
    return [name for name in ("id", "reading_id", *LOG_POSITION) if name in df.columns]


def current_windows(metrics: DataFrame) -> DataFrame:
    """Deduplicate metrics to one row per machine and window.

    Tables with a serial ``id`` can hold several appended versions of a window; the highest ID is the latest.
    Tables written by this library are upserted and have no ``id``, so they are returned unchanged.
    """
    if "id" not in metrics.columns:
        return metrics
    return latest_per_key(metrics, ["machine_id", "window_start"], ["id"])


def latest_window_per_machine(metrics: DataFrame) -> DataFrame:
    """Return the current version of each machine's latest window."""
    return latest_per_key(
        metrics, ["machine_id"], ["window_start", *identity_columns(metrics)]
    )
