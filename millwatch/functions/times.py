"""Timestamp arithmetic in epoch microseconds, so hour and day boundaries are always in UTC."""

from __future__ import annotations

import heapq
import operator
from collections.abc import Collection
from datetime import datetime, timedelta, timezone
from functools import reduce
from itertools import chain, pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    current_timestamp,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

from millwatch.functions.columns import ColumnOrName

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Maximum number of gaps a range filter excludes. Beyond this, evaluating the predicate costs more than it saves.
_MAX_GAPS = 16


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def timestamp_or_now(timestamp: datetime | None) -> Column:
    """Return ``timestamp`` as a literal, or the query's current timestamp if ``None``. Naive datetimes are UTC."""
    if timestamp is None:
        return current_timestamp()
    return lit(
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    )


def shift_time(timestamp: ColumnOrName, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def floor_time(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round ``timestamp`` down to an epoch-aligned multiple of ``interval``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def ceil_time(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round ``timestamp`` up to an epoch-aligned multiple of ``interval``."""
    return floor_time(shift_time(timestamp, interval - MICROSECOND), interval)


def utc_day(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def period_starts_between(
    start: ColumnOrName, end: ColumnOrName, interval: timedelta
) -> Column:
    """Return an array of start times, in epoch microseconds, for all periods that overlap ``[start, end]``."""
    first, last = (
        unix_micros(floor_time(timestamp, interval)) for timestamp in (start, end)
    )
    return sequence(first, last, lit(to_micros(interval)))


def within_periods(
    time_col: str, period_starts: Collection[int], interval: timedelta
) -> Column:
    """Build a Parquet pushdown filter matching at least the periods at ``period_starts`` (epoch microseconds)."""
    if not period_starts:
        return lit(False)
    interval_micros = to_micros(interval)
    gaps = [
        (prev_start + interval_micros, next_start)
        for prev_start, next_start in pairwise(sorted(period_starts))
        if prev_start + interval_micros < next_start
    ]
    largest_gaps = heapq.nlargest(_MAX_GAPS, gaps, key=lambda gap: gap[1] - gap[0])
    bounds = sorted(
        [
            min(period_starts),
            *chain(*largest_gaps),
            max(period_starts) + interval_micros,
        ]
    )
    bound_cols = [timestamp_micros(lit(bound)) for bound in bounds]
    range_filters = [
        (col(time_col) >= start) & (col(time_col) < end)
        for start, end in zip(bound_cols[::2], bound_cols[1::2])
    ]
    return reduce(operator.or_, range_filters)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def as_seconds(microseconds: Column) -> Column:
    """Convert microseconds to seconds. Sum durations as integer microseconds first to keep the total exact."""
    return microseconds / to_micros(SECOND)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return as_seconds(micros_between(start, end))
