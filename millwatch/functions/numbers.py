"""Arithmetic helpers that safely handle nulls, NaN and division by zero."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, nanvl, when

from millwatch.functions.columns import ColumnOrName, as_column


def sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns)


def round_half_up(value: ColumnOrName, decimals: int) -> Column:
    """Round half away from zero, matching decimal arithmetic.

    Rounding to 10 decimal places first removes floating-point error: 23 / 160 * 100 is stored just
    below 14.375 but must still round to 14.38.
    """
    return F.round(F.round(value, 10), decimals)


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, default: float | None = None
) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise ``default``."""
    denominator = as_column(denominator)
    return when(denominator > 0, as_column(numerator) / denominator).otherwise(default)


def count_or_zero(count: ColumnOrName) -> Column:
    """Cast a count to bigint to avoid overflow on addition, and replace null with 0."""
    return coalesce(as_column(count).cast("bigint"), lit(0))


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is finite: false for NaN, which Spark orders above infinity, and null for null input."""
    return F.abs(value) < float("inf")


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since NaN would pass every lower-bound check in Spark."""
    return nanvl(value, lit(None).cast("double"))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, returning null for null or NaN input."""
    return when(
        nan_to_null(value).isNotNull(), least(greatest(value, lit(low)), lit(high))
    )
