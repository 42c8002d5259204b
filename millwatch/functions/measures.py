"""Aggregates with mergeable partial results.

Merging partial sums, minimums or maximums gives the same result as aggregating all rows at once. This
allows a long history to be processed in chunks and a late micro-batch to be merged into a stored window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, try_divide, when

from millwatch.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True, eq=False)
class Measure:
    """A mergeable aggregate. ``fold`` aggregates values or partial results; ``combine`` merges two partial results."""

    value: Column
    fold: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]

    def aggregate(self) -> Column:
        return self.fold(self.value)


def sum_measure(value: ColumnOrName) -> Measure:
    """Build a measure that sums non-null values, returning null if there are none."""
    return Measure(as_column(value), F.sum, lambda a, b: coalesce(a + b, a, b))


def count_measure(condition: ColumnOrName | None = None) -> Measure:
    """Build a measure that counts all rows, or only those matching ``condition`` if given."""
    return sum_measure(
        lit(1) if condition is None else when(as_column(condition), 1).otherwise(0)
    )


def min_measure(value: ColumnOrName) -> Measure:
    return Measure(as_column(value), F.min, least)


def max_measure(value: ColumnOrName) -> Measure:
    return Measure(as_column(value), F.max, greatest)


def mean_measures(*names: str) -> dict[str, Measure]:
    """Build sum and count measures for each column. Unlike means, these can be merged; see ``mean_of``."""
    measures = {}
    for name in names:
        measures[f"{name}_sum"] = sum_measure(name)
        measures[f"{name}_count"] = count_measure(col(name).isNotNull())
    return measures


def mean_of(name: str) -> Column:
    return try_divide(f"{name}_sum", f"{name}_count")


def build_agg_columns(measures: Mapping[str, Measure]) -> list[Column]:
    """Build aggregate expressions that compute the measures from input rows."""
    return [measure.aggregate().alias(name) for name, measure in measures.items()]


def build_merge_columns(measures: Mapping[str, Measure]) -> list[Column]:
    """Build aggregate expressions that merge partial results from ``build_agg_columns``."""
    return [measure.fold(name).alias(name) for name, measure in measures.items()]
