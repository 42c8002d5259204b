"""MQTT topic matching and distinct-value aggregations."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    collect_set,
    concat,
    lit,
    sort_array,
    when,
)

from millwatch.functions.columns import ColumnOrName, as_column


def matches_topic(topic: ColumnOrName, topic_filter: str) -> Column:
    """Match an MQTT topic filter: ``+`` matches one level, possibly empty, and a trailing ``#`` matches the rest."""
    levels = topic_filter.split("/")
    has_multilevel_wildcard = levels[-1] == "#"
    if has_multilevel_wildcard:
        levels.pop()
    if any(level != "+" and ("+" in level or "#" in level) for level in levels):
        raise ValueError(
            f"a wildcard must fill its level, and # must come last: {topic_filter!r}"
        )
    pattern = "/".join(
        "[^/]*" if level == "+" else re.escape(level) for level in levels
    )
    if has_multilevel_wildcard:
        pattern += "(/.*)?" if levels else ".*"
    return as_column(topic).rlike(rf"(?s)\A{pattern}\z")


def distinct_values(value: ColumnOrName) -> Column:
    """Aggregate distinct values into an array sorted by code point, with null last if present."""
    non_null_values = sort_array(collect_set(value))
    has_null = bool_or(as_column(value).isNull())
    return when(has_null, concat(non_null_values, array(lit(None)))).otherwise(
        non_null_values
    )


def distinct_values_csv(value: ColumnOrName) -> Column:
    """Aggregate ``distinct_values`` into a comma-separated string, rendering null as ``NULL``."""
    return array_join(distinct_values(value), ",", "NULL")
