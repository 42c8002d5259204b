"""Reusable aggregations that run over a full table or incrementally per micro-batch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from millwatch.functions.columns import alias_columns
from millwatch.functions.measures import Measure, build_agg_columns, build_merge_columns
from millwatch.schemas import PARTIALS


@dataclass(frozen=True, eq=False)
class Rollup:
    """Group by ``keys``, compute ``measures``, and derive the ``outputs`` columns from both."""

    keys: Mapping[str, Column]
    measures: Mapping[str, Measure]
    outputs: Sequence[Column | str]

    def over(self, df: DataFrame) -> DataFrame:
        """Compute the final aggregates for ``df`` in a single shuffle."""
        return self.finish(self.partial(df))

    def partial(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*alias_columns(self.keys)).agg(
            *build_agg_columns(self.measures)
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy(*self.keys).agg(*build_merge_columns(self.measures))

    def finish(self, partials: DataFrame) -> DataFrame:
        return partials.select(*self.outputs)

    def storable(self, partials: DataFrame) -> DataFrame:
        """Return the output columns plus a struct of partial aggregates that ``reopen`` can restore."""
        return partials.select(*self.outputs, struct(*self.measures).alias(PARTIALS))

    def reopen(self, stored: DataFrame) -> DataFrame:
        return stored.select(*self.keys, f"{PARTIALS}.*")
