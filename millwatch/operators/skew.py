"""Skewed key detection and salted joins.

Unconfigured devices all report under one default ID, so a single key can account for a large share of a
table. Aggregations handle this with partial aggregation before the shuffle. Joins and ordered scans cannot,
so they use the split points computed here to distribute a skewed key across tasks.

Split points are sampled, but only affect partitioning. The result is the same for any choice of split points.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
)

# Session config for the rows per slice of a skewed key. By default it is derived from the input size.
SLICE_ROWS_SETTING = "spark.millwatch.sliceRows"

# Inputs up to this size are faster to process directly than to sample.
SMALL_INPUT_ROWS = 200_000
# Number of rows one task can sort efficiently. Slices only exceed it to stay within MAX_CUTS.
TARGET_SLICE_ROWS = 2_000_000
# Caps the broadcast split point and slice metadata, regardless of input size.
MAX_CUTS = 65_536

_SAMPLES_PER_SLICE = 16
_SLICES_PER_CORE = 8

KEY = "_key"


def key_struct(keys: Sequence[str]) -> Column:
    """Combine the key columns into a single null-safe join key."""
    return struct(*keys) if keys else lit(True)


@dataclass(frozen=True)
class SplitPoints:
    """Split points for skewed keys. ``table`` has one row per ``_key``, with ascending split points in ``_cuts``."""

    table: DataFrame
    most_per_key: int
    slice_rows: int

    def attach_to(self, df: DataFrame) -> DataFrame:
        """Add ``_cuts`` with a broadcast join on ``_key``; it is null for keys that are not split."""
        return df.join(broadcast(self.table), KEY, "left")


def _rows_per_slice(spark: SparkSession, row_count: int) -> int:
    configured = spark.conf.get(SLICE_ROWS_SETTING, None)
    if configured:
        target_rows = int(configured)
    elif row_count <= SMALL_INPUT_ROWS:
        target_rows = SMALL_INPUT_ROWS
    else:
        balanced_rows = row_count // (
            spark.sparkContext.defaultParallelism * _SLICES_PER_CORE
        )
        target_rows = min(max(balanced_rows, SMALL_INPUT_ROWS // 10), TARGET_SLICE_ROWS)
    return max(target_rows, 2 * row_count // MAX_CUTS, 1)


def find_split_points(
    df: DataFrame, keys: Sequence[str], position: Column
) -> SplitPoints | None:
    """Sample positions of existing rows to split skewed keys into similar-sized slices, or return None if no skew.

    The sampling rate targets at most ``MAX_CUTS / 2`` split points, which bounds the sample size.
    """
    spark = df.sparkSession
    row_count = df.count()
    slice_rows = _rows_per_slice(spark, row_count)
    if row_count <= slice_rows:
        return None
    stride = min(_SAMPLES_PER_SLICE, slice_rows)
    split_table = (
        df.select(key_struct(keys).alias(KEY), position.alias("position"))
        .sample(fraction=stride / slice_rows, seed=0)
        .withColumn(
            "rank", row_number().over(Window.partitionBy(KEY).orderBy("position"))
        )
        .filter(col("rank") % stride == 0)
        .limit(MAX_CUTS)
        .groupBy(KEY)
        .agg(sort_array(collect_list("position")).alias("_cuts"))
        .toArrow()
    )
    if split_table.num_rows == 0:
        return None
    max_splits_per_key = pc.max(pc.list_value_length(split_table["_cuts"])).as_py()
    return SplitPoints(
        spark.createDataFrame(split_table), max_splits_per_key, slice_rows
    )


def salted_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe inner or left join, salting keys that are skewed in ``df``.

    The salt is a hash of the whole row, so ``df`` should include a column that distinguishes duplicates.
    Rows of ``other`` are replicated per salt value only for skewed keys.
    """
    split_points = find_split_points(df, keys, lit(0))
    left = df.withColumn(KEY, key_struct(keys))
    right = other.withColumn(KEY, key_struct(keys)).drop(*keys)
    if split_points is None:
        return left.join(right, KEY, how).drop(KEY)
    num_salts = coalesce(array_size("_cuts"), lit(0)) + 1
    left = split_points.attach_to(left).withColumn(
        "_salt", pmod(F.hash(*df.columns), num_salts)
    )
    right = split_points.attach_to(right).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        left.drop("_cuts")
        .join(right.drop("_cuts"), [KEY, "_salt"], how)
        .drop(KEY, "_salt")
    )
