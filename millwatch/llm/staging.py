"""Utilities for materializing intermediate tables and using them to filter a corpus without shuffling it."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from millwatch.session import new_temp_path

# Maximum row count to broadcast: tens of megabytes for a table with a few fixed-width columns.
BROADCAST_ROWS = 500_000

# The Bloom filter has at most two million 64-bit words, and each key sets four bits in a single word.
_BLOOM_ADDRESS_BITS = 21
_BLOOM_BITS_PER_KEY = 4

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to compressed Parquet in the shared temp directory, clean up its shuffle files, and read it back.

    The table survives executor loss. Spark can also split skewed keys in a join between two materialized tables, which
    it cannot do when one side is an aggregation.
    """
    return _write(rows, new_temp_path(rows.sparkSession))


@contextmanager
def stage_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large table and delete it on exit. All actions that read it must finish inside the block."""
    spark = rows.sparkSession
    temp_dir = new_temp_path(spark)
    try:
        yield _write(rows, temp_dir)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow table of at most ``BROADCAST_ROWS`` rows; larger tables use a shuffle join."""
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= BROADCAST_ROWS
        else materialized_df
    )


def bloom_prefilter(rows: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Keep all rows whose ``key`` is in ``lookup_keys``, plus a few false positives, to reduce a later join's shuffle.

    Only a Bloom filter of bounded size is broadcast. Its false positive rate is about 1% at ten million keys.
    """
    key_hash = xxhash64(key)
    address = shiftrightunsigned(key_hash, 64 - _BLOOM_ADDRESS_BITS)
    bits = [
        _bit_mask(shiftright(key_hash, 6 * i).bitwiseAND(63))
        for i in range(_BLOOM_BITS_PER_KEY)
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = lookup_keys.groupBy(address.alias("_address")).agg(
        bit_or(mask).alias("_word")
    )
    might_contain = (col("_address") == address) & (
        col("_word").bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain).drop("_address", "_word")


def _bit_mask(place: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), place.cast("int"))


def _write(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_FREE_SHUFFLES, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)
