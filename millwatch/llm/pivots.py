"""Exact Hamming-distance self-join of 64-bit fingerprints using pivot distance tables.

A fingerprint's coordinates are its distances to 64 pivot fingerprints. By the triangle inequality, two fingerprints
within ``radius`` of each other differ by at most ``radius`` in every coordinate. This bound is used for:

* Partitioning. Splitting a coordinate into two ranges that overlap by ``radius`` keeps every matching pair together
  on one side. Spark performs the first splits, and each task splits its cells further.
* Pruning. Pairs in a leaf are filtered by maximum coordinate difference before their Hamming distance is computed.

At a radius of 2, each split replicates a fifth of the fingerprints, so Spark performs a fixed number of splits to keep
the shuffle proportional to the input. A cell that is still too large for a task is split by bit masks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_count,
    bit_or,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    transform,
    xxhash64,
)

from millwatch.llm.portions import Columns, map_groups
from millwatch.llm.staging import broadcast_if_small, materialize
from millwatch.operators.components import union_roots

# The rows of the 64 by 64 Walsh matrix. Any two differ in 32 bits, so the coordinates are uncorrelated.
PIVOTS = np.packbits(np.bitwise_count(np.arange(64)[:, None] & np.arange(64)) % 2).view(
    np.uint64
)
MAX_RADIUS = 6

_SPARK_SPLIT_LEVELS = 8
_LEAF_ROWS = 256
# A cell with this many times the average row count is skewed by a cluster of near duplicates.
_SKEW_FACTOR = 3
_DENSE_COORDINATES = 8


def find_hamming_edges(
    points: DataFrame, radius: int, max_cell_rows: int = 50_000
) -> DataFrame:
    """Return ``node`` edges with the same connected components as all ``fingerprint`` pairs within ``radius`` bits.

    ``points`` must be materialized and have distinct fingerprints. No searched cell exceeds ``max_cell_rows`` rows.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"pivots separate fingerprints only for distances from 0 to {MAX_RADIUS}, not {radius}"
        )
    cells = _partition_by_pivots(points, radius)
    typical_cell_rows = max(cells.count() // 2**_SPARK_SPLIT_LEVELS, _LEAF_ROWS)
    # Fingerprints that vary in only ``radius`` bits cannot be split further.
    row_limit = max(min(_SKEW_FACTOR * typical_cell_rows, max_cell_rows), 2**radius)
    build_forest = partial(_build_spanning_forest, radius=radius)
    return map_groups(
        _split_skewed_cells(cells, radius, row_limit),
        "cell",
        build_forest,
        "node long, root long",
        _LEAF_ROWS,
    )


def _partition_by_pivots(points: DataFrame, radius: int) -> DataFrame:
    split_point = 32 - radius // 2
    cells = points.withColumn("cell", lit(0).cast("long"))
    for pivot in PIVOTS.view(np.int64)[-_SPARK_SPLIT_LEVELS:].tolist():
        distance = bit_count(col("fingerprint").bitwiseXOR(pivot))
        sides = sequence(
            (distance >= split_point + radius).cast("int"),
            (distance >= split_point).cast("int"),
        )
        cells = cells.withColumn("side", explode(sides)).withColumn(
            "cell", 2 * col("cell") + col("side")
        )
    return cells.select("cell", "fingerprint", "node")


def _split_skewed_cells(cells: DataFrame, radius: int, row_limit: int) -> DataFrame:
    """Split cells that exceed ``row_limit``, even if they contain near duplicates that no pivot can separate.

    The bits that vary in a skewed cell are assigned round-robin to ``radius + 1`` masks, so every matching pair agrees
    on at least one mask. Fewer bits vary in each new cell, so the recursion terminates after a few levels.
    """
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    skewed_cells = materialize(
        cells.groupBy("cell")
        .agg(count("*").alias("size"), varying_bits)
        .filter(col("size") > row_limit)
    )
    if skewed_cells.isEmpty():
        return cells
    skewed_cells = broadcast_if_small(skewed_cells)
    masks = skewed_cells.select(
        "cell",
        explode(_round_robin_bit_masks(col("varying"), radius + 1)).alias("mask"),
    )
    new_cell = xxhash64("cell", "mask", col("fingerprint").bitwiseAND(col("mask")))
    subcells = materialize(
        cells.join(masks, "cell").select(new_cell.alias("cell"), "fingerprint", "node")
    )
    return cells.join(skewed_cells, "cell", "anti").union(
        _split_skewed_cells(subcells, radius, row_limit)
    )


def _round_robin_bit_masks(value: Column, num_masks: int) -> Column:
    """Distribute the set bits of ``value`` round-robin across ``num_masks`` masks."""
    single_bits = expr("transform(sequence(0, 63), at -> shiftleft(1L, at))")
    set_bits = F.filter(single_bits, lambda bit: value.bitwiseAND(bit) != 0)

    def build_mask(mask_index: Column) -> Column:
        return aggregate(
            F.filter(set_bits, lambda _, i: i % num_masks == mask_index),
            expr("0L"),
            lambda a, b: a.bitwiseOR(b),
        )

    return transform(sequence(lit(0), lit(num_masks - 1)), build_mask)


def _build_spanning_forest(cells: pa.RecordBatch, radius: int) -> Columns:
    """Build a spanning forest of the matching pairs, so that a dense cluster produces no more edges than nodes."""
    fingerprints, first_indices = np.unique(
        cells["fingerprint"].to_numpy().view(np.uint64), return_index=True
    )
    nodes = cells["node"].to_numpy()[first_indices]
    distance_table = np.bitwise_count(fingerprints[:, None] ^ PIVOTS).astype(np.int8)
    roots = np.arange(len(fingerprints))
    for leaf in _split_into_leaves(distance_table, radius):
        for pairs in find_candidate_pairs(distance_table, leaf, radius):
            distances = np.bitwise_count(
                fingerprints[pairs[:, 0]] ^ fingerprints[pairs[:, 1]]
            )
            roots = union_roots(roots, pairs[distances <= radius])
    is_non_root = roots != np.arange(len(roots))
    return {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}


def _split_into_leaves(distance_table: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Repeatedly split rows at the median of the highest-variance coordinate while doing so reduces comparisons."""
    stack = [np.arange(len(distance_table))]
    while stack:
        rows = stack.pop()
        if len(rows) > _LEAF_ROWS:
            distances = distance_table[
                rows, distance_table[rows].var(axis=0, dtype=np.float32).argmax()
            ]
            split_point = round(np.median(distances)) - radius // 2
            sides = [
                rows[distances < split_point + radius],
                rows[distances >= split_point],
            ]
            if sum(len(side) ** 2 for side in sides) < 0.95 * len(rows) ** 2:
                stack += sides
                continue
        yield rows


def find_candidate_pairs(
    distance_table: np.ndarray, rows: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield the pairs of ``rows`` that are within ``radius`` in every coordinate.

    Each tile is prefiltered on a few high-variance coordinates, and the remaining pairs are checked on all of them.
    """
    top_pivots = np.argsort(distance_table[rows].var(axis=0, dtype=np.float32))[
        -_DENSE_COORDINATES:
    ]
    coordinates = np.ascontiguousarray(distance_table[np.ix_(rows, top_pivots)].T)
    tile_rows = max(_LEAF_ROWS**2 // len(rows), 8)
    for start in range(0, len(rows), tile_rows):
        lower_bounds = np.abs(
            coordinates[:, start : start + tile_rows, None]
            - coordinates[:, None, start:]
        ).max(axis=0)
        pairs = rows[start + np.argwhere(np.triu(lower_bounds <= radius, 1))]
        yield pairs[
            np.abs(distance_table[pairs[:, 0]] - distance_table[pairs[:, 1]]).max(
                axis=1
            )
            <= radius
        ]
