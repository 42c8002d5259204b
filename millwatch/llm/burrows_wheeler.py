"""Build and merge Burrows-Wheeler transforms (BWTs) of string collections (Holt and McMillan, 2014).

A collection is an array of positive symbols in which 0 terminates each string. Terminators sort by string position
and never match any symbol, so common prefixes cannot cross string boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from millwatch.llm.arrays import is_run_start, lengths_to_row_indices


class BurrowsWheelerTransform(NamedTuple):
    """The preceding symbol and start offset of each suffix, in sorted suffix order."""

    preceding: np.ndarray
    suffixes: np.ndarray


def transform(symbols: np.ndarray) -> BurrowsWheelerTransform:
    """Compute a shard's BWT and suffix array by prefix doubling. The shard must have under two million symbols."""
    is_terminator = symbols == 0
    keys = np.where(
        is_terminator,
        np.cumsum(is_terminator),
        symbols.astype(np.int64) + is_terminator.sum(),
    )
    prefix_length = 1
    while True:
        order = _stable_argsort(keys)
        is_new_rank = is_run_start(keys[order])
        if is_new_rank.all():
            return BurrowsWheelerTransform(symbols[order - 1], order)
        ranks = np.zeros(len(symbols) + prefix_length, np.int64)
        ranks[order] = np.cumsum(is_new_rank) - 1
        keys = ranks[:-prefix_length] * len(symbols) + ranks[prefix_length:]
        prefix_length *= 2


def merge(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge BWTs up to ``depth`` symbols, returning the interleave and the longest common prefix (LCP) array.

    The interleave gives the source shard of each row in the merged BWT. If it is correct for the first ``h``
    symbols of all suffixes, one LF-mapping step makes it correct for ``h + 1`` without reading or re-sorting
    any suffix. Rows that have not yet been separated form a block, and the iteration that separates two adjacent
    rows determines their LCP length (Egidi and Manzini, 2017).
    """
    concatenated = np.concatenate(transforms)
    interleave = lengths_to_row_indices([len(bwt) for bwt in transforms]).astype(
        np.min_scalar_type(len(transforms))
    )
    terminator_shards = interleave[concatenated == 0]
    block_ids = np.zeros(len(concatenated), np.int32)
    lcp = np.zeros(len(concatenated), np.int32)
    for _ in range(depth):
        preceding = apply_interleave(concatenated, interleave)
        order = _stable_argsort(preceding)
        interleave = interleave[order]
        interleave[: len(terminator_shards)] = terminator_shards
        is_block_start = is_run_start(preceding[order]) | is_run_start(block_ids[order])
        is_block_start[: len(terminator_shards)] = True
        if is_block_start.all():
            break
        block_ids = np.cumsum(is_block_start, dtype=np.int32)
        lcp += ~is_block_start
    return interleave, lcp


def apply_interleave(concatenated: np.ndarray, interleave: np.ndarray) -> np.ndarray:
    """Reorder concatenated per-shard values into merged order."""
    merged = np.empty_like(concatenated)
    merged[np.argsort(interleave, kind="stable")] = concatenated
    return merged


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return stable sort indices. Sorting keys with their index in the low bits is several times faster than argsort."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        raise ValueError("the shard is too large")
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )
