"""Helpers for ragged NumPy arrays, stored as flat values plus offsets marking each row's start and the final end."""

from __future__ import annotations

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each value that differs from its predecessor."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(is_run_start(values))


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of uint64 values into a well-mixed uint64 hash."""
    hashes = left * np.uint64(0x9E3779B97F4A7C15) + right
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes


def resolve_chains(
    successors: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Use pointer jumping to find the tail of each index's chain and the total weight along the path to it.

    A negative successor ends a chain. Each iteration doubles the distance covered.
    """
    tails = np.arange(len(successors))
    pointers = successors.copy()
    totals = weights.copy()
    active = np.flatnonzero(pointers >= 0)
    while len(active):
        targets = pointers[active]
        totals[active] += totals[targets]
        tails[active], pointers[active] = tails[targets], pointers[targets]
        active = active[pointers[active] >= 0]
    return tails, totals
