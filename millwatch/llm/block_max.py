"""Exact top-k cosine search in a block-max inverted index (based on Ding and Suel, 2011)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from millwatch.llm.arrays import concat_ranges, lengths_to_row_indices, run_starts

BLOCK_ROWS = 64
_INITIAL_BLOCKS = 4


class SparseVector(NamedTuple):
    """Term ids in ascending order and their positive weights."""

    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """Inverted index with posting lists split at shared row boundaries into blocks that store their maximum weight."""

    def __init__(self, vectors: Sequence[SparseVector], term_count: int):
        terms = np.concatenate(
            [np.empty(0, np.int64), *(vector.terms for vector in vectors)]
        )
        term_order = np.argsort(terms, kind="stable")
        self._rows = lengths_to_row_indices(
            np.array([len(vector.terms) for vector in vectors], int)
        )[term_order]
        self._weights = np.concatenate(
            [np.empty(0), *(vector.weights for vector in vectors)]
        )[term_order]
        self._block_count = len(vectors) // BLOCK_ROWS + 1

        starts = run_starts(
            terms[term_order] * self._block_count + self._rows // BLOCK_ROWS
        )
        self._posting_offsets = np.append(starts, len(terms))
        self._blocks, self._maxima = self._rows[
            starts
        ] // BLOCK_ROWS, np.maximum.reduceat(self._weights, starts)
        self._term_offsets = np.searchsorted(
            terms[term_order][starts], np.arange(term_count + 1)
        )

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows and scores by positive inner product, descending, with ties broken by lowest row.

        Block maxima give an upper bound on the score of any row in a block. Blocks are scored in descending order of
        that bound, and those that cannot reach the current ``k``-th score are pruned without reading their postings.
        """
        starts = self._term_offsets[query.terms]
        counts = self._term_offsets[query.terms + 1] - starts
        posting_blocks = concat_ranges(starts, counts)
        query_weights = np.repeat(query.weights, counts)
        upper_bounds = np.bincount(
            self._blocks[posting_blocks],
            query_weights * self._maxima[posting_blocks],
            self._block_count,
        )
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]

        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = _INITIAL_BLOCKS
        while len(pending):
            batch_rows, batch_scores = self._score(
                pending[:batch_size],
                posting_blocks,
                query_weights,
                scores[-1] if len(rows) == k else 0,
            )
            rows = np.concatenate([rows, batch_rows])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 8 * batch_size
            if len(rows) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return rows, scores

    def _score(
        self,
        blocks: np.ndarray,
        posting_blocks: np.ndarray,
        query_weights: np.ndarray,
        min_score: float,
    ) -> tuple[np.ndarray, ...]:
        """Return the rows in ``blocks`` with a positive score of at least ``min_score``, and their exact scores."""
        slots = np.full(self._block_count, -1)
        slots[blocks] = np.arange(len(blocks))
        slots = slots[self._blocks[posting_blocks]]
        slots, posting_blocks, query_weights = (
            values[slots >= 0] for values in (slots, posting_blocks, query_weights)
        )
        lengths = (
            self._posting_offsets[posting_blocks + 1]
            - self._posting_offsets[posting_blocks]
        )
        postings = concat_ranges(self._posting_offsets[posting_blocks], lengths)
        score_indices = (
            np.repeat(slots * BLOCK_ROWS, lengths) + self._rows[postings] % BLOCK_ROWS
        )
        scores = np.bincount(
            score_indices, np.repeat(query_weights, lengths) * self._weights[postings]
        )
        score_indices = np.flatnonzero((scores > 0) & (scores >= min_score))
        return (
            blocks[score_indices // BLOCK_ROWS] * BLOCK_ROWS
            + score_indices % BLOCK_ROWS,
            scores[score_indices],
        )
