"""k-nearest-neighbour classification by TF-IDF cosine similarity, with probability calibration of the votes."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from millwatch.llm.block_max import BlockMaxIndex, SparseVector
from millwatch.llm.terms import TermCounts

_MAX_EVIDENCE_EXAMPLES = 3
# Weight of the term that pools all of a text's words, multiplied by the square root of the word count.
_POOLED_WEIGHT = 0.5
# Added to a neighbour's cosine distance, so that an exact match gets the highest weight without dividing by zero.
_DISTANCE_FLOOR = 0.25
# Calibration prior, which dominates when there are few examples and takes the votes at face value.
_PRIOR_COEFFICIENTS = np.array([-2.0, 0.0, 2.0, -2.0])
_ALL_CLEAN_COEFFICIENTS = np.array([-1000.0, -1000.0, 0.0, 0.0])


class Example(NamedTuple):
    doc_id: int
    is_toxic: bool
    fold: int
    content: TermCounts


class NeighbourVotes(NamedTuple):
    """Weighted vote totals per class, plus the nearest neighbours' ids, cosine similarities and toxic fractions."""

    toxic: float
    clean: float
    evidence: list[tuple[int, float, float]]


class KnnClassifier:
    """A kNN classifier. Examples with identical vectors share one index row, which votes with all their labels."""

    def __init__(
        self, examples: Sequence[Example], term_weights: np.ndarray, num_neighbours: int
    ):
        self._term_weights = term_weights
        self._neighbours = num_neighbours
        examples_by_vector = defaultdict(list)
        for example in examples:
            if vector := self.vector(example.content):
                examples_by_vector[_index_sort_key(vector)].append(example)
        groups = [examples_by_vector[key] for key in sorted(examples_by_vector)]
        self._index = BlockMaxIndex(
            [self.vector(group[0].content) for group in groups], len(term_weights) + 1
        )
        self._ids = np.array(
            [min(member.doc_id for member in group) for group in groups], np.int64
        )
        self._toxic_shares = np.array(
            [sum(member.is_toxic for member in group) / len(group) for group in groups]
        )
        self._sizes = np.array([len(group) for group in groups], np.int64)

    def vector(self, term_counts: TermCounts) -> SparseVector | None:
        """Return the L2-normalised TF-IDF vector with the pooled term last, or None if all term weights are zero."""
        weights = (1 + np.log(term_counts.counts)) * self._term_weights[
            term_counts.terms
        ]
        if not weights.any():
            return None
        terms = np.append(term_counts.terms[weights > 0], len(self._term_weights))
        weights = np.append(
            weights[weights > 0], _POOLED_WEIGHT * math.sqrt(term_counts.words)
        )
        return SparseVector(terms, weights / np.sqrt(weights @ weights))

    def vote(self, term_counts: TermCounts) -> NeighbourVotes:
        """Return the nearest neighbours' weighted votes. A text with no weighted terms gets no votes."""
        vector = self.vector(term_counts)
        if vector is None:
            return NeighbourVotes(0.0, 0.0, [])
        rows, similarities = self._index.nearest(vector, self._neighbours)
        group_sizes = self._sizes[rows]
        toxic_fractions = self._toxic_shares[rows]
        remaining_neighbours = self._neighbours - (np.cumsum(group_sizes) - group_sizes)
        weights = (
            np.clip(remaining_neighbours, 0, group_sizes)
            * similarities**2
            / (1 - similarities + _DISTANCE_FLOOR)
        )
        evidence = zip(
            *(
                values[:_MAX_EVIDENCE_EXAMPLES].tolist()
                for values in (self._ids[rows], similarities, toxic_fractions)
            )
        )
        return NeighbourVotes(
            float(weights @ toxic_fractions),
            float(weights @ (1 - toxic_fractions)),
            list(evidence),
        )


def fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling to (toxic, clean) ``votes`` by Newton's method. With no toxic labels, the fit predicts 0."""
    if not labels.any():
        return _ALL_CLEAN_COEFFICIENTS
    features = _calibration_features(votes)
    signs = np.where(labels, -1, 1)

    def loss(coefficients: np.ndarray) -> float:
        return (
            np.logaddexp(0, signs * (features @ coefficients)).sum()
            + ((coefficients - _PRIOR_COEFFICIENTS) ** 2).sum() / 2
        )

    coefficients = _PRIOR_COEFFICIENTS
    while True:
        predicted = predict_probabilities(votes, coefficients)
        hessian = (features.T * predicted * (1 - predicted)) @ features + np.eye(
            len(coefficients)
        )
        step = np.linalg.solve(
            hessian,
            features.T @ (predicted - labels) + coefficients - _PRIOR_COEFFICIENTS,
        )
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        if np.abs(step).max() < 1e-6:
            return coefficients
        coefficients = coefficients - step


def predict_probabilities(votes: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Return the toxicity probability for each row of (toxic, clean) ``votes``."""
    return np.exp(
        -np.logaddexp(0, -(_calibration_features(votes) * coefficients).sum(axis=1))
    )


def _calibration_features(votes: np.ndarray) -> np.ndarray:
    """Build the feature matrix. The many texts without votes get a separate intercept so they do not bias the fit."""
    has_votes = votes.any(axis=1)
    return np.column_stack([~has_votes, has_votes, np.log1p(votes)])


def _index_sort_key(vector: SparseVector) -> tuple:
    """Order by top term, then pooled weight, so similar vectors share blocks and other blocks' bounds stay low."""
    top_term = vector.terms[vector.weights[:-1].argmax()]
    return (
        top_term,
        vector.weights[-1],
        tuple(vector.terms.tolist()),
        tuple(vector.weights.tolist()),
    )
