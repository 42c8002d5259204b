"""Distinguish random tokens, such as keys, from words and identifiers.

A token's encoding is inferred from its characters, and statistical tests check whether they could have been drawn
uniformly and independently from that alphabet. Fisher's method combines the p-values into one *surprisal* score.
Random tokens have low scores, and the threshold is calibrated on the corpus for each encoding and length band.
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Sequence
from functools import cache

import numpy as np

from millwatch.llm.arrays import lengths_to_row_indices

# Alphabets, ordered from smallest to largest.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}
# Lower bounds of the length bands. Tokens are compared with others in the same band.
LENGTH_BANDS = (20, 24, 32, 48, 64, 128)
# Surprisal is binned in steps of 0.25, and the last bin holds all higher values.
NUM_SCORE_BINS = 120

# An encoding and a length band.
Stratum = tuple[str, int]

# Small alphabets require a digit, because a letters-only token is far more likely to be a word than a random string.
_ENCODING_PATTERNS = {
    name: re.compile(
        ("(?=.*[0-9])" if len(alphabet) < 62 else "") + f"[{re.escape(alphabet)}]+"
    )
    for name, alphabet in ENCODINGS.items()
}
_NUM_SIMULATED_TOKENS = 5000
_MAX_RECALL = 0.998
_erfc = np.vectorize(math.erfc, otypes=[float])


def get_stratum(token: str) -> Stratum:
    encoding = next(
        name for name, pattern in _ENCODING_PATTERNS.items() if pattern.fullmatch(token)
    )
    return encoding, max(band for band in LENGTH_BANDS if band <= len(token))


def score_tokens(tokens: Sequence[str]) -> list[tuple[Stratum, int]]:
    """Return each token's stratum and binned surprisal score."""
    strata = [get_stratum(token) for token in tokens]
    rows_by_encoding = defaultdict(list)
    for i, (encoding, _) in enumerate(strata):
        rows_by_encoding[encoding].append(i)
    scores = np.zeros(len(tokens), int)
    for encoding, rows in rows_by_encoding.items():
        scores[rows] = _surprisal_scores(
            [tokens[row] for row in rows], ENCODINGS[encoding]
        )
    return list(zip(strata, scores.tolist()))


def find_score_threshold(
    stratum: Stratum, score_counts: np.ndarray, false_discovery_rate: float
) -> int:
    """Return the highest score to report as random, given a stratum's token count per score.

    Simulated random tokens of this encoding and length give the null distribution. Assuming all tokens in the lowest
    bins are random gives the expected number of random tokens up to any other score, as in Storey (2002). Any excess
    beyond sampling noise counts as false discoveries. Short tokens among many similar words therefore get a lower
    threshold than long ones.
    """
    cumulative_counts = np.cumsum(score_counts)
    null_cdf = _null_score_cdf(stratum)
    median_bin = np.searchsorted(null_cdf, 0.5)
    odds = np.maximum(null_cdf / null_cdf[median_bin] - 1, 0)
    false_discoveries = (
        cumulative_counts
        - cumulative_counts[median_bin] * (1 + odds)
        - 2 * np.sqrt(cumulative_counts * odds)
    )
    within_fdr = (false_discoveries <= false_discovery_rate * cumulative_counts)[
        : np.searchsorted(null_cdf, _MAX_RECALL) + 1
    ]
    return int(np.flatnonzero(within_fdr).max())


def run_randomness_tests(tokens: Sequence[str], alphabet: str) -> dict[str, np.ndarray]:
    """Return the p-value of each test for each token."""
    lengths = np.array([len(token) for token in tokens])
    alphabet_size = len(alphabet)
    ranks = np.zeros(128, np.int64)
    ranks[list(alphabet.encode())] = np.arange(alphabet_size)
    values = ranks[np.frombuffer("".join(tokens).encode(), np.uint8)]
    rows = lengths_to_row_indices(lengths)
    char_classes = np.array(
        [char.isdigit() + 2 * char.isupper() + 3 * char.islower() for char in alphabet]
    )
    phonetic_classes = np.unique(
        2 * char_classes + [char in "aeiouAEIOU" for char in alphabet],
        return_inverse=True,
    )[1]

    def uniformity_p_values(categories: np.ndarray) -> np.ndarray:
        """Run a chi-squared test over character categories, using the Wilson-Hilferty approximation."""
        expected = np.outer(lengths, np.bincount(categories) / alphabet_size)
        observed = np.bincount(
            rows * expected.shape[1] + categories[values], minlength=expected.size
        )
        statistic = ((observed.reshape(expected.shape) - expected) ** 2 / expected).sum(
            axis=1
        )
        dof = categories.max()
        variance = 2 / (9 * dof)
        return (
            _erfc((np.cbrt(statistic / dof) - 1 + variance) / math.sqrt(2 * variance))
            / 2
        )

    def adjacent_pair_p_values(
        terms: np.ndarray, mean: float, variance: float
    ) -> np.ndarray:
        """Run a two-sided z-test on a sum with one term per pair of adjacent characters."""
        total = np.bincount(rows[1:], terms * (rows[1:] == rows[:-1]), len(tokens))
        return _erfc(
            np.abs(total - (lengths - 1) * mean) / np.sqrt(2 * (lengths - 1) * variance)
        )

    p_same_pair, p_same_triple = (
        ((np.bincount(char_classes) / alphabet_size) ** power).sum() for power in (2, 3)
    )
    runs_variance = p_same_pair * (1 - p_same_pair) + 2 * (
        p_same_triple - p_same_pair**2
    )
    standardized = (values - (alphabet_size - 1) / 2) / math.sqrt(
        (alphabet_size**2 - 1) / 12
    )
    return {
        "symbol_uniformity": uniformity_p_values(np.arange(alphabet_size)),
        "class_uniformity": uniformity_p_values(phonetic_classes),
        "runs": adjacent_pair_p_values(
            np.diff(char_classes[values]) != 0, 1 - p_same_pair, runs_variance
        ),
        "serial_correlation": adjacent_pair_p_values(
            standardized[1:] * standardized[:-1], 0, 1
        ),
    }


def _surprisal_scores(tokens: Sequence[str], alphabet: str) -> np.ndarray:
    surprisal = -sum(
        np.log(np.maximum(p_values, 1e-300))
        for p_values in run_randomness_tests(tokens, alphabet).values()
    )
    return np.minimum(4 * surprisal, NUM_SCORE_BINS - 1).astype(int)


@cache
def _null_score_cdf(stratum: Stratum) -> np.ndarray:
    """Estimate the score CDF of uniformly random tokens by simulation."""
    alphabet = ENCODINGS[stratum[0]]
    length = stratum[1]
    samples = np.random.default_rng(0).choice(
        np.frombuffer(alphabet.encode(), np.uint8), (_NUM_SIMULATED_TOKENS, length)
    )
    scores = _surprisal_scores([row.tobytes().decode() for row in samples], alphabet)
    return (
        np.cumsum(np.bincount(scores, minlength=NUM_SCORE_BINS)) / _NUM_SIMULATED_TOKENS
    )
