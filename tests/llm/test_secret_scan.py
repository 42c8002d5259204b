"""All credentials in this module are synthetic test data."""

import hashlib
import random

import numpy as np
import pytest

from millwatch.llm import randomness
from tests.llm.corpus import documents


def random_strings(encoding, length, count):
    rng = random.Random(f"{encoding} {length}")
    return [
        "".join(rng.choices(randomness.ENCODINGS[encoding], k=length))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "test, token",
    [
        ("symbol_uniformity", "7c7c77cc7cc777c7cc7c7cc77c7c7c7c"),
        ("runs", "1a7d3f0b9c5e2b8f4a6d1e9c3b7a0f5d"),
        ("serial_correlation", "00112233445566778899aabbccddeeff"),
    ],
)
def test_each_randomness_test_rejects_its_pattern_but_few_random_tokens(test, token):
    p_values = randomness.run_randomness_tests(
        [token, *random_strings("hex", 32, 2000)], randomness.ENCODINGS["hex"]
    )[test]
    assert p_values[0] < 1e-4
    assert 0.02 < (p_values[1:] < 0.05).mean() < 0.08


def test_many_non_random_tokens_lower_score_threshold():
    stratum = ("base62", 24)
    counts = np.bincount(
        [
            score_bin
            for _, score_bin in randomness.score_tokens(random_strings(*stratum, 1000))
        ],
        minlength=randomness.NUM_SCORE_BINS,
    )
    baseline_threshold = randomness.find_score_threshold(stratum, counts, 0.05)
    assert counts[: baseline_threshold + 1].sum() >= 990
    counts[baseline_threshold - 10 :] += 300
    assert (
        randomness.find_score_threshold(stratum, counts, 0.05)
        == baseline_threshold - 11
    )
