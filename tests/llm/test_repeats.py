import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest

from millwatch.llm import burrows_wheeler, repeats
from millwatch.llm.recompression import (
    InteriorSymbolAnchoring,
    longest_interior_symbols,
    remove_repeated_passages,
)
from millwatch.llm.suffix_dedup import remove_repeated_bytes
from millwatch.llm.texts import normalize_whitespace
from tests.llm.brute_force import without_repeated_bytes, remove_repeated_words
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, random_text


def make_repetitive_rows():
    """Build exact duplicates, near duplicates, and substrings of one passage with lengths close to the window sizes."""
    rng = random.Random(0)
    passage = random_text(77, 90)
    texts = [random_text(n % 4, 200) for n in range(8)] + [
        random_text(1, 200).replace(f"w{n}", "\nx", 2) for n in range(1, 9)
    ]
    for n in range(60):
        start = rng.randrange(150)
        texts.append(
            f"{random_text(100 + n, n)}{passage[start : start + rng.randrange(100, 330)]}\t{random_text(200 + n, 9)}"
        )
    texts += [f"{random_text(50, 45)} {n} " * 3 for n in range(2)] + [
        random_text(60, 900, vocabulary=1),
        "ab " * 67 + "ab",
    ]
    texts += ["<" + "q" * 199, "q" * 199 + ">", "<" + "z" * 200, "z" * 200 + ">"]
    return [(500 - 7 * n, text) for n, text in enumerate(texts)] + make_edge_case_rows(
        1000
    )


@pytest.mark.parametrize("window", [20, 2])
def test_passage_deduplication_matches_brute_force(spark, window):
    rows = make_repetitive_rows()
    cleaned = remove_repeated_passages(documents(spark, rows), window).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, row.text.encode().split())
        for row in cleaned
    ]
    assert sort_rows(actual) == remove_repeated_words(rows, window)


def test_passage_deduplication_matches_brute_force_on_small_vocabulary(spark):
    rng = random.Random(2)
    rows = [
        (n, " ".join(rng.choices("abc", [9, 1 + n % 9, n % 2], k=rng.randrange(400))))
        for n in range(90)
    ]
    cleaned = remove_repeated_passages(documents(spark, rows), 14).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, row.text.encode().split())
        for row in cleaned
    ]
    assert sort_rows(actual) == remove_repeated_words(rows, 14)


def test_text_without_repeats_has_few_duplicate_candidates(spark):
    texts_df = repeats.select_keyed_texts(documents(spark, [(1, random_text(1, 9000))]))
    segments_df = repeats.split_into_segments(texts_df, InteriorSymbolAnchoring(20))
    assert 1000 < segments_df.count() < 2000
    assert repeats.find_duplicate_candidates(segments_df).stretches.count() < 5


def test_preserves_whitespace_and_handles_texts_with_same_id_separately(spark):
    rows = [(1, "a b c"), (2, " x\n\na  b\tc\ny  z "), (2, "p q r s a b c")]
    cleaned = remove_repeated_passages(documents(spark, rows), 3).collect()
    assert sorted((row.text, row.removed) for row in cleaned) == [
        (" x\n\ny  z ", [(1, 4)]),
        ("a b c", []),
        ("p q r s ", [(4, 7)]),
    ]


def test_normalize_whitespace_collapses_only_ascii_whitespace(spark):
    df = spark.createDataFrame(
        [("\n a\t\x0b\x0c\r b\xa0c\nd ",), (" \n",), ("e\tf",)], "text string"
    )
    assert [text for (text,) in df.select(normalize_whitespace("text")).collect()] == [
        "a b\xa0c d",
        "",
        "e f",
    ]


@pytest.mark.parametrize("window, max_witnesses", [(200, 4096), (23, 3)])
def test_byte_deduplication_matches_brute_force(spark, window, max_witnesses):
    rows = make_repetitive_rows()
    cleaned = remove_repeated_bytes(
        documents(spark, rows), window, max_witnesses
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, row.n_removed, len(row.removed), bytes(row.kept))
        for row in cleaned
    ]
    assert sort_rows(actual) == sort_rows(without_repeated_bytes(rows, window))


def test_high_frequency_passage_is_fully_deduplicated(spark):
    passage = random_text(5, 70)
    rows = [
        (
            n,
            f"{random_text(n + 10, 40)}{passage * (n % 3 == 0)}{random_text(n + 1000, 40)}",
        )
        for n in range(450)
    ]
    cleaned = remove_repeated_bytes(documents(spark, rows), max_witnesses=20).collect()
    actual = [
        (row.doc_id, row.n_bytes, row.n_removed, len(row.removed), bytes(row.kept))
        for row in cleaned
    ]
    assert sort_rows(actual) == sort_rows(without_repeated_bytes(rows, 200))


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_no_documents(spark, remove):
    assert remove(documents(spark, [])).count() == 0


@pytest.mark.parametrize("alphabet", [2, 3, 1000])
def test_window_anchor_is_independent_of_context(alphabet):
    rng = np.random.default_rng(alphabet)
    symbols = rng.choice(rng.integers(2**64, size=alphabet, dtype=np.uint64), 400)
    isolated_anchors = [
        longest_interior_symbols(symbols[start : start + 20], 20)[0]
        for start in range(381)
    ]
    assert longest_interior_symbols(symbols, 20).tolist() == isolated_anchors


def test_merged_bwt_matches_bwt_of_concatenated_shards():
    rng = random.Random(1)
    shards = [
        [[*rng.choices([1, 2], k=rng.randrange(9)), 0] for _ in range(6)]
        for _ in range(3)
    ]
    shards = [np.concatenate(strings) for strings in shards]
    transforms = [burrows_wheeler.transform(shard).preceding for shard in shards]
    symbols = np.concatenate(shards)
    interleave, lcp = burrows_wheeler.merge(transforms, depth=10)

    text = "".join(map(str, symbols))
    suffixes = sorted((text[start:].split("0")[0], start) for start in range(len(text)))
    merged = burrows_wheeler.apply_interleave(np.concatenate(transforms), interleave)
    assert merged.tolist() == [symbols[start - 1] for _, start in suffixes]
    assert lcp[1:].tolist() == [
        len(commonprefix([a, b])) for (a, _), (b, _) in pairwise(suffixes)
    ]
