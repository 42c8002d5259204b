import random

import numpy as np
import pytest

from millwatch.llm.pivots import PIVOTS, find_hamming_edges, find_candidate_pairs
from millwatch.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.brute_force import reference_connected_components, reference_simhash
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    random_text,
    collect_sorted_tuples,
)


def test_near_duplicate_groups_match_brute_force(spark):
    rows = [
        (n, random_text(n % 12, 400) + " Extra" * (n % 5) + f" {n % 40}")
        for n in range(100)
    ] + make_edge_case_rows(100)
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    close_pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = reference_connected_components(fingerprints, close_pairs)
    groups = find_near_duplicate_groups(documents(spark, rows)).collect()
    actual = [
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in groups
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id, _ in rows
    )
    assert any(
        fingerprints[doc_id] != fingerprints[group]
        for doc_id, group in component_ids.items()
    )


@pytest.mark.parametrize("radius, cell_rows", [(2, 150), (3, 20_000)])
def test_hamming_edges_preserve_connectivity_across_cells_and_in_dense_clusters(
    spark, radius, cell_rows
):
    rng = random.Random(radius)
    fingerprints = {rng.getrandbits(64) for _ in range(700)}
    for fingerprint in list(fingerprints):
        fingerprints.add(
            fingerprint
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints |= {
        0x9D2C5680A1B3C7E5 ^ (rng.getrandbits(64) & 0x8111111111111113)
        for _ in range(900)
    }
    fingerprints = np.array(sorted(fingerprints), np.uint64)
    close_pairs = np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    ).tolist()
    points_df = spark.createDataFrame(
        list(enumerate(fingerprints.view(np.int64).tolist())),
        "node long, fingerprint long",
    )
    edges = find_hamming_edges(points_df, radius, cell_rows).collect()
    assert reference_connected_components(
        range(len(fingerprints)), edges
    ) == reference_connected_components(range(len(fingerprints)), close_pairs)


def test_pivots_are_equidistant():
    assert set(np.bitwise_count(PIVOTS[:, None] ^ PIVOTS)[np.triu_indices(64, 1)]) == {
        32
    }


def test_pivot_filter_prunes_distant_pairs_and_keeps_close_pairs():
    fingerprints = np.random.default_rng(0).integers(2**64, size=500, dtype=np.uint64)
    fingerprints[1], fingerprints[3] = fingerprints[0] ^ np.uint64(0b101), fingerprints[
        2
    ] ^ np.uint64(1 << 63)
    pivot_distances = np.bitwise_count(fingerprints[:, None] ^ PIVOTS).astype(np.int8)
    assert np.concatenate(
        list(find_candidate_pairs(pivot_distances, np.arange(500), radius=2))
    ).tolist() == [[0, 1], [2, 3]]


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    a, b, c = (random_text(seed, 50) for seed in range(3))
    docs_df = documents(
        spark, [(1, a), (1, a), (2, a), (3, None), (4, ""), (5, b), (5, c), (6, c)]
    )
    deduplicated_df = drop_near_duplicates(
        docs_df.selectExpr("*", "map(1, 2) AS unordered")
    )
    assert deduplicated_df.columns == [*docs_df.columns, "unordered"]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (1, a),
        (3, None),
        (5, min(b, c)),
    ]


def test_no_documents(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
