import numpy as np
import pytest

from millwatch.llm.vector_search import branch_and_bound, quantize, top_inner_products
from tests.llm.corpus import sort_rows, collect_sorted_tuples

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("spread", [2, 10**7])
def test_top_inner_products_match_brute_force_across_tiles(spark, spread):
    vectors = np.random.default_rng(0).integers(-spread, spread + 1, (300, 19))
    vectors[100:200], vectors[10] = vectors[0], 0
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, vector array<long>"
    )
    expected = []
    for query_id in range(0, 300, 10):
        ranked = sorted(
            (-int(vectors[query_id] @ vectors[vec_id]), vec_id)
            for vec_id in range(300)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:5], 1)
        ]
    actual_df = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, tile_rows=70, query_rows=12
    )
    assert collect_sorted_tuples(actual_df) == sort_rows(expected)


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan")]),
        (7, [float("-inf")]),
        (None, [9.0]),
    ]
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0, 8.0]),
        *invalid_rows,
    ]
    vectors_df = quantize(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).selectExpr(
            "*", "1 AS vector", "2 AS score"
        )
    )
    actual_df = top_inner_products(vectors_df.filter("vec_id IN (0, 5)"), vectors_df, 5)
    assert collect_sorted_tuples(actual_df) == [
        (0, 1, 1, 256 * 128),
        (0, 2, 2, 0),
        (0, 3, 3, -256),
    ]
    assert top_inner_products(vectors_df, vectors_df.limit(0), 5).count() == 0
    assert top_inner_products(vectors_df.limit(0), vectors_df, 5).count() == 0


def test_branch_and_bound_prunes_candidates_outside_top_k():
    tile = np.random.default_rng(1).integers(-100, 100, (64, 2000))
    remaining_candidates, _ = branch_and_bound(
        tile[:, 0], tile, (tile**2).sum(axis=0), np.arange(1, 2000), 5
    )
    assert set(remaining_candidates) == set(np.argsort(tile[:, 0] @ tile)[-6:-1])
