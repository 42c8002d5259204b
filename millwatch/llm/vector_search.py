"""Exact top-k inner-product search by columnar branch and bound (after de Vries et al., 2002).

Candidates are hash-partitioned into tiles and queries into blocks. Each (block, tile) pair is processed in one task,
so neither side is broadcast or has to fit in memory. Tiles use a columnar layout with one array per dimension. Scores
are accumulated a few dimensions at a time, starting with the query's largest-magnitude components. The remaining
dimensions can add at most the product of the two residual norms, so candidates whose upper bound cannot reach the
top k are pruned before the next dimensions are processed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from millwatch.llm.arrays import concat_ranges, lengths_to_row_indices
from millwatch.llm.portions import Columns, map_groups

_DIMENSIONS_PER_BLOCK = 8


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` computed element-wise as ``floor(embedding * scale)``.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_valid = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_valid).select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    tile_rows: int = 8192,
    query_rows: int = 8192,
) -> DataFrame:
    """Find the top ``k`` candidates for each query by inner product, excluding the query's own id.

    Returns ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``. Both inputs need a ``vec_id`` and an integer
    ``vector``; rows where either is null are dropped, and other columns are ignored. Ties go to the smaller id. Shorter
    vectors, including empty ones, are zero-padded, and duplicate ids keep their smallest vector. A query with fewer
    than ``k`` candidates returns all of them, or no rows if there are none. Fails if scores could overflow a long.
    """
    num_tiles = candidates.count() // tile_rows + 1
    num_blocks = queries.count() // query_rows + 1
    query_side = _prepare_vectors(queries).withColumns(
        {
            "block": _hash_bucket(num_blocks),
            "tile": _explode_buckets(num_tiles),
            "asks": lit(True),
        }
    )
    candidate_side = _prepare_vectors(candidates).withColumns(
        {
            "block": _explode_buckets(num_blocks),
            "tile": _hash_bucket(num_tiles),
            "asks": lit(False),
        }
    )
    combined = query_side.unionByName(candidate_side).withColumn(
        "meeting", col("block") * num_tiles + col("tile")
    )
    tile_results = map_groups(
        combined,
        "meeting",
        partial(_search_tile, k=k),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed.dropna().groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_buckets))


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_buckets - 1)))


def _search_tile(rows: pa.RecordBatch, k: int) -> Columns:
    """Find the top ``k`` candidates in one tile for each query in one block."""
    ids = rows["vec_id"].to_numpy()
    is_query = rows["asks"].to_numpy(zero_copy_only=False)
    matrix = _to_dimension_major(rows["vector"])
    tile = np.ascontiguousarray(matrix[:, ~is_query])
    tile_ids = ids[~is_query]
    sq_norms = np.einsum("ij,ij->j", tile, tile)
    results = {"query_id": [], "vec_id": [], "score": []}
    for query_id, query in zip(ids[is_query].tolist(), matrix[:, is_query].T):
        candidates, scores = branch_and_bound(
            query, tile, sq_norms, np.flatnonzero(tile_ids != query_id), k
        )
        top_k = np.lexsort((tile_ids[candidates], -scores))[:k]
        results["query_id"] += [query_id] * len(top_k)
        results["vec_id"] += tile_ids[candidates[top_k]].tolist()
        results["score"] += scores[top_k].tolist()
    return results


def _to_dimension_major(vectors: pa.ListArray) -> np.ndarray:
    """Build a matrix with one row per dimension, using int32 if every inner product safely fits and int64 otherwise."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((lengths.max(), len(vectors)), np.int64)
    matrix[concat_ranges(0, lengths), lengths_to_row_indices(lengths)] = (
        vectors.flatten().to_numpy()
    )
    max_sq_norm = np.einsum("ij,ij->j", matrix, matrix, dtype=np.float64).max()
    if max_sq_norm >= 2**62:
        raise OverflowError(
            "inner products of these vectors may not fit a long; use a smaller scale"
        )
    return matrix.astype(np.int32) if max_sq_norm < 2**30 else matrix


def branch_and_bound(
    query: np.ndarray,
    tile: np.ndarray,
    sq_norms: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``candidates`` that may rank in the top ``k``, including ties, and their scores.

    ``candidates`` are column indices into ``tile``, and ``sq_norms`` holds each column's squared norm. The pruning
    threshold is the lowest full score among the ``k`` candidates with the best partial scores, and never decreases.
    """
    dimension_order = np.argsort(-np.abs(query))
    scores = np.zeros(len(candidates), tile.dtype)
    residual_sq_norms = sq_norms[candidates]
    query_residual_sq_norm = int(query @ query)
    threshold = -np.inf
    for start in range(0, len(query), _DIMENSIONS_PER_BLOCK):
        dimensions = dimension_order[start : start + _DIMENSIONS_PER_BLOCK]
        block = np.stack([tile[dim].take(candidates) for dim in dimensions])
        weights = query[dimensions]
        scores += np.einsum("i,ij->j", weights, block)
        residual_sq_norms -= np.einsum("ij,ij->j", block, block)
        query_residual_sq_norm -= int(weights @ weights)
        if len(candidates) > k:
            threshold = max(
                threshold,
                (query @ tile[:, candidates[np.argpartition(scores, -k)[-k:]]]).min(),
            )
            # Cauchy-Schwarz bound, slightly inflated so that floating-point error cannot prune a tie.
            max_gain = np.sqrt(
                residual_sq_norms * (query_residual_sq_norm * (1 + 1e-12))
            ).astype(np.int64)
            viable = np.flatnonzero(scores + max_gain >= threshold)
            candidates, scores, residual_sq_norms = (
                candidates[viable],
                scores[viable],
                residual_sq_norms[viable],
            )
    return candidates, scores
