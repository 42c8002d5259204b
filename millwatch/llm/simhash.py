"""Near-duplicate document detection with SimHash (Charikar, 2002), using the pivot distance tables in ``pivots``.

Texts are read once; all later steps operate on narrow rows of two or three numbers per document.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct

from millwatch.llm.pivots import find_hamming_edges
from millwatch.llm.portions import Columns, map_chunks
from millwatch.llm.staging import broadcast_if_small, materialize
from millwatch.llm.texts import select_texts, with_shingle_hashes, exclude_ids
from millwatch.operators.components import connected_components


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` for each row.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, after ASCII lowercasing.
    Ties resolve to 0. A text that is null or has no words has a fingerprint of 0.
    """
    shingle_hashes = with_shingle_hashes(select_texts(documents), shingle_words).drop(
        "text"
    )
    return map_chunks(shingle_hashes, _simhash_chunk, "doc_id long, fingerprint long")


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest id in the
    connected component. Fingerprints are deduplicated before the search. Null texts and texts with no words form one
    group. Rows with the same id each get a result and belong to the same component. Other columns are ignored, and
    empty input produces empty output.
    """
    fingerprints = materialize(compute_fingerprints(documents, shingle_words))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    doc_nodes = materialize(fingerprints.join(nodes, "fingerprint"))
    edges = materialize(find_hamming_edges(nodes, max_distance)).union(
        _build_same_id_edges(doc_nodes)
    )
    doc_components = doc_nodes.join(connected_components(edges), "node", "left")
    return doc_components.select(
        "doc_id", "fingerprint", coalesce("component", "node").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the full row with the smallest id in each near-duplicate group, breaking ties by row sort order."""
    groups = materialize(
        find_near_duplicate_groups(documents, shingle_words, max_distance)
    )
    is_canonical = col("doc_id") == col("component_id")
    tied_ids = materialize(
        groups.filter(is_canonical)
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .select("doc_id")
    )
    unique_canonical_docs = exclude_ids(
        documents, groups.filter(~is_canonical).select("doc_id").union(tied_ids)
    )
    return unique_canonical_docs.union(_deduplicate_by_id(documents, tied_ids))


def _simhash_chunk(chunk: pa.RecordBatch) -> Columns:
    hashes = chunk["hashes"].values.to_numpy().view(np.uint8).reshape(-1, 8)
    majority_bits = np.zeros((len(chunk), 64), bool)
    for row, (start, end) in enumerate(pairwise(chunk["hashes"].offsets.to_pylist())):
        bits = np.unpackbits(hashes[start:end]).reshape(-1, 64)
        majority_bits[row] = bits.sum(axis=0, dtype=np.uint32) > (end - start) // 2
    return {
        "doc_id": chunk["doc_id"],
        "fingerprint": np.packbits(majority_bits).view(np.int64),
    }


def _build_same_id_edges(doc_nodes: DataFrame) -> DataFrame:
    """Build edges between different texts that share a ``doc_id``."""
    node_ranges = doc_nodes.groupBy("doc_id").agg(
        F.min("node").alias("least"), F.max("node").alias("greatest")
    )
    multi_node_ids = materialize(node_ranges.filter("least < greatest"))
    return doc_nodes.join(broadcast_if_small(multi_node_ids), "doc_id").select(
        "node", "least"
    )


def _deduplicate_by_id(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return one full row per id in the materialized ``ids``. Rows are compared as strings to support any column type."""
    keyed_rows = documents.select(col("doc_id").cast("long"), struct("*").alias("row"))
    first_row = min_by("row", col("row").cast("string")).alias("row")
    return (
        keyed_rows.join(broadcast_if_small(ids), "doc_id")
        .groupBy("doc_id")
        .agg(first_row)
        .select("row.*")
    )
