"""Pack document pieces into training sequences with best-fit vector bin packing (after Panigrahy et al., 2011).

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of its pieces' squared
lengths when attention is masked at document boundaries. Pieces are placed longest first. Among the sequences with
room in all three dimensions, a piece goes to the one that minimises the weighted norm of the residual capacity.

Pieces are hash-partitioned into fixed-size shards, and each shard is packed in one task. Only lengths are sent to
Python, never token ids. A shard of thousands of pieces packs almost as tightly as the full dataset would.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from millwatch.llm.portions import Columns, map_groups
from millwatch.llm.staging import broadcast_if_small, materialize

_SEQUENCES_PER_SHARD = 2**32


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits. ``attention`` is a fraction of the cost of a single full-length piece.

    ``weights`` scale the three residuals in the norm. The defaults aim to minimise the number of sequences: tokens
    dominate, and the other two break ties between sequences that are about equally full.
    """

    tokens: int = 2048
    documents: int = 512
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)


def pack(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    shard_pieces: int = 16_384,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``. Pieces in a sequence are contiguous from offset 0.

    Existing columns with those two names are replaced, and all others are preserved. Duplicate rows are placed
    separately, and rows with a null ``length`` are dropped. Ties go to the sequence that was opened first. A piece
    that exceeds the attention limit gets its own sequence, and one that exceeds the token limit raises an error.
    Empty input produces an empty result.
    """
    valid_pieces = pieces.drop("sequence_id", "offset").filter(
        col("length").isNotNull()
    )
    # A surrogate key distinguishes duplicate rows. Materializing it keeps it stable across task retries.
    numbered = materialize(
        valid_pieces.select(
            monotonically_increasing_id().alias("serial"), struct("*").alias("row")
        )
    )
    shard = pmod(xxhash64("serial"), lit(numbered.count() // shard_pieces + 1))
    demands = numbered.select(shard.alias("shard"), "serial", "row.length")
    pack_shard = partial(_pack_shard, capacity=capacity)
    placements = materialize(
        map_groups(
            demands, "shard", pack_shard, "serial long, sequence_id long, offset long"
        )
    )
    return numbered.join(broadcast_if_small(placements), "serial").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_documents`` output into ``ids``, ``doc_ids`` and ``lengths`` per ``sequence_id``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequence_columns = {
        "ids": ids,
        "doc_ids": col("parts.doc_id"),
        "lengths": col("parts.length"),
    }
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .withColumns(sequence_columns)
        .drop("parts")
    )


class SequenceBins:
    """Tracks the residual capacity of each sequence in a shard."""

    def __init__(self, capacity: SequenceCapacity):
        self._empty = np.array(
            [
                capacity.tokens,
                capacity.documents,
                capacity.attention * capacity.tokens**2,
            ],
            float,
        )
        self._scales = np.array(capacity.weights) / self._empty**2
        self._residuals = np.empty((3, 0))
        self._count = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the best-fitting sequence and return the sequence index and the piece's offset."""
        if not 0 <= length <= self._empty[0]:
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        demand = np.array([length, 1, length * length], float)
        candidate_bins = np.flatnonzero(self._residuals[0, : self._count] >= length)
        remaining = self._residuals.take(candidate_bins, axis=1) - demand[:, None]
        norms = np.where(
            remaining.min(axis=0) >= 0, self._scales @ (remaining * remaining), np.inf
        )
        best_bin = (
            int(candidate_bins[norms.argmin()])
            if norms.min(initial=np.inf) < np.inf
            else self._open()
        )
        offset = int(self._empty[0] - self._residuals[0, best_bin])
        self._residuals[:, best_bin] -= demand
        return best_bin, offset

    def _open(self) -> int:
        if self._count == self._residuals.shape[1]:
            self._residuals = np.hstack(
                [self._residuals, np.tile(self._empty[:, None], self._count + 1)]
            )
        self._count += 1
        return self._count - 1


def _pack_shard(demands: pa.RecordBatch, capacity: SequenceCapacity) -> Columns:
    demands = demands.sort_by([("length", "descending"), ("serial", "ascending")])
    bins = SequenceBins(capacity)
    bin_indices, offsets = np.array(
        [bins.place(length) for length in demands["length"].to_pylist()]
    ).T
    sequence_ids = demands["shard"].to_numpy() * _SEQUENCES_PER_SHARD + bin_indices
    return {"serial": demands["serial"], "sequence_id": sequence_ids, "offset": offsets}
