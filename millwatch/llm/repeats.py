"""Shared utilities for finding repeated windows of words or bytes.

Each window is assigned an *anchor* that depends only on its content, so identical windows have the same anchor wherever
they occur. Adjacent windows usually share an anchor, and a run of them forms a *segment*: one narrow row with no text.

* A segment is a duplicate *candidate* if it shares its anchor with another segment or is *periodic*, meaning its own
  windows may be identical. All other segments contain no repeated windows and are filtered out.
* Candidates with the same anchor and 64-bit content hash are duplicates and form a *segment group*. Regardless of a
  group's size, the text of one or two members is enough to compare it with other groups.

Every step is a partial aggregation or a join that Spark can split on skewed keys, so a passage may occur in any
fraction of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
    when,
)

from millwatch.llm.arrays import (
    is_run_start,
    concat_ranges,
    lengths_to_row_indices,
    run_starts,
)
from millwatch.llm.portions import Columns, map_chunks
from millwatch.llm.staging import materialize, stage_briefly
from millwatch.llm.texts import select_texts

# A text is a document, or an excerpt starting at offset ``base``. ``edition`` distinguishes texts that share an id.
TEXT_KEY = ["doc_id", "edition", "base"]
SEGMENT_GROUP_KEY = ["anchor", "content"]
SEGMENT_SCHEMA = "doc_id long, edition int, base int, start int, windows int, anchor long, content long, periodic boolean"
SPANS_TYPE = "array<struct<start long, end long>>"
MAX_SEGMENT_WINDOWS = 256

_BLOCK_WINDOWS = 1 << 15


class Anchoring(Protocol):
    """Strategy for assigning anchors and hashes to a text's sliding windows of ``window`` symbols.

    A segment continues if its anchor recurs within ``gap`` windows, so segments can overlap when ``gap`` is nonzero.
    """

    window: int
    gap: int

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated symbols of ``texts`` and each text's offsets into that array."""

    def anchors(self, symbols: np.ndarray) -> np.ndarray:
        """Return the anchor of each window."""

    def contents(
        self, symbols: np.ndarray, starts: np.ndarray, window_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's content hash and whether it may contain duplicate windows."""


class DuplicateCandidates(NamedTuple):
    """Segments that may contain repeated windows (``stretches``) and their segment groups (``kinds``).

    Each group records the position of its ``first`` and ``last`` occurrence.
    """

    stretches: DataFrame
    kinds: DataFrame


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    return select_texts(documents).select(
        "doc_id", F.hash("text").alias("edition"), lit(0).alias("base"), "text"
    )


def split_into_segments(texts: DataFrame, anchoring: Anchoring) -> DataFrame:
    return map_chunks(
        texts, partial(_segment_chunk, anchoring=anchoring), SEGMENT_SCHEMA
    )


def find_duplicate_candidates(segments: DataFrame) -> DuplicateCandidates:
    """Drop segments that cannot contain a repeated window, and group the rest by anchor and content hash."""
    with stage_briefly(segments) as staged_segments:
        candidates = materialize(filter_candidate_segments(staged_segments))
    grouped = candidates.groupBy(*SEGMENT_GROUP_KEY, "windows", "periodic")
    return DuplicateCandidates(
        candidates,
        materialize(
            grouped.agg(F.min(place()).alias("first"), F.max(place()).alias("last"))
        ),
    )


def filter_candidate_segments(materialized_df: DataFrame) -> DataFrame:
    """Keep the segments, or segment groups, that share their anchor with another or are periodic."""
    candidate_count = F.sum(when(col("periodic"), 2).otherwise(1)).alias("contenders")
    candidate_anchors = materialize(
        materialized_df.groupBy("anchor")
        .agg(candidate_count)
        .filter("contenders > 1")
        .select("anchor")
    )
    # The distinct anchors are evenly distributed and much the smaller side, so hash join to avoid sorting the segments.
    return materialized_df.join(
        candidate_anchors.hint("shuffle_hash"), "anchor", "semi"
    )


def place() -> Column:
    """Return a segment's start position as a struct that sorts earlier positions first."""
    return struct(*TEXT_KEY, "start")


def with_runs(texts: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """Add a sorted ``runs`` array to each text. The array's size is bounded by the text's length."""
    run_struct = struct(*[name for name in runs.columns if name not in TEXT_KEY])
    runs_by_text = runs.groupBy(*TEXT_KEY).agg(
        sort_array(collect_set(run_struct)).alias("runs")
    )
    return texts.join(materialize(runs_by_text), TEXT_KEY, how).withColumn(
        "runs", coalesce("runs", array())
    )


def flatten_runs(chunk: pa.RecordBatch) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten the ``runs`` column added by ``with_runs`` into parent row indices and one array per field."""
    runs = chunk["runs"].flatten()
    fields = {
        field.name: values.to_numpy()
        for field, values in zip(runs.type, runs.flatten())
    }
    return lengths_to_row_indices(chunk["runs"].value_lengths().to_numpy()), fields


def take_text_keys(chunk: pa.RecordBatch, rows: np.ndarray) -> Columns:
    return {name: chunk[name].take(rows) for name in TEXT_KEY}


def covered_spans(
    chunk: pa.RecordBatch, window: int
) -> Iterator[list[tuple[int, int]]]:
    """For each row of ``with_runs`` output, yield the merged symbol spans covered by its runs of windows."""
    rows, runs = flatten_runs(chunk)
    starts = runs["start"].tolist()
    ends = (runs["start"] + runs["windows"] + (window - 1)).tolist()
    for low, high in pairwise(
        np.searchsorted(rows, np.arange(len(chunk) + 1)).tolist()
    ):
        spans = []
        for start, end in zip(starts[low:high], ends[low:high]):
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], max(spans[-1][1], end))
            else:
                spans.append((start, end))
        yield spans


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    return b"".join(
        text[start:end]
        for (_, start), (end, _) in pairwise([(0, 0), *spans, (len(text), 0)])
    )


class _Runs(NamedTuple):
    """Runs of windows that share an anchor, located by row index and chunk-relative symbol positions."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray

    def take(self, indexer: np.ndarray) -> _Runs:
        return _Runs(*(values[indexer] for values in self))


def _segment_chunk(chunk: pa.RecordBatch, anchoring: Anchoring) -> Columns:
    symbols, offsets = anchoring.read(chunk["text"])
    runs = _find_anchor_runs(symbols, offsets, anchoring)
    runs = _split_long_runs(
        _merge_nearby_runs(runs, anchoring.gap) if anchoring.gap else runs
    )
    window_counts = runs.ends - runs.starts
    content_hashes, periodic = anchoring.contents(symbols, runs.starts, window_counts)
    return {
        **take_text_keys(chunk, runs.rows),
        "start": runs.starts - offsets[runs.rows],
        "windows": window_counts,
        "anchor": runs.anchors.view(np.int64),
        "content": content_hashes.view(np.int64),
        "periodic": periodic,
    }


def _find_anchor_runs(
    symbols: np.ndarray, offsets: np.ndarray, anchoring: Anchoring
) -> _Runs:
    """Split windows into runs at anchor changes and text boundaries, excluding windows that cross into the next text."""
    change_points, anchors = _anchor_changes(symbols, anchoring)
    boundaries = np.sort(np.concatenate([change_points, offsets]))
    boundaries = boundaries[run_starts(boundaries)]
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    ends = np.minimum(boundaries[1:], offsets[rows + 1] - anchoring.window + 1)
    non_empty = np.flatnonzero(boundaries[:-1] < ends)
    starts = boundaries[non_empty]
    return _Runs(
        rows[non_empty],
        starts,
        ends[non_empty],
        anchors[np.searchsorted(change_points, starts, "right") - 1],
    )


def _merge_nearby_runs(runs: _Runs, max_gap: int) -> _Runs:
    """Merge runs of the same anchor that are at most ``max_gap`` windows apart. Runs in between are also kept."""
    runs = runs.take(np.argsort(runs.anchors, kind="stable"))
    is_start = is_run_start(runs.anchors) | is_run_start(runs.rows)
    is_start[1:] |= runs.starts[1:] - runs.ends[:-1] > max_gap
    merged = runs.take(is_start)._replace(ends=runs.ends[np.roll(is_start, -1)])
    return merged.take(np.argsort(merged.starts))


def _split_long_runs(runs: _Runs) -> _Runs:
    """Split long runs to bound the text length of a segment. Long runs only occur in periodic text."""
    part_counts = -((runs.starts - runs.ends) // MAX_SEGMENT_WINDOWS)
    parts = runs.take(lengths_to_row_indices(part_counts))
    starts = parts.starts + MAX_SEGMENT_WINDOWS * concat_ranges(0, part_counts)
    return parts._replace(
        starts=starts, ends=np.minimum(parts.ends, starts + MAX_SEGMENT_WINDOWS)
    )


def _anchor_changes(
    symbols: np.ndarray, anchoring: Anchoring
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and new value of each anchor change. Works in blocks to bound memory use on long texts."""
    change_points = [np.empty(0, np.int64)]
    values = [np.empty(0, np.uint64)]
    for start in range(0, len(symbols) - anchoring.window + 1, _BLOCK_WINDOWS):
        anchors = anchoring.anchors(
            symbols[start : start + _BLOCK_WINDOWS + anchoring.window - 1]
        )
        block_changes = run_starts(anchors)
        change_points.append(start + block_changes)
        values.append(anchors[block_changes])
    keep_indices = run_starts(np.concatenate(values))
    return (
        np.concatenate(change_points)[keep_indices],
        np.concatenate(values)[keep_indices],
    )
