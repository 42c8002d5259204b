"""Remove every occurrence of long repeated byte strings (Lee et al., 2022) by merging Burrows-Wheeler transforms.

A single transform of the whole corpus would shuffle all of its bytes in each refinement round. Instead, suffixes are
partitioned by the minimizer of their first ``min_bytes`` bytes, which serves as their anchor (see ``repeats``).
Suffixes with a common prefix that long always land in the same partition, so partitions are merged independently:
segments are distributed round-robin across shards, each shard is transformed, and interleave refinement finds the
intervals of repeated suffixes.

Only those intervals cause bytes to be removed, and a segment that is alone in its partition has none. For each group of
duplicate segments, only the first and last are merged, as *representatives*, and their results apply to the whole group.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, col, inline

from millwatch.llm import burrows_wheeler, repeats
from millwatch.llm.arrays import (
    hash_pairs,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
)
from millwatch.llm.portions import Columns, map_groups, map_chunks
from millwatch.llm.repeats import SEGMENT_GROUP_KEY, TEXT_KEY
from millwatch.llm.staging import broadcast_if_small, materialize, stage_briefly
from millwatch.llm.texts import split_bytes

_EXCERPT_SCHEMA = (
    "doc_id long, edition int, base int, text binary, anchor long, content long"
)
_GROUP_RUN_SCHEMA = "anchor long, content long, offset int, windows int"
# Sized so that each merge fits in the CPU cache.
_EXCERPTS_PER_MERGE = 96
_SHARD_BYTES = 1 << 15
_MAX_SYMBOL_BYTES = 40
_SLACK_DIVISOR = 16


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 200, max_witnesses: int = 1024
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that also occurs elsewhere in the input.

    For each input row, returns ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (merged byte spans) and the ``kept``
    bytes, which may be cut mid-character. Texts shorter than ``min_bytes`` are unchanged, null text is treated as empty,
    and there is no maximum text length. Rows with the same id and text count as one document rather than as duplicates,
    and each receive its result. Other columns are ignored, and empty input produces empty output.

    ``max_witnesses`` only bounds task memory: if a minimizer has more representatives than this, its segments are
    repartitioned by longer minimizers.
    """
    if min_bytes < 1:
        raise ValueError("a repeated string has at least one byte")
    texts = repeats.select_keyed_texts(documents)
    texts_with_runs = repeats.with_runs(
        texts,
        _find_repeated_runs(texts, min_bytes, min_bytes * 3 // 4, max_witnesses),
        "left",
    )
    output_schema = f"doc_id long, n_bytes long, n_removed long, removed {repeats.SPANS_TYPE}, kept binary"
    return map_chunks(
        texts_with_runs, partial(_remove_bytes, window=min_bytes), output_schema
    )


def _find_repeated_runs(
    texts: DataFrame, window: int, slack: int, max_witnesses: int
) -> DataFrame:
    """Find the runs of repeated windows in each text, using minimizers of ``window - slack`` bytes."""
    candidates = repeats.find_duplicate_candidates(
        repeats.split_into_segments(texts, _MinimizerAnchoring(window, slack))
    )
    representatives = candidates.kinds.select(
        *SEGMENT_GROUP_KEY, "windows", inline(array_distinct(array("first", "last")))
    )
    source_texts = repeats.with_runs(texts, representatives, "inner").dropDuplicates(
        TEXT_KEY
    )
    with stage_briefly(
        map_chunks(
            source_texts, partial(_extract_excerpts, window=window), _EXCERPT_SCHEMA
        )
    ) as excerpts:
        group_runs = materialize(
            _find_runs_by_group(excerpts, window, slack, max_witnesses)
        )
    segment_runs = candidates.stretches.drop("windows").join(
        group_runs, SEGMENT_GROUP_KEY
    )
    return segment_runs.select(
        *TEXT_KEY, (col("start") + col("offset")).alias("start"), "windows"
    )


def _find_runs_by_group(
    excerpts: DataFrame, window: int, slack: int, max_witnesses: int
) -> DataFrame:
    """Find the runs of repeated windows in each segment group from the excerpts of its representatives."""

    def merge_by_anchor(df: DataFrame) -> DataFrame:
        return map_groups(
            df,
            "anchor",
            partial(_merge_excerpts, window=window),
            _GROUP_RUN_SCHEMA,
            _EXCERPTS_PER_MERGE,
        )

    # With zero slack, segments with the same anchor differ only in length, so each anchor has few groups.
    if not slack:
        return merge_by_anchor(excerpts)
    skewed_anchors = materialize(
        excerpts.groupBy("anchor").count().filter(col("count") > max_witnesses)
    )
    if skewed_anchors.isEmpty():
        return merge_by_anchor(excerpts)
    skewed_anchors = broadcast_if_small(skewed_anchors)
    skewed_excerpts = materialize(
        excerpts.join(skewed_anchors, "anchor", "semi").hint("rebalance")
    )
    runs = _find_repeated_runs(
        skewed_excerpts.drop(*SEGMENT_GROUP_KEY),
        window,
        slack // _SLACK_DIVISOR,
        max_witnesses,
    )
    skewed_runs = runs.join(skewed_excerpts, TEXT_KEY).select(
        *SEGMENT_GROUP_KEY, col("start").alias("offset"), "windows"
    )
    return merge_by_anchor(excerpts.join(skewed_anchors, "anchor", "anti")).union(
        materialize(skewed_runs)
    )


@dataclass(frozen=True)
class _MinimizerAnchoring:
    """Byte-level ``repeats.Anchoring`` that uses the minimum hash of a window's ``window - slack``-byte substrings."""

    window: int
    slack: int
    # Segments must not overlap, or the merge would count the same window twice.
    gap = 0

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return split_bytes(texts)

    def anchors(self, symbols: np.ndarray) -> np.ndarray:
        hashes = _sliding_reduce(
            symbols.astype(np.uint64), self.window - self.slack, hash_pairs
        )
        return _sliding_reduce(hashes, self.slack + 1, np.minimum)

    def contents(
        self, symbols: np.ndarray, starts: np.ndarray, window_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's content hash and whether it may contain duplicate windows.

        If two windows of a segment are identical, the substring where all its windows overlap occurs in it again.
        """
        text, window = symbols.tobytes(), self.window
        ends = starts + window_counts + (window - 1)
        segments = [
            text[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        periodic = [
            segment[-window:window] in segment[len(segment) - window + 1 :]
            for segment in segments
        ]
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, segments), np.uint64
        ), np.array(periodic, bool)


def _sliding_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values with ``combine``, in a logarithmic number of passes."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_excerpts(chunk: pa.RecordBatch, window: int) -> Columns:
    """Extract the bytes of each run as a separate text, with ``base`` set to its offset in the document."""
    data, offsets = split_bytes(chunk["text"])
    rows, runs = repeats.flatten_runs(chunk)
    starts = offsets[rows] + runs["start"]
    ends = starts + runs["windows"] + (window - 1)
    text = data.tobytes()
    return {
        **repeats.take_text_keys(chunk, rows),
        "base": chunk["base"].to_numpy()[rows] + runs["start"],
        "text": [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        **{name: runs[name] for name in SEGMENT_GROUP_KEY},
    }


def _merge_excerpts(excerpts: pa.RecordBatch, window: int) -> Columns:
    # This order spreads excerpts with the same anchor across shards, so a shard's suffixes diverge early and sort fast.
    excerpts = excerpts.sort_by([(name, "ascending") for name in SEGMENT_GROUP_KEY])
    data, offsets = split_bytes(excerpts["text"])
    is_repeated = find_repeated_windows(data, offsets, window)
    is_first_in_group = is_run_start(excerpts["content"].to_numpy())
    output_mask = is_repeated & np.repeat(is_first_in_group, np.diff(offsets))

    is_boundary = np.diff(output_mask, prepend=False, append=False)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    run_indices = np.flatnonzero(output_mask[boundaries[:-1]])
    starts = boundaries[run_indices]
    ends = boundaries[run_indices + 1]
    rows = np.searchsorted(offsets, starts, "right") - 1
    group_keys = {name: excerpts[name].take(rows) for name in SEGMENT_GROUP_KEY}
    return {**group_keys, "offset": starts - offsets[rows], "windows": ends - starts}


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the positions in a batch of short texts whose next ``window`` bytes also occur elsewhere.

    The transforms use multi-byte symbols, so only a few refinement rounds are needed to cover a window. Each text is
    encoded once per byte alignment, so there is still a suffix starting at every byte.
    """
    width = max(size for size in range(1, _MAX_SYMBOL_BYTES + 1) if window % size == 0)
    symbols = np.append(_encode_ngrams(data, width) + 1, np.int32(0))
    shard_count = min(len(data) // _SHARD_BYTES + 2, len(offsets) - 1)
    transforms, suffix_starts = [], []
    for shard in range(shard_count):
        positions = _strided_positions(
            offsets[:-1][shard::shard_count], offsets[1:][shard::shard_count], width
        )
        bwt, suffix_array = burrows_wheeler.transform(symbols[positions])
        transforms.append(bwt)
        suffix_starts.append(positions[suffix_array])

    interleave, lcp = burrows_wheeler.merge(transforms, window // width)
    continues_interval = lcp == window // width
    in_interval = continues_interval | np.append(continues_interval[1:], False)
    is_repeated = np.zeros(len(data), bool)
    is_repeated[
        burrows_wheeler.apply_interleave(np.concatenate(suffix_starts), interleave)[
            in_interval
        ]
    ] = True
    return is_repeated


def _encode_ngrams(data: np.ndarray, width: int) -> np.ndarray:
    ngrams = np.lib.stride_tricks.sliding_window_view(data, width).copy()
    binary_ngrams = pa.Array.from_buffers(
        pa.binary(width), len(ngrams), [None, pa.py_buffer(ngrams)]
    )
    return binary_ngrams.dictionary_encode().indices.to_numpy()


def _strided_positions(starts: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """Return each text's symbol positions for all ``width`` byte alignments, ending each sequence with a -1 sentinel."""
    sequence_starts = (starts[:, None] + np.arange(width)).ravel()
    lengths = np.maximum(np.repeat(ends, width) - sequence_starts, 0) // width + 1
    positions = np.repeat(sequence_starts, lengths) + width * concat_ranges(0, lengths)
    positions[lengths_to_offsets(lengths)[1:] - 1] = -1
    return positions


def _remove_bytes(chunk: pa.RecordBatch, window: int) -> Columns:
    removed_spans = list(repeats.covered_spans(chunk, window))
    texts = chunk["text"].cast(pa.large_binary()).to_pylist()
    return {
        "doc_id": chunk["doc_id"],
        "n_bytes": [len(text) for text in texts],
        "n_removed": [
            sum(end - start for start, end in spans) for spans in removed_spans
        ],
        "removed": removed_spans,
        "kept": list(map(repeats.without_spans, texts, removed_spans)),
    }
