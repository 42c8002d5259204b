"""Remove all but the first occurrence of repeated passages using recompression (Jeż, 2016).

Each recompression round collapses every run of equal symbols into one symbol, then merges every adjacent pair of a
*left* symbol and a *right* symbol. Whether a symbol is left or right depends only on its hash and the round, and a
pair's hash depends only on the hashes of its two symbols. All tasks therefore compute the same hashes without a shared
dictionary, and Spark can run all rounds in one stage.

Identical passages compress identically except at their boundaries, where a symbol may pair with the surrounding text.
The symbols in between are the passage's *interior*. A window's anchor (see ``repeats``) is its longest interior symbol
across all rounds. A shared anchor identifies a candidate duplicate, which is then verified with full window hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millwatch.llm import repeats
from millwatch.llm.arrays import (
    hash_pairs,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    lengths_to_row_indices,
)
from millwatch.llm.portions import Columns, map_chunks
from millwatch.llm.texts import split_bytes, split_words

_LENGTH_BITS = 5


def remove_repeated_passages(documents: DataFrame, window_words: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also occurs earlier in the input.

    Occurrences are ordered by ``doc_id``, then by position in the document. For each input row, returns ``doc_id``,
    ``n_words``, ``n_removed``, ``removed`` (spans of word indices) and the remaining ``text`` with its original spacing.
    Texts shorter than a window are unchanged, null text is treated as empty, and there is no maximum text length.
    Rows with the same id and text count as one document and each receive its result; different texts with the same id
    are ordered by hash. Other columns are ignored, and empty input produces empty output.
    """
    if window_words < 1:
        raise ValueError("a window has at least one word")
    texts = repeats.select_keyed_texts(documents)
    anchoring = InteriorSymbolAnchoring(window_words)
    segment_candidates = repeats.find_duplicate_candidates(
        repeats.split_into_segments(texts, anchoring)
    )

    # Groups with the same anchor may share some windows, so compare the first segment of each group window by window.
    representatives = repeats.filter_candidate_segments(
        segment_candidates.kinds
    ).select("first.*", "windows")
    texts_to_verify = repeats.with_runs(texts, representatives, "inner")
    window_candidates = repeats.find_duplicate_candidates(
        map_chunks(
            texts_to_verify,
            partial(_fingerprint_windows, naming=anchoring),
            repeats.SEGMENT_SCHEMA,
        )
    )

    texts_with_runs = repeats.with_runs(
        texts,
        _find_duplicate_runs(segment_candidates).union(
            _find_duplicate_runs(window_candidates)
        ),
        "left",
    )
    output_schema = f"doc_id long, n_words long, n_removed long, removed {repeats.SPANS_TYPE}, text string"
    return map_chunks(
        texts_with_runs, partial(_remove_words, window=window_words), output_schema
    )


@dataclass(frozen=True)
class InteriorSymbolAnchoring:
    """Word-level ``repeats.Anchoring`` implementation based on recompression."""

    window: int

    @property
    def gap(self) -> int:
        """The maximum gap, in windows, between runs of the same anchor that are merged into one segment.

        A symbol can be the anchor both before and after a longer symbol that contains it. Without a gap, those two
        runs would be flagged as candidate duplicates of each other.
        """
        return self.window

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return (
            np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
                words.codes
            ],
            words.offsets,
        )

    def anchors(self, symbols: np.ndarray) -> np.ndarray:
        return longest_interior_symbols(symbols, self.window)

    def contents(
        self, symbols: np.ndarray, starts: np.ndarray, window_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes = self.window_names(symbols)[concat_ranges(starts, window_counts)]
        positional_hashes = hash_pairs(
            hashes, concat_ranges(0, window_counts).view(np.uint64)
        )
        sorted_keys = np.sort(
            lengths_to_row_indices(window_counts).view(np.uint64) << 32 | hashes >> 32
        )
        periodic = np.zeros(len(starts), bool)
        periodic[sorted_keys[~is_run_start(sorted_keys)] >> 32] = True
        return (
            np.add.reduceat(positional_hashes, lengths_to_offsets(window_counts)[:-1]),
            periodic,
        )

    def window_names(self, symbols: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash per window: the sum of its symbol hashes, each times an odd weight for its position."""
        if len(symbols) < self.window:
            return symbols[:0]
        weights = [
            xxhash.xxh3_64_intdigest(str(position).encode(), seed) | 1
            for position in range(self.window)
        ]
        return sliding_window_view(symbols, self.window) @ np.array(weights, np.uint64)


def longest_interior_symbols(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return each window's longest interior symbol, with its length in the high bits and its hash in the low bits.

    A run collapses to the hash of its symbol regardless of run length, so a run that extends beyond a window does not
    affect the symbols inside it. Runs of different lengths are distinguished later, during verification.
    """
    lengths = np.ones(len(hashes), np.uint64)
    longest = np.zeros(len(hashes) - window + 1, np.uint64)
    active_windows = np.arange(len(longest))
    low = active_windows
    high = active_windows + (window - 1)
    for level in count(1):
        is_start = is_run_start(hashes)
        index_map = np.cumsum(is_start) - 1
        hashes = hashes[is_start]
        lengths = lengths[is_start]
        low = index_map[low]
        high = index_map[high]

        # Every interior symbol eventually becomes part of one at an end of the interior, so only check the ends.
        packed = (
            np.minimum(lengths, 2**_LENGTH_BITS - 1) << (64 - _LENGTH_BITS)
            | hashes >> _LENGTH_BITS
        )
        longest[active_windows] = np.maximum(
            longest[active_windows], np.maximum(packed[low], packed[high])
        )

        is_left = hash_pairs(hashes + np.uint64(level), hashes).view(np.int64) < 0
        low = low + ~is_left[low]
        high = high - is_left[high]
        remaining = np.flatnonzero(low <= high)
        if not len(remaining):
            return longest
        hashes, lengths, index_map = _compress_pairs(hashes, lengths, is_left)
        active_windows = active_windows[remaining]
        low = index_map[low[remaining]]
        high = index_map[high[remaining]]


def _find_duplicate_runs(candidates: repeats.DuplicateCandidates) -> DataFrame:
    duplicate_groups = candidates.kinds.filter("first != last").select(
        *repeats.SEGMENT_GROUP_KEY, "first"
    )
    duplicates = candidates.stretches.join(
        duplicate_groups, repeats.SEGMENT_GROUP_KEY
    ).filter(repeats.place() != col("first"))
    return duplicates.select(*repeats.TEXT_KEY, "start", "windows")


def _compress_pairs(
    hashes: np.ndarray, lengths: np.ndarray, is_left: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge left-right pairs and return the next level's hashes, lengths and old-to-new index mapping."""
    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    hashes[pair_starts] = hash_pairs(hashes[pair_starts], hashes[pair_starts + 1])
    lengths[pair_starts] += lengths[pair_starts + 1]
    keep_mask = np.ones(len(hashes), bool)
    keep_mask[pair_starts + 1] = False
    keep_indices = np.flatnonzero(keep_mask)
    return hashes[keep_indices], lengths[keep_indices], np.cumsum(keep_mask) - 1


def _fingerprint_windows(
    chunk: pa.RecordBatch, naming: InteriorSymbolAnchoring
) -> Columns:
    """Expand each row's runs into single-window segments, each with two independent hashes."""
    symbols, offsets = naming.read(chunk["text"])
    rows, runs = repeats.flatten_runs(chunk)
    rows, starts = np.repeat(rows, runs["windows"]), concat_ranges(
        runs["start"], runs["windows"]
    )
    anchors, content_hashes = (
        naming.window_names(symbols, seed)[offsets[rows] + starts] for seed in (0, 1)
    )
    return {
        **repeats.take_text_keys(chunk, rows),
        "start": starts,
        "windows": np.ones_like(starts),
        "anchor": anchors.view(np.int64),
        "content": content_hashes.view(np.int64),
        "periodic": np.zeros(len(starts), bool),
    }


def _remove_words(chunk: pa.RecordBatch, window: int) -> Columns:
    data, offsets = split_bytes(chunk["text"])
    in_word = (data != 32) & ((data < 9) | (data > 13))
    follows_boundary = np.concatenate([[True], ~in_word])
    follows_boundary[offsets] = True
    word_starts = np.append(np.flatnonzero(in_word & follows_boundary[:-1]), len(data))
    first_word_indices = np.searchsorted(word_starts, offsets)

    removed_spans = list(repeats.covered_spans(chunk, window))
    texts = chunk["text"].cast(pa.large_binary()).to_pylist()
    for row, spans in enumerate(removed_spans):
        if spans:
            byte_spans = (
                word_starts[first_word_indices[row] + np.array(spans)] - offsets[row]
            )
            texts[row] = repeats.without_spans(texts[row], byte_spans.tolist())
    return {
        "doc_id": chunk["doc_id"],
        "n_words": np.diff(first_word_indices),
        "n_removed": [
            sum(end - start for start, end in spans) for spans in removed_spans
        ],
        "removed": removed_spans,
        "text": texts,
    }
