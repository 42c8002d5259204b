"""Term extraction and feature selection for toxicity classification."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    desc,
    log,
    row_number,
    substring,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from millwatch.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)
from millwatch.llm.portions import SMALL_CHUNK_BYTES, Columns, map_chunks
from millwatch.llm.staging import materialize
from millwatch.llm.texts import split_words

FOLDS = 4

# Word prefixes also count as terms, so inflections missing from the training examples still match.
_STEM_LENGTHS = (3, 5, 7)
# A discriminative term must be more than this many times as frequent in toxic examples as in clean ones.
_MIN_LIFT = 2
# One count column per fold and label, indexed by ``2 * fold + toxic``.
_LABEL_FOLD_COLUMNS = [
    f"{label}_{fold}" for fold in range(FOLDS) for label in ("clean", "toxic")
]


class TermCounts(NamedTuple):
    """Sparse term frequencies for one text: sorted vocabulary indices, their counts and the total word count."""

    terms: np.ndarray
    counts: np.ndarray
    words: int


class Vocabulary(NamedTuple):
    """Selected terms and their per-fold weights.

    ``weights[fold]`` is positive for the terms selected with that fold held out; ``weights[FOLDS]`` uses all folds.
    """

    terms: pa.Array
    weights: np.ndarray


class _Occurrences(NamedTuple):
    """Sparse document-term matrix. ``rows``, ``terms`` and ``counts`` are parallel arrays sorted by row, then term."""

    vocabulary: pa.Array
    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    words_per_text: np.ndarray


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> list[TermCounts]:
    occurrences = _count_occurrences(texts, vocabulary)
    bounds = pairwise(
        np.searchsorted(occurrences.rows, np.arange(len(texts) + 1)).tolist()
    )
    return [
        TermCounts(
            occurrences.terms[start:end], occurrences.counts[start:end], word_count
        )
        for (start, end), word_count in zip(bounds, occurrences.words_per_text.tolist())
    ]


def inverse_document_frequencies(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each vocabulary term over all ``texts``."""

    def count_documents(chunk: pa.RecordBatch) -> Columns:
        term_ids, doc_counts = np.unique(
            _count_occurrences(chunk["text"], vocabulary).terms, return_counts=True
        )
        return {"term": term_ids, "documents": doc_counts}

    partial_counts = map_chunks(
        texts, count_documents, "term int, documents long", SMALL_CHUNK_BYTES
    )
    frequencies = np.zeros(len(vocabulary))
    for term_id, doc_count in partial_counts.groupBy("term").sum("documents").collect():
        frequencies[term_id] = doc_count
    return 1 + np.log((1 + texts.count()) / (1 + frequencies))


def select_discriminative_terms(examples: DataFrame, max_terms: int) -> Vocabulary:
    """Select the top ``max_terms`` terms that are significantly more frequent in the ``text`` of ``toxic`` examples.

    To correct for multiple testing, a term's G statistic must reach twice the log of the number of terms tested,
    which rarely happens by chance (Foster and George, 1994). A word and its stems form a redundant group (``twins``)
    if their statistics are identical. Each group shares the weight of a single term, and one term per group is
    selected first when ``max_terms`` is too small for all of them.
    """
    cell = (2 * col("fold") + col("toxic").cast("int")).alias("cell")
    cell_sizes = {
        _LABEL_FOLD_COLUMNS[index]: size
        for index, size in examples.groupBy(cell).count().collect()
    }
    schema = ", ".join(
        ["term string", *(f"{name} int" for name in _LABEL_FOLD_COLUMNS)]
    )
    counts = map_chunks(
        examples.select("text", cell),
        _count_examples_with_terms,
        schema,
        SMALL_CHUNK_BYTES,
    )
    counts = counts.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in _LABEL_FOLD_COLUMNS]
    )
    candidates = materialize(
        counts.filter(sum(col(f"toxic_{fold}") for fold in range(FOLDS)) >= 2)
    )
    threshold = 2 * float(np.log(candidates.count() + 2))

    g_stats = array(
        *[_g_statistic(cell_sizes, held_out_fold) for held_out_fold in range(FOLDS + 1)]
    )
    significant = candidates.select("term", g_stats.alias("strengths")).filter(
        array_max("strengths") >= threshold
    )
    grouped = significant.withColumn(
        "twins", xxhash64(substring("term", 1, min(_STEM_LENGTHS)), "strengths")
    )
    ranked = grouped.withColumn(
        "rank", row_number().over(Window.partitionBy("twins").orderBy(desc("term")))
    )
    top_terms = (
        ranked.orderBy("rank", col("strengths")[FOLDS].desc(), "term")
        .limit(max_terms)
        .toArrow()
    )

    is_selected = (
        np.reshape(top_terms["strengths"].to_pylist(), (-1, FOLDS + 1)).T >= threshold
    )
    _, group_ids, group_sizes = np.unique(
        top_terms["twins"].to_numpy(), return_inverse=True, return_counts=True
    )
    return Vocabulary(
        top_terms["term"].combine_chunks(),
        is_selected / np.sqrt(group_sizes[group_ids]),
    )


def _g_statistic(cell_sizes: dict[str, int], held_out_fold: int) -> Column:
    """Compute the G statistic of a term's toxic rate against the overall rate, excluding one fold.

    Terms whose lift does not exceed ``_MIN_LIFT`` score 0.
    """
    folds = [fold for fold in range(FOLDS) if fold != held_out_fold]
    n_toxic, n_clean = (
        sum(cell_sizes.get(f"{label}_{fold}", 0) for fold in folds)
        for label in ("toxic", "clean")
    )
    toxic_matches, clean_matches = (
        sum(col(f"{label}_{fold}") for fold in folds) for label in ("toxic", "clean")
    )

    def weighted_log_ratio(observed: Column, class_size: int) -> Column:
        observed_to_expected = try_divide(
            observed * (n_toxic + n_clean), (toxic_matches + clean_matches) * class_size
        )
        return zeroifnull(observed * log(observed_to_expected))

    exceeds_min_lift = toxic_matches * n_clean > _MIN_LIFT * clean_matches * n_toxic
    return when(
        exceeds_min_lift,
        2
        * (
            weighted_log_ratio(toxic_matches, n_toxic)
            + weighted_log_ratio(clean_matches, n_clean)
        ),
    ).otherwise(0.0)


def _count_examples_with_terms(chunk: pa.RecordBatch) -> Columns:
    occurrences = _count_occurrences(chunk["text"], None)
    cells = chunk["cell"].to_numpy()[occurrences.rows]
    counts = [
        np.bincount(
            occurrences.terms[cells == cell], minlength=len(occurrences.vocabulary)
        )
        for cell in range(len(_LABEL_FOLD_COLUMNS))
    ]
    return {"term": occurrences.vocabulary, **dict(zip(_LABEL_FOLD_COLUMNS, counts))}


def _count_occurrences(texts: pa.Array, vocabulary: pa.Array | None) -> _Occurrences:
    """Count the terms in ``vocabulary``, or all terms if it is None. Terms are extracted once per distinct word."""
    words = split_words(texts)
    terms, word_ids = _extract_terms(words.vocabulary)
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    term_ids, word_ids = term_ids[term_ids >= 0], word_ids[term_ids >= 0]
    term_ids = term_ids[np.argsort(word_ids, kind="stable")]
    terms_per_word = np.bincount(word_ids, minlength=len(words.vocabulary))

    lengths = terms_per_word[words.codes]
    words_per_text = np.diff(words.offsets)
    rows = np.repeat(lengths_to_row_indices(words_per_text), lengths)
    term_ids = term_ids[
        concat_ranges(lengths_to_offsets(terms_per_word)[words.codes], lengths)
    ]
    packed_keys, counts = np.unique(rows << 32 | term_ids, return_counts=True)
    return _Occurrences(
        vocabulary, packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts, words_per_text
    )


def _extract_terms(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercase alphanumeric tokens in ``words`` and their stems, with each term's source word index."""
    token_lists = pc.split_pattern_regex(pc.utf8_lower(words), r"[^\p{L}\p{M}\p{N}]+")
    tokens = token_lists.flatten().cast(pa.string())
    word_ids = lengths_to_row_indices(token_lists.value_lengths().to_numpy())
    token_lengths = pc.utf8_length(tokens).to_numpy()
    stems = [
        pc.utf8_slice_codeunits(tokens.filter(token_lengths > length), 0, length)
        for length in _STEM_LENGTHS
    ]
    return (
        pa.concat_arrays([tokens.filter(token_lengths > 0), *stems]),
        np.concatenate(
            [word_ids[token_lengths > length] for length in (0, *_STEM_LENGTHS)]
        ),
    )
