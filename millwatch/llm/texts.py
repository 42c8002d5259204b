"""Helpers for filtering documents and splitting text into words, shingles and bytes."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from millwatch.llm.staging import broadcast_if_small

# A word is a maximal run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def drop_null_ids(documents: DataFrame) -> DataFrame:
    return documents.filter(col("doc_id").isNotNull())


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and replacing null text with an empty string."""
    return drop_null_ids(documents).select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def exclude_ids(documents: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or in ``excluded_ids``, which should already be materialized."""
    valid_docs = drop_null_ids(documents)
    return valid_docs.join(
        broadcast_if_small(excluded_ids),
        valid_docs["doc_id"] == excluded_ids["doc_id"],
        "anti",
    )


def normalize_whitespace(column_name: str) -> Column:
    """Trim a text column and collapse whitespace to single spaces. Literal matching is much faster than a regex."""
    text = col(column_name)
    for char in "\t\n\v\f\r":
        text = replace(text, lit(char), lit(" "))
    return trim(
        when(text.contains("  "), regexp_replace(text, "  +", " ")).otherwise(text)
    )


def shingle_starts(width: int) -> Column:
    """Return the start index of each shingle in the ``words`` column.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    starts = sequence(lit(0), greatest(size("words") - width, lit(0)))
    return when(size("words") > 0, starts).otherwise(array())


def words_at(start: Column, width: int) -> list[Column]:
    """Return the ``words`` of the shingle at ``start``, with nulls past the end of the array."""
    return [get("words", start + offset) for offset in range(width)]


def shingle_at(start: Column, width: int) -> Column:
    return concat_ws(" ", *words_at(start, width))


def with_shingle_hashes(texts: DataFrame, width: int) -> DataFrame:
    """Add ``hashes``: the XXH64 of each space-joined shingle of ``text``, in order, after ASCII lowercasing."""
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokenized = texts.withColumn(
        "words", regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)
    )
    hashes = transform(
        shingle_starts(width), lambda start: xxhash64(shingle_at(start, width))
    )
    return tokenized.withColumn("hashes", hashes).drop("words")


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: ``codes[offsets[i]:offsets[i + 1]]`` are the ``vocabulary`` indices for text ``i``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and dictionary-encode, so callers can process each distinct word only once."""
    word_lists = pc.ascii_split_whitespace(texts)
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def split_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
