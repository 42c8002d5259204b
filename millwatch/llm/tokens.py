"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from millwatch.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)
from millwatch.llm.portions import Columns, map_chunks
from millwatch.llm.texts import split_words, select_texts

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_WORDS_PER_CALL = 200


def tokenize_documents(
    documents: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    cache_bytes: int = 40 << 20,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result only if it exceeds ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids`` (little-endian uint32).
    A null or empty text yields one piece containing only ``end_id``. Duplicate rows are each tokenized, other columns
    are ignored, and empty input yields empty output.

    ``tokenizer_file`` must be readable on the executors, and the tokenizer must discard whitespace. Each Python worker
    caches up to ``cache_bytes`` of encoded words, which trades memory for speed without affecting the result.
    """
    encode = partial(
        _encode_words, tokenizer_file=tokenizer_file, cache_bytes=cache_bytes
    )
    tokenize = partial(
        _tokenize_chunk, encode=encode, max_tokens=max_tokens, end_id=end_id
    )
    return map_chunks(select_texts(documents), tokenize, _PIECES_SCHEMA)


def _encode_words(
    words: pa.Array, tokenizer_file: str, cache_bytes: int
) -> pa.ListArray:
    return _get_encoder(tokenizer_file, cache_bytes).encode(words)


def _tokenize_chunk(
    chunk: pa.RecordBatch,
    encode: Callable[[pa.Array], pa.ListArray],
    max_tokens: int,
    end_id: int,
) -> Columns:
    words = split_words(chunk["text"])
    ids_by_word = encode(words.vocabulary).take(words.codes)
    doc_offsets = ids_by_word.offsets.to_numpy()[words.offsets]
    ids = np.insert(ids_by_word.flatten().to_numpy(), doc_offsets[1:], end_id)
    token_counts = np.diff(doc_offsets) + 1

    piece_counts = -(-token_counts // max_tokens)
    rows = lengths_to_row_indices(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    lengths = np.minimum(token_counts[rows] - piece_indices * max_tokens, max_tokens)
    buffers = [
        None,
        pa.py_buffer(4 * lengths_to_offsets(lengths)),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return {
        "doc_id": chunk["doc_id"].take(rows),
        "piece": piece_indices,
        "start": piece_indices * max_tokens,
        "length": lengths,
        "ids": pa.Array.from_buffers(pa.large_binary(), len(rows), buffers).cast(
            pa.binary()
        ),
    }


class _WordEncoder:
    """Encodes words using a size-bounded cache of token ids, which skips the tokenizer for about 90% of words."""

    def __init__(self, tokenizer_file: str, cache_bytes: int):
        self._cache_bytes = cache_bytes
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        if self._ids(["a \n\tb"]) != self._ids(["a", "b"]):
            raise ValueError(
                f"{tokenizer_file} does not drop white space, so words cannot be encoded one by one"
            )
        # Words never contain a newline, so it is a safe separator when batching words into one call.
        self._tokenizer.add_special_tokens(["\n"])
        self._separator = self._tokenizer.token_to_id("\n")
        self._words = pa.array([], pa.string())
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._encodings = self._encode_anew([])

    def encode(self, words: pa.Array) -> pa.ListArray:
        words = words.cast(pa.string())
        # Look up the cached words in the input, so the hash table is built on the smaller side.
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        encodings = pa.concat_arrays(
            [self._encodings, self._encode_anew(new_words.to_pylist())]
        )
        if (
            self._words.nbytes + new_words.nbytes + encodings.nbytes
            <= self._cache_bytes
        ):
            self._words, self._encodings = (
                pa.concat_arrays([self._words, new_words]),
                encodings,
            )
        return encodings.take(cache_indices)

    def _encode_anew(self, words: list[str]) -> pa.ListArray:
        batches = (
            "\n".join(words[i : i + _WORDS_PER_CALL]) + "\n"
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(self._ids([batch]) for batch in batches), self._id_type
        )
        ends = np.flatnonzero(ids == self._separator)
        return pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )

    def _ids(self, texts: list[str]) -> list[int]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return list(chain.from_iterable(encoding.ids for encoding in encodings))


_get_encoder = lru_cache(maxsize=1)(_WordEncoder)
