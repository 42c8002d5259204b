import os
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from millwatch.llm.jobs import tokenizer_file
from millwatch.llm.packing import (
    SequenceCapacity,
    SequenceBins,
    pack,
    assemble_sequences,
)
from millwatch.llm.tokens import tokenize_documents
from tests.llm.corpus import documents, make_edge_case_rows


def group_by_sequence(packed_df):
    rows_by_sequence = defaultdict(list)
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        rows_by_sequence[row.sequence_id].append(row)
    for rows in rows_by_sequence.values():
        assert [row.offset for row in rows] == list(
            accumulate((row.length for row in rows[:-1]), initial=0)
        )
    return rows_by_sequence


def test_packed_token_ids_match_tokenizer_output(spark):
    edge_case_texts = [
        "it's 12 ΟΔΟΣ İ é ́a\x1cb c\x85d",
        "a<|endoftext|>b <|startoftext|>",
        "a " * 2047,
        "a " * 2048,
    ]
    rows = list(enumerate(edge_case_texts)) + make_edge_case_rows(10)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 2048, start, ids[start : start + 2048])
            for start in range(0, len(ids), 2048)
        ]

    packed_df = pack(tokenize_documents(documents(spark, rows), tokenizer_file()))
    rows_by_sequence = group_by_sequence(packed_df)
    chunks = [row for rows in rows_by_sequence.values() for row in rows]
    actual = [
        (row.doc_id, row.piece, row.start, np.frombuffer(row.ids, "<u4").tolist())
        for row in chunks
    ]
    assert sorted(actual) == sorted(expected)
    for sequence in assemble_sequences(packed_df).collect():
        assert sequence.ids == b"".join(
            row.ids for row in rows_by_sequence[sequence.sequence_id]
        )
        assert len(sequence.ids) == 4 * sum(sequence.lengths) <= 4 * 2048


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(PythonException, match="does not drop white space"):
        tokenize_documents(
            documents(spark, [(1, "a")]),
            f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json",
        ).collect()


def make_chunks_df(spark, lengths):
    df = spark.createDataFrame(
        [(7, 0, length) for length in lengths], "doc_id long, piece int, length long"
    )
    return df.selectExpr(
        "*", "'kept' AS shard", "'kept' AS serial", "'kept' AS row", "-1 AS offset"
    )


def test_sequence_count_is_near_optimal(spark):
    rng = random.Random(0)
    lengths = [rng.randint(1, 1200) for _ in range(4000)]
    rows_by_sequence = group_by_sequence(
        pack(make_chunks_df(spark, [*lengths, None]), shard_pieces=1500)
    )
    assert sorted(
        row.length for rows in rows_by_sequence.values() for row in rows
    ) == sorted(lengths)
    assert len(rows_by_sequence) <= 1.005 * sum(lengths) / 2048
    assert len({sequence_id >> 32 for sequence_id in rows_by_sequence}) == 3


def test_respects_all_capacity_limits(spark):
    capacity = SequenceCapacity(tokens=100, documents=4, attention=0.3)
    for rows in group_by_sequence(
        pack(make_chunks_df(spark, [*range(1, 70), *[1] * 50]), capacity)
    ).values():
        assert len(rows) <= 4 and sum(row.length for row in rows) <= 100
        assert len(rows) == 1 or sum(row.length**2 for row in rows) <= 3000


@pytest.mark.parametrize("weights, chosen", [((1, 0, 0), 1), ((0, 0, 1), 0)])
def test_residual_weights_determine_bin_selection(weights, chosen):
    bins = SequenceBins(SequenceCapacity(tokens=100, weights=weights))
    assert [bins.place(length) for length in (70, 45, 40)] == [(0, 0), (1, 0), (1, 45)]
    assert bins.place(10)[0] == chosen


def test_empty_input(spark):
    assert pack(tokenize_documents(documents(spark, []), tokenizer_file())).count() == 0
