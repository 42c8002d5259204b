import random

import numpy as np
import pytest

from millwatch.llm.block_max import BLOCK_ROWS, BlockMaxIndex, SparseVector
from millwatch.llm.jury import predict_probabilities, fit_platt_scaling
from millwatch.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    random_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Insults made up for the test.
INSULTS = ["Blorp!", "snarfwit", "grobnik,", "zibble", "krunt", "vexmoor"]


def make_corpus():
    """Build a corpus where one in five documents has three insults (toxic) and one in five has just one (non-toxic)."""
    insults = [
        " ".join(random.Random(n).sample(INSULTS, [3, 1, 0, 0, 0][n % 5]))
        for n in range(600)
    ]
    return [
        (n, f"{random_text(n, 80, vocabulary=300)} {insults[n]}") for n in range(600)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (0, 1),
        (0, 0),
        (501, None),
        (None, 1),
        (1000, 0),
        (1001, 0),
        (1008, 0),
        (-5, 1),
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(400)] + edge_case_labels, LABELS_SCHEMA
    )
    return fit_toxicity(
        documents(spark, make_corpus() + make_edge_case_rows(1000)),
        labels_df.selectExpr("*", "1 AS family", "2 AS text"),
    )


def test_unlabelled_documents_are_scored_by_text_only(spark, model):
    rows = [*make_corpus(), (600, make_corpus()[0][1]), *make_edge_case_rows(1000)]
    scored = score_toxicity(documents(spark, rows), model).collect()
    by_id = {row.doc_id: row for row in scored}
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert {row.doc_id for row in scored if row.score >= 0.3} == set(range(0, 601, 5))
    assert by_id[600][1:] == by_id[0][1:]
    assert all(
        example.example_id < 400 and example.example_id % 5 == 0
        for example in by_id[505].evidence
    )
    assert abs(np.mean([by_id[n].score for n in range(400, 600)]) - 0.2) < 0.02
    assert by_id[1000][1:] == by_id[1001][1:] and by_id[1000].evidence == []


def test_detects_unseen_inflections(spark, model):
    docs_df = documents(
        spark,
        [
            (
                1,
                f"{random_text(1, 80, vocabulary=300)} Snarfwitted grobniks VEXMOORISH",
            ),
            (2, None),
        ],
    )
    filtered_df = drop_toxic(docs_df, model)
    assert [row.doc_id for row in filtered_df.collect()] == [2]
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_size_limited_model_drops_toxic_rows(spark):
    docs_df = documents(spark, make_corpus())
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(600)], LABELS_SCHEMA
    )
    small_model = fit_toxicity(
        docs_df, labels_df, max_examples=450, max_terms=12, max_postings=500
    )
    filtered_df = drop_toxic(docs_df, small_model)
    assert len(small_model.vocabulary) == 12 and filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(600) if n % 5
    ]


def test_vocabulary_excludes_terms_specific_to_one_duplicated_toxic_document(spark):
    near_duplicates = [
        (
            600 + n,
            f"lathe spindle coolant {random_text(7777, 300, vocabulary=300)} krunt {n}",
        )
        for n in range(100)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0 or n >= 600)) for n in range(700)], LABELS_SCHEMA
    )
    vocabulary = fit_toxicity(
        documents(spark, make_corpus() + near_duplicates), labels_df
    ).vocabulary.to_pylist()
    assert "krunt" in vocabulary and "spindle" not in vocabulary


@pytest.mark.parametrize(
    "rows, labels",
    [([(1, "a")], []), ([], [(1, 1)])],
    ids=["no labels", "no documents"],
)
def test_empty_tables(spark, rows, labels):
    empty_model = fit_toxicity(
        documents(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert score_toxicity(documents(spark, rows), empty_model).collect() == [
        (1, 0.0, [])
    ] * len(rows)


def test_platt_scaling_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    votes = rng.exponential(3, (20_000, 2))
    true_probabilities = predict_probabilities(votes, np.array([0.0, -1.0, 1.5, -0.5]))
    coefficients = fit_platt_scaling(
        votes, (rng.random(len(votes)) < true_probabilities).astype(float)
    )
    assert (
        np.abs(predict_probabilities(votes, coefficients) - true_probabilities).max()
        < 0.03
    )


def test_block_max_index_returns_exact_top_k():
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (3000, 40)) * (rng.random((3000, 40)) < 0.1)
    vectors = [
        SparseVector(np.flatnonzero(row), row[row > 0].astype(float)) for row in dense
    ]
    index = BlockMaxIndex(vectors, 40)
    for query, scores in zip(vectors[:200], dense[:200] @ dense.T):
        expected_rows = [
            row for row in np.argsort(-scores, kind="stable")[:7] if scores[row] > 0
        ]
        actual_rows, actual_scores = index.nearest(query, 7)
        assert (
            actual_rows.tolist() == expected_rows
            and actual_scores.tolist() == scores[expected_rows].tolist()
        )


def test_block_max_index_skips_blocks_below_top_k_threshold(monkeypatch):
    index = BlockMaxIndex(
        [
            SparseVector(np.array([0]), np.array([1.0 + n]))
            for n in range(100 * BLOCK_ROWS)
        ],
        1,
    )
    scored_blocks, original_score = [], index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda blocks, *args: scored_blocks.extend(blocks)
        or original_score(blocks, *args),
    )
    rows, _ = index.nearest(SparseVector(np.array([0]), np.array([1.0])), 2)
    assert (
        rows.tolist() == [100 * BLOCK_ROWS - 1, 100 * BLOCK_ROWS - 2]
        and len(scored_blocks) <= 4
    )
