"""Toxicity scoring with k-nearest neighbours (kNN), returning the nearest labelled examples as evidence.

A few insults barely change a long text's TF-IDF vector, so with a full vocabulary its neighbours would match on topic
rather than tone. The vocabulary is therefore limited to terms that are significantly more frequent in toxic examples.
One extra feature pools all words, so a long text with a single offensive word matches similar texts rather than short
abusive ones.

Neighbours are retrieved by exact cosine similarity from a block-max inverted index and cast distance-weighted votes.
Platt scaling converts the votes to a probability. It is fitted on votes for examples held out of both the vocabulary
and the index. Each text is scored independently, so scoring needs no shuffle and also works on streaming DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, lit, pmod, size, struct, xxhash64

from millwatch.llm.jury import (
    Example,
    KnnClassifier,
    predict_probabilities,
    fit_platt_scaling,
)
from millwatch.llm.portions import Columns, map_chunks, map_text_column
from millwatch.llm.staging import broadcast_if_small, materialize
from millwatch.llm.terms import (
    FOLDS,
    TermCounts,
    count_terms,
    inverse_document_frequencies,
    select_discriminative_terms,
)
from millwatch.llm.texts import drop_null_ids, select_texts, with_shingle_hashes

_PREDICTION_TYPE = "struct<score double, evidence array<struct<example_id long, similarity double, toxic_share double>>>"
_TERM_COUNTS_SCHEMA = "doc_id long, toxic boolean, fold int, family long, terms array<int>, counts array<int>, words int"
_MINHASH_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: pa.Array
    jury: KnnClassifier
    curve: np.ndarray

    def judge(self, texts: pa.Array) -> list[tuple[float, list]]:
        """Return the toxicity score and evidence for each text."""
        votes = [
            self.jury.vote(term_counts)
            for term_counts in count_terms(texts, self.vocabulary)
        ]
        scores = predict_probabilities(
            np.array([(vote.toxic, vote.clean) for vote in votes]), self.curve
        )
        return [(score, vote.evidence) for score, vote in zip(scores.tolist(), votes)]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    neighbours: int = 25,
    max_examples: int = 50_000,
    max_terms: int = 4096,
    max_postings: int = 1_000_000,
) -> ToxicityModel:
    """Fit a toxicity model on the documents whose ``doc_id`` has a ``toxic`` value in ``labels``.

    The model size is bounded so it can be broadcast: up to ``max_terms`` terms are selected from a random sample of
    ``max_examples`` labelled documents, which is then downsampled to about ``max_postings`` index postings. Document
    frequencies are computed over all documents. Null labels are ignored, conflicting labels for an id resolve to
    toxic, and exact and near duplicates with the same label are deduplicated. With no toxic examples, all scores are 0.
    """
    texts = select_texts(documents)
    sampled = materialize(_sample_examples(texts, labels, max_examples))
    vocabulary = select_discriminative_terms(sampled, max_terms)
    weights = inverse_document_frequencies(texts, vocabulary.terms) * vocabulary.weights
    vectorized = materialize(
        map_chunks(
            sampled,
            partial(_vectorize_examples, vocabulary=vocabulary.terms),
            _TERM_COUNTS_SCHEMA,
        )
    )
    examples = _collect_examples(vectorized, max_postings)

    def fit_fold_classifier(held_out_fold: int) -> KnnClassifier:
        return KnnClassifier(
            [example for example in examples if example.fold != held_out_fold],
            weights[held_out_fold],
            neighbours,
        )

    calibration = _calibrate(
        vectorized, [fit_fold_classifier(fold) for fold in range(FOLDS)]
    )
    return ToxicityModel(
        vocabulary.terms,
        KnnClassifier(examples, weights[FOLDS], neighbours),
        calibration,
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``evidence`` (the nearest examples) for each document.

    The score depends only on the full text, so duplicate rows score the same, and ties between neighbours are broken
    deterministically. Texts with no vocabulary terms, including null and empty ones, get the toxic rate observed for
    such texts and no evidence. Other columns are ignored, and empty input yields empty output.
    """
    texts = select_texts(documents)
    return texts.select(
        "doc_id", _prediction_column(texts, model).alias("judged")
    ).select("doc_id", "judged.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep the documents that score below ``threshold``, preserving all columns."""
    return drop_null_ids(documents).filter(
        _prediction_column(documents, model)["score"] < threshold
    )


def _prediction_column(df: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    return map_text_column(
        df, lambda texts: broadcast_model.value.judge(texts), _PREDICTION_TYPE
    )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample and deduplicate labelled examples, returning ``doc_id``, ``text``, ``toxic``, ``fold`` and ``family``.

    ``family`` is a MinHash that near duplicates are likely to share. Each family is kept once per label; otherwise
    every word of a heavily duplicated toxic text would look discriminative. Each family is also assigned to a single
    fold to prevent leakage during calibration.
    """
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("boolean"))
        .dropna()
        .join(texts, "doc_id", "semi")
    )
    sampled = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = with_shingle_hashes(
        texts.join(broadcast_if_small(materialize(sampled)), "doc_id"),
        _MINHASH_SHINGLE_WORDS,
    )
    by_minhash = labelled.groupBy(
        xxhash64(array_min("hashes")).alias("family"), "toxic"
    )
    deduplicated = by_minhash.agg(F.min(struct("text", "doc_id")).alias("member"))
    return deduplicated.select(
        "member.*",
        "toxic",
        "family",
        pmod("family", lit(FOLDS)).cast("int").alias("fold"),
    )


def _vectorize_examples(chunk: pa.RecordBatch, vocabulary: pa.Array) -> Columns:
    term_counts = count_terms(chunk["text"], vocabulary)
    feature_columns = {
        name: [getattr(counts, name) for counts in term_counts]
        for name in TermCounts._fields
    }
    return {
        name: chunk[name] for name in ("doc_id", "toxic", "fold", "family")
    } | feature_columns


def _as_examples(counted: pa.RecordBatch) -> list[Example]:
    def to_term_counts(row: dict) -> TermCounts:
        return TermCounts(
            np.array(row["terms"], np.int64),
            np.array(row["counts"], np.int64),
            row["words"],
        )

    return [
        Example(row["doc_id"], row["toxic"], row["fold"], to_term_counts(row))
        for row in counted.to_pylist()
    ]


def _collect_examples(counted: DataFrame, max_postings: int) -> list[Example]:
    total_postings = counted.agg(F.sum(size("terms"))).first()[0] or 0
    is_sampled = (
        pmod(xxhash64("family"), lit(max(total_postings, max_postings))) < max_postings
    )
    sampled = counted.filter(is_sampled & (size("terms") > 0)).toArrow()
    return [
        example for batch in sampled.to_batches() for example in _as_examples(batch)
    ]


def _calibrate(counted: DataFrame, fold_classifiers: list[KnnClassifier]) -> np.ndarray:
    broadcast_classifiers = counted.sparkSession.sparkContext.broadcast(
        fold_classifiers
    )
    vote_out_of_fold = partial(_vote_across_folds, juries=broadcast_classifiers)
    votes = map_chunks(
        counted, vote_out_of_fold, "toxic double, clean double, outcome double"
    ).toArrow()
    broadcast_classifiers.unpersist()
    # Sort so the fit is exactly reproducible regardless of how the examples were partitioned.
    votes = votes.sort_by([(name, "ascending") for name in votes.column_names])
    return fit_platt_scaling(
        np.column_stack([votes["toxic"], votes["clean"]]), votes["outcome"].to_numpy()
    )


def _vote_across_folds(counted: pa.RecordBatch, juries: Broadcast) -> Columns:
    examples = _as_examples(counted)
    votes = [juries.value[example.fold].vote(example.content) for example in examples]
    return {
        "toxic": [vote.toxic for vote in votes],
        "clean": [vote.clean for vote in votes],
        "outcome": [float(example.is_toxic) for example in examples],
    }
