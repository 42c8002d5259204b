"""Pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR TARGET

Each stage reads the full output of the previous stage and writes its result to Parquet before the next one starts.
Every stage drops rows with a null ``doc_id``, treats null text as empty, and processes text without truncation.
Other columns are preserved until the final stage, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from millwatch.llm.decontamination import drop_contaminated
from millwatch.llm.jobs import (
    TOXICITY_THRESHOLD,
    read_corpus_table,
    tokenizer_file,
    training_labels,
)
from millwatch.llm.packing import pack
from millwatch.llm.secret_scan import redact_secrets
from millwatch.llm.simhash import drop_near_duplicates
from millwatch.llm.tokens import tokenize_documents
from millwatch.llm.toxicity import drop_toxic, fit_toxicity
from millwatch.session import build_session
from millwatch.sources.warehouse import Warehouse

# Keep the tokenizer cache small: all stages share executors, and heap growth leaves little memory by the final stage.
WORD_CACHE_BYTES = 8 << 20


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``sf_dir``. Duplicate rows are kept or dropped together."""
    model = fit_toxicity(
        read_corpus_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return drop_toxic(docs, model, TOXICITY_THRESHOLD)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Duplicate rows are kept or dropped together."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every row and recompute ``n_chars`` if the column exists."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning chunks of token ids with their sequence and offset within it."""
    return pack(
        tokenize_documents(docs, tokenizer_file(), cache_bytes=WORD_CACHE_BYTES)
    )


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. A rerun with the same ``target`` resumes after the last completed stage."""
    warehouse = Warehouse.at(spark, target)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        output_path = warehouse.latest_export(stage_name) or warehouse.export(
            stage_name, stage_fn(spark, docs, sf_dir).write.parquet
        )
        docs = spark.read.parquet(output_path)
    return docs


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:])
