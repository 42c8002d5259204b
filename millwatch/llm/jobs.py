"""Jobs that run the operators on the tables in a data directory, replacing large outputs with digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from millwatch.llm import warc
from millwatch.llm.decontamination import find_contamination
from millwatch.llm.packing import pack
from millwatch.llm.recompression import remove_repeated_passages
from millwatch.llm.secret_scan import FORMS, find_secrets
from millwatch.llm.simhash import find_near_duplicate_groups
from millwatch.llm.suffix_dedup import remove_repeated_bytes
from millwatch.llm.texts import normalize_whitespace
from millwatch.llm.tokens import tokenize_documents
from millwatch.llm.toxicity import fit_toxicity, score_toxicity
from millwatch.llm.vector_search import quantize, top_inner_products
from millwatch.session import new_temp_path

TOXICITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the 25% held out for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def warc_round_trip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read the records back."""
    output_dir = target or new_temp_path(spark)
    warc.write_pages(
        read_corpus_table(spark, data_dir, "pages"), output_dir, min_revisit_bytes=0
    )
    page_id = warc.page_id_of("record_id").alias("page_id")
    refers_to = warc.page_id_of("refers_to").alias("refers_to")
    return warc.read_records(spark, output_dir).select(
        page_id, "payload_bytes", "payload_digest", "record_type", refers_to
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans in each document, with a count for each known secret format."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in FORMS],
        sha2(format_spans(filter_spans(*FORMS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with the nearest labelled examples as evidence."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scores = score_toxicity(
        documents, fit_toxicity(documents, training_labels(spark, data_dir))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "evidence"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th embedding."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"), scale=256)
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word passages and return per-document counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window_words=20
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (document, benchmark item) pairs with at least 80% containment of the item's 5-word shingles."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(
        documents, benchmark, shingle_words=5, min_containment=0.8
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token training sequences and return each piece's placement."""
    pieces = tokenize_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_file()
    )
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings and return per-document counts and a digest of the remaining bytes."""
    cleaned = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=200
    )
    n_spans = size("removed").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )
