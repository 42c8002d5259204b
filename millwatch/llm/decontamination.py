"""Detect benchmark contamination with MinHash containment search, using only DataFrame functions.

A short item has near-zero Jaccard similarity with a long document that contains it, so the search is asymmetric, as
in containment MinHash (Koslicki and Zabeti, 2019). An item's sketch holds its smallest shingle hashes, each of which
appears in a document with probability equal to the containment. A document keeps every hash that is small enough to
be in some item's sketch.

Items are partitioned by size, as in LSH Ensemble (Zhu et al., 2016). Each partition has its own sketch length and
minimum hit count. Both are derived from the maximum number of missing shingles allowed for its largest possible item,
so there are no false negatives. Candidates are verified against the actual shingles.

The corpus is scanned twice. Only sketch hits and candidate texts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from millwatch.llm.staging import bloom_prefilter, materialize
from millwatch.llm.texts import (
    shingle_at,
    shingle_starts,
    select_texts,
    exclude_ids,
    words_at,
)

# Matching ignores case and punctuation.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Ratio between the maximum item sizes of consecutive size partitions.
_PARTITION_GROWTH = 2**0.5
# Sketch length beyond the allowed misses, so that a chance hit on a common phrase does not produce a candidate.
_EXTRA_SKETCH_HITS = 3


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose containment is at least ``min_containment``.

    Containment is the fraction of the item's distinct shingles found in the document. The result also includes
    ``containment``, ``shared_shingles`` and ``item_shingles``.

    Texts are never truncated. A text shorter than ``shingle_words`` is a single shingle, so such an item only matches
    an entire document. Null texts and texts without words never match. Duplicate items are each reported. If rows share
    an id, the best match is used. Other columns are ignored, and the result is empty if either input is empty.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("containment is a share above 0")
    texts = select_texts(documents)
    benchmark_items = _shingle_benchmark(benchmark, shingle_words)
    unique_items = materialize(benchmark_items.drop("item_id").dropDuplicates(["item"]))
    sketches = materialize(_build_sketches(unique_items, min_containment))
    candidates = materialize(_find_candidates(texts, sketches, shingle_words))

    matches = _verify_candidates(candidates, texts, unique_items, shingle_words).join(
        benchmark_items.select("item", "item_id"), "item"
    )
    best_matches = matches.groupBy("doc_id", "item_id").agg(
        F.max("match").alias("best")
    )
    return best_matches.select("doc_id", "item_id", "best.*").filter(
        col("containment") >= min_containment
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Drop documents flagged by ``find_contamination``. Rows that share an id are kept or dropped together."""
    matches = find_contamination(documents, benchmark, shingle_words, min_containment)
    return exclude_ids(documents, materialize(matches.select("doc_id").distinct()))


def _with_words(texts: DataFrame) -> DataFrame:
    return texts.withColumn(
        "words", regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)
    ).drop("text")


def _shingle_hash_at(start: Column, width: int) -> Column:
    return xxhash64(*words_at(start, width))


def _distinct_shingles(width: int) -> Column:
    return array_distinct(
        transform(shingle_starts(width), lambda start: shingle_at(start, width))
    )


def _shingle_benchmark(benchmark: DataFrame, width: int) -> DataFrame:
    """Return ``shingles`` and ``hashes`` per ``item_id``, plus an ``item`` key for deduplicating identical items."""
    hashes = array_distinct(
        transform(shingle_starts(width), lambda start: _shingle_hash_at(start, width))
    )
    tokenized = _with_words(benchmark.select("item_id", "text").dropna())
    shingled = materialize(
        tokenized.select(
            "item_id",
            _distinct_shingles(width).alias("shingles"),
            hashes.alias("hashes"),
        )
    )
    return shingled.filter(size("shingles") > 0).withColumn("item", xxhash64("hashes"))


def _build_sketches(items: DataFrame, min_containment: float) -> DataFrame:
    """Return one row per ``item`` and sketch ``hash``, with the size partition's minimum hit count in ``needed``.

    Shingles shared by many items, such as question boilerplate, are ranked last. Otherwise each of those items would
    be paired with every document that uses the phrase.
    """
    item_hashes = items.select("item", explode("hashes").alias("hash"))
    with_counts = item_hashes.join(
        materialize(item_hashes.groupBy("hash").count()), "hash"
    )
    ranked = with_counts.groupBy("item").agg(
        sort_array(collect_list(struct("count", "hash"))).alias("ranked")
    )

    size_partition = ceil(log(_PARTITION_GROWTH, size("ranked")))
    max_item_size = F.pow(_PARTITION_GROWTH, size_partition)
    max_missing = ceil((1 - min_containment) * max_item_size).cast("int")
    sketch = F.slice("ranked.hash", 1, max_missing + _EXTRA_SKETCH_HITS)
    min_hits = greatest(size(sketch) - max_missing, lit(1))
    return ranked.select(
        "item", min_hits.alias("needed"), explode(sketch).alias("hash")
    )


def _find_candidates(texts: DataFrame, sketches: DataFrame, width: int) -> DataFrame:
    """Return the (``doc_id``, ``item``) pairs that reach the minimum number of sketch hits."""
    max_hash = sketches.agg(F.max("hash")).first()[0]
    starts = _with_words(texts).withColumn("start", explode(shingle_starts(width)))
    doc_hashes = starts.select(
        "doc_id", _shingle_hash_at(col("start"), width).alias("hash")
    )
    hits = bloom_prefilter(
        doc_hashes.filter(col("hash") <= max_hash), sketches, "hash"
    ).join(sketches, "hash")
    hit_counts = hits.groupBy("doc_id", "item", "needed").agg(
        size(collect_set("hash")).alias("hits")
    )
    return hit_counts.filter("hits >= needed").select("doc_id", "item")


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, items: DataFrame, width: int
) -> DataFrame:
    """Add a ``match`` struct with each candidate's exact containment and shingle counts."""
    candidate_texts = bloom_prefilter(texts, candidates, "doc_id").join(
        candidates, "doc_id", "semi"
    )
    doc_shingles = _with_words(candidate_texts).select(
        "doc_id", _distinct_shingles(width).alias("held")
    )
    num_shared = size(array_intersect("held", "shingles"))
    item_size = size("shingles")
    match = struct(
        (num_shared / item_size).alias("containment"),
        num_shared.alias("shared_shingles"),
        item_size.alias("item_shingles"),
    )
    return (
        candidates.join(items, "item")
        .join(doc_shingles, "doc_id")
        .select("doc_id", "item", match.alias("match"))
    )
