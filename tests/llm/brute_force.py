"""Brute-force reference implementations of the operators."""

from collections import Counter

import xxhash

from tests.llm.corpus import sort_rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(hash_value >> bit & 1 for hash_value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def remove_repeated_words(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        results[doc_id] = (
            doc_id,
            len(words),
            len(removed),
            [w for i, w in enumerate(words) if i not in removed],
        )
    return sort_rows(results[doc_id] for doc_id, _ in rows)


def without_repeated_bytes(rows, window):
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    counts = Counter(
        text[i : i + window]
        for text in texts.values()
        for i in range(len(text) - window + 1)
    )
    for doc_id, _ in rows:
        text, removed = texts[doc_id], set()
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                removed.update(range(start, start + window))
        remaining_bytes = bytes(byte for i, byte in enumerate(text) if i not in removed)
        yield doc_id, len(text), len(removed), sum(
            i - 1 not in removed for i in removed
        ), remaining_bytes
