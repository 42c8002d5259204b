import base64
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from millwatch.llm import jobs, statements
from millwatch.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, run_sql
from tests.llm.brute_force import (
    reference_connected_components,
    reference_simhash,
    without_repeated_bytes,
)
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
)


def query_rows(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


@pytest.fixture(scope="module")
def texts(data_dir):
    return query_rows("SELECT doc_id, coalesce(text, '') FROM documents", data_dir)


@pytest.mark.parametrize(
    "job", [jobs.nearest_embeddings, jobs.repeated_passages, jobs.benchmark_leaks]
)
def test_job_matches_reference_sql(spark, data_dir, job):
    expected = run_sql(getattr(statements, job.__name__.upper()), data_dir)
    assert expected.num_rows
    assert_same_rows(job(spark, data_dir), expected)


def test_simhash_groups_match_pairwise_comparison(spark, data_dir, texts):
    hashes = {doc_id: reference_simhash(text) for doc_id, text in texts}
    components = reference_connected_components(
        hashes,
        [
            (a, b)
            for a in hashes
            for b in hashes
            if (hashes[a] ^ hashes[b]).bit_count() < 3
        ],
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in hashes.items()
    ]
    assert collect_sorted_tuples(jobs.simhash_groups(spark, data_dir)) == sort_rows(
        expected
    )


def test_warc_round_trip_preserves_payloads(spark, data_dir):
    first_id_by_payload, expected = {}, []
    for page_id, payload in query_rows(
        "SELECT page_id, encode(coalesce(html, '')) FROM pages ORDER BY 1", data_dir
    ):
        digest = base64.b32encode(hashlib.sha1(payload).digest())
        first_id = first_id_by_payload.setdefault(payload, page_id)
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(payload), digest.decode(), *record_fields))
    assert collect_sorted_tuples(jobs.warc_round_trip(spark, data_dir)) == sort_rows(
        expected
    )


def test_secret_spans_include_all_reference_regex_matches(spark, data_dir, texts):
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 12),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    actual = {row.doc_id: row for row in jobs.secret_spans(spark, data_dir).collect()}
    assert len(actual) == len(texts) and any(row.n_assign for row in actual.values())
    for doc_id, text in texts:
        matches = [
            (kind, match, min_length)
            for kind, pattern, min_length in rules
            for match in re.finditer(pattern, text)
        ]
        spans = [
            (kind, *match.span())
            for kind, match, min_length in matches
            if len(match[1]) >= min_length
        ]
        expected_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(spans, key=lambda span: span[1])
        ]
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in rules]
        assert actual[doc_id][1:5] == (
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert set(expected_spans) <= set(actual[doc_id].spans.split(","))


def test_packing_preserves_token_ids_and_is_near_optimal(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    expected = []
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = enumerate(np.split(ids, range(2048, len(ids), 2048)))
        expected += [
            (doc_id, index, 2048 * index, len(chunk), zlib.crc32(chunk))
            for index, chunk in chunks
        ]
    packed_df = jobs.packed_pieces(spark, data_dir)
    assert collect_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
    sequence_lengths = [
        tokens for _, tokens in packed_df.groupBy("sequence_id").sum("length").collect()
    ]
    assert max(sequence_lengths) <= 2048 and len(sequence_lengths) <= math.ceil(
        1.005 * sum(sequence_lengths) / 2048
    )


def test_repeated_bytes_match_brute_force(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    cleaned = without_repeated_bytes(
        query_rows("SELECT doc_id, text FROM documents", data_dir), 200
    )
    expected = [
        (*counts, hashlib.sha256(remaining_bytes).hexdigest())
        for *counts, remaining_bytes in cleaned
    ]
    assert any(removed for _, _, removed, *_ in expected)
    assert collect_sorted_tuples(jobs.repeated_bytes(spark, data_dir)) == sort_rows(
        expected
    )


def test_toxicity_on_held_out_labels(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = jobs.read_corpus_table(spark, data_dir, "labels")
    held_out = (
        jobs.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_positives >= 0.9 * held_out.toxic.sum()
        and true_positives >= 0.9 * held_out.predicted.sum()
    )
    assert abs(held_out.score.mean() - held_out.toxic.mean()) < 0.02


def test_pipeline_applies_each_stage_and_reuses_output_on_rerun(
    spark, data_dir, tmp_path
):
    packed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    output_paths = [
        Warehouse.at(spark, tmp_path).latest_export(name)
        for name, _ in corpus_pipeline.STAGES
    ]
    tables = [
        jobs.read_corpus_table(spark, data_dir, "documents"),
        *map(spark.read.parquet, output_paths[:-1]),
    ]
    assert all(table.dtypes == tables[0].dtypes for table in tables)
    ids = [
        {row.doc_id for row in table.select("doc_id").collect()}
        for table in [*tables, packed_df]
    ]
    assert ids[0] > ids[1] > ids[2] > ids[3] == ids[4] == ids[5] and len(
        ids[5]
    ) > 0.7 * len(ids[0])
    assert [
        table.where("text RLIKE '[0-9a-f]{40}'").isEmpty() for table in tables[3:]
    ] == [False, True]
    assert tables[4].where("n_chars != length(text)").isEmpty()
    assert sorted(
        corpus_pipeline.run(spark, data_dir, str(tmp_path)).inputFiles()
    ) == sorted(packed_df.inputFiles())


@pytest.mark.parametrize("rows", [make_edge_case_rows(10**6), []], ids=["odd", "empty"])
def test_stages_handle_edge_case_rows(spark, data_dir, tmp_path, rows):
    docs_df = documents(spark, rows)
    for name, run_stage in corpus_pipeline.STAGES:
        assert docs_df.columns == documents(spark, rows).columns
        run_stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
    blank_duplicate_ids = {10**6 + 1, 10**6 + 2}
    assert {row.doc_id for row in docs_df.collect()} == {
        doc_id for doc_id, _ in rows
    } - blank_duplicate_ids
