import base64
import gzip
import hashlib

import pytest

from millwatch.llm import warc_records
from millwatch.llm.warc import page_id_of, read_records, write_pages
from tests.llm.corpus import sort_rows, random_text, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_id, block):
    return warc_records.encode(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id}, block, compress=False
    )


@pytest.mark.parametrize("compress, min_revisit_bytes", [(True, 0), (False, 1)])
def test_pages_round_trip_with_deduplicated_payloads(
    spark, tmp_path, compress, min_revisit_bytes
):
    # Include a synthetic page that embeds complete WARC records and a URL that attempts header injection.
    embedded_records = make_warc_record("<inner>", b"x" * 900).decode() * 30
    htmls = [
        None,
        "",
        "é",
        "é",
        embedded_records,
        random_text(0, 20_000),
        *(random_text(n % 30, 200) for n in range(40)),
    ]
    rows = [
        (n, "http://a.example/\r\nWARC-Type: x" if n else None, html)
        for n, html in enumerate(htmls)
    ]
    rows += [rows[2], rows[3]]
    pages_df = spark.createDataFrame(
        [*rows, (None, "u", "é")], PAGES_SCHEMA
    ).selectExpr("*", "0 AS payload", "0 AS original")
    archive_dir = str(tmp_path / "my archive")
    files_df = write_pages(pages_df, archive_dir, min_revisit_bytes, compress)
    assert sum(file.records for file in files_df.collect()) == len(rows)

    payloads = [(html or "").encode() for html in htmls]
    expected = []
    for page_id, *_ in rows:
        payload = payloads[page_id]
        original_id = (
            payloads.index(payload) if len(payload) >= min_revisit_bytes else page_id
        )
        record_fields = (
            ("response", None, payload)
            if original_id == page_id
            else ("revisit", original_id, None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
    records_df = read_records(spark, archive_dir, range_bytes=20_000)
    columns = [
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_id_of("refers_to"),
        "payload",
    ]
    assert collect_sorted_tuples(
        records_df.select(page_id_of("record_id"), *columns)
    ) == sort_rows(expected)
    with pytest.raises(FileExistsError):
        write_pages(pages_df, archive_dir)


def test_reader_ignores_embedded_records_and_reports_corruption(spark, tmp_path):
    # Adversarial archives: the last embedded record ends at the same offset as its enclosing record.
    inner_records = [make_warc_record(f"<inner {n}>", b"y" * 40 * n) for n in range(6)]
    blocks = {
        "<a>": b"".join(inner_records)[:-4],
        "<b>": b"",
        "<c>": b"".join(map(gzip.compress, inner_records)),
    }
    outer_records = [
        make_warc_record(record_id, block) for record_id, block in blocks.items()
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(outer_records))
    (tmp_path / "stored.warc.gz").write_bytes(
        b"".join(gzip.compress(record, compresslevel=0) for record in outer_records)
    )
    (tmp_path / "torn.warc").write_bytes(b"".join(outer_records)[:-9])
    (tmp_path / "void.warc").write_bytes(b"")
    actual = (
        read_records(spark, str(tmp_path), range_bytes=150)
        .orderBy("path", "offset")
        .collect()
    )
    assert [row.record_id or row.record_type for row in actual] == [
        *blocks,
        *blocks,
        "<a>",
        "<b>",
        "unreadable",
    ]
    assert [row.offset for row in actual[:3]] == [
        0,
        len(outer_records[0]),
        len(outer_records[0] + outer_records[1]),
    ]


def test_no_pages(spark, tmp_path):
    assert (
        write_pages(
            spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "none")
        ).count()
        == 0
    )
    assert read_records(spark, str(tmp_path / "none")).count() == 0
