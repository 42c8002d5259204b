"""Write web pages to WARC archives, and read archives in parallel by byte range.

A task that starts mid-file cannot distinguish a real record from a false positive inside a payload, such as a nested
archive. It therefore only emits candidates: each well-formed candidate points to the offset where the next record must
start. The real records are those reachable from the start of the file. Pointer jumping finds them, first within each
range and then across ranges, using a logarithmic number of joins over roughly one row per range.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    regexp_extract,
    sequence,
    sha2,
    unhex,
)

from millwatch.llm import warc_records
from millwatch.llm.arrays import resolve_chains
from millwatch.llm.portions import Batches, arrow_schema
from millwatch.llm.staging import broadcast_if_small, materialize
from millwatch.session import configure_worker_imports
from millwatch.sources.folders import Folder

RECORD_SCHEMA = """path string, offset long, record_type string, record_id string, refers_to string, url string,
    fields map<string, string>, payload binary, payload_bytes long, payload_digest string"""

_RECORD_ID_TEMPLATE = "<urn:millwatch:page:{}>"
_INVALID_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_BUFFER_BYTES = 1 << 20


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) as WARC files to a new or empty folder.

    Returns each file's ``path`` and ``records`` count. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the smallest id becomes the response record, and the rest become revisit records with no payload.
    Null html is written as an empty payload and a null url as ``about:blank``. Payload size is unlimited. Duplicate
    rows are all written, rows with a null id are dropped, other columns are ignored, and empty input produces no files.
    A file becomes visible only once it is complete, and a retried task writes to the same path.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.create()
    payload = coalesce("html", lit("")).cast("binary")
    valid_pages = pages.filter(col("page_id").isNotNull()).select(
        "page_id", "url", payload.alias("payload")
    )
    # SHA-1 collisions are published on the web, so deduplicate payloads by SHA-256 instead.
    valid_pages = valid_pages.withColumn("identity", unhex(sha2("payload", 256)))
    by_payload = valid_pages.filter(length("payload") >= min_revisit_bytes).groupBy(
        "identity"
    )
    duplicates = by_payload.agg(
        F.min("page_id").alias("original"), count("*").alias("copies")
    ).filter("copies > 1")
    with_originals = valid_pages.join(
        broadcast_if_small(materialize(duplicates)), "identity", "left"
    ).drop("identity", "copies")

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_file, folder=target.uri, date=date, compress=compress
    )
    configure_worker_imports(pages.sparkSession)
    return materialize(
        with_originals.mapInArrow(write_partition, "path string, records long")
    )


def page_id_of(record_id: str) -> Column:
    """Extract the page id from a record id generated by ``write_pages``. Other record ids yield null."""
    return regexp_extract(
        record_id, _RECORD_ID_TEMPLATE.format(r"(-?\d+)"), 1
    ).try_cast("long")


def read_records(
    spark: SparkSession, folder: str, range_bytes: int = 4 << 20
) -> DataFrame:
    """Read all records from the ``.warc`` and ``.warc.gz`` files in a folder, using ``RECORD_SCHEMA``.

    Revisit records report the size and digest that their headers declare for the omitted payload. Reading a file stops
    at the first corrupt or truncated record and emits one ``unreadable`` row, since later records cannot be verified.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    starts = explode(sequence(lit(0), col("length") - 1, lit(range_bytes)))
    ranges = materialize(
        files.filter("length > 0").select("path", starts.alias("start"))
    )
    range_count, last_start = ranges.agg(count("*"), F.max("start")).first()
    num_partitions = max(range_count // 16, spark.sparkContext.defaultParallelism)

    configure_worker_imports(spark)
    find_jumps = partial(_find_candidate_jumps, range_bytes=range_bytes)
    jumps = materialize(
        ranges.repartition(num_partitions).mapInArrow(
            find_jumps, "path string, start long, target long"
        )
    )
    verified_starts = _find_reachable_offsets(
        ranges.filter("start = 0"), jumps, (last_start or 0) // range_bytes
    )
    read_partition = partial(
        _read_ranges, range_bytes=range_bytes, schema=arrow_schema(RECORD_SCHEMA)
    )
    return verified_starts.repartition(num_partitions).mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def _find_reachable_offsets(
    reachable: DataFrame, jumps: DataFrame, max_jumps: int
) -> DataFrame:
    """Find the start offsets within ``max_jumps`` of ``reachable``. Each iteration doubles the jump length."""

    def select_targets(df: DataFrame) -> DataFrame:
        return df.select("path", col("target").alias("start"))

    join_keys = ["path", "start"]
    jumps = jumps.join(
        reachable.union(select_targets(jumps).distinct()), join_keys, "semi"
    )
    for _ in range(max_jumps.bit_length()):
        jumps = materialize(jumps)
        reachable = materialize(
            reachable.union(select_targets(jumps.join(reachable, join_keys, "semi")))
        )
        first_hop = jumps.toDF("path", "start", "via")
        second_hop = jumps.toDF("path", "via", "target")
        jumps = first_hop.join(second_hop, ["path", "via"]).drop("via")
    return reachable


def _open(path: str) -> tuple[io.BufferedReader, int]:
    fs, fs_path = _resolve_file_system(path)
    file = fs.open_input_file(fs_path)
    return io.BufferedReader(file, _BUFFER_BYTES), file.size()


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe="/:@"))


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _find_candidate_jumps(batches: Batches, range_bytes: int) -> Batches:
    """For each candidate record in a range, yield the offset at which its chain enters a later range, if any."""
    for row in _rows(batches):
        file, size = _open(row["path"])
        with file:
            candidates = (
                (offset, warc_records.read_record_at(file, offset, size))
                for offset in _find_magic_offsets(file, row["start"], range_bytes)
            )
            starts, ends = (
                np.array(
                    [(offset, record.end) for offset, record in candidates if record],
                    np.int64,
                )
                .reshape(-1, 2)
                .T
            )
        successor = np.where(np.isin(ends, starts), np.searchsorted(starts, ends), -1)
        targets = ends[resolve_chains(successor, np.zeros(len(starts)))[0]]
        exits_range = (targets >= row["start"] + range_bytes) & (targets < size)
        yield pa.record_batch(
            {
                "path": pa.repeat(row["path"], int(exits_range.sum())),
                "start": starts[exits_range],
                "target": targets[exits_range],
            }
        )


def _find_magic_offsets(
    file: io.BufferedReader, start: int, range_bytes: int
) -> list[int]:
    file.seek(start)
    data = file.read(range_bytes + max(map(len, warc_records.MAGIC_PREFIXES)))
    matches = chain.from_iterable(
        re.finditer(re.escape(magic), data) for magic in warc_records.MAGIC_PREFIXES
    )
    return sorted(
        start + match.start() for match in matches if match.start() < range_bytes
    )


def _read_ranges(batches: Batches, range_bytes: int, schema: pa.Schema) -> Batches:
    """Read the records from each verified start offset to the end of its byte range."""
    for row in _rows(batches):
        file, size = _open(row["path"])
        offset, rows = row["start"], []
        range_end = min((offset // range_bytes + 1) * range_bytes, size)
        with file:
            while offset < range_end:
                record = warc_records.read_record_at(file, offset, size)
                record_columns = (
                    _record_to_row(record) if record else {"record_type": "unreadable"}
                )
                rows.append({"path": row["path"], "offset": offset, **record_columns})
                offset = record.end if record else size
        yield pa.RecordBatch.from_pylist(rows, schema)


def _record_to_row(record: warc_records.Record) -> dict:
    fields = record.fields
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        warc_records.split_http(record.block) if is_http else ({}, record.block)
    )
    size, digest = len(payload), _digest(payload)
    if fields.get("warc-type") == "revisit":
        length_match = re.fullmatch(
            "[0-9]{1,18}", http_headers.get("content-length", "")
        )
        payload = None
        size = length_match and int(length_match[0])
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "fields": fields,
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_page_record(page: dict, date: str, compress: bool) -> bytes:
    payload = page["payload"]
    is_revisit = page["original"] not in (None, page["page_id"])
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _RECORD_ID_TEMPLATE.format(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URI_CHAR_PATTERN.sub(
            lambda match: quote(match[0]), page["url"] or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = _RECORD_ID_TEMPLATE.format(page["original"])
    return warc_records.encode(
        fields, http_headers.encode() + (b"" if is_revisit else payload), compress
    )


def _write_file(batches: Batches, folder: str, date: str, compress: bool) -> Batches:
    """Write one WARC file per non-empty partition. The file name is stable across task retries."""
    pages = _rows(batches)
    if (first_page := next(pages, None)) is None:
        return
    fs, fs_path = _resolve_file_system(folder)
    name = (
        f"pages-{TaskContext.get().partitionId():06d}.warc{'.gz' if compress else ''}"
    )
    temp_path = f"{fs_path}/_{uuid.uuid4().hex}.draft"
    record_count = 0
    with fs.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as file:
        for page in chain([first_page], pages):
            file.write(_encode_page_record(page, date, compress))
            record_count += 1
    fs.move(temp_path, f"{fs_path}/{name}")
    yield pa.record_batch({"path": [f"{folder}/{name}"], "records": [record_count]})
