"""Encode and parse individual WARC records (ISO 28500), either uncompressed or as one gzip member per record."""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping
from io import BytesIO
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
MAGIC_PREFIXES = (GZIP_MAGIC, b"WARC/1.")

_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 31
_READ_BYTES = 1 << 14
_HEADER_FIELD_PATTERN = re.compile(rb"([!-9;-~]+):(.*)\r\n|[ \t](.*)\r\n")


class Record(NamedTuple):
    """A parsed WARC record. ``fields`` is keyed by lowercase name; ``end`` is the file offset of the next record."""

    fields: dict[str, str]
    block: bytes
    end: int


def encode(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
    ]
    record = b"".join(
        [
            "\r\n".join(["WARC/1.1", *lines]).encode(),
            _RECORD_TERMINATOR,
            block,
            _RECORD_TERMINATOR,
        ]
    )
    return zlib.compress(record, 1, _GZIP_WBITS) if compress else record


def read_record_at(file: BinaryIO, offset: int, file_size: int) -> Record | None:
    """Read the record at ``offset``, or return None if no complete, well-formed record starts there."""
    file.seek(offset)
    is_compressed = file.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    file.seek(offset)
    if not is_compressed:
        return _read_uncompressed_record(file, file_size)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    try:
        while not decompressor.eof and (compressed := file.read(_READ_BYTES)):
            chunks.append(decompressor.decompress(compressed))
    except zlib.error:
        return None
    member = b"".join(chunks)
    record = _read_uncompressed_record(BytesIO(member), len(member))
    is_complete = decompressor.eof and record and record.end == len(member)
    return (
        record._replace(end=file.tell() - len(decompressor.unused_data))
        if is_complete
        else None
    )


def split_http(block: bytes) -> tuple[dict[str, str], bytes]:
    """Split an HTTP message into its headers, keyed by lowercase name, and its payload."""
    raw_headers, _, payload = block.partition(_RECORD_TERMINATOR)
    headers = (
        line.partition(":") for line in raw_headers.decode("latin-1").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in headers}, payload


def _read_uncompressed_record(file: BinaryIO, file_size: int) -> Record | None:
    if file.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        return None
    fields, name = {}, ""
    while match := _HEADER_FIELD_PATTERN.fullmatch(line := file.readline()):
        if match[1]:
            name = match[1].decode().lower()
            fields[name] = match[2].decode(errors="replace").strip()
        elif name:
            fields[name] += " " + match[3].decode(errors="replace").strip()
    length = fields.get("content-length", "")
    if (
        line != b"\r\n"
        or not re.fullmatch("[0-9]{1,18}", length)
        or file.tell() + int(length) > file_size
    ):
        return None
    # Check the terminator first, so a false positive with a bogus Content-Length does not trigger a large read.
    block_start = file.tell()
    file.seek(block_start + int(length))
    if file.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR:
        return None
    file.seek(block_start)
    return Record(
        fields,
        file.read(int(length)),
        block_start + int(length) + len(_RECORD_TERMINATOR),
    )
