"""Encode and parse WARC records (ISO 28500), reading headers first and content blocks lazily.

Each record is written as a separate gzip member whose header stores its length in the standard's
"sl" field. This lets a reader skip a record without decompressing its block.
"""

import gzip
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

MAX_HEADER_BYTES = 1 << 20

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with one extra field, "sl", holding the member's compressed and uncompressed sizes.
_MEMBER_START = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff"
_SKIP_FIELD = b"\x0c\0sl\x08\0"
_UINT32_PAIR = struct.Struct("<II")
_MEMBER_HEADER_BYTES = len(_MEMBER_START + _SKIP_FIELD) + _UINT32_PAIR.size
_HEADER_CHUNK_BYTES = 512
_LINE_BREAK_ESCAPES = str.maketrans({"\r": "%0D", "\n": "%0A"})


class CorruptArchiveError(ValueError):
    """Raised when the input is not valid WARC or is truncated mid-record."""


class Record(NamedTuple):
    """A WARC record with ``headers`` keyed by lowercase name.

    ``block`` reads the content lazily and is valid only until the reader moves to the next record.
    """

    headers: dict[str, str]
    block: Callable[[], bytes]


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode one record as a gzip member. Line breaks in headers are percent-encoded."""
    fields = (f"{name}: {value}" for name, value in headers.items())
    escaped_fields = (
        line if line.isprintable() else line.translate(_LINE_BREAK_ESCAPES)
        for line in fields
    )
    header = "\r\n".join(["WARC/1.1", *escaped_fields, f"Content-Length: {len(block)}"])
    record = header.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR
    compressed = zlib.compress(record, level, -zlib.MAX_WBITS)
    trailer = _UINT32_PAIR.pack(zlib.crc32(record), len(record))
    lengths = _UINT32_PAIR.pack(
        _MEMBER_HEADER_BYTES + len(compressed) + len(trailer), len(record)
    )
    return _MEMBER_START + _SKIP_FIELD + lengths + compressed + trailer


def read_records(source: BinaryIO) -> Iterator[Record]:
    """Yield records from a seekable archive that is uncompressed or gzipped per file or record."""
    while prefix := source.read(_MEMBER_HEADER_BYTES):
        start = source.tell() - len(prefix)
        has_skip_length = (
            prefix[:4] == _MEMBER_START[:4] and prefix[10:-8] == _SKIP_FIELD
        )
        if not has_skip_length:
            source.seek(start)
            is_gzipped = prefix.startswith(_GZIP_MAGIC)
            yield from _read_sequential_records(
                gzip.GzipFile(fileobj=source, mode="rb") if is_gzipped else source
            )
            return
        end = start + _UINT32_PAIR.unpack(prefix[-8:])[0]
        yield _read_gzip_member(source, prefix, end)
        _skip_to(source, end)


def _read_gzip_member(source: BinaryIO, gzip_header: bytes, end: int) -> Record:
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    buffer = decompressor.decompress(gzip_header)
    while _HEADER_TERMINATOR not in buffer:
        remaining = max(end - source.tell(), 0)
        chunk = decompressor.unconsumed_tail or source.read(
            min(remaining, _HEADER_CHUNK_BYTES)
        )
        if not chunk or len(buffer) > MAX_HEADER_BYTES:
            raise CorruptArchiveError("a record's header does not end")
        buffer += decompressor.decompress(chunk, _HEADER_CHUNK_BYTES)
    raw_header, _, block_prefix = buffer.partition(_HEADER_TERMINATOR)
    headers, length = _parse_header(raw_header)

    def read_block() -> bytes:
        rest = decompressor.decompress(
            decompressor.unconsumed_tail + source.read(end - source.tell())
        )
        return _require_complete_block((block_prefix + rest)[:length], length)

    return Record(headers, read_block)


def _read_sequential_records(source: BinaryIO) -> Iterator[Record]:
    raw_header = bytearray()
    while line := source.readline(MAX_HEADER_BYTES):
        if line.strip():
            raw_header += line
        elif raw_header:
            headers, length = _parse_header(raw_header)
            end = source.tell() + length
            yield Record(
                headers,
                lambda length=length: _require_complete_block(
                    source.read(length), length
                ),
            )
            _skip_to(source, end)
            raw_header.clear()
        if len(raw_header) > MAX_HEADER_BYTES:
            break
    if raw_header:
        raise CorruptArchiveError("a record's header does not end")


def _parse_header(raw_header: bytes) -> tuple[dict[str, str], int]:
    """Return the header fields and block length. Values of a repeated field are comma-joined."""
    unfolded = (
        raw_header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.strip().split("\n")
    headers = {}
    for line in lines:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t\r")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise CorruptArchiveError(
            f"{version[:40]!r} does not begin a record with a length"
        )
    return headers, int(headers["content-length"])


def _require_complete_block(block: bytes, length: int) -> bytes:
    if len(block) < length:
        raise CorruptArchiveError("the archive ends inside a record")
    return block


def _skip_to(source: BinaryIO, end: int) -> None:
    """Skip to ``end``, reading the last byte to detect truncation, as seeking past EOF succeeds."""
    if source.tell() < end:
        source.seek(end - 1)
        _require_complete_block(source.read(1), 1)


def build_http_response(payload: bytes, media_type: str) -> bytes:
    """Wrap ``payload`` in an HTTP 200 response for use as the block of a response record."""
    media_type = media_type.translate(_LINE_BREAK_ESCAPES)
    header = f"HTTP/1.1 200 OK\r\nContent-Type: {media_type}\r\nContent-Length: {len(payload)}"
    return header.encode() + _HEADER_TERMINATOR + payload


def payload_of(record: Record) -> bytes:
    """Return the undecoded body of an HTTP record, or the full block of any other record."""
    is_http = record.headers.get("content-type", "").startswith("application/http")
    return (
        record.block().partition(_HEADER_TERMINATOR)[2] if is_http else record.block()
    )
