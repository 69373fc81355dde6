"""Streaming parser for WARC records (ISO 28500) that reads in bounded chunks."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"

_CHUNK_BYTES = 1 << 20
_HEADER_ENDS = (b"\n\r\n", b"\n\n")
_MAX_HEADER_BYTES = 16 << 20
_MAX_LENGTH_DIGITS = 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class MalformedArchiveError(ValueError):
    """Raised when the input is not a valid sequence of WARC records."""


class Record(NamedTuple):
    """A record's header fields and raw bytes. Exhaust ``chunks`` before reading the next record."""

    fields: dict[str, str]
    chunks: Iterator[bytes]


class CorruptSpan(NamedTuple):
    """A span of ``size`` bytes that could not be parsed as part of a record."""

    reason: str
    size: int


def records(stream: BinaryIO) -> Iterator[Record | CorruptSpan]:
    """Yield the records of a decompressed archive, delimited solely by ``Content-Length``.

    After corrupt data, parsing resumes at the next line that starts with ``WARC/``.
    """
    while line := stream.readline(_CHUNK_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            yield CorruptSpan(f"a record starts with {line[:20]!r}", len(line))
            continue
        header = _read_header(line, stream)
        fields = parse_header_fields(header)
        length = fields.get("content-length", "")
        if not header.endswith(_HEADER_ENDS):
            yield CorruptSpan("a record's header has no end", len(header))
        elif not length.isdecimal() or len(length) > _MAX_LENGTH_DIGITS:
            yield CorruptSpan(f"a record has the length {length[:30]!r}", len(header))
        else:
            yield Record(fields, _iter_record_chunks(header, stream, int(length)))


def _read_header(first_line: bytes, stream: BinaryIO) -> bytes:
    """Read header lines until a blank line, EOF or the header size limit."""
    header = bytearray(first_line)
    while not header.endswith(_HEADER_ENDS):
        if not (line := stream.readline(_MAX_HEADER_BYTES - len(header))):
            break
        header += line
    return bytes(header)


def _iter_record_chunks(
    header: bytes, stream: BinaryIO, length: int
) -> Iterator[bytes]:
    yield header
    while length:
        if not (chunk := stream.read(min(length, _CHUNK_BYTES))):
            raise MalformedArchiveError("the archive ends inside a record's block")
        length -= len(chunk)
        yield chunk
    yield RECORD_END


def compress_member(chunks: Iterable[bytes], level: int) -> bytes:
    """Compress the chunks into one gzip member.

    The member is fully buffered, so a truncated record never causes a partial write.
    """
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return b"".join([*map(compressor.compress, chunks), compressor.flush()])


def parse_member(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Parse a gzip member into WARC fields, HTTP fields (empty if not HTTP) and payload."""
    header, body = _split_header_and_body(zlib.decompress(member, _GZIP_WBITS))
    fields = parse_header_fields(header)
    block = body[: int(fields["content-length"])]
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, {}, block
    http_header, payload = _split_header_and_body(block)
    return fields, parse_header_fields(http_header), payload


def _split_header_and_body(message: bytes) -> tuple[bytes, bytes]:
    """Split a message into header and body at the first blank line."""
    header, _, body = message.partition(b"\n\r\n")
    if b"\n\n" in header:
        header, _, body = message.partition(b"\n\n")
    return header, body


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line, lower-casing names and joining folded lines."""
    fields, name = {}, None
    for line in header.decode(errors="replace").split("\n")[1:]:
        if name and line.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields
