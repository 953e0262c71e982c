"""Read and write web archive (WARC, ISO 28500) records.

A compressed archive has one gzip member per record. Like GNU Wget, this module stores each member's
length in the ``sl`` extra field, so a reader can skip a filtered-out record after decompressing
only its header. Without that field the record is fully decompressed and discarded.
"""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with one extra field, "sl", holding the member's compressed and uncompressed sizes.
_MEMBER_START = _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_UINT32_PAIR = struct.Struct("<II")
_MEMBER_HEAD_BYTES = len(_MEMBER_START) + len(_SKIP_FIELD) + _UINT32_PAIR.size

_RECORD_END = b"\r\n\r\n"
_HEADER_BUFFER_BYTES = 1024
_READ_CHUNK_BYTES = 2**20
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(rb"\ntransfer-encoding:[^\n]*chunked", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)(?:;[^\n]*)?\r?\n")
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")


class CorruptArchiveError(ValueError):
    """The input is truncated or is not a valid WARC archive."""


class Record(NamedTuple):
    """A WARC record with ``headers`` keyed by lowercase name and, if requested, its ``block``.

    ``offset`` is the byte offset of the record, or its gzip member, in the file.
    """

    offset: int
    headers: dict[str, str]
    block: bytes | None


def serialise_record(headers: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """Serialise a record, percent-encoding control characters so each header stays on one line."""
    fields = [
        f"{name}: {value}" for name, value in (*headers, ("Content-Length", len(block)))
    ]
    lines = (
        _CONTROL.sub(lambda match: f"%{ord(match[0]):02X}", field) for field in fields
    )
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + _RECORD_END


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that stores its own length in the header."""
    body = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    lengths = _UINT32_PAIR.pack(
        _MEMBER_HEAD_BYTES + len(body) + _UINT32_PAIR.size, len(record)
    )
    trailer = _UINT32_PAIR.pack(zlib.crc32(record), len(record))
    return _MEMBER_START + _SKIP_FIELD + lengths + body + trailer


def read_records(
    file: io.BufferedReader,
    predicate: Callable[[dict[str, str]], bool],
    read_blocks: bool = True,
) -> Iterator[Record]:
    """Yield records matching ``predicate`` from a plain or gzip archive, skipping other blocks."""
    if file.peek(1)[:1] != _GZIP_MAGIC[:1]:
        yield from _iter_records(file, predicate, read_blocks)
    else:
        while file.peek(1):
            offset = file.tell()
            member = io.BufferedReader(_GzipMemberReader(file), _HEADER_BUFFER_BYTES)
            yield from (
                r._replace(offset=offset)
                for r in _iter_records(member, predicate, read_blocks)
            )
    if file.tell() > file.seek(0, io.SEEK_END):
        raise CorruptArchiveError("the last record is cut short")


def _iter_records(
    stream: io.BufferedReader,
    predicate: Callable[[dict[str, str]], bool],
    read_blocks: bool,
) -> Iterator[Record]:
    while line := stream.readline(_READ_CHUNK_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record starts with {line[:20]!r}")
        offset = stream.tell() - len(line)
        headers = _read_headers(stream)
        length = int(headers["content-length"])
        is_match = predicate(headers)
        block = None
        if is_match and read_blocks:
            block = stream.read(length)
            if len(block) < length:
                raise CorruptArchiveError("the last record is cut short")
        else:
            stream.seek(length, io.SEEK_CUR)
        if is_match:
            yield Record(offset, headers, block)


def _read_headers(stream: io.BufferedReader) -> dict[str, str]:
    """Parse record headers, joining folded lines with a space and repeated headers with a comma."""
    headers: dict[str, str] = {}
    name = ""
    while (
        line := stream.readline(_READ_CHUNK_BYTES)
        .decode(errors="replace")
        .rstrip("\r\n")
    ):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record does not state its length")
    return headers


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into head and payload, decoding any chunked transfer encoding."""
    head, payload, *_ = (*_BLANK_LINE.split(block, 1), b"")
    return head.decode("latin-1"), (
        _decode_chunked(payload) if _CHUNKED.search(head) else payload
    )


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body, or return it unchanged if it is not validly chunked.

    Some crawlers decode the body but keep the Transfer-Encoding header.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        offset = size_match.end() + int(size_match[1], 16)
        if offset == size_match.end():
            return b"".join(chunks)
        if offset > len(body):
            break
        chunks.append(body[size_match.end() : offset])
    return body


class _GzipMemberReader(io.RawIOBase):
    """Decompresses the gzip member at the current file position.

    Once the member is consumed, the underlying file is positioned just past it.
    """

    def __init__(self, file: io.BufferedReader):
        self._file = file
        self._position = 0
        self._ended = False
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        start = file.tell()
        self._input = file.read(_MEMBER_HEAD_BYTES)
        self._end = self._size = None
        if self._input[len(_MEMBER_START) : -_UINT32_PAIR.size] == _SKIP_FIELD:
            length, self._size = _UINT32_PAIR.unpack(self._input[-_UINT32_PAIR.size :])
            self._end = start + length

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        data = self._inflate(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        target = offset + (self._position if whence == io.SEEK_CUR else 0)
        if self._size is not None and target >= self._size - len(_RECORD_END):
            self._file.seek(self._end)
            self._position, self._ended = target, True
        while self._position < target:
            if not self._inflate(min(target - self._position, _READ_CHUNK_BYTES)):
                raise CorruptArchiveError("a record reaches beyond its gzip member")
        return self._position

    def _inflate(self, max_bytes: int) -> bytes:
        data = b""
        while not data and not self._ended:
            chunk = self._input or self._file.read(
                min(max(max_bytes, _HEADER_BUFFER_BYTES), _READ_CHUNK_BYTES)
            )
            try:
                data = self._inflater.decompress(chunk, max_bytes)
            except zlib.error as error:
                raise CorruptArchiveError(str(error)) from error
            self._input, self._ended = (
                self._inflater.unconsumed_tail,
                self._inflater.eof,
            )
            if self._ended:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not data and not chunk:
                raise CorruptArchiveError("the last gzip member is cut short")
        self._position += len(data)
        return data
