"""Encoding and parsing of WARC records (ISO 28500), uncompressed or with one gzip member per record."""

import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with one extra field, "WL", whose eight bytes give the length of the whole member.
_SIZED_MEMBER = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff" + b"\x0c\x00WL\x08\x00"
)
_SIZED_HEADER_BYTES = len(_SIZED_MEMBER) + 8
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
_HEADER_READ_BYTES, _SKIP_BYTES = 1024, 2**20


class WarcRecord(NamedTuple):
    """A parsed record: its seek ``offset``, ``headers`` keyed by lowercase name, and content ``block`` if requested."""

    offset: int
    headers: dict[str, str]
    block: bytes | None


def encode_record(
    headers: Mapping[str, str], block: bytes, gzip_level: int | None
) -> bytes:
    """Encode one record. Control characters in header values are percent-encoded to prevent header injection."""
    fields = (
        f"{name}: {_CONTROL_CHARACTER.sub(lambda m: quote(m[0]), value)}"
        for name, value in headers.items()
    )
    header_text = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(block)}", "", ""]
    )
    record = header_text.encode() + block + b"\r\n\r\n"
    if gzip_level is None:
        return record
    compressor = zlib.compressobj(gzip_level, wbits=-zlib.MAX_WBITS)
    body = (
        compressor.compress(record)
        + compressor.flush()
        + struct.pack("<II", zlib.crc32(record), len(record) % 2**32)
    )
    return _SIZED_MEMBER + struct.pack("<Q", _SIZED_HEADER_BYTES + len(body)) + body


def read_records(
    file: BinaryIO, header_filter: Callable[[dict[str, str]], bool], with_blocks: bool
) -> Iterator[WarcRecord]:
    """Yield the records in a seekable ``file`` that match ``header_filter``. Raises ``ValueError`` on corrupt input.

    Skipped blocks are never held in memory. The reader seeks past them in uncompressed files and in gzip
    members that declare their length. Otherwise it decompresses them in chunks to find the next record.
    """
    size, offset = file.seek(0, io.SEEK_END), 0
    while offset < size:
        file.seek(offset)
        prefix = file.read(_SIZED_HEADER_BYTES)
        file.seek(offset)
        is_uncompressed = not prefix.startswith(_GZIP_MAGIC)
        has_member_length = prefix[:-8] == _SIZED_MEMBER
        stream = (
            file
            if is_uncompressed
            else io.BufferedReader(_GzipMemberReader(file), _HEADER_READ_BYTES)
        )
        while version_line := _next_version_line(stream):
            start = file.tell() - len(version_line) if is_uncompressed else offset
            headers = _read_headers(stream)
            is_match = header_filter(headers)
            length = int(headers["content-length"])
            block = _read_exactly(stream, length) if is_match and with_blocks else None
            if is_match:
                yield WarcRecord(start, headers, block)
            if block is None and has_member_length:
                file.seek(offset + struct.unpack("<Q", prefix[-8:])[0])
                break
            if block is None:
                _skip(stream, length)
        if not offset < file.tell() <= size:
            raise ValueError("a record is cut off")
        offset = file.tell()


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses one gzip member. Once it is fully read, ``file`` is positioned at the next member."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                max(len(buffer), _HEADER_READ_BYTES)
            )
            try:
                data = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise ValueError(f"a gzip member is damaged: {error}") from error
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not data:
                raise ValueError("a gzip member is cut off")
        buffer[: len(data)] = data
        return len(data)


def _next_version_line(stream: BinaryIO) -> bytes:
    """Return the version line of the next record, or empty bytes at EOF."""
    while (line := stream.readline(_HEADER_READ_BYTES)).isspace():
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {line[:20]!r}")
    return line


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse a record's headers, unfolding continuation lines and joining the values of repeated headers with commas."""
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid Content-Length")
    return headers


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    data = stream.read(length)
    if len(data) < length:
        raise ValueError("a record is cut off")
    return data


def _skip(stream: BinaryIO, length: int) -> None:
    if stream.seekable():
        stream.seek(length, io.SEEK_CUR)
        return
    for skipped_bytes in range(0, length, _SKIP_BYTES):
        _read_exactly(stream, min(_SKIP_BYTES, length - skipped_bytes))
