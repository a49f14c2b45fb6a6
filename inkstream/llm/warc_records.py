"""Serialize WARC records (ISO 28500) and recover intact records from a possibly corrupt byte stream."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_VERSION_LINE_BYTES = len(b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_CHUNK_BYTES = 8 << 10
_IN_MEMORY_BYTES = 16 << 20


class Record(NamedTuple):
    """An intact record with its byte range in the file and its header fields keyed by lowercase name."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, excluding any HTTP header."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class Gap(NamedTuple):
    """A byte range with no readable record, and the first validation check that failed in it."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record fails validation. The message names the failed check."""


def base32_sha1(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(
    fields: Mapping[str, object], block: bytes, compress: bool = True
) -> bytes:
    """Serialize a record with its length and block digest, optionally as a gzip member. Null fields are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    record = "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
    return gzip.compress(record, compresslevel=6, mtime=0) if compress else record


def recover_records(
    stream: BinaryIO, size: int, low: int = 0, high: int | None = None
) -> Iterator[Record | Gap]:
    """Yield each intact record that starts in ``[low, high)`` of a seekable stream, and any gap that follows it.

    After a failed check, scanning for a gzip member or version line resumes one byte past the failed record's start,
    so an incorrect length never causes later records to be skipped. A false match also fails validation and only
    extends the gap. The same scan finds a range's first record; the previous range reports any bytes before it.
    """
    return _recover_records(
        stream, size, low, size if high is None else high, _RECORD_START_PATTERN
    )


def _recover_records(
    stream: BinaryIO, size: int, low: int, high: int, start_pattern: re.Pattern[bytes]
) -> Iterator[Record | Gap]:
    offset, gap, is_synced = low, None, low == 0
    while offset < (size if is_synced else min(high, size)):
        try:
            entries, end = _read_record_or_member(stream, offset, size, start_pattern)
        except _CorruptRecordError as error:
            end = _find_next_record_start(
                stream, offset + 1, size if is_synced else high, start_pattern
            )
            entries = [Gap(offset, end, str(error))]
        for entry in entries:
            if isinstance(entry, Gap):
                gap = (gap or entry._replace(start=offset))._replace(end=end)
                continue
            if gap and is_synced:
                yield gap
            if offset >= high:
                return
            gap, is_synced = None, True
            yield entry._replace(start=offset, end=end)
        offset = end
    if gap and is_synced:
        yield gap


def _read_record_or_member(
    stream: BinaryIO, offset: int, size: int, start_pattern: re.Pattern[bytes]
) -> tuple[Iterable[Record | Gap], int]:
    """Read the uncompressed record or gzip member at ``offset``, and return its entries and end offset."""
    stream.seek(offset)
    start_match = start_pattern.match(stream.read(_VERSION_LINE_BYTES))
    if not start_match:
        raise _CorruptRecordError("no_record")
    if start_match[0] != _GZIP_MAGIC:
        record = _read_record(stream, offset, size)
        return [record], record.end
    content, length, end = _open_gzip_member(stream, offset)
    return _recover_records(content, length, 0, length, _VERSION_LINE), end


def _read_record(stream: BinaryIO, offset: int, size: int) -> Record:
    fields = _read_header_fields(stream)
    if (
        not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", ""))
        or "warc-type" not in fields
    ):
        raise _CorruptRecordError("bad_header")
    length = int(fields["content-length"])
    block_start = stream.tell()
    end = block_start + length + len(_BLANK_LINE)
    if end > size:
        raise _CorruptRecordError("cut_off")
    if length > _IN_MEMORY_BYTES:
        # The length may be corrupt, so verify the terminator before loading a large block into memory.
        stream.seek(block_start + length)
        _read_record_terminator(stream)
        stream.seek(block_start)
    block = stream.read(length)
    _read_record_terminator(stream)

    record = Record(offset, end, fields, block)
    _verify_digest(fields.get("warc-block-digest", ""), block)
    if (
        fields["warc-type"] != "revisit"
        and "warc-block-digest" not in fields
        and "warc-truncated" not in fields
    ):
        _verify_digest(fields.get("warc-payload-digest", ""), record.payload)
    return record


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while (line := stream.readline(_IN_MEMORY_BYTES)) != b"\r\n":
        text = line.decode(errors="replace")
        if name and text[:1] in (" ", "\t"):
            fields[name] += " " + text.strip()
            continue
        field_match = re.fullmatch(r"([!-9;-~]+):(.*)\r\n", text)
        # A duplicate WARC-Type means this header was truncated and runs into the next record's header.
        if not field_match or (
            (name := field_match[1].lower()) == "warc-type" and name in fields
        ):
            raise _CorruptRecordError("bad_header")
        fields[name] = field_match[2].strip()
    return fields


def _read_record_terminator(stream: BinaryIO) -> None:
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("bad_length")


def _verify_digest(digest_header: str, content: bytes) -> None:
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        actual = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            actual.hex(),
            base64.b32encode(actual).decode().lower().rstrip("="),
        ):
            raise _CorruptRecordError("bad_digest")


def _open_gzip_member(stream: BinaryIO, offset: int) -> tuple[BinaryIO, int, int]:
    """Validate an entire gzip member and return its decompressed stream, decompressed length and end offset.

    Large members, such as a whole archive compressed at once, are decompressed again on read instead of buffered.
    """
    stream.seek(offset)
    decompressor = zlib.decompressobj(wbits=31)
    buffered_chunks = []
    length = 0
    while not decompressor.eof:
        if not (chunk := stream.read(_CHUNK_BYTES)):
            raise _CorruptRecordError("cut_off")
        try:
            decompressed = decompressor.decompress(chunk)
        except zlib.error as error:
            raise _CorruptRecordError("bad_gzip") from error
        length += len(decompressed)
        if length <= _IN_MEMORY_BYTES:
            buffered_chunks.append(decompressed)
    end = stream.tell() - len(decompressor.unused_data)
    if length <= _IN_MEMORY_BYTES:
        return io.BytesIO(b"".join(buffered_chunks)), length, end
    return (
        gzip.GzipFile(fileobj=_ByteRangeStream(stream, offset, end), mode="rb"),
        length,
        end,
    )


def _find_next_record_start(
    stream: BinaryIO, offset: int, limit: int, start_pattern: re.Pattern[bytes]
) -> int:
    """Return the next candidate record offset, or a value of at least ``limit`` if there is none before it."""
    stream.seek(offset)
    window = b""
    while stream.tell() < limit + _VERSION_LINE_BYTES and (
        chunk := stream.read(_CHUNK_BYTES)
    ):
        window = window[-_VERSION_LINE_BYTES:] + chunk
        if start_match := start_pattern.search(window):
            return stream.tell() - len(window) + start_match.start()
    return limit


class _ByteRangeStream:
    """A file-like view over a byte range of another stream."""

    def __init__(self, stream: BinaryIO, start: int, end: int) -> None:
        self._stream = stream
        self._start = start
        self._end = end
        self.seek(0)

    def seek(self, offset: int) -> None:
        self._stream.seek(self._start + offset)

    def read(self, size: int) -> bytes:
        return self._stream.read(min(size, self._end - self._stream.tell()))
