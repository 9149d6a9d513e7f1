"""Read ARC (versions 1 and 2) records, and read and write WARC (ISO 28500) records."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple

# ARC record header patterns by version. Old crawlers left spaces in URLs and media types.
_ARC_HEADER_PREFIX = (
    rb"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<media_type>.*?) ?"
)
_ARC_HEADERS = {
    b"1": re.compile(_ARC_HEADER_PREFIX + rb"(?<= )(?P<length>\d+)\r?\n"),
    b"2": re.compile(
        _ARC_HEADER_PREFIX
        + rb"(?<= )(?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+)"
        rb" (?P<offset>\d+|-) (?P<filename>\S+) (?P<length>\d+)\r?\n"
    ),
}
DESCRIPTION_SCHEME = "filedesc:"

_MAX_LINE_BYTES = 2**24
_BLANK_LINE = re.compile(rb"\n\r?\n")
_GZIP_MAGIC = b"\x1f\x8b"


class ArchiveFormatError(ValueError):
    """Raised when an archive is truncated or malformed."""


# All exceptions that reading a corrupt archive can raise.
CORRUPTION_ERRORS = (ArchiveFormatError, EOFError, gzip.BadGzipFile, zlib.error)


class ArcRecord(NamedTuple):
    """A capture or a file's leading `filedesc` record. `fields` holds the parsed header line."""

    url: str
    date: datetime
    fields: dict[str, str]
    block: bytes


class WarcRecord(NamedTuple):
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes


def read_arc(file: BinaryIO) -> Iterator[ArcRecord]:
    """Yield the records of a plain or gzipped ARC file.

    Each `filedesc` record sets the ARC version used to parse the records that follow it.
    """
    stream = _open_decompressed(file)
    header_pattern = None
    for line in _iter_record_start_lines(stream):
        is_filedesc = line.startswith(DESCRIPTION_SCHEME.encode())
        if not is_filedesc and not (header_pattern and header_pattern.fullmatch(line)):
            raise ArchiveFormatError(
                f"Not a header of this ARC version: {line[:100]!r}"
            )
        block = _read_block(stream, line.rpartition(b" ")[2].decode("latin-1"))
        if is_filedesc:
            header_pattern = _ARC_HEADERS.get(block.lstrip().partition(b" ")[0])
        if not (match := header_pattern and header_pattern.fullmatch(line)):
            raise ArchiveFormatError(f"Not a known ARC version: {block[:20]!r}")
        fields = {
            name: _decode_text(value) for name, value in match.groupdict().items()
        }
        yield ArcRecord(fields["url"], _parse_arc_date(fields["date"]), fields, block)


def read_warc(file: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of a plain or gzipped WARC file, verifying their SHA-1 block digests."""
    stream = _open_decompressed(file)
    for line in _iter_record_start_lines(stream):
        if not line.startswith(b"WARC/"):
            raise ArchiveFormatError(f"Not the start of a WARC record: {line[:100]!r}")
        fields = {}
        while line := stream.readline(_MAX_LINE_BYTES).strip():
            name, _, value = _decode_text(line).partition(":")
            fields[name.lower()] = value.strip()
        block = _read_block(stream, fields.get("content-length", ""))
        expected_digest = fields.get("warc-block-digest", "")
        if expected_digest.startswith("sha1:") and expected_digest != digest(block):
            raise ArchiveFormatError(
                f"{fields.get('warc-record-id')} does not match its digest"
            )
        yield WarcRecord(fields, block)


def encode_warc_record(
    fields: dict[str, str | None], block: bytes, level: int
) -> bytes:
    """Encode a record as a gzip member, adding length and block digest and omitting null fields."""
    fields = fields | {
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"".join(
        [b"WARC/1.1\r\n", header_lines.encode(), b"\r\n", block, b"\r\n\r\n"]
    )
    return zlib.compress(record, level, 16 + zlib.MAX_WBITS)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP headers, including the trailing blank line, and its payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _BLANK_LINE.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC's `sha1:<base32>` format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _open_decompressed(file: BinaryIO) -> BinaryIO:
    stream = io.BufferedReader(file, 2**20)
    return (
        gzip.GzipFile(fileobj=stream)
        if stream.peek(2).startswith(_GZIP_MAGIC)
        else stream
    )


def _iter_record_start_lines(stream: BinaryIO) -> Iterator[bytes]:
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.isspace():
            yield line


def _read_block(stream: BinaryIO, declared_length: str) -> bytes:
    """Read a block in chunks, so a corrupt length cannot allocate far more than the file holds."""
    if not declared_length.strip().isdecimal():
        raise ArchiveFormatError(
            f"Not the length of a record: {declared_length[:100]!r}"
        )
    chunks, remaining = [], int(declared_length)
    while remaining and (chunk := stream.read(min(remaining, 2**24))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise ArchiveFormatError(
            f"The last record lacks {remaining} of its declared bytes"
        )
    return b"".join(chunks)


def _parse_arc_date(digits: str) -> datetime:
    """Parse an ARC date, which is in GMT and may omit seconds or include milliseconds."""
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]:0<6}").replace(
            tzinfo=UTC
        )
    except ValueError as error:
        raise ArchiveFormatError(f"Not a date: {digits}") from error


def _decode_text(value: bytes) -> str:
    try:
        return value.decode()
    except UnicodeDecodeError:
        return value.decode("latin-1")
