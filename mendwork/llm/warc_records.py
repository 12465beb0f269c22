"""Parse and serialize WARC 1.1 records, either uncompressed or with one gzip member per record."""

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 20
_READ_BYTES = 1 << 13

_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*\r\n", re.IGNORECASE
)
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


class Record(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its block without any HTTP header."""

    fields: dict[str, str]
    payload: bytes


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow filesystem and the path within it."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32."""
    return b32encode(sha1(payload).digest()).decode()


def target_uri(url: str | None) -> str:
    """Escape a URL's spaces and control characters for a header, defaulting to `about:blank`."""
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url or "about:blank")


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record to bytes, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([header, _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, 1, _GZIP_FORMAT) if compress else record


def parse_record(record: bytes) -> Record:
    """Parse a correctly framed record into its header fields and payload."""
    header, _, block = record.removesuffix(_BLANK_LINE).partition(_BLANK_LINE)
    lines = _HEADER_CONTINUATION.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    parts = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in parts}
    is_http = fields.get("content-type", "").startswith("application/http")
    return Record(fields, block.partition(_BLANK_LINE)[2] if is_http else block)


class ArchiveRange:
    """Reader for a byte range of an open archive. A record belongs to the range it starts in."""

    def __init__(
        self, file: pa.NativeFile, start: int, end: int, compressed: bool
    ) -> None:
        self.start, self.end = start, end
        self._file, self._file_size = file, file.size()
        self._compressed = compressed
        self._data = file.read_at(
            min(end + _READ_BYTES, self._file_size) - start, start
        )

    def magic_offsets(self) -> Iterator[int]:
        """Return the candidate record offsets in this range, found by matching magic bytes."""
        magic = _GZIP_MAGIC if self._compressed else _MAGIC
        search_end = self.end - self.start + len(magic) - 1
        matches = re.compile(re.escape(magic)).finditer(self._data, 0, search_end)
        return (self.start + match.start() for match in matches)

    def successor(self, offset: int) -> int | None:
        """Return the next record's offset, or None if no correctly framed record starts here."""
        return (
            self._inflate(offset, None) if self._compressed else self._plain_end(offset)
        )

    def record_at(self, offset: int) -> tuple[Record, int] | None:
        """Return the record at `offset` and the next offset, or None if there is no valid record."""
        chunks: list[bytes] = []
        end = (
            self._inflate(offset, chunks)
            if self._compressed
            else self._plain_end(offset)
        )
        if end is None:
            return None
        record = (
            b"".join(chunks) if self._compressed else self._read(offset, end - offset)
        )
        return (
            (parse_record(record), end)
            if _parse_record_size(record) == len(record)
            else None
        )

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._file_size - offset)
        pos = offset - self.start
        if size <= 0:
            return b""
        is_buffered = pos + size <= len(self._data)
        return (
            self._data[pos : pos + size]
            if is_buffered
            else self._file.read_at(size, offset)
        )

    def _plain_end(self, offset: int) -> int | None:
        head = self._read(offset, _READ_BYTES)
        # A valid header has only one version line, so skip the larger read if another appears.
        if (
            _BLANK_LINE not in head
            and head[8:10] == b"\r\n"
            and b"\n" + _MAGIC not in head
        ):
            head = self._read(offset, _MAX_HEADER_BYTES)
        size = _parse_record_size(head)
        return (
            offset + size
            if size and self._read(offset + size - 4, 4) == _BLANK_LINE
            else None
        )

    def _inflate(self, offset: int, chunks: list[bytes] | None) -> int | None:
        """Decompress the gzip member at `offset` and return its end offset, or None if invalid.

        The decompressed data is appended to `chunks`, if given.
        """
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        while data := self._read(offset, _READ_BYTES):
            offset += len(data)
            try:
                chunk = decompressor.decompress(data)
            except zlib.error:
                return None
            if chunks is not None:
                chunks.append(chunk)
            if decompressor.eof:
                return offset - len(decompressor.unused_data)
        return None


def _parse_record_size(head: bytes) -> int | None:
    """Return the total record size from the header in `head`, or None without a valid header."""
    header_size = head.find(_BLANK_LINE) + len(_BLANK_LINE)
    length_match = head.startswith(_MAGIC) and _CONTENT_LENGTH.search(
        head, 0, header_size
    )
    return (
        header_size + int(length_match[1]) + len(_BLANK_LINE) if length_match else None
    )
