"""Read and write WARC records (ISO 28500) on a byte stream, uncompressed or with one gzip member per record.

The reader parses a record's headers first and reads its block lazily. It seeks past blocks that are not
requested, using ``Content-Length`` in uncompressed files and, in compressed files, the ``sl`` (skip
lengths) field that our writer puts in each gzip header. Members without that field are decompressed and
discarded in chunks.
"""

import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 26
_INITIAL_READ_BYTES = 1024
_MAX_READ_BYTES = 1 << 20

# A gzip header with one extra field: "sl", holding the member's compressed and uncompressed size.
_GZIP_HEADER_PREFIX = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_MEMBER_SIZES_STRUCT = struct.Struct("<II")


class MalformedArchiveError(ValueError):
    """Raised when a file is truncated or is not valid WARC."""


def compress_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member, adding ``Content-Length`` and percent-encoding line breaks in headers."""
    fields = (
        f"{name}: {value}"
        for name, value in {**headers, "Content-Length": len(block)}.items()
    )
    head = "\r\n".join(
        [
            "WARC/1.1",
            *(field.replace("\r", "%0D").replace("\n", "%0A") for field in fields),
        ]
    )
    record = b"".join([head.encode(), _BLANK_LINE, block, _BLANK_LINE])
    deflated = zlib.compress(record, level, -zlib.MAX_WBITS)
    sizes = _MEMBER_SIZES_STRUCT.pack(
        len(_GZIP_HEADER_PREFIX) + len(deflated) + 2 * _MEMBER_SIZES_STRUCT.size,
        len(record),
    )
    return b"".join(
        [
            _GZIP_HEADER_PREFIX,
            sizes,
            deflated,
            _MEMBER_SIZES_STRUCT.pack(zlib.crc32(record), len(record)),
        ]
    )


def parse_header_fields(head: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header into a dict keyed by lowercase name."""
    lines = (
        head.replace(b"\r\n ", b" ")
        .replace(b"\r\n\t", b" ")
        .decode(errors="replace")
        .split("\r\n")
    )
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines[1:])
    }


class Record:
    """The WARC record at a stream's current position. Headers are parsed eagerly and the block is read on demand."""

    def __init__(self, stream: BinaryIO):
        self.offset = stream.tell()
        self._stream = stream
        self._input = stream.read(_INITIAL_READ_BYTES)
        self._inflater = (
            zlib.decompressobj(zlib.MAX_WBITS | 16)
            if self._input.startswith(b"\x1f\x8b")
            else None
        )
        self._end = None
        if (
            self._input.startswith(_GZIP_HEADER_PREFIX)
            and len(self._input) > len(_GZIP_HEADER_PREFIX) + _MEMBER_SIZES_STRUCT.size
        ):
            self._end = (
                self.offset
                + _MEMBER_SIZES_STRUCT.unpack_from(
                    self._input, len(_GZIP_HEADER_PREFIX)
                )[0]
            )

        buffer = self._read(_INITIAL_READ_BYTES)
        while (
            buffer.startswith(b"WARC/")
            and _BLANK_LINE not in buffer
            and len(buffer) < _MAX_HEADER_BYTES
        ):
            buffer += self._read(len(buffer))
        head, separator, self._block_start = buffer.partition(_BLANK_LINE)
        self.headers = parse_header_fields(head)
        if not (
            separator
            and head.startswith(b"WARC/")
            and self.headers.get("content-length", "").isdecimal()
        ):
            raise MalformedArchiveError(f"No WARC header at byte {self.offset}.")
        self._length = int(self.headers["content-length"])
        if not self._inflater:
            self._end = self.offset + len(head) + self._length + 2 * len(_BLANK_LINE)

    def block(self) -> bytes:
        """Read the record's content block. Can only be called once."""
        return b"".join([self._block_start, *self._rest()])[: self._length]

    def end(self) -> int:
        """Return the byte offset of the next record."""
        if self._end is None:
            for _ in self._rest():
                pass
        return self._end

    def _rest(self) -> Iterator[bytes]:
        remaining = self._length + len(_BLANK_LINE) - len(self._block_start)
        while remaining > 0:
            yield (chunk := self._read(min(remaining, _MAX_READ_BYTES)))
            remaining -= len(chunk)
        if self._inflater:
            if remaining < 0 or self._inflate(1):
                raise MalformedArchiveError(
                    f"The gzip member at byte {self.offset} holds more than one record."
                )
            self._end = self._stream.tell() - len(self._inflater.unused_data)

    def _read(self, max_bytes: int) -> bytes:
        """Read the next 1 to ``max_bytes`` bytes of the record."""
        if self._inflater:
            chunk = self._inflate(max_bytes)
        else:
            chunk, self._input = self._input or self._stream.read(max_bytes), b""
        if not chunk:
            raise MalformedArchiveError(f"The record at byte {self.offset} breaks off.")
        return chunk

    def _inflate(self, max_bytes: int) -> bytes:
        """Return up to ``max_bytes`` decompressed bytes, or empty bytes at the end of the gzip member."""
        while not self._inflater.eof:
            compressed = self._input or self._stream.read(
                max(max_bytes, _INITIAL_READ_BYTES)
            )
            try:
                chunk = self._inflater.decompress(compressed, max_bytes)
            except zlib.error as error:
                raise MalformedArchiveError(
                    f"The gzip member at byte {self.offset} is damaged."
                ) from error
            self._input = self._inflater.unconsumed_tail
            if chunk:
                return chunk
            if not compressed:
                raise MalformedArchiveError(
                    f"The gzip member at byte {self.offset} breaks off."
                )
        return b""


def records(stream: BinaryIO, start: int, end: int) -> Iterator[Record]:
    """Yield the records between two record boundaries of a seekable stream. Each is valid until the iterator advances."""
    while start < end:
        stream.seek(start)
        yield (record := Record(stream))
        if not start < record.end() <= end:
            raise MalformedArchiveError(f"The record at byte {start} breaks off.")
        start = record.end()
