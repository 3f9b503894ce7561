"""Decode the transfer and content encodings of crawled HTTP bodies (RFC 9110 and RFC 9112)."""

import re
import zlib

from cohortmill.llm.warc_records import parse_header_fields

_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")

# The zlib wbits values to try for each encoding. Many servers send "deflate" without the zlib wrapper.
_GZIP = (zlib.MAX_WBITS | 16,)
_WINDOW_BITS = {
    "gzip": _GZIP,
    "x-gzip": _GZIP,
    "deflate": (zlib.MAX_WBITS, -zlib.MAX_WBITS),
}

MAX_BODY_BYTES = 1 << 28


class BodyDecodeError(ValueError):
    """Raised when a body cannot be decoded. The message is ``damaged``, ``unknown_encoding`` or ``too_large``."""


def decode_body(
    raw_headers: bytes, body: bytes, max_bytes: int = MAX_BODY_BYTES
) -> bytes:
    """Dechunk and decompress ``body`` according to its headers, limiting the decompressed size to ``max_bytes``."""
    headers = parse_header_fields(raw_headers)
    encodings = (
        f"{headers.get('content-encoding', '')} {headers.get('transfer-encoding', '')}"
    )
    for encoding in reversed(encodings.lower().replace(",", " ").split()):
        if body and encoding != "identity":
            body = (
                _decode_chunked(body)
                if encoding == "chunked"
                else _decompress(body, encoding, max_bytes)
            )
    return body


def _decode_chunked(body: bytes) -> bytes:
    chunks, position = [], 0
    while position < len(body) and (
        size_match := _CHUNK_SIZE_PATTERN.match(body, position)
    ):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        position = size_match.end() + size
        chunks.append(body[size_match.end() : position])
    raise BodyDecodeError("damaged")


def _decompress(body: bytes, encoding: str, max_bytes: int) -> bytes:
    for wbits in _WINDOW_BITS.get(encoding, ()):
        decompressor = zlib.decompressobj(wbits)
        try:
            content = decompressor.decompress(body, max_bytes + 1)
        except zlib.error:
            continue
        if len(content) > max_bytes:
            raise BodyDecodeError("too_large")
        if decompressor.eof and not decompressor.unused_data.strip():
            return content
    raise BodyDecodeError("damaged" if encoding in _WINDOW_BITS else "unknown_encoding")
