"""Decode raw HTTP payloads into text."""

import gzip
import io
import re
import zlib

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# A payload that decompresses to more than this is reported as a decompression bomb.
MAX_DECOMPRESSED_BYTES = 64 << 20

# Pages that declare one of these charsets are decoded as Windows-1252, as in browsers.
LATIN_CHARSETS = ("ascii", "iso-8859-1", "latin-1", "latin1", "us-ascii")

CHUNK_HEADER_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r?\n"
)
DECODED_PAYLOAD_TYPE = pa.struct({"text": pa.string(), "error": pa.string()})


def decode_payload(payload: Column, codings: Column, charset: Column) -> Column:
    """Decode a payload into a struct holding either its ``text`` or the decoding ``error``.

    ``codings`` lists the HTTP codings in the order they were applied. An unknown charset falls back
    to UTF-8, and undecodable bytes become U+FFFD. Both fields are null for a null payload.
    """
    return arrow_udf(_decode_batch, "text string, error string")(
        payload, codings, charset
    )


def _decode_batch(
    payloads: pa.Array, codings: pa.Array, charsets: pa.Array
) -> pa.Array:
    rows = zip(payloads, codings.to_pylist(), charsets.to_pylist())
    return pa.array(
        (_decode(payload.as_py(), *args) for payload, *args in rows),
        DECODED_PAYLOAD_TYPE,
    )


def _decode(
    payload: bytes | None, codings: str, charset: str
) -> tuple[bytes | None, str | None]:
    if not payload:
        return payload, None
    for coding in reversed(re.findall(r"[^\s,]+", codings.lower())):
        try:
            payload = _decode_http_coding(coding, payload)
        except (
            ValueError,
            EOFError,
            OSError,
            zlib.error,
            zstandard.ZstdError,
        ) as error:
            return None, f"{coding}: {error}"
    try:
        text = payload.decode(
            "cp1252" if charset.lower() in LATIN_CHARSETS else charset, "replace"
        )
    except (LookupError, UnicodeError):
        text = payload.decode(errors="replace")
    return text.encode(errors="replace"), None


def _decode_http_coding(coding: str, data: bytes) -> bytes:
    if coding == "identity":
        return data
    if coding == "chunked":
        return _dechunk(data)
    if coding in ("gzip", "x-gzip"):
        return _check_size_limit(
            gzip.GzipFile(fileobj=io.BytesIO(data)).read(MAX_DECOMPRESSED_BYTES + 1)
        )
    if coding == "deflate":
        return _inflate(data)
    if coding == "zstd":
        # The bounded reader does not detect truncation, so it is only used to check the size.
        size = len(
            _check_size_limit(
                zstandard.open(io.BytesIO(data)).read(MAX_DECOMPRESSED_BYTES + 1)
            )
        )
        if zstandard.frame_content_size(data) > size:
            raise ValueError("the payload is cut short")
        return zstandard.decompress(data, size + 1)
    raise ValueError("this coding is not supported")


def _dechunk(data: bytes) -> bytes:
    chunks, offset = [], 0
    while header := CHUNK_HEADER_PATTERN.match(data, offset):
        size = int(header[1], 16)
        if not size:
            return b"".join(chunks)
        offset = min(header.end() + size, len(data))
        chunks.append(data[header.end() : offset])
    raise ValueError("a chunk is missing")


def _inflate(data: bytes) -> bytes:
    """Decompress deflate data. Servers may omit the zlib header, whose value is a multiple of 31."""
    header = int.from_bytes(data[:2], "big")
    has_zlib_header = header & 0x0F00 == zlib.DEFLATED << 8 and header % 31 == 0
    decompressor = zlib.decompressobj(
        zlib.MAX_WBITS if has_zlib_header else -zlib.MAX_WBITS
    )
    decompressed = _check_size_limit(
        decompressor.decompress(data, MAX_DECOMPRESSED_BYTES + 1)
    )
    if not decompressor.eof:
        raise ValueError("the payload is cut short")
    return decompressed


def _check_size_limit(decompressed: bytes) -> bytes:
    if len(decompressed) > MAX_DECOMPRESSED_BYTES:
        raise ValueError(f"the payload unpacks to over {MAX_DECOMPRESSED_BYTES} bytes")
    return decompressed
