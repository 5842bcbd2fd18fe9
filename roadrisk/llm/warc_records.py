"""Encode and decode WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import gzip
import io
from collections.abc import Iterator, Mapping

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_TERMINATOR = b"\r\n\r\n"


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a WARC record, omitting headers whose value is None. Header values must not contain line breaks."""
    lines = (
        f"{name}: {value}"
        for name, value in {**headers, "Content-Length": len(block)}.items()
        if value is not None
    )
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode()
        + _RECORD_TERMINATOR
        + block
        + _RECORD_TERMINATOR
    )


def decode_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (headers, block) for each record in an uncompressed or gzipped archive. Header names are lowercased."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        headers = {}
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            name, _, value = line.partition(":")
            headers[name.lower()] = value.strip(" \t")
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR:
            raise ValueError("a WARC record is cut off")
        yield headers, block


def http_response(payload: bytes, length: int) -> bytes:
    """Build an HTTP response with Content-Length set to ``length``. Revisit records pass an empty ``payload``."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % length
        + _RECORD_TERMINATOR
        + payload
    )


def extract_http_payload(block: bytes) -> bytes:
    return block.partition(_RECORD_TERMINATOR)[2]


def format_warc_digest(sha1_hex: str) -> str:
    """Convert a hex SHA-1 digest to the Base32 format conventionally used in WARC headers."""
    return f"sha1:{base64.b32encode(bytes.fromhex(sha1_hex)).decode()}"


def parse_warc_digest(digest_header: str | None) -> str | None:
    """Parse a Base32 or hex SHA-1 digest header into lowercase hex. Return None for other algorithms."""
    algorithm, _, value = (digest_header or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()
