"""Encode and decode WARC 1.1 records (ISO 28500). Each is a separate gzip member, readable by offset and length."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COMPRESSION_LEVEL = 1

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_TERMINATOR = b"\r\n\r\n"
_SCAN_BYTES = 1 << 16


class WarcRecord(NamedTuple):
    """A parsed record: WARC ``fields`` and HTTP ``headers`` keyed by lowercase name, and the payload."""

    fields: dict[str, str]
    headers: dict[str, str]
    payload: bytes


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, the format used by WARC files and their indexes."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def get_declared_digest(record: WarcRecord) -> str | None:
    """Return the record's declared payload digest, or ``None`` if it is missing or not uppercase base32 SHA-1."""
    match = re.fullmatch(
        "sha1:([A-Z2-7]{32})", record.fields.get("warc-payload-digest", "")
    )
    return match[1] if match else None


def encode(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Encode a record as a gzip member, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        _HEADER_TERMINATOR.join([header, block, b""]), COMPRESSION_LEVEL, _GZIP_WBITS
    )


def decode(gzip_member: bytes | memoryview) -> WarcRecord:
    """Decompress and parse a record. Raises ``zlib.error`` or ``ValueError`` if it is corrupt."""
    return _parse_record(zlib.decompress(gzip_member, _GZIP_WBITS))


def scan_records(stream: BinaryIO) -> Iterator[tuple[int, WarcRecord]]:
    """Yield (compressed length, record) for each record in the stream. Raises the same errors as ``decode``."""
    buffer = b""
    while buffer := buffer or stream.read(_SCAN_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (block := buffer or stream.read(_SCAN_BYTES)):
                raise ValueError("the file ends within a record")
            parts.append(decompressor.decompress(block))
            buffer = decompressor.unused_data
            length += len(block) - len(buffer)
        yield length, _parse_record(b"".join(parts))


def _parse_record(content: bytes) -> WarcRecord:
    warc_header, _, body = content.partition(_HEADER_TERMINATOR)
    fields = _parse_headers(warc_header)
    if (
        not warc_header.startswith(b"WARC/")
        or body[int(fields.get("content-length", -1)) :] != _HEADER_TERMINATOR
    ):
        raise ValueError("not a whole WARC record")
    http_header, _, payload = body[: -len(_HEADER_TERMINATOR)].partition(
        _HEADER_TERMINATOR
    )
    return WarcRecord(fields, _parse_headers(http_header), payload)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}
