"""Encode and decode WARC 1.1 records, using one gzip member per record for random access."""

import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
DIGEST_PREFIX = "sha256:"
# Extension fields, which the format allows and other readers ignore.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_TERMINATOR = b"\r\n\r\n"
_HEADER_FIELD_PATTERN = re.compile(r"\r\n([^:\r\n]+):[ \t]*([^\r\n]*)")
_SHA256_DIGEST_PATTERN = re.compile(DIGEST_PREFIX + "[0-9a-f]{64}")
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_READ_BYTES = 16 << 10


def escape_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters in a URL to prevent header injection."""
    return (
        _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def build_http_header(payload_bytes: int) -> bytes:
    lines = ("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8")
    return (
        "\r\n".join([*lines, f"Content-Length: {payload_bytes}"]).encode()
        + _HEADER_TERMINATOR
    )


def encode_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and gzip a record, omitting header fields whose value is `None`."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        b"".join([header, _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]),
        level,
        _GZIP_WBITS,
    )


def _fields(header: bytes) -> dict[str, str]:
    return {
        name.lower(): value
        for name, value in _HEADER_FIELD_PATTERN.findall(
            header.decode(errors="replace")
        )
    }


class Capture(NamedTuple):
    """A page capture parsed from a response or revisit record. `payload` is `None` for revisits."""

    page_id: str | None
    url: str | None
    record_type: str
    refers_to: str | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def parse_record(record: bytes) -> Capture | None:
    """Parse an uncompressed response or revisit record.

    Returns `None` for other record types and raises `ValueError` if the record is corrupt.
    """
    header, _, rest = record.partition(_HEADER_TERMINATOR)
    fields = _fields(header)
    block = rest.removesuffix(_HEADER_TERMINATOR)
    if not header.startswith(b"WARC/") or fields.get("content-length") != str(
        len(block)
    ):
        raise ValueError("not exactly one WARC record")
    record_type = fields.get("warc-type")
    if record_type not in (RESPONSE, REVISIT):
        return None
    http_header, payload = b"", block
    if block.startswith(b"HTTP/"):
        http_header, _, payload = block.partition(_HEADER_TERMINATOR)
    declared_digest = fields.get("warc-payload-digest", "")
    if record_type == REVISIT:
        length = _fields(http_header).get("content-length", "")
        size = int(length) if length.isdecimal() else None
        digest = declared_digest.removeprefix(DIGEST_PREFIX)
    else:
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
        if (
            _SHA256_DIGEST_PATTERN.fullmatch(declared_digest)
            and declared_digest != DIGEST_PREFIX + digest
        ):
            raise ValueError("the payload does not match its digest")
    return Capture(
        fields.get(PAGE_ID.lower()),
        fields.get("warc-target-uri"),
        record_type,
        fields.get(REFERS_TO_PAGE_ID.lower()),
        size,
        digest,
        payload if record_type == RESPONSE else None,
    )


def decode_record(member: bytes | memoryview) -> Capture | None:
    """Decompress a gzip member and parse it with `parse_record`."""
    try:
        return parse_record(zlib.decompress(member, _GZIP_WBITS))
    except zlib.error as error:
        raise ValueError(str(error)) from error


def scan_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        length = len(buffer)
        parts = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (chunk := stream.read(_READ_BYTES)):
                raise ValueError(f"the record at {offset} is cut off")
            parts.append(decompressor.decompress(chunk))
            length += len(chunk)
        buffer = decompressor.unused_data
        yield offset, length - len(buffer), b"".join(parts)
        offset += length - len(buffer)
