"""Encode and decode WARC 1.1 records."""

import base64
import hashlib
from collections.abc import Mapping

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, adding ``Content-Length`` and omitting header fields that are ``None``."""
    fields = {**fields, "Content-Length": len(block)}
    header = "\r\n".join(
        [
            _VERSION,
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def decode_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse the header fields and content block. Raises ``ValueError`` unless given exactly one complete record."""
    header, _, rest = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields.get("Content-Length", -1))
    if version != _VERSION or length < 0 or rest[length:] != _BLANK_LINE:
        raise ValueError("these bytes are not one whole WARC record")
    return fields, rest[:length]


def http_header(payload: bytes) -> bytes:
    """Build the HTTP 200 response header for an HTML payload."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )


def extract_payload(block: bytes) -> bytes:
    """Return the body of an HTTP response."""
    return block.partition(_BLANK_LINE)[2]


def payload_digest(payload: bytes) -> str:
    """Compute the ``WARC-Payload-Digest`` header value (Base32-encoded SHA-1)."""
    return f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
