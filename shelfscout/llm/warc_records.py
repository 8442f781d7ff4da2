"""Serialize and parse WARC 1.1 (ISO 28500) response and revisit records."""

from __future__ import annotations

import base64
import hashlib
import string
from typing import NamedTuple
from urllib.parse import quote

WARC_VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

_HEADER_TERMINATOR = b"\r\n\r\n"


class Record(NamedTuple):
    """A parsed WARC record. Revisits have no payload and reference it through ``original_id``."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str
    payload_digest: str
    payload: bytes | None
    original_id: str | None


def sha1_base32(content: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(
    record_id: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: str | None,
    date: str,
) -> bytes:
    """Serialize a response record, or a revisit (HTTP headers only) if ``original_id`` is set.

    URL characters that are not valid in a header are percent-encoded.
    """
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    block = http_headers if original_id else http_headers + payload
    fields = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or UNKNOWN_URL, safe=string.punctuation),
        "WARC-Page-ID": page_id,
        "WARC-Profile": original_id and REVISIT_PROFILE,
        "WARC-Refers-To": original_id and f"<{original_id}>",
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        WARC_VERSION,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(
        ["\r\n".join(lines).encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]
    )


def parse_record(record: bytes) -> Record:
    """Parse a single record, validating its content length and payload digest."""
    header, _, body = record.partition(_HEADER_TERMINATOR)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if (
        version != WARC_VERSION
        or body[int(fields["Content-Length"]) :] != _HEADER_TERMINATOR
    ):
        raise ValueError("The bytes are not one whole WARC record.")
    record_id = fields["WARC-Record-ID"].strip("<>")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body.removesuffix(_HEADER_TERMINATOR).partition(_HEADER_TERMINATOR)[2]
        if sha1_base32(payload) != digest:
            raise ValueError(f"The payload of {record_id} does not match its digest.")
    return Record(
        record_id,
        fields["WARC-Type"],
        int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None,
        fields["WARC-Target-URI"],
        digest,
        payload,
        fields.get("WARC-Refers-To", "").strip("<>") or None,
    )
