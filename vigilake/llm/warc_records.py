"""WARC 1.1 records (ISO 28500) for web pages: warcinfo, response and revisit."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from typing import NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

_VERSION, _BLANK_LINE = "WARC/1.1", b"\r\n\r\n"


class Record(NamedTuple):
    """An archived page. A revisit has no payload and refers to the record that stores it."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str
    payload_digest: str
    refers_to: str | None
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record that starts a WARC file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: vigilake\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    record_id: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: str | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit record (HTTP headers only) if `refers_to` is set."""
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or NO_URL
        ),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": REVISIT_PROFILE if refers_to else None,
        "WARC-Refers-To": refers_to,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return _serialize_record(
        headers,
        _serialize_header("HTTP/1.1 200 OK", http_headers)
        + (b"" if refers_to else payload),
    )


def parse_record(content: bytes, offset: int) -> tuple[Record | None, int]:
    """Parse the record at `offset` and return it with the offset of the next record.

    The returned record is None for types other than response and revisit.
    """
    block_start = content.index(_BLANK_LINE, offset) + len(_BLANK_LINE)
    version, *lines = (
        content[offset : block_start - len(_BLANK_LINE)].decode().split("\r\n")
    )
    if version != _VERSION:
        raise ValueError(f"no record starts at offset {offset}")
    headers = dict(line.split(": ", 1) for line in lines)
    record_type = headers["WARC-Type"]
    block_end = block_start + int(headers["Content-Length"])
    if record_type not in ("response", "revisit"):
        return None, block_end + len(_BLANK_LINE)

    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if record_type == "response":
        payload = content[
            content.index(_BLANK_LINE, block_start) + len(_BLANK_LINE) : block_end
        ]
        if payload_digest(payload) != digest:
            raise ValueError(
                f"the payload of {headers['WARC-Record-ID']} does not match its digest"
            )
    record = Record(
        record_id=headers["WARC-Record-ID"],
        record_type=record_type,
        page_id=int(headers["Page-ID"]) if "Page-ID" in headers else None,
        url=headers["WARC-Target-URI"],
        payload_digest=digest,
        refers_to=headers.get("WARC-Refers-To"),
        payload=payload,
    )
    return record, block_end + len(_BLANK_LINE)


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    return (
        _serialize_header(_VERSION, {**headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def _serialize_header(start_line: str, headers: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE
